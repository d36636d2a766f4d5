from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tieout.session import session_settings


@pytest.fixture(autouse=True, scope="module")
def few_tasks(spark: SparkSession) -> Iterator[None]:
    """Reduce parallelism, since task startup dominates the runtime on small inputs."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with the default limits, then with limits low enough to force sharding, slicing and skew handling."""
    if request.param == "small":
        return
    limits = {
        "count_min.BLOCK_BYTES": 2000,
        "count_min.KEYS_PER_SHARD": 300,
        "window_runs.BUSY_ANCHOR_BYTES": 1500,
        "suffix_dedup._WINDOWS_AT_ONCE": 700,
        "suffix_dedup._SUFFIXES_AT_ONCE": 100,
        "verification.SLICE_BYTES": 6000,
        "chosen_path.SMALL_BUCKET": 4,
        "chosen_path.TASK_BUCKET": 16,
        "decontamination.ITEM_BLOCK_BYTES": 20_000,
        "neighbours.SHARD_ROWS": 64,
        "mixing.COPIES_PER_TASK": 3,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(f"tieout.llm.{name}", limit)
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", -1)
