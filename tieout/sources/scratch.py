"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tieout.sources.filesystem import FileSystem, escape_glob

_MATERIALIZED_DFS: WeakSet[DataFrame] = WeakSet()
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted on application exit."""
    path = f"{get_scratch_root(spark)}/tieout-{purpose}-{uuid4().hex}"
    FileSystem(spark, path).make_temporary_folder(path)
    return path


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder, deleted when the enclosing :func:`scratch_scope` (or, if none, the application) exits."""
    path = create_application_folder(spark, purpose)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(FileSystem(spark, path).remove_temporary_folder, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in scratch space and return a DataFrame that reads them back.

    This truncates the lineage and, unlike caching, survives executor loss. Downstream steps benefit from column
    pruning and accurate size statistics. An already materialized DataFrame is returned unchanged.
    """
    if rows in _MATERIALIZED_DFS:
        return rows
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "step")
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a :func:`scratch_scope` so that micro-batches don't accumulate in scratch space.

    The result is read with ``spark`` because a stateful streaming query's own session has AQE disabled.
    """
    with scratch_scope():
        yield _write_and_read(spark, rows, create_scratch_folder(spark, "batch"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "step")
    with scratch_scope():
        return _write_and_read(spark, compute(), folder)


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(
        escape_glob(f"{folder}/rows")
    )
    _MATERIALIZED_DFS.add(materialized_df)
    return materialized_df
