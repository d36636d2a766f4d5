import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tieout.llm.mixing import ADDED_COLUMNS, mix_sources, poisson_table
from tieout.sources.tables import create_local_df


def make_source_docs(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string, text string")
    )


def poisson_pmf(mean: float, count: int) -> float:
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 17.5, 800, 1e6])
def test_poisson_table_matches_cdf(mean):
    min_count, cdf = poisson_table(mean)
    expected = np.cumsum(
        [poisson_pmf(mean, min_count + offset) for offset in range(len(cdf))]
    )
    assert cdf == pytest.approx(expected, abs=1e-7)


def test_poisson_resampling_matches_target_weights_and_shuffles_rows(
    spark, either_size
):
    source_sizes = {
        "large": (6000, 10),
        "small": (500, 4),
        None: (1000, 8),
        "unwanted": (100, 10),
    }
    rows = [
        (source, "x" * length)
        for source, (count, length) in source_sizes.items()
        for _ in range(count)
    ]
    docs_df = make_source_docs(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    weights = {"large": 2, "small": 1, None: 1, "absent": 9}
    mixed_rows = (
        mix_sources(docs_df, weights, epochs=2)
        .select("doc_id", "source", "text", *ADDED_COLUMNS)
        .collect()
    )

    for source, share in {
        "large": 0.5,
        "small": 0.25,
        None: 0.25,
        "unwanted": 0,
    }.items():
        assert sum(
            len(row.text) for row in mixed_rows if row.source == source
        ) == pytest.approx(share * 142_000, rel=0.05)
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert all(
        0 <= row["copy"] < row.n_copies == copy_counts[row.doc_id] for row in mixed_rows
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)
    histogram = Counter(copy_counts[doc_id] for doc_id in range(6000))
    assert all(
        histogram[count] / 6000 == pytest.approx(poisson_pmf(71 / 60, count), abs=0.02)
        for count in range(5)
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.03
    )


def test_result_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_source_docs(
        spark, [(doc_id, "ab"[doc_id % 10 == 0], "text") for doc_id in range(300)]
    )
    configs = [(1, 0), (7, 0), (1, 1)]
    baseline, repartitioned, reseeded = (
        mix_sources(docs_df.repartition(num_partitions), seed=seed).collect()
        for num_partitions, seed in configs
    )
    assert baseline == repartitioned != reseeded
    assert {row.source: row.target_weight for row in baseline} == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a", "x" * 10**6), (2, "a", None), (2, "a", None), (None, "a", "x")]
    docs_df = make_source_docs(spark, [*rows, (3, "blank", ""), (4, "blank", None)])
    mixed_df = mix_sources(docs_df, epochs=20)
    assert sorted(mixed_df.columns) == sorted({*docs_df.columns, *ADDED_COLUMNS})
    group_counts = (
        mixed_df.groupBy("doc_id", "n_copies", "rate", "row").count().collect()
    )
    assert {row.doc_id: row["count"] / row.n_copies for row in group_counts} == {
        1: 1,
        2: 2,
        None: 1,
    }
    assert {(row.rate, row.row) for row in group_counts} == {(20, "other")}
    assert (
        mix_sources(docs_df, size=F.lit(1), epochs=20)
        .filter("source = 'blank'")
        .count()
        > 0
    )


def test_handles_empty_input_and_non_positive_weights(spark):
    assert mix_sources(make_source_docs(spark, [])).collect() == []
    assert (
        mix_sources(make_source_docs(spark, [(1, "a", "text")]), {"a": 0}).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(make_source_docs(spark, []), {"a": -1})
