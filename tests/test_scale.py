"""Scalability tests for scan pruning, shuffle counts and data skew handling."""

import re
from collections import Counter
from datetime import date
from itertools import accumulate
from math import log2
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import (
    make_processed_rows,
    create_catalog_table,
    sides,
    sold,
    write_extract,
)
from tests.compare import to_sorted_tuples
from tieout import reconcile_folder
from tieout.jobs import JOBS
from tieout.operators import components
from tieout.operators.breaks import breaks
from tieout.operators.cases import assign_cases
from tieout.operators.entries import entries
from tieout.operators.joins import (
    broadcast_if_small,
    join_to_aggregate,
    apply_bloom_filter,
    null_safe_join,
)
from tieout.operators.matching import find_mistyped_orders
from tieout.operators.running import with_running_totals
from tieout.operators.screens import KeySummary
from tieout.sources.tables import InputTables, create_local_df


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def checksum(df):
    return df.agg(F.count("*"), F.sum(F.hash("*"))).first()


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have a null key."""
    return spark.range(0, 180_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "id", "id % 7 AS amount"
    )


@pytest.mark.parametrize(
    "name", ["strict_breaks", "measure_differs", "source_only_items", "totals_match"]
)
def test_comparison_uses_one_scan_per_side_and_one_shuffle_of_partial_sums(
    spark, sample_root, name
):
    plan = get_executed_plan(JOBS[name](spark, str(sample_root / "sf0.001")))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )
    assert "partial_sum" in plan and "EqualTo(transaction_status,settled)" in plan
    assert "Python" not in plan and "_at:timestamp" not in plan
    assert ("order_id" in plan) == (name != "totals_match")


@pytest.fixture
def plans_of_job(spark, sample_root, monkeypatch):
    """Return a function that runs a job and returns the physical plans of its writes and its result."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: capture_plan(df) or original_init(self, df),
    )
    return lambda job_name: capture_plan(
        JOBS[job_name](spark, str(sample_root / "sf0.001"))
    ) or "\n".join(plans)


def get_input_scan_ancestors(plans):
    """For each source or target scan, yield the table name and the plan nodes from the scan up to the root."""
    ancestors = {}
    for line in plans.splitlines():
        depth = len(line) - len(node := line.lstrip(" :+-"))
        ancestors = {
            level: ancestor for level, ancestor in ancestors.items() if level < depth
        } | {depth: node}
        if scan_match := re.match(
            r"FileScan.*/(extract_rows|processed_rows)\.parquet", node
        ):
            yield scan_match[1], list(ancestors.values())[::-1]


@pytest.mark.parametrize(
    "name",
    [
        "unsettled_rows_loaded",
        "break_aging",
        "duplicate_loads",
        "missing_key_screen",
        "undated_row_recovery",
        "unmatched_reversals",
    ],
)
def test_inputs_too_large_to_broadcast_are_scanned_at_most_twice_and_aggregated_before_shuffle(
    as_if_large, plans_of_job, name
):
    scans = list(get_input_scan_ancestors(plans_of_job(name)))
    assert 1 <= max(Counter(table for table, _ in scans).values()) <= 2
    for _, nodes in scans:
        assert "Aggregate" in next(
            node for node in nodes if re.match(r"Exchange|\w*Aggregate", node)
        )


def test_key_summary_split_across_broadcasts_finds_same_keys(
    spark, sample_root, tmp_path, monkeypatch
):
    source_df, target_df = InputTables(spark, str(sample_root / "sf0.001")).sides()
    summary = KeySummary(spark, str(tmp_path))
    summary.build(
        target_df.filter("settlement_date BETWEEN '2024-05-24' AND '2024-05-30'")
    )
    single_broadcast_rows = to_sorted_tuples(summary.missing(source_df))
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", 400)
    assert to_sorted_tuples(summary.missing(source_df)) == single_broadcast_rows


def test_only_requested_files_are_restored(plans_of_job):
    assert "landing_lines" not in plans_of_job("daily_file_lookup")
    assert "EqualTo(file_name,Sales_Out_240527.csv)" in plans_of_job("reconcile_day")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    skewed, monkeypatch
):
    monkeypatch.setattr("tieout.operators.joins.BLOOM_WORDS", 16)
    candidates_df = skewed.filter("key < 50 OR key IS NULL")
    matched_keys = {
        key
        for (key,) in to_sorted_tuples(
            apply_bloom_filter(skewed, candidates_df, ["key"]).select("key").distinct()
        )
    }
    assert {None, *range(50)} <= matched_keys and len(matched_keys) < 60


def test_tables_bucketed_by_order_id_are_compared_without_shuffle(spark, sample_root):
    source_df, target_df = InputTables(spark, str(sample_root / "sf0.001")).sides()
    source_df.write.bucketBy(4, "order_id").saveAsTable("bucketed_source")
    target_df.write.bucketBy(4, "order_id").saveAsTable("bucketed_target")
    breaks_df = breaks(
        entries(spark.table("bucketed_source"), spark.table("bucketed_target"))
    )
    assert "Exchange" not in get_executed_plan(breaks_df)
    assert to_sorted_tuples(breaks_df) == to_sorted_tuples(
        breaks(entries(source_df, target_df))
    )


def test_partitions_are_pruned_to_mismatched_dates(spark, tmp_path):
    table = create_catalog_table(
        spark,
        make_processed_rows("1,A,1,1")
        + make_processed_rows("1,A,1,1", date(2024, 5, 26)),
    )
    write_extract(tmp_path, "240526", "1,A,settled,1,1")
    write_extract(tmp_path, "240527", "1,A,settled,2,2")
    plan = get_executed_plan(reconcile_folder(spark, str(tmp_path), table).items)
    assert re.search(
        r"PartitionFilters: \[[^\]]*settlement_date#\d+ = 2024-05-27", plan
    )


@pytest.mark.parametrize("name", ["top_breaks_per_day", "markdown_report"])
def test_daily_top_n_limit_is_applied_before_shuffle(spark, sample_root, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(JOBS[name](spark, str(sample_root / "sf0.001"))),
    )


def test_running_totals_distribute_hot_key_and_remain_exact(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    totals_df = with_running_totals(skewed, ["key"], ["id"], ["amount"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_by_key = {}
    for key, _, *rest in to_sorted_tuples(totals_df):
        rows_by_key.setdefault(key, []).append(rest)
    for rows in rows_by_key.values():
        amounts, running_totals, group_totals, _ = zip(*rows)
        assert running_totals == tuple(accumulate(amounts)) and set(group_totals) == {
            sum(amounts)
        }
    assert (
        max(Counter(partition_id for *_, partition_id in rows_by_key[None]).values())
        < len(rows_by_key[None]) / 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_too_large_to_broadcast_distributes_hot_key_across_partitions(
    skewed, settings, monkeypatch, how
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("tieout.operators.joins.BUSY_KEY_ROWS", 20_000)
    lookup_df = (
        skewed.groupBy("key")
        .count()
        .filter("key < 500" if how == "left_anti" else "key < 500 OR key IS NULL")
    )
    joined_df = join_to_aggregate(skewed, lookup_df, ["key"], how)
    hot_key_counts_df = (
        joined_df.filter("key IS NULL").groupBy(F.spark_partition_id()).count()
    )
    assert [row_count for _, row_count in to_sorted_tuples(hot_key_counts_df)] == [
        7500
    ] * 8
    assert checksum(joined_df) == checksum(
        null_safe_join(skewed, lookup_df, ["key"], how)
    )

    monkeypatch.setattr("tieout.operators.joins.BUSY_ROWS_BYTES", -1)
    salted_df = join_to_aggregate(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(
        salted_df.groupBy().count()
    ) and checksum(salted_df) == checksum(joined_df)
    assert (
        salted_df.filter("key IS NULL")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 4
    )


@pytest.mark.parametrize(
    "nesting", ["{}", "struct({})", "array(NULL, {})", "array_repeat(1S, length({}))"]
)
def test_table_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, nesting
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", 1000)
    for length, should_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(3).withColumn(
            "note", F.expr(nesting.format(f"repeat('x', {length})"))
        )
        joined_df = spark.range(9).join(broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == should_broadcast


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converges_in_logarithmic_iterations_on_long_chain(
    spark, monkeypatch, shuffled
):
    nodes = list(range(300))
    iterations = []
    original_small_star = components._small_star
    if shuffled:
        Random(1).shuffle(nodes)
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda edges: iterations.append(1) or original_small_star(edges),
    )
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (-1, -2), (-5, -5)], "a int, b int"
    )
    assert to_sorted_tuples(components.connected_components(edges_df)) == [
        (-1, -2),
        *((node, 0) for node in range(1, 300)),
    ]
    assert len(iterations) <= log2(len(nodes)) + 1


def test_break_matching_avoids_quadratic_self_join_on_skewed_product(spark):
    """A pairwise comparison of these 24,000 items with the same product and amounts would produce 144 million pairs."""
    source = sold(";".join(f"100{n:05},A,1,1" for n in range(12_000)))
    target = make_processed_rows(
        ";".join(f"299{n:05},A,1,1" for n in range(12_000)) + "; 10100007,A,1,1"
    )
    entries_df = entries(*sides(spark, source, target))
    assert [row[2:6] for row in to_sorted_tuples(find_mistyped_orders(entries_df))] == [
        (10000007, 10100007, "digit", False),
        (10010007, 10100007, "swap", False),
    ]
    assert to_sorted_tuples(
        assign_cases(entries_df).select("case_order_id", "case_size").distinct()
    ) == [(10000000, 24_001)]
