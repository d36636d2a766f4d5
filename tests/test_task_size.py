"""Task count scales with row count, keeping task size bounded without changing results."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import (
    MAY_27,
    NEXT_MORNING,
    make_processed_rows,
    make_df,
    sold,
    write_tables,
)
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tests.test_jobs_against_sql import SQL_BY_JOB
from tieout.jobs import JOBS
from tieout.operators.components import connected_components
from tieout.operators.joins import (
    aggregate_per_key,
    cluster_by_day,
    join_per_key,
    null_safe_join,
)
from tieout.sales import DATE_COLUMN
from tieout.streaming.replay import replay_rows

ITEMS = 200
ROWS_PER_TASK = 30

# Minimum number of size-based repartitions expected in each job.
SIZED_STEPS = {
    "stream_overdue_items": 3,
    "strict_breaks": 1,
    "variance_bridge": 1,
    "date_shifted_items": 1,
    "line_item_join": 1,
    "measure_differs": 1,
    "mistyped_order_matches": 1,
    "break_aging": 2,
    "miscoded_products": 1,
    "repair_processed_table": 1,
    "break_cases": 1,
    "day_fingerprints": 1,
    "variance_drilldown": 1,
    "top_breaks_per_day": 1,
}

# Minimum number of large writes clustered by day expected in each job.
WRITES_BY_DAY = {
    "repair_processed_table": 2,
    "publish_reconciled_days": 1,
    "archive_refresh_merge": 1,
    "stream_open_breaks": 1,
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def set_limits(monkeypatch, **limits):
    sampling = {"SMALL_INPUT_BYTES": 0, "BUSY_KEY_SAMPLE": 1.0, "BUSY_KEY_ROWS": 20}
    for name, value in {"ROWS_PER_TASK": ROWS_PER_TASK, **sampling, **limits}.items():
        monkeypatch.setattr(f"tieout.operators.joins.{name}", value)


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(self, df):
        plans.append(get_executed_plan(df))
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def sales(tmp_path):
    """Synthetic sales with mismatched items, a hot key, null keys, and an incorrect date, product and order ID."""
    source = (
        ";".join(f"{order},A,1,{order}.005" for order in range(ITEMS))
        + ";500,B,1,2" * 25
    )
    target = (
        ";".join(f"{order},A,1,{order}" for order in range(ITEMS)) + ";500,B,1,2" * 24
    )
    return write_tables(
        tmp_path,
        extract_rows=sold(
            f"{source}; ,A,1,1; 600,,1,; 700,C,1,7; 800,D,1,8; 912,E,1,9; 999,F,2,2"
        ),
        processed_rows=make_processed_rows(
            f"{target}; ,A,2,1; 600,,,3; 800,d,1,8; 921,E,1,9; 999,F,1,1; 999,F,1,1"
        )
        + make_processed_rows("700,C,1,7", date(2024, 5, 28)),
        extract_deliveries=[(MAY_27, NEXT_MORNING)],
    )


@pytest.mark.parametrize("name", SIZED_STEPS)
def test_job_partitions_scale_with_item_count(
    spark, sales, written_plans, monkeypatch, name
):
    expected = (
        run_sql(sales, SQL_BY_JOB[name])
        if name in SQL_BY_JOB
        else JOBS[name](spark, sales).toArrow()
    )
    set_limits(monkeypatch, TABLE_BYTES_PER_TASK=4000)
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", 40_000)
    result = JOBS[name](spark, sales)
    plans = "\n".join([*written_plans, get_executed_plan(result)])
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert sum(int(count) >= 12 for count in partition_counts) >= SIZED_STEPS[name]
    assert_tables_equal(result, expected)


@pytest.mark.parametrize("size", [1500, 6000])
def test_aggregation_bounds_partition_size_and_preaggregates_hot_key(
    spark, monkeypatch, size
):
    set_limits(monkeypatch, ROWS_PER_TASK=200)
    df = spark.range(0, size, 1, 4).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    sums_df = aggregate_per_key(df, ["key"], F.sum("id"))
    assert_tables_equal(sums_df, df.groupBy("key").agg(F.sum("id")))
    assert (
        max(
            count
            for _, count in to_sorted_tuples(
                sums_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 200
    )
    sums_df.collect()
    assert re.search(
        r"REPARTITION_BY_NUM.*\n(.*Project.*\n)?.*Filter NOT \(xxhash64",
        get_executed_plan(sums_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_join_avoids_sort_and_matches_null_keys_and_wider_types(
    spark, monkeypatch, how
):
    set_limits(monkeypatch, ROWS_PER_TASK=50)
    monkeypatch.setattr("tieout.sources.tables.BROADCAST_LIMIT_BYTES", 0)
    left_df = spark.range(0, 600, 1, 2).selectExpr(
        "int(nullif(least(id % 300, 250), 7)) AS key",
        "if(id % 2 = 0, 'A', NULL) AS code",
        "id",
    )
    right_df = spark.range(0, 400, 1, 2).selectExpr(
        "nullif(if(id < 390, id, id + 4294967296), 7) AS key",
        "if(id % 5 = 0, 'A', NULL) AS code",
        "id AS value",
    )
    joined_df = join_per_key(left_df, right_df, ["key", "code"], how)
    plan = get_executed_plan(joined_df)
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan) == ["12", "12"]
        and "Sort" not in plan
    )
    assert_tables_equal(
        joined_df, null_safe_join(left_df, right_df, ["key", "code"], how)
    )


def test_replay_writes_batches_sequentially_and_skips_empty_batch(spark, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )
    df = make_df(
        spark,
        "processed_rows",
        make_processed_rows("1,A,1,1; 2,A,1,1")
        + make_processed_rows("3,A,1,1", at=datetime(2024, 6, 9)),
    )
    paths, read = [], type(spark.readStream).parquet
    monkeypatch.setattr(
        type(spark.readStream),
        "parquet",
        lambda self, path: paths.append(path) or read(self, path),
    )
    snapshots = [
        to_sorted_tuples(
            spark.read.parquet(paths[0], recursiveFileLookup=True).select("order_id")
        )
        for _ in replay_rows([(df, "loaded_at")], waves=3)
    ]
    assert snapshots == [[(1,), (2,)], [(1,), (2,)], [(1,), (2,), (3,)]]


@pytest.fixture
def misplaced(tmp_path):
    """Synthetic sales with 1,800 breaks: 300 items each with an incorrect date, product or order ID."""

    def make_items(first_order, product):
        return ";".join(f"{first_order + i},{product}{i},1,{i + 1}" for i in range(300))

    return write_tables(
        tmp_path,
        extract_rows=sold(
            f"{make_items(1000, 'A')};{make_items(2000, 'B')};{make_items(3000, 'C')}"
        ),
        processed_rows=make_processed_rows(make_items(1000, "A"), date(2024, 5, 28))
        + make_processed_rows(f"{make_items(2000, 'b')};{make_items(4000, 'C')}"),
        extract_deliveries=[(MAY_27, NEXT_MORNING)],
    )


@pytest.fixture
def sized_shuffles(spark, misplaced, written_plans, monkeypatch):
    """Run a job on ``misplaced``, verify its result, and return the maximum partition count per repartition key."""

    def capture_action_plans(action):
        df_class = type(spark.range(0))
        original = getattr(df_class, action)
        monkeypatch.setattr(
            df_class,
            action,
            lambda df: written_plans.append(get_executed_plan(df)) or original(df),
        )

    def run_job(name):
        expected = (
            run_sql(misplaced, SQL_BY_JOB[name])
            if name in SQL_BY_JOB
            else JOBS[name](spark, misplaced)
        )
        set_limits(monkeypatch)
        for action in ("collect", "isEmpty"):
            capture_action_plans(action)
        result = JOBS[name](spark, misplaced)
        written_plans.append(get_executed_plan(result))
        plans = re.sub(r"#\d+L?", "", "\n".join(written_plans))
        assert to_sorted_tuples(expected)
        assert_tables_equal(result, expected)
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plans
        )
        return {
            keys: max(
                int(count) for other_keys, count in shuffles if other_keys == keys
            )
            for keys, _ in shuffles
        }

    return run_job


def test_date_shift_partitions_scale_with_unmatched_items(sized_shuffles):
    assert (
        sized_shuffles("date_shifted_items")["order_id, product_id, volume, revenue"]
        == 1800 / ROWS_PER_TASK
    )


def test_mistyped_order_partitions_scale_with_pattern_count(sized_shuffles):
    partition_counts = sized_shuffles("mistyped_order_matches")
    sale_keys = "business_date, product_id, volume, revenue"
    pattern_count = 600 * 4 * 2
    assert partition_counts[sale_keys] == 1800 / ROWS_PER_TASK
    assert (
        partition_counts[f"pattern, error_kind, {sale_keys}"]
        == pattern_count / ROWS_PER_TASK
    )
    for side in ("source", "target"):
        assert (
            partition_counts[f"business_date, product_id, {side}_order_id"]
            == pattern_count / ROWS_PER_TASK
        )


def test_miscoded_product_partitions_scale_with_unmatched_items(sized_shuffles):
    partition_counts = sized_shuffles("miscoded_products")
    assert (
        partition_counts["business_date, order_id, volume, revenue"]
        == 1800 / ROWS_PER_TASK
    )
    assert partition_counts["source_product, target_product"] == 300 / ROWS_PER_TASK


def test_break_case_partitions_scale_with_breaks_and_edges(sized_shuffles):
    partition_counts = sized_shuffles("break_cases")
    assert (
        partition_counts["business_date, product_id, volume_variance, revenue_variance"]
        == 1800 / ROWS_PER_TASK
    )
    assert partition_counts["root"] == 1800 / ROWS_PER_TASK
    assert (
        partition_counts["node, root"] == 300 / ROWS_PER_TASK
        and partition_counts["id"] == 600 / ROWS_PER_TASK
    )


def test_connected_components_partitions_scale_with_edge_count(
    spark, written_plans, monkeypatch
):
    set_limits(monkeypatch)
    roots_df = connected_components(
        spark.range(450).filter("id % 3 > 0").selectExpr("id", "id - 1 AS previous")
    )
    assert to_sorted_tuples(roots_df) == [
        (node, node - node % 3) for node in range(450) if node % 3
    ]
    assert re.search(
        r"hashpartitioning\(node#\d+L, 10\), REPARTITION_BY_NUM",
        "\n".join(written_plans),
    )


def test_drilldown_partitions_scale_with_orders_and_products(sized_shuffles):
    assert (
        sized_shuffles("variance_drilldown")["dimension, value"]
        == 3 * 1800 / ROWS_PER_TASK
    )


def test_partial_top_n_partitions_scale_with_break_count(sized_shuffles, written_plans):
    sized_shuffles("top_breaks_per_day")
    partial_limit_pattern = r"Partial\n.*Sort .*\n(?:.*Project.*\n)?.*Exchange hashpartitioning\(.*, (\d+)\), REPARTITION"
    assert re.findall(partial_limit_pattern, written_plans[-1]) == [
        str(1800 // ROWS_PER_TASK)
    ]


@pytest.mark.parametrize("name", WRITES_BY_DAY)
def test_write_partitions_scale_with_row_count(sized_shuffles, written_plans, name):
    sized_shuffles(name)
    partition_counts = re.findall(
        r"Exchange shufflepartitionidpassthrough\(.*, (\d+)\), ",
        "\n".join(written_plans),
    )
    assert (
        sum(int(count) >= 900 / ROWS_PER_TASK for count in partition_counts)
        >= WRITES_BY_DAY[name]
    )


@pytest.mark.parametrize("size", [3000, 12_000])
def test_cluster_by_day_splits_large_days_and_colocates_small_days(
    spark, monkeypatch, size
):
    set_limits(monkeypatch, ROWS_PER_TASK=300)
    date_expr = "if(id % 2 = 0, NULL, date_add(DATE '2024-01-01', int(id % 100))) AS business_date"
    df = spark.range(0, size, 1, 2).selectExpr(
        "id AS order_id", "'A' AS product_id", date_expr
    )
    clustered_df = cluster_by_day(df).withColumn("task", F.spark_partition_id())
    assert_tables_equal(clustered_df.drop("task"), df)
    assert (
        max(
            count for _, count in to_sorted_tuples(clustered_df.groupBy("task").count())
        )
        <= 375
    )
    assert (
        max(
            count
            for _, count in to_sorted_tuples(
                clustered_df.dropna().groupBy(DATE_COLUMN).agg(F.count_distinct("task"))
            )
        )
        <= 2
    )
    assert_tables_equal(cluster_by_day(df, like=df.dropna()), df)
