"""Tests that jobs avoid redundant scans and shuffles while still handling edge-case rows correctly."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import MAY_27, make_processed_rows, sold, write_tables
from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tests.test_jobs_against_sql import SQL_BY_JOB
from tests.test_task_size import get_executed_plan, set_limits
from tieout.jobs import JOBS
from tieout.operators.corrections import UnresolvedMismatchError
from tieout.operators.joins import aggregate_per_key, compute_daily_stats
from tieout.sales import DATE_COLUMN
from tieout.sources.scratch import materialize
from tieout.sources.stored import StoredTable

MAY_25 = date(2024, 5, 25)
MAY_26 = date(2024, 5, 26)
JULY = datetime(2024, 7, 1)


@pytest.fixture
def odd_tables(tmp_path):
    """Write synthetic edge cases: null keys, measures and dates, duplicates, a hot key, late rows and one-sided days."""
    return write_tables(
        tmp_path,
        extract_rows=sold(
            "1,A,1,1.004; 1,A,1,1.004; ,,2,2; 2,,,; 3,B,-1,-1; 4,A,1,1,pending"
            + "; 5,B,1,2" * 25
        )
        + sold("1,A,0,0.001; ,A,1,", at=JULY)
        + sold("6,A,1,1", MAY_26),
        processed_rows=make_processed_rows(
            "1,A,2,2; 2,,0,0; 9,C,1,1" + "; 5,B,1,2" * 24
        )
        + make_processed_rows(",,2,2; 5,B,,2", at=JULY)
        + make_processed_rows("6,A,1,1", MAY_26)
        + make_processed_rows("7,A,7,7", MAY_25, JULY)
        + make_processed_rows("8,A,8,; 8,A,8,", None),
        extract_deliveries=[(day, JULY) for day in (MAY_26, MAY_27, date(2024, 5, 28))],
    )


@pytest.fixture
def plans_run(spark, odd_tables, settings, monkeypatch):
    """Return a function that runs a job as if `odd_tables` were large, checks its result and returns all executed plans."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method):
        return lambda *args: plans.append(get_executed_plan(args[-1])) or method(*args)

    def run(job_name):
        settings({"spark.sql.maxMetadataStringLength": "1000"})
        set_limits(monkeypatch, ROWS_PER_TASK=10)
        monkeypatch.setattr(
            DataFrameWriter, "__init__", with_plan_capture(DataFrameWriter.__init__)
        )
        for action in ("collect", "toArrow"):
            monkeypatch.setattr(
                dataframe_cls, action, with_plan_capture(getattr(dataframe_cls, action))
            )
        assert_tables_equal(
            JOBS[job_name](spark, odd_tables), run_sql(odd_tables, SQL_BY_JOB[job_name])
        )
        return "\n".join(plans)

    return run


def find_table_scans(plans, table):
    return re.findall(rf"FileScan parquet \[(.*?)\] .*Location: .*{table}", plans)


def test_open_breaks_stage_no_items_and_scan_stored_items_only_to_merge_and_list(
    plans_run,
):
    plans = plans_run("stream_open_breaks")
    assert not any(
        "order_id" in columns for columns in find_table_scans(plans, "/tieout-batch-")
    )
    # Each of the two batches scans once to list its breaks; the second also scans the existing sums to merge them.
    assert (
        sum("order_id" in columns for columns in find_table_scans(plans, "/sums/")) == 3
    )


def test_repair_scans_each_side_once_in_addition_to_copy_and_comparison(plans_run):
    plans = plans_run("repair_processed_table")
    # The comparison scans each side twice here: once for the hot key and once for the remaining keys.
    assert len(find_table_scans(plans, "/extract_rows")) == 1 + 2
    assert len(find_table_scans(plans, "/processed_rows")) == 1 + 1 + 2
    assert len(find_table_scans(plans, "/tieout-repair-")) == 2


def test_repair_that_drops_rows_is_not_committed(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tieout.operators.corrections.join_per_key", lambda df, *_: df.limit(0)
    )
    store_path = str(tmp_path / "copy")
    with pytest.raises(UnresolvedMismatchError, match=str(MAY_27)):
        JOBS["repair_processed_table"](spark, odd_tables, store_path)
    assert to_sorted_tuples(StoredTable(spark, store_path).read()) == to_sorted_tuples(
        run_sql(odd_tables, "FROM processed_rows")
    )


def test_completeness_profile_shares_key_shuffles_between_source_and_target(plans_run):
    plans = plans_run("completeness_profile")
    key_shuffles = [
        keys
        for keys in re.findall(r"Exchange hashpartitioning\((.*)", plans)
        if "order_id" in keys
    ]
    assert len(key_shuffles) == 2 and not any("side#" in keys for keys in key_shuffles)
    assert plans.count("FileScan") == 2 and "Broadcast" not in plans


@pytest.mark.parametrize(
    "name", ["stream_open_breaks", "repair_processed_table", "completeness_profile"]
)
def test_jobs_match_reference_sql_on_edge_case_and_empty_tables(
    spark, odd_tables, tmp_path_factory, name
):
    for data_dir in (odd_tables, write_tables(tmp_path_factory.mktemp("empty"))):
        assert_tables_equal(
            JOBS[name](spark, data_dir), run_sql(data_dir, SQL_BY_JOB[name])
        )


def test_daily_stats_count_rows_exactly_and_detect_hot_key_by_sampling(
    spark, monkeypatch
):
    set_limits(monkeypatch, ROWS_PER_TASK=200, BUSY_KEY_SAMPLE=0.1, BUSY_KEY_ROWS=100)
    date_expr = f"if(id % 4 = 0, NULL, DATE '{MAY_27}') AS {DATE_COLUMN}"
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id", date_expr
    )
    stats_df = materialize(compute_daily_stats(df, ["key"]))
    assert to_sorted_tuples(stats_df.groupBy(DATE_COLUMN).sum("count")) == [
        (None, 750),
        (MAY_27, 2250),
    ]
    sums_df = aggregate_per_key(df, ["key"], F.sum("id"), tallied=stats_df)
    assert re.search(
        r", 15\), REPARTITION_BY_NUM.*\n(.*Project.*\n)?.*Filter NOT \(xxhash64",
        get_executed_plan(sums_df),
    )
    assert_tables_equal(sums_df, df.groupBy("key").agg(F.sum("id")))


@pytest.mark.parametrize("size", [1500, 6000])
def test_aggregation_with_known_row_count_bounds_task_size(spark, monkeypatch, size):
    set_limits(monkeypatch, ROWS_PER_TASK=200)
    counts_df = aggregate_per_key(spark.range(size), ["id"], F.count("*"), at_most=size)
    keys_per_task = [
        key_count
        for _, key_count in to_sorted_tuples(
            counts_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(keys_per_task) == size and max(keys_per_task) <= 150
