"""Tests that streaming results are independent of micro-batch boundaries, late data and restarts."""

from datetime import date, datetime, timedelta
from itertools import count
from time import monotonic

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    MAY_27,
    NEXT_MORNING,
    make_arrow_table,
    make_processed_rows,
    create_catalog_table,
    delivered,
    make_df,
    sides,
    sold,
    write_extract,
)
from tests.compare import list_checkpoint_dirs, to_sorted_tuples
from tests.faults import stop_at_commit
from tieout.operators.answers import build_report_lookup
from tieout.operators.items import reconcile
from tieout.operators.totals import build_archive_entries
from tieout.streaming.answers import start_answer_stream, read_answers
from tieout.streaming.arrivals import reconcile_on_arrival
from tieout.streaming.monitors import maintain_daily_totals, monitor_loads
from tieout.streaming.open_breaks import maintain_open_breaks
from tieout.streaming.overdue import OverdueMonitor
from tieout.streaming.runner import get_result_table

NEXT_YEAR = datetime(2025, 6, 1)


def timestamp_at_hour(hours, microseconds=0):
    return NEXT_MORNING + timedelta(hours=hours, microseconds=microseconds)


class InputStream:
    """A Parquet streaming source for one input table that tests can append rows to."""

    def __init__(self, spark, root, table):
        self.table = table
        self.folder = root / table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(make_df(spark, table, []).schema).parquet(
            str(self.folder)
        )

    def add(self, rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def source(spark, tmp_path):
    return InputStream(spark, tmp_path, "extract_rows")


@pytest.fixture
def target(spark, tmp_path):
    return InputStream(spark, tmp_path, "processed_rows")


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a stream and crashes it between a table commit and the checkpoint commit."""

    def run(run_stream, table_suffix="/result"):
        with stop_at_commit(monkeypatch, table_suffix, after=True), pytest.raises(
            StreamingQueryException
        ):
            run_stream()

    return run


def test_daily_totals_count_rows_exactly_once_and_round_only_on_output(
    spark, source, target, store, crash
):
    def run():
        maintain_daily_totals(source.stream, target.stream, store).awaitTermination()
        return to_sorted_tuples(
            get_result_table(spark, store)
            .read()
            .select("status", "source_rows", "target_rows", "last_arrival")
        )

    assert run() == []
    source.add(sold("1,A,1,0.004", at=NEXT_YEAR))
    target.add(make_processed_rows("1,A,2,0.01"))
    assert run() == [("mismatch", 1, 1, NEXT_YEAR)]
    source.add(sold("1,A,1,0.004; 2,A,5,5,pending"))
    crash(run)
    assert run() == [("match", 2, 1, NEXT_YEAR)]


def test_breaks_open_close_and_reopen_with_late_data(
    spark, source, target, store, crash
):
    def run():
        maintain_open_breaks(source.stream, target.stream, store).awaitTermination()
        return to_sorted_tuples(
            get_result_table(spark, store)
            .read()
            .selectExpr("order_id", "string(revenue_variance)")
        )

    source.add(sold("1,A,1,1.004; ,,2,2") + sold("3,A,3,3", date(2024, 1, 1)))
    assert run() == [(None, "2.00"), (1, "1.00"), (3, "3.00")]
    target.add(make_processed_rows("1,A,1,1.004; ,,2,2", at=NEXT_YEAR))
    crash(run)
    assert run() == [(3, "3.00")]
    target.add(make_processed_rows("1,A,0,0.001"))
    assert run() == [(1, "-0.01"), (3, "3.00")]


def test_hourly_window_merges_across_batches_and_alerts_above_five_percent(
    spark, target, store
):
    def run():
        monitor_loads(target.stream, store).awaitTermination()
        return to_sorted_tuples(
            get_result_table(spark, store)
            .read()
            .select("hour_start", "row_count", "alert")
        )

    target.add(
        make_processed_rows("1,A,1,1;" * 19 + "1,,1,1")
        + make_processed_rows("1,,1,1", at=timestamp_at_hour(1))
    )
    assert run() == [
        (timestamp_at_hour(0), 20, False),
        (timestamp_at_hour(1), 1, False),
    ]
    target.add(make_processed_rows("1,A,1,1", None, at=timestamp_at_hour(1, -1)))
    assert run() == [(timestamp_at_hour(0), 21, True), (timestamp_at_hour(1), 1, False)]


def test_overdue_alert_fires_exactly_once_and_only_after_deadline(
    spark, source, target, store, crash
):
    monitor = OverdueMonitor(spark, store)

    def run():
        monitor.start(source.stream, target.stream).awaitTermination()
        return [row[1] for row in to_sorted_tuples(monitor.alerts())]

    assert run() == []
    source.add(sold("1,A,1,1; 1,A,2,2; 2,A,1,1; 3,A,1,1; 4,A,1,1; ,A,1,1"))
    target.add(
        make_processed_rows("1,A,1,1", at=timestamp_at_hour(0, -1))
        + make_processed_rows("2,A,9,9", at=timestamp_at_hour(0))
        + make_processed_rows("9,A,1,1", at=timestamp_at_hour(24))
    )
    assert run() == []

    # The target stream is ahead of the source: order 5 is loaded before its source row has been read.
    target.add(
        make_processed_rows("3,A,1,1", at=timestamp_at_hour(24))
        + make_processed_rows("4,A,1,1", at=timestamp_at_hour(24, 1))
        + make_processed_rows("5,A,1,1", at=timestamp_at_hour(31))
    )
    crash(run, "/result")
    crash(run, "/undecided")
    assert run() == [1, 4]

    source.add(
        sold("5,A,1,1; 6,A,1,1", at=timestamp_at_hour(30))
        + sold("7,A,1,1", at=timestamp_at_hour(40))
    )
    assert run() == [1, 4]
    monitor.declare_loaded(timestamp_at_hour(60))
    assert run() == [1, 4, 6]
    monitor.declare_loaded()
    assert run() == [1, 4, 6, 7]


def test_duplicate_request_is_answered_once(spark, tmp_path, store):
    requests = InputStream(spark, tmp_path, "chat_requests")
    reports = build_report_lookup(
        reconcile(
            build_archive_entries(*sides(spark, [], []), delivered(spark, MAY_27))
        )
    )
    # These chat messages are synthetic test data.
    request = (1, 7, NEXT_MORNING, "May 27 and May 28, 1045?")
    for batch in (
        [request, request, (2, None, NEXT_YEAR, None)],
        [request, (3, 7, NEXT_MORNING, "240527")],
    ):
        requests.add(batch)
        start_answer_stream(requests.stream, reports, store).awaitTermination()
    answers = to_sorted_tuples(read_answers(spark, store))
    assert [answer[:3] for answer in answers] == [
        (1, date(1045, 5, 28), "error"),
        (1, MAY_27, "match"),
        (2, None, "no_date"),
        (3, MAY_27, "match"),
    ]
    assert "hasn't arrived yet" in answers[0][3] and "**match**" in answers[1][3]


def test_reconcile_on_arrival_handles_empty_malformed_and_redelivered_files(
    spark, tmp_path, store, crash
):
    landing_dir = tmp_path / "in"
    table = create_catalog_table(spark, make_processed_rows("1,A,1,1"))

    def read_results():
        return to_sorted_tuples(
            get_result_table(spark, store)
            .read()
            .selectExpr("day(business_date)", "nvl(error_kind, status)")
        )

    def run():
        reconcile_on_arrival(spark, str(landing_dir), table, store).awaitTermination()
        return read_results()

    write_extract(landing_dir, "240527", "1,A,settled,n/a,1")
    (landing_dir / "notes.txt").write_text("not an extract")
    assert run() == [(27, "unreadable")]
    (landing_dir / "Sales_Out_240528.csv").touch()
    crash(run)
    assert run() == [(27, "unreadable"), (28, "schema_mismatch")]

    dirs_before = list_checkpoint_dirs(spark)
    write_extract(landing_dir, "240527", "1,A,settled,1,1")
    assert run() == [(27, "match"), (28, "schema_mismatch")]
    assert list_checkpoint_dirs(spark) == dirs_before

    def wait_for(expected):
        deadline = monotonic() + 120
        while read_results() != expected:
            assert not query.awaitTermination(0.2) and monotonic() < deadline

    query = reconcile_on_arrival(
        spark, str(landing_dir), table, store, interval="200 milliseconds"
    )
    try:
        write_extract(tmp_path, "240529", "2,A,settled,1,1").rename(
            landing_dir / "Sales_Out_240529.csv"
        )
        wait_for([(27, "match"), (28, "schema_mismatch"), (29, "mismatch")])
        write_extract(landing_dir, "240529")
        wait_for([(27, "match"), (28, "schema_mismatch"), (29, "match")])
    finally:
        query.stop()


def test_micro_batches_leave_no_scratch_data_or_state_store(
    spark, source, target, tmp_path
):
    source.add(sold("1,A,1,1"))
    target.add(make_processed_rows("2,A,1,1"))
    dirs_before = list_checkpoint_dirs(spark)
    maintain_open_breaks(
        source.stream, target.stream, str(tmp_path / "breaks")
    ).awaitTermination()
    OverdueMonitor(spark, str(tmp_path / "overdue")).start(
        source.stream, target.stream
    ).awaitTermination()
    assert list_checkpoint_dirs(spark) == dirs_before and not list(
        tmp_path.glob("*/checkpoint/state")
    )


def test_stream_config_does_not_leak_into_session(spark, source, target, tmp_path):
    conf_before = spark.conf.getAll
    maintain_open_breaks(
        source.stream, target.stream, str(tmp_path / "breaks")
    ).awaitTermination()
    monitor_loads(target.stream, str(tmp_path / "hours")).awaitTermination()
    assert spark.conf.getAll == conf_before
