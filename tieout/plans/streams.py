"""Streaming jobs that replay historical data in arrival order. Each returns its final result table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.answers import build_report_lookup
from tieout.operators.items import reconcile
from tieout.operators.totals import build_archive_entries
from tieout.sales import ARRIVAL_FIELD, KEYS, SALES_SPEC, is_settled
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.tables import InputTables
from tieout.streaming.answers import start_answer_stream, read_answers
from tieout.streaming.arrivals import reconcile_on_arrival
from tieout.streaming.monitors import maintain_daily_totals, monitor_loads
from tieout.streaming.open_breaks import maintain_open_breaks
from tieout.streaming.overdue import OverdueMonitor
from tieout.streaming.replay import replay_files, replay_rows, estimate_state_partitions
from tieout.streaming.runner import get_result_table


def stream_reconcile_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day as its extract arrives in the landing folder."""
    tables = InputTables(spark, data_dir)
    store = create_scratch_folder(spark, "on-arrival")
    table_name = tables.in_catalog("processed_rows")
    for folder in replay_files(
        tables.read("landing_files"), tables.read("landing_lines")
    ):
        reconcile_on_arrival(spark, folder, table_name, store).awaitTermination()
    return get_result_table(spark, store).read().drop("error_detail")


def stream_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily control totals and match status as source and target rows arrive."""
    store = create_scratch_folder(spark, "day-totals")
    for source_stream, target_stream in replay_rows(
        _build_side_feeds(spark, data_dir, unused=KEYS)
    ):
        maintain_daily_totals(source_stream, target_stream, store).awaitTermination()
    return get_result_table(spark, store).read()


def stream_open_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of open breaks, opening and closing them as source and target rows arrive."""
    store = create_scratch_folder(spark, "open-breaks")
    for source_stream, target_stream in replay_rows(_build_side_feeds(spark, data_dir)):
        maintain_open_breaks(source_stream, target_stream, store).awaitTermination()
    return get_result_table(spark, store).read()


def stream_overdue_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each settled item not loaded into the target within a day of its arrival."""
    monitor = OverdueMonitor(spark, create_scratch_folder(spark, "overdue"))
    measure_columns = [
        name
        for measure in SALES_SPEC.measures
        for name in (measure.source, measure.target)
    ]
    for source_stream, target_stream in replay_rows(
        _build_side_feeds(spark, data_dir, unused=measure_columns)
    ):
        monitor.start(source_stream, target_stream).awaitTermination()
    monitor.declare_loaded()
    return monitor.alerts()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly load metrics, flagging hours in which the loader writes unusually many incomplete rows."""
    store = create_scratch_folder(spark, "load-monitor")
    for (target_stream,) in replay_rows(
        [(InputTables(spark, data_dir).read("processed_rows"), ARRIVAL_FIELD.target)]
    ):
        monitor_loads(target_stream, store).awaitTermination()
    return get_result_table(spark, store).read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer incoming chat requests from the archive, each exactly once."""
    tables = InputTables(spark, data_dir)
    store = create_scratch_folder(spark, "answers")
    report_lookup = build_report_lookup(
        reconcile(build_archive_entries(*tables.archive()))
    )
    feeds = [
        (
            tables.read("chat_requests").select("request_id", "asked_at", "text"),
            "asked_at",
        )
    ]
    num_partitions = estimate_state_partitions(feeds)
    for (request_stream,) in replay_rows(feeds):
        start_answer_stream(
            request_stream, report_lookup, store, state_partitions=num_partitions
        ).awaitTermination()
    return read_answers(spark, store).drop("report")


def _build_side_feeds(
    spark: SparkSession, data_dir: str, unused: Sequence[str] = ()
) -> list[tuple[DataFrame, str]]:
    """Build both replay feeds, dropping unsettled source rows, undated target rows and the ``unused`` columns."""
    source_df, target_df = (
        df.drop(*unused) for df in InputTables(spark, data_dir).sides()
    )
    return [
        (source_df.filter(is_settled()), ARRIVAL_FIELD.source),
        (target_df.dropna(subset=SALES_SPEC.day.target), ARRIVAL_FIELD.target),
    ]
