"""Daily reconciliation jobs that compare control totals and list mismatched line items."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import folder
from tieout.operators.breaks import compare_tables
from tieout.operators.entries import (
    SOURCE,
    TARGET,
    entries,
    metric_column_names,
    sum_column_names,
)
from tieout.operators.items import find_differing_items, reconcile, find_unpaired_items
from tieout.operators.payloads import paginate_items, with_payloads
from tieout.operators.questions import get_reconciliation_calls
from tieout.operators.reports import day_reports
from tieout.operators.results import backfill_results
from tieout.operators.totals import build_archive_entries
from tieout.sales import DATE_COLUMN, KEYS
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.snapshot import lazy_landing_folder
from tieout.sources.tables import InputTables
from tieout.spec import Field, ReconSpec

LINES_AGAINST_HEADERS = ReconSpec(
    keys=(Field("order_key", "l_orderkey", "o_orderkey"),),
    measures=(Field("amount", "l_extendedprice", "o_totalprice"),),
)


def reconcile_day(
    spark: SparkSession, data_dir: str, token: str = "240527"
) -> DataFrame:
    """Reconcile one day's extract against the target table, repeating the status and totals for each mismatched item."""
    tables = InputTables(spark, data_dir)
    result = folder.reconcile_day(
        spark, token, lazy_landing_folder(tables), tables.in_catalog("processed_rows")
    )
    return result.flattened().select(
        DATE_COLUMN,
        "status",
        *metric_column_names(),
        *KEYS,
        *(f"item_{name}" for name in sum_column_names()),
    )


def reconcile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all date tokens requested by the assistant in one job. Bad dates and files produce error rows."""
    tables = InputTables(spark, data_dir)
    calls = get_reconciliation_calls(tables.read("tool_calls"))
    results = folder.reconcile_tokens(
        calls, lazy_landing_folder(tables), tables.in_catalog("processed_rows")
    )
    return results.select(
        "token", DATE_COLUMN, "status", "error_kind", *metric_column_names()
    )


def reconcile_folder_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched line items for every extract in the landing folder whose totals do not match."""
    tables = InputTables(spark, data_dir)
    return folder.find_all_differing_items(
        spark, lazy_landing_folder(tables), tables.in_catalog("processed_rows")
    )


def reconcile_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill a results table with the totals and status of every archived day."""
    results = backfill_results(
        *InputTables(spark, data_dir).archive(),
        store or create_scratch_folder(spark, "results"),
    )
    return results.select(DATE_COLUMN, "status", *metric_column_names())


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived day's result as a JSON payload for the assistant."""
    result = reconcile(build_archive_entries(*InputTables(spark, data_dir).archive()))
    return with_payloads(result.summary, paginate_items(result.items)).select(
        DATE_COLUMN, "status", "listed_items", "payload"
    )


def markdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each archived day's result as a Markdown report."""
    return day_reports(
        reconcile(build_archive_entries(*InputTables(spark, data_dir).archive()))
    )


def source_only_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled line items missing from the target. The daily mismatch list omits these."""
    return find_unpaired_items(entries(*InputTables(spark, data_dir).sides()), SOURCE)


def target_only_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target line items with no settled source row. The daily mismatch list omits these."""
    return find_unpaired_items(entries(*InputTables(spark, data_dir).sides()), TARGET)


def measure_differs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched line items for all days, including days where the variances net to zero."""
    return find_differing_items(entries(*InputTables(spark, data_dir).sides()))


def reconcile_other_tables(
    spark: SparkSession,
    data_dir: str,
    source: str = "lineitem",
    target: str = "orders",
    spec: ReconSpec = LINES_AGAINST_HEADERS,
) -> DataFrame:
    """Reconcile any two tables using ``spec``. Defaults to comparing order lines with their order headers."""
    tables = InputTables(spark, data_dir)
    return compare_tables(tables.read(source), tables.read(target), spec)
