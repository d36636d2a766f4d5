"""Answer logs of questions and tool calls in bulk, reconciling each requested day only once."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import is_in_dates, has_date_token
from tieout.operators.folder import reconcile_day, reconcile_folder
from tieout.operators.items import Reconciliation, reconcile
from tieout.operators.joins import (
    broadcast_days,
    broadcast_if_small,
    collect_days,
    join_per_key,
)
from tieout.operators.payloads import paginate_items, with_paged_payloads, with_payloads
from tieout.operators.questions import (
    DEFAULT_YEAR,
    named_days,
    get_reconciliation_calls,
)
from tieout.operators.reports import NO_DATE_REPLY, day_reports, missing_file_report
from tieout.operators.totals import ERROR, build_archive_entries, with_day_results
from tieout.sales import DATE_COLUMN
from tieout.sources.landing import Folder
from tieout.sources.scratch import materialize, scratch_scope
from tieout.sources.stored import StoredTable

NO_DATE = "no_date"


def day_payload(
    spark: SparkSession,
    date_token: str,
    folder: Folder,
    table: str,
    page: int | None = None,
) -> str:
    """Run the assistant's tool: reconcile the day ``yyMMdd`` from the folder and return the result as JSON.

    The result lists all mismatched orders, or one ``page`` of them (1-based). Scratch data is cleaned up on exit.
    """
    with scratch_scope():
        return build_result_payload(
            reconcile_day(spark, date_token, folder, table), date_token, page
        )


def build_result_payload(
    result: Reconciliation, date_token: str, page: int | None = None
) -> str:
    """Serialize one day's result as JSON, either in full or for a single ``page``."""
    return _fetch_payload_page(
        result.summary,
        materialize(paginate_items(result.items)),
        F.lit(date_token),
        page,
    ).payload


def answer_requests(
    requests: DataFrame, folder: Folder, table: str, default_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return a ``status`` and Markdown ``report`` per request and requested day, using the folder's extracts."""
    requested_days = materialize(named_days(requests, default_year))
    result = reconcile_folder(
        requested_days.sparkSession,
        folder,
        table,
        collect_days(requested_days.filter(has_date_token(DATE_COLUMN))),
    )
    return with_reports(requested_days, build_report_lookup(result))


def build_report_lookup(result: Reconciliation) -> DataFrame:
    """Materialize each day's status and report for :func:`with_reports`, so each is rendered only once."""
    return materialize(day_reports(result).select(DATE_COLUMN, "status", "report"))


def with_reports(requested_days: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``status`` and ``report`` to a batch or stream of requested days. No report means the extract is missing."""
    no_date = F.isnull(DATE_COLUMN)
    if requested_days.isStreaming:
        joined = requested_days.join(broadcast_if_small(reports), DATE_COLUMN, "left")
    else:
        joined = join_per_key(requested_days, reports, [DATE_COLUMN], "left")
    return joined.select(
        *requested_days.columns,
        F.when(no_date, NO_DATE)
        .otherwise(F.coalesce("status", F.lit(ERROR)))
        .alias("status"),
        F.when(no_date, NO_DATE_REPLY)
        .otherwise(F.coalesce("report", missing_file_report()))
        .alias("report"),
    )


class ToolAnswers:
    """Persisted results for a log of tool calls.

    Each day's mismatch list is paginated and stored once, rather than duplicated for every call that requested it.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.calls = StoredTable(spark, f"{store}/calls")
        self.pages = StoredTable(spark, f"{store}/pages")

    def answer(
        self,
        tool_calls: DataFrame,
        source: DataFrame,
        target: DataFrame,
        deliveries: DataFrame,
    ) -> DataFrame:
        """Store and return each call's summary. A call with invalid arguments gets an error result."""
        calls = materialize(
            get_reconciliation_calls(tool_calls).drop("called_at").distinct()
        )
        days = collect_days(
            calls.join(
                broadcast_days(deliveries.select(DATE_COLUMN)), DATE_COLUMN, "left_semi"
            )
        )
        result = reconcile(
            build_archive_entries(source, target, deliveries, excluded=False).filter(
                is_in_dates(DATE_COLUMN, days)
            )
        )
        # Sort the files so that a lookup by call or day can skip nearly all row groups.
        self.pages.replace(
            paginate_items(result.items).sortWithinPartitions(DATE_COLUMN, "page_no")
        )
        self.calls.replace(
            with_day_results(calls, result.summary).sortWithinPartitions("call_id")
        )
        return self.calls.read()

    def payload(self, call_id: int, page: int | None = None) -> str:
        """Return the JSON result of one call, with all its mismatched orders or one ``page`` of them."""
        call = self.calls.read().filter(F.col("call_id") == call_id)
        with scratch_scope():
            payload_row = _fetch_payload_page(
                call,
                self.pages.read().filter(is_in_dates(DATE_COLUMN, collect_days(call))),
                F.col("token"),
                page,
            )
        if payload_row is None:
            raise KeyError(call_id)
        return payload_row.payload


def _fetch_payload_page(
    summary: DataFrame, pages: DataFrame, date_token: Column, page: int | None
) -> Row | None:
    if page is None:
        return with_payloads(summary, pages, date_token).select("payload").first()
    return (
        with_paged_payloads(
            summary.withColumn("page_no", F.lit(page)), pages, date_token
        )
        .select("payload")
        .first()
    )
