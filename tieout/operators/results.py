"""Persist reconciliation results and update them incrementally."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null
from tieout.functions.dates import is_in_dates, timestamp_ntz_lit
from tieout.operators.breaks import breaks
from tieout.operators.entries import entries, has_variance
from tieout.operators.totals import build_archive_entries, summarize_days
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS, VARIANCES
from tieout.sources.stored import StoredTable


def backfill_results(
    source: DataFrame, target: DataFrame, deliveries: DataFrame, store: str
) -> DataFrame:
    """Upsert the summary of every day in the inputs and return the stored table."""
    summary = summarize_days(build_archive_entries(source, target, deliveries))
    table = StoredTable(source.sparkSession, store)
    table.upsert(summary, [DATE_COLUMN])
    return table.read()


def update_results(
    source: DataFrame,
    target: DataFrame,
    deliveries: DataFrame,
    store: str,
    until: datetime | None = None,
) -> DataFrame:
    """Reconcile the days that have received new data since the last run, and return the stored table.

    Reads rows that arrived before ``until``, or all rows if it is None. ``last_run`` is the number of the run that
    wrote a day, and ``previous_status`` is its status before the latest run. The watermark is committed atomically
    with the results. If rows can become visible out of arrival order, make ``until`` lag the current time by
    the maximum delay.
    """
    entries_df = build_archive_entries(
        source, target, deliveries, carry=[ARRIVAL_FIELD]
    )
    table = StoredTable(source.sparkSession, store)
    bookmark = table.bookmark()
    watermark = (
        datetime.fromisoformat(bookmark["read_until"]) if bookmark else datetime.min
    )
    arrival_time = F.col(ARRIVAL_FIELD.name)
    new_entries = entries_df.filter(
        (arrival_time >= timestamp_ntz_lit(watermark))
        & (arrival_time < timestamp_ntz_lit(until or datetime.max))
    )
    affected_days, latest_arrival = new_entries.agg(
        F.collect_set(DATE_COLUMN), F.max(arrival_time)
    ).first()
    run_number = bookmark.get("run", 0)
    # A run with no new data is still recorded, unless an earlier run already covered its read range.
    extends_read_range = until > watermark if until else not bookmark.get("read_all")
    if affected_days or extends_read_range or not run_number:
        run_number += 1
        run_state = {"run": run_number, "read_all": until is None}
        until = until or (
            latest_arrival + timedelta(microseconds=1) if latest_arrival else watermark
        )
        summary = summarize_days(
            entries_df.filter(
                is_in_dates(DATE_COLUMN, affected_days)
                & (arrival_time < timestamp_ntz_lit(until))
            )
        )
        existing_df = table.read() if bookmark else summary.limit(0)
        updates_df = summary.join(
            existing_df.select(DATE_COLUMN, F.col("status").alias("previous_status")),
            DATE_COLUMN,
            "left",
        )
        table.upsert(
            updates_df.withColumn("last_run", F.lit(run_number)),
            [DATE_COLUMN],
            run_state | {"read_until": until.isoformat()},
        )
    return table.read().withColumn(
        "previous_status",
        F.expr(f"if(last_run = {run_number}, previous_status, status)"),
    )


def update_register(
    source: DataFrame, target: DataFrame, store: str, until: datetime | None = None
) -> DataFrame:
    """Merge the breaks as of ``until`` (default: now) into the stored register, and return it.

    Each item has its previous (``earlier_``) and current variances, and a ``state``: new, changed, unchanged
    or resolved. Resolved items are retained indefinitely. Runs are identified by their read range, so
    reruns are idempotent.
    """
    entries_df = entries(source, target, carry=[ARRIVAL_FIELD])
    register = StoredTable(source.sparkSession, store)
    if until:
        entries_df = entries_df.filter(
            F.col(ARRIVAL_FIELD.name) < timestamp_ntz_lit(until)
        )
        run_id = f"before {until}"
    else:
        row_count, latest_arrival = entries_df.agg(
            F.count("*"), F.max(ARRIVAL_FIELD.name)
        ).first()
        run_id = f"{row_count} rows through {latest_arrival}"
    completed_runs = register.bookmark().get("runs", [])
    if run_id not in completed_runs:
        current_breaks = breaks(entries_df).select(*ITEM_KEYS, *VARIANCES)
        merged = _merge_breaks(
            current_breaks,
            register.read() if completed_runs else current_breaks.limit(0),
        )
        register.replace(merged, bookmark={"runs": [*completed_runs, run_id]})
    return register.read()


def _merge_breaks(current_breaks: DataFrame, stored_breaks: DataFrame) -> DataFrame:
    previous_columns = [f"earlier_{name}" for name in VARIANCES]
    previous_breaks = stored_breaks.select(*ITEM_KEYS, *VARIANCES).toDF(
        *ITEM_KEYS, *previous_columns
    )
    merged = (
        current_breaks.unionByName(previous_breaks, allowMissingColumns=True)
        .groupBy(*ITEM_KEYS)
        .agg(
            *(
                zero_if_null(F.max(name)).alias(name)
                for name in (*previous_columns, *VARIANCES)
            )
        )
    )
    state = (
        F.when(~has_variance(), "resolved")
        .when(
            F.expr("earlier_volume_variance = 0 AND earlier_revenue_variance = 0"),
            "new",
        )
        .when(F.array(*previous_columns) == F.array(*VARIANCES), "unchanged")
        .otherwise("changed")
    )
    return merged.select(
        *ITEM_KEYS, state.alias("state"), *previous_columns, *VARIANCES
    )
