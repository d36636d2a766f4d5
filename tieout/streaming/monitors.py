"""Streaming daily and hourly totals.

State grows only with the number of days or hours, so no watermark is needed and late rows are never dropped.
Running sums stay unrounded in the state; only the output is rounded.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.amounts import total
from tieout.operators.entries import (
    TARGET,
    entries,
    metric_column_names,
    build_side_entries,
    aggregate_sides,
    with_variances,
)
from tieout.operators.totals import totals_status
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS, MEASURES, SALES_SPEC
from tieout.streaming.runner import start_aggregate_upsert

BACKDATED_AFTER_DAYS = 3
ALERT_MIN_ROWS = 20
ALERT_INCOMPLETE_PERCENT = 5


def maintain_daily_totals(
    source: DataFrame, target: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily control totals and status from the source and target streams. Item keys are not required."""
    entries_df = entries(
        source,
        target,
        replace(SALES_SPEC, day=None, keys=(SALES_SPEC.day,)),
        carry=[ARRIVAL_FIELD],
    ).dropna(subset=DATE_COLUMN)
    sums = aggregate_sides(
        entries_df, [DATE_COLUMN], last_arrival=F.max(ARRIVAL_FIELD.name)
    )
    totals = with_variances(sums).select(
        DATE_COLUMN,
        totals_status().alias("status"),
        "source_rows",
        "target_rows",
        *metric_column_names(),
        "last_arrival"
    )
    return start_aggregate_upsert(totals, [DATE_COLUMN], store, interval)


def monitor_loads(
    target: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly load metrics, setting ``alert`` when an hour has too high a share of incomplete rows."""
    loaded_at = F.col(ARRIVAL_FIELD.name)
    is_incomplete = F.greatest(*map(F.isnull, (*ITEM_KEYS, *MEASURES)))
    hourly_metrics = (
        build_side_entries(target, TARGET, carry=[ARRIVAL_FIELD], undated=True)
        .groupBy(F.window(loaded_at, "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_incomplete).alias("incomplete_rows"),
            F.count_if(
                F.datediff(loaded_at.cast("date"), DATE_COLUMN) > BACKDATED_AFTER_DAYS
            ).alias("backdated_rows"),
            total("revenue").alias("revenue"),
        )
    )
    row_count = F.col("row_count")
    should_alert = (row_count >= ALERT_MIN_ROWS) & (
        F.col("incomplete_rows") * 100 > row_count * ALERT_INCOMPLETE_PERCENT
    )
    return start_aggregate_upsert(
        hourly_metrics.withColumn("alert", should_alert),
        ["hour_start"],
        store,
        interval,
    )
