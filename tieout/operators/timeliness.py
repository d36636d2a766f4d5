"""Delivery timeliness and load latency reports for extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.functions.dates import hours, seconds_between
from tieout.operators.entries import SIDES, SOURCE, TARGET, entries, on_side
from tieout.operators.joins import broadcast_days
from tieout.operators.periods import build_date_spine
from tieout.operators.running import exact_percentiles
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS, has_keys, is_settled
from tieout.sources.scratch import materialize


def build_delivery_report(
    source: DataFrame, deliveries: DataFrame, due_hour: int = 6
) -> DataFrame:
    """Report whether each calendar day's extract arrived by ``due_hour`` the next day, and summarize late-arriving rows."""
    deliveries = deliveries.select(DATE_COLUMN, "delivered_at")
    is_late_row = F.col("received_at") > F.col("delivered_at")
    counts = (
        source.join(broadcast_days(deliveries), DATE_COLUMN, "left")
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late_row).alias("late_rows"),
            total(F.when(is_late_row & is_settled(), F.col("revenue"))).alias(
                "late_settled_revenue"
            ),
        )
    )
    due_at = F.col(DATE_COLUMN).cast("timestamp_ntz") + hours(24 + due_hour)
    delivered_at = F.col("delivered_at")
    state = (
        F.when(delivered_at.isNull(), "missing")
        .when(delivered_at > due_at, "late")
        .otherwise("on_time")
    )
    minutes_late = F.when(delivered_at <= due_at, 0).otherwise(
        F.floor(seconds_between(due_at, delivered_at) / 60)
    )
    days = (
        build_date_spine(deliveries)
        .join(deliveries, DATE_COLUMN, "left")
        .join(counts, DATE_COLUMN, "left")
        .fillna(0)
    )
    return days.select(
        DATE_COLUMN,
        state.alias("state"),
        minutes_late.alias("minutes_late"),
        *counts.columns[1:]
    )


def build_latency_report(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles, in seconds from an item's first receipt to its first load."""
    first_arrivals = (
        F.min(F.when(on_side(side), F.col(ARRIVAL_FIELD.name))).alias(side)
        for side in SIDES
    )
    items = (
        entries(source, target, carry=[ARRIVAL_FIELD])
        .filter(has_keys())
        .groupBy(*ITEM_KEYS)
        .agg(*first_arrivals)
    )
    latency_seconds = seconds_between(F.col(SOURCE), F.col(TARGET)).alias("seconds")
    latencies = materialize(
        items.filter(F.isnotnull(SOURCE)).groupBy(DATE_COLUMN, latency_seconds).count()
    )
    is_loaded = F.isnotnull("seconds")
    counts = latencies.groupBy(DATE_COLUMN).agg(
        F.sum(F.when(is_loaded, F.col("count")).otherwise(0)).alias("loaded_items"),
        F.sum(F.when(~is_loaded, F.col("count")).otherwise(0)).alias("unloaded_items"),
    )
    percentiles = exact_percentiles(
        latencies.filter(is_loaded),
        [DATE_COLUMN],
        "seconds",
        p50_seconds=50,
        p95_seconds=95,
        p99_seconds=99,
        max_seconds=100,
    )
    return counts.join(percentiles.drop("count"), DATE_COLUMN, "left")
