"""Control totals over time. Rows are aggregated by day first, so every window holds at most one row per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.entries import (
    metric_column_names,
    sum_column_names,
    variance,
    with_variances,
)
from tieout.operators.totals import (
    ERROR,
    MATCH,
    MISMATCH,
    day_status,
    compute_daily_sums,
    has_status,
)
from tieout.sales import DATE_COLUMN, MEASURES, VARIANCES
from tieout.sources.scratch import materialize


def build_date_spine(daily_df: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest date in ``daily_df``."""
    bounds = daily_df.agg(
        F.unix_date(F.min(DATE_COLUMN)).alias("first"),
        F.unix_date(F.max(DATE_COLUMN)).alias("last"),
    )
    epoch_days = bounds.select(F.explode(F.sequence("first", "last")).alias("number"))
    return epoch_days.select(F.date_from_unix_date("number").alias(DATE_COLUMN))


def roll_up(
    daily_df: DataFrame, grains: tuple[str, ...], *aggregates: Column
) -> DataFrame:
    """Aggregate daily rows by ``grain`` (day, week, month, quarter or year) and ``period_start``, plus a grand total.

    Unlike with grouping sets, the grand total row is returned even when the input is empty.
    """
    daily_df = materialize(daily_df)
    result = daily_df.agg(
        F.lit("all").alias("grain"),
        F.lit(None).cast("date").alias("period_start"),
        *aggregates,
    )
    for grain in grains:
        period_start = (
            F.col(DATE_COLUMN) if grain == "day" else F.trunc(DATE_COLUMN, grain)
        )
        periods = daily_df.groupBy(
            F.lit(grain).alias("grain"), period_start.alias("period_start")
        )
        result = result.unionByName(periods.agg(*aggregates))
    return result


def close_periods(entries_df: DataFrame) -> DataFrame:
    """Return monthly, quarterly and overall totals of archive entries, with day counts by status.

    Totals include error days and are rounded once, after summing the unrounded daily values.
    """
    daily_sums = compute_daily_sums(entries_df).withColumns(
        {f"{name}_variance": variance(name) for name in MEASURES}
    )
    status_counts = {
        f"{status}_days": F.count_if(has_status(status))
        for status in (MATCH, MISMATCH, ERROR)
    }
    periods = roll_up(
        daily_sums.withColumn("status", day_status()),
        ("month", "quarter"),
        *(count.alias(name) for name, count in status_counts.items()),
        *(F.sum(name).alias(name) for name in sum_column_names()),
    )
    return with_variances(periods).select(
        "grain", "period_start", *status_counts, *metric_column_names()
    )


def compute_running_variances(totals: DataFrame) -> DataFrame:
    """Return cumulative variances for every calendar day. Timing differences net out, while drift accumulates."""
    totals = materialize(totals.select(DATE_COLUMN, *VARIANCES))
    date_window = Window.orderBy(DATE_COLUMN)
    return (
        build_date_spine(totals)
        .join(totals, DATE_COLUMN, "left")
        .fillna(0)
        .withColumns(
            {f"running_{name}": F.sum(name).over(date_window) for name in VARIANCES}
        )
        .withColumn(
            "week_revenue_variance",
            F.sum("revenue_variance").over(date_window.rowsBetween(-6, 0)),
        )
    )


def find_mismatch_streaks(summary: DataFrame) -> DataFrame:
    """Return each streak of consecutive mismatched days with its length, revenue variance and worst day."""
    abs_variance = F.abs("revenue_variance")
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.unix_date(DATE_COLUMN) - F.row_number().over(
        Window.orderBy(DATE_COLUMN)
    )
    return (
        summary.filter(has_status(MISMATCH))
        .withColumn("run", streak_id)
        .groupBy("run")
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            F.count("*").alias("day_count"),
            F.sum("revenue_variance").alias("net_revenue_variance"),
            F.sum(abs_variance).alias("gross_revenue_variance"),
            F.min_by(DATE_COLUMN, F.struct(-abs_variance, DATE_COLUMN)).alias(
                "worst_date"
            ),
        )
        .drop("run")
    )
