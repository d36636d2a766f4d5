"""Forecast the daily count of settled rows.

A truncated extract still matches the table loaded from it, so it can only be detected by its row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.sales import DATE_COLUMN, is_settled

LEVEL_DAYS = 28
SEASON_WEEKS = 8


def forecast_sizes(
    source: DataFrame, deliveries: DataFrame, alert_ratio: float = 0.6
) -> DataFrame:
    """Return ``settled_rows``, ``expected_rows`` and a ``too_small`` flag for each delivered day.

    The level is the rolling median of the previous 28 delivered days. Each weekday's seasonal factor is its median
    ratio to the level over the previous eight weeks, which also corrects for the level lagging behind a growth trend.
    Medians are robust to truncated and peak days, and empty days are ignored. The windows process one row per day.
    """
    counts = (
        source.filter(is_settled())
        .groupBy(DATE_COLUMN)
        .agg(F.count("*").alias("settled_rows"))
    )
    daily_counts = deliveries.select(DATE_COLUMN).join(counts, DATE_COLUMN, "left")
    date_window = Window.orderBy(DATE_COLUMN)
    weekday_window = (
        Window.partitionBy(F.weekday(DATE_COLUMN))
        .orderBy(DATE_COLUMN)
        .rowsBetween(-SEASON_WEEKS, -1)
    )
    with_level = daily_counts.withColumns(
        {
            "level": F.percentile("settled_rows", 0.5).over(
                date_window.rowsBetween(-LEVEL_DAYS, -1)
            ),
            "warmed_up": F.row_number().over(date_window) > LEVEL_DAYS,
        }
    )
    seasonal_factor = F.percentile(F.expr("settled_rows / level"), 0.5).over(
        weekday_window
    )
    expected = F.when(
        F.col("warmed_up"),
        F.coalesce(F.col("level") * seasonal_factor, "level", F.lit(0.0)),
    )
    too_small = F.coalesce(
        F.col("settled_rows") < F.col("expected_rows") * alert_ratio, F.lit(False)
    )
    forecast = with_level.select(
        DATE_COLUMN, "settled_rows", expected.alias("expected_rows")
    )
    return forecast.fillna(0, "settled_rows").withColumn("too_small", too_small)
