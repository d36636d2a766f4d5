"""Historical reporting jobs: calendar period rollups and point-in-time results."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import periods, timeline
from tieout.operators.totals import (
    build_archive_entries,
    control_totals,
    summarize_days,
)
from tieout.sources.tables import InputTables


def period_close_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up control totals by month, quarter and overall, with counts of unreconciled days."""
    return periods.close_periods(
        build_archive_entries(*InputTables(spark, data_dir).archive())
    )


def running_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative variance between source and target for every calendar day."""
    return periods.compute_running_variances(
        control_totals(*InputTables(spark, data_dir).sides())
    )


def mismatch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive mismatched days into streaks, with their length and revenue variance."""
    return periods.find_mismatch_streaks(
        summarize_days(
            build_archive_entries(
                *InputTables(spark, data_dir).archive(), excluded=False
            )
        )
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time history of each day's reconciliation status."""
    return timeline.build_status_history(*InputTables(spark, data_dir).archive())


def load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's effect on its day's status and variance, to identify which load caused or resolved a mismatch."""
    return timeline.compute_load_impact(*InputTables(spark, data_dir).archive())


def break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of every open break so that the oldest can be escalated."""
    return timeline.age_breaks(*InputTables(spark, data_dir).sides())
