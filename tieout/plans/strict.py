"""Strict reconciliation: line-item breaks and their summaries."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import breaks
from tieout.operators.entries import entries
from tieout.sources.tables import InputTables


def strict_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all breaks, including one-sided items, null keys, null measures and offsetting errors."""
    return breaks.breaks(entries(*InputTables(spark, data_dir).sides()))


def strict_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day scored by its line items, exposing days that pass only because errors cancel."""
    return breaks.score_days(entries(*InputTables(spark, data_dir).sides()))


def variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's total variance into differing items, one-sided items, nulls and rounding."""
    return breaks.bridge_variances(entries(*InputTables(spark, data_dir).sides()))


def row_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, modified, split and duplicate rows by comparing each row's count in source and target."""
    return breaks.find_row_differences(entries(*InputTables(spark, data_dir).sides()))


def tolerance_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's breaks, separating those within the write-off tolerance from material ones."""
    return breaks.apply_tolerance(entries(*InputTables(spark, data_dir).sides()))


def order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose totals across all days and products do not match, including undated rows."""
    return breaks.find_order_breaks(
        entries(*InputTables(spark, data_dir).sides(), undated=True)
    )


def top_breaks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten breaks by absolute revenue variance."""
    return breaks.get_largest_breaks(entries(*InputTables(spark, data_dir).sides()))


def product_variance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by gross revenue variance over the full history."""
    return breaks.rank_products(entries(*InputTables(spark, data_dir).sides()))
