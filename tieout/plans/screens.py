"""Approximate aggregation, fingerprinting and sampling jobs."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import screens
from tieout.operators.entries import entries
from tieout.operators.sampling import monetary_unit_sample
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.tables import InputTables


def approx_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts on each side per day, per month and overall."""
    return screens.estimate_order_coverage(
        entries(*InputTables(spark, data_dir).sides())
    )


def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue variance quantiles per month, as a basis for write-off thresholds."""
    return screens.estimate_variance_quantiles(
        entries(*InputTables(spark, data_dir).sides())
    )


def missing_key_screen(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find items missing from the target using a compact, persisted summary of its keys. A few may go undetected."""
    source_df, target_df = InputTables(spark, data_dir).sides()
    key_summary = screens.KeySummary(
        spark, store or create_scratch_folder(spark, "key-summary")
    )
    key_summary.build(target_df)
    return key_summary.missing(source_df)


def day_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per day and side to check that line items match without a row-level comparison."""
    return screens.fingerprint_days(entries(*InputTables(spark, data_dir).sides()))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 1000-point monetary-unit audit sample, including the target revenue for each item."""
    return monetary_unit_sample(*InputTables(spark, data_dir).sides())
