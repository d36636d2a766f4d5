"""Data quality and timeliness checks for issues that matching totals don't reveal."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import quality, timeliness
from tieout.operators.entries import entries
from tieout.sources.tables import InputTables


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows the settled filter keeps and drops per day, including those dropped only for case or padding."""
    return quality.classify_statuses(InputTables(spark, data_dir).read("extract_rows"))


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, nulls, negative values and duplicates per side and day."""
    return quality.profile_sides(
        entries(*InputTables(spark, data_dir).sides(), undated=True)
    )


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns and voids that exceed the quantity sold, which netting would otherwise hide."""
    return quality.find_excess_reversals(
        InputTables(spark, data_dir).read("extract_rows")
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit price outliers in the extracts. These pass reconciliation because the loader copies them as is."""
    return quality.find_price_outliers(
        InputTables(spark, data_dir).read("extract_rows")
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's extract as on time, late or missing, and summarize late-arriving rows."""
    tables = InputTables(spark, data_dir)
    return timeliness.build_delivery_report(
        tables.read("extract_rows"), tables.read("extract_deliveries")
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load latency of settled items, which determines how soon a day can be reconciled."""
    return timeliness.build_latency_report(*InputTables(spark, data_dir).sides())
