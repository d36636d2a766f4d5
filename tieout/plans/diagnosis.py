"""Jobs for diagnosing the root causes of breaks and grouping related breaks."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import cases, causes, matching
from tieout.operators.entries import entries
from tieout.sources.tables import InputTables


def break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's breaks by cause, such as sign flips, duplicate loads or cents read as whole units."""
    return causes.classify_breaks(entries(*InputTables(spark, data_dir).sides()))


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that wrote more copies of a row than the extract contains, with the overstated amounts."""
    return causes.find_duplicate_loads(*InputTables(spark, data_dir).sides())


def unsettled_rows_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks caused by loading rows with a pending, refunded or misspelled status."""
    return causes.find_unsettled_loads(*InputTables(spark, data_dir).sides())


def date_shifted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timing differences: items loaded to the target under a different date within a week of the source date."""
    return matching.find_date_shifted_items(
        entries(*InputTables(spark, data_dir).sides())
    )


def miscoded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source product codes to the incorrect codes they were loaded under."""
    return matching.find_product_miscodings(
        entries(*InputTables(spark, data_dir).sides())
    )


def mistyped_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches between source-only and target-only items whose order IDs differ only by a typo."""
    return matching.find_mistyped_orders(entries(*InputTables(spark, data_dir).sides()))


def multi_pass_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows one-to-one using progressively looser rules, and summarize matched and unmatched rows."""
    return matching.match_in_passes(
        entries(*InputTables(spark, data_dir).sides(), undated=True)
    )


def undated_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the date of processed rows with a null settlement date, which daily reconciliation skips."""
    return matching.recover_undated(
        entries(*InputTables(spark, data_dir).sides(), undated=True)
    )


def break_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related breaks into cases, such as the offsetting pair caused by a wrong date, product or order."""
    return cases.assign_cases(entries(*InputTables(spark, data_dir).sides()))


def variance_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30 contributors (days, products or orders) that together cover the most breaks, without double counting."""
    return cases.drill_down(entries(*InputTables(spark, data_dir).sides()))
