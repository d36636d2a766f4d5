"""Render reconciliation results as human-readable Markdown reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null
from tieout.functions.text import concat_ordered
from tieout.operators.entries import sum_column_names
from tieout.operators.items import Reconciliation
from tieout.operators.totals import ERROR, MATCH, MISSING_FILE, has_status
from tieout.sales import DATE_COLUMN, KEYS
from tieout.sources.scratch import materialize

MAX_REPORT_ITEMS = 20

NO_DATE_REPLY = "Which day should I reconcile? Please name a date, such as May 27, 2024 or 2024-05-27."

_INVALID_DATE_TEMPLATE = "That day could not be reconciled: %s."
_MISSING_FILE_TEMPLATE = "The source file for %s hasn't arrived yet, so that day can't be reconciled. Please ask again later."
_MISSING_FILES_TEMPLATE = "The source file hasn't arrived yet for %s, so there is nothing to reconcile. Please ask again later."
_LOAD_ERROR_TEMPLATE = "The source file for %s has arrived but could not be loaded: %s."
_MATCH_TEMPLATE = "The reconciliation for %s shows a **match**: settled volume and revenue agree with the table."
_MISMATCH_TEMPLATE = """The reconciliation for %s shows a **mismatch**.

* **Source Revenue:** %s | **Table Revenue:** %s (Variance: %s)
* **Source Volume:** %s | **Table Volume:** %s (Variance: %s)"""
_MISMATCH_TABLE_TEMPLATE = """**Mismatched Orders:**

| Order ID | Product ID | Source Vol | Table Vol | Source Rev | Table Rev |
|---|---|---|---|---|---|
%s"""
_NO_DIFFERING_ITEMS_MESSAGE = "No line item differs between the two sides. Look for missing or extra items, null values and rounding."
_OMITTED_ITEMS_TEMPLATE = "Further mismatched items not shown: %s."


def day_reports(result: Reconciliation, max_items: int = MAX_REPORT_ITEMS) -> DataFrame:
    """Build one ``report`` per day. Mismatch reports show the first ``max_items`` items and the number omitted."""
    items = materialize(result.items)
    item_counts = items.groupBy(DATE_COLUMN).agg(F.count("*").alias("listed_items"))
    daily_df = (
        result.summary.join(item_counts, DATE_COLUMN, "left")
        .join(_render_table_rows(items, max_items), DATE_COLUMN, "left")
        .withColumn("listed_items", zero_if_null("listed_items"))
        .withColumn(
            "omitted_items", F.greatest(F.col("listed_items") - max_items, F.lit(0))
        )
    )
    metric_columns = [
        name
        for m in ("revenue", "volume")
        for name in (f"source_{m}", f"target_{m}", f"{m}_variance")
    ]
    mismatch_report = F.concat_ws(
        "\n\n",
        F.format_string(_MISMATCH_TEMPLATE, _format_day(), *metric_columns),
        F.when(F.col("listed_items") == 0, _NO_DIFFERING_ITEMS_MESSAGE),
        F.when(
            F.isnotnull("table_rows"),
            F.format_string(_MISMATCH_TABLE_TEMPLATE, "table_rows"),
        ),
        F.when(
            F.col("omitted_items") > 0,
            F.format_string(_OMITTED_ITEMS_TEMPLATE, "omitted_items"),
        ),
    )
    report = (
        F.when(
            F.isnull(DATE_COLUMN),
            F.format_string(_INVALID_DATE_TEMPLATE, "error_detail"),
        )
        .when(F.col("error_kind") == MISSING_FILE, missing_file_report())
        .when(
            has_status(ERROR),
            F.format_string(_LOAD_ERROR_TEMPLATE, _format_day(), "error_detail"),
        )
        .when(has_status(MATCH), F.format_string(_MATCH_TEMPLATE, _format_day()))
        .otherwise(mismatch_report)
    )
    return daily_df.select(
        DATE_COLUMN, "status", "listed_items", "omitted_items", report.alias("report")
    )


def missing_file_report() -> Column:
    return F.format_string(_MISSING_FILE_TEMPLATE, _format_day())


def missing_files_report(dates: Column) -> Column:
    """Build a single missing-file message for an array of dates."""
    return F.format_string(
        _MISSING_FILES_TEMPLATE, F.array_join(dates.cast("array<string>"), ", ")
    )


def _format_day() -> Column:
    return F.date_format(DATE_COLUMN, "MMMM d, yyyy '('yyyy-MM-dd')'")


def _render_table_rows(items: DataFrame, max_items: int) -> DataFrame:
    """Render each day's first ``max_items`` items as Markdown table rows.

    Spark also applies the row number limit before the shuffle, so no single task receives all of a large day.
    """
    row_number = F.row_number().over(Window.partitionBy(DATE_COLUMN).orderBy(*KEYS))
    escaped_product_id = F.regexp_replace(
        F.translate("product_id", "\r\n", "  "), r"[\\|<]", r"\\$0"
    )
    sums = (
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in sum_column_names()
    )
    table_row = F.format_string(
        "| %s |", F.concat_ws(" | ", "order_id", escaped_product_id, *sums)
    )
    top_items = items.withColumn("place", row_number).filter(
        F.col("place") <= max_items
    )
    return top_items.groupBy(DATE_COLUMN).agg(
        concat_ordered(table_row, F.col("place"), "\n").alias("table_rows")
    )
