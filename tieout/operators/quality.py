"""Data quality checks for issues that comparing totals misses, because they affect both sides or net to zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.conventions import SETTLED
from tieout.functions.amounts import share, total
from tieout.functions.text import ascii_lower
from tieout.operators.entries import (
    SIDES,
    SOURCE,
    on_side,
    build_side_entries,
    with_zero_measures,
)
from tieout.operators.joins import join_to_aggregate, apply_bloom_filter
from tieout.operators.running import exact_percentiles
from tieout.sales import DATE_COLUMN, ITEM_KEYS, KEYS, MEASURES, has_keys, is_settled


def classify_statuses(source: DataFrame) -> DataFrame:
    """Summarize rows by day and status class: settled, or filtered out as blank, malformed or another status."""
    trimmed_status = F.trim("transaction_status")
    status_class = (
        F.when(is_settled(), "settled")
        .when(F.coalesce(trimmed_status, F.lit("")) == "", "blank")
        .when(ascii_lower(trimmed_status) == SETTLED, "near_settled")
        .otherwise("other")
    )
    return (
        source.groupBy(DATE_COLUMN, "transaction_status")
        .agg(
            F.count("*").alias("rows"),
            F.sum("quantity").alias("volume"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy(DATE_COLUMN, status_class.alias("status_class"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("transaction_status").alias("spellings"),
            *(total(name).alias(name) for name in MEASURES),
        )
        .withColumn(
            "row_share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy(DATE_COLUMN)),
        )
    )


def profile_sides(entries_df: DataFrame) -> DataFrame:
    """Count rows, nulls, negative rows, duplicates, and distinct orders and products per side and day.

    Most orders and products appear on both sides, so the sides stay pivoted until each day's ids are deduplicated.
    """
    count_conditions = {
        "row_count": F.lit(True),
        "null_order_id": F.isnull("order_id"),
        "null_product_id": F.isnull("product_id"),
        "null_quantity": F.isnull("volume"),
        "null_revenue": F.isnull("revenue"),
        "negative_rows": F.least(*MEASURES) < 0,
    }
    # Expand each distinct row into three grouping sets within its day: by order, by product and by condition flags.
    group_columns = (*KEYS, "counts_as")
    grouping_sets = F.expr(
        "stack(3, order_id, NULL, NULL, NULL, product_id, NULL, NULL, NULL, counts_as)"
    ).alias(*group_columns)

    def aggregate_side(side: str) -> Column:
        """Aggregate one side's presence and row counts. Order and product groups only need presence."""
        is_present = F.bool_or(F.col(side) > 0)
        occurrences = F.when(F.isnotnull("counts_as"), F.col(side))
        return F.struct(
            is_present.alias("present"),
            F.sum(occurrences).alias("rows"),
            F.count_if(occurrences > 0).alias("unique"),
        )

    return (
        entries_df.groupBy(*ITEM_KEYS, *MEASURES)
        .agg(*(F.count_if(on_side(side)).alias(side) for side in SIDES))
        .withColumn(
            "counts_as",
            F.struct(
                *(condition.alias(name) for name, condition in count_conditions.items())
            ),
        )
        .select(DATE_COLUMN, *SIDES, grouping_sets)
        .groupBy(DATE_COLUMN, *group_columns)
        .agg(*(aggregate_side(side).alias(side) for side in SIDES))
        .unpivot([DATE_COLUMN, *group_columns], SIDES, "side", "found")
        .filter("found.present")
        .groupBy("side", DATE_COLUMN)
        .agg(
            *(
                F.expr(f"sum(if(counts_as.{name}, found.rows, 0))").alias(name)
                for name in count_conditions
            ),
            F.sum(F.col("found.rows") - F.col("found.unique")).alias("repeated_rows"),
            F.count("order_id").alias("distinct_orders"),
            F.count("product_id").alias("distinct_products"),
        )
    )


def find_excess_reversals(source: DataFrame) -> DataFrame:
    """Find order-product pairs whose cumulative returns exceed their cumulative sales at the end of any day.

    Only pairs with a negative row are tracked, aggregated by day, so each window holds at most one row per day.
    """
    source_entries = with_zero_measures(
        build_side_entries(source, SOURCE).filter(has_keys())
    )
    daily_sums = (
        apply_bloom_filter(source_entries, source_entries.filter("volume < 0"), KEYS)
        .groupBy(*ITEM_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.bool_or(F.col("volume") > 0).alias("sold"),
        )
    )
    return (
        daily_sums.withColumn(
            "balance",
            F.sum("volume").over(Window.partitionBy(*KEYS).orderBy(DATE_COLUMN)),
        )
        .groupBy(*KEYS)
        .agg(
            F.min(F.when(F.col("balance") < 0, F.col(DATE_COLUMN))).alias(
                "first_negative_date"
            ),
            F.min("balance").alias("lowest_balance"),
            F.sum("volume").alias("final_balance"),
            F.sum("revenue").alias("net_revenue"),
            F.bool_or("sold").alias("ever_sold"),
        )
        .filter("lowest_balance < 0")
    )


def find_price_outliers(
    source: DataFrame, factor: float = 8, min_rows: int = 20
) -> DataFrame:
    """Find settled rows whose unit price is more than ``factor`` times above or below their product's exact median."""
    priced = source.filter(
        is_settled()
        & F.expr("product_id IS NOT NULL AND quantity > 0 AND revenue IS NOT NULL")
    )
    priced = priced.select(
        *ITEM_KEYS,
        "quantity",
        "revenue",
        share(F.col("revenue"), F.col("quantity")).alias("unit_price"),
    )
    price_counts = priced.groupBy("product_id", "unit_price").count()
    medians = exact_percentiles(
        price_counts, ["product_id"], "unit_price", median_price=50
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    valid_medians = medians.filter((F.col("count") >= min_rows) & (median > 0)).drop(
        "count"
    )
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        join_to_aggregate(priced, valid_medians, ["product_id"])
        .withColumn("direction", direction)
        .filter(direction.isNotNull())
    )
