"""Strict reconciliation. A break is an item for which any rounded sum differs between source and target.

Key comparison is null-safe, and a null measure or a missing side counts as 0. Every day is compared at item
level, even if its totals match. All functions operate on entries (see :mod:`tieout.operators.entries`).
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import share, total
from tieout.operators.entries import (
    SIDES,
    SOURCE,
    TARGET,
    label_by_presence,
    entries,
    metric_column_names,
    has_rows,
    has_variance,
    aggregate_sides_per_key,
    on_side,
    sum_column_names,
    variance,
    with_variances,
    with_zero_measures,
)
from tieout.operators.joins import (
    broadcast_days,
    repartition_by_keys,
    join_to_aggregate,
    estimate_partition_count,
)
from tieout.operators.running import with_running_totals
from tieout.sales import (
    DATE_COLUMN,
    ITEM_KEYS,
    KEYS,
    MEASURES,
    SALES_SPEC,
    VARIANCES,
    has_keys,
)
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec


@dataclass(frozen=True)
class Tolerance:
    """A break is immaterial if within ``volume``, and within either ``revenue`` or ``revenue_share`` of source revenue."""

    volume: Decimal = Decimal("0.01")
    revenue: Decimal = Decimal("0.05")
    revenue_share: Decimal = Decimal("0.005")


def compute_item_balances(
    entries_df: DataFrame,
    spec: ReconSpec = SALES_SPEC,
    *,
    tallied: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each item's row counts, rounded sums and variances, plus any ``extra_aggs``."""
    return with_variances(
        aggregate_sides_per_key(
            entries_df, spec.item_names, spec, tallied=tallied, **extra_aggs
        ),
        spec,
    )


def breaks(
    entries_df: DataFrame,
    spec: ReconSpec = SALES_SPEC,
    *,
    tallied: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the mismatched items with their ``kind``: source_only, target_only or differs."""
    breaks_df = compute_item_balances(
        entries_df, spec, tallied=tallied, **extra_aggs
    ).filter(has_variance(spec))
    return breaks_df.select(
        *spec.item_names,
        _break_kind(),
        "source_rows",
        "target_rows",
        *metric_column_names(spec),
        *extra_aggs,
    )


def compare_tables(source: DataFrame, target: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return the keys whose sums differ between two tables or that exist in only one. A missing side's sums are null."""
    balances = compute_item_balances(entries(source, target, spec), spec)
    nullable_sums = {
        f"{side}_{name}": F.when(has_rows(side), F.col(f"{side}_{name}"))
        for side in SIDES
        for name in spec.measure_names
    }
    mismatches = balances.filter(
        has_variance(spec) | ~has_rows(SOURCE) | ~has_rows(TARGET)
    )
    return mismatches.withColumns(nullable_sums).select(
        *spec.item_names, _break_kind(), *metric_column_names(spec)
    )


def score_days(entries_df: DataFrame) -> DataFrame:
    """Return each day's break count and gross variances. A day is 'masked' if its breaks net to zero in the totals."""
    items = aggregate_sides_per_key(entries_df, ITEM_KEYS).withColumns(
        {f"{name}_variance": variance(name) for name in MEASURES}
    )
    daily_totals = items.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("item_count"),
        F.count_if(has_variance()).alias("break_count"),
        *(F.sum(F.abs(f"{name}_variance")).alias(f"gross_{name}") for name in MEASURES),
        *(F.sum(name).alias(name) for name in sum_column_names()),
    )
    verdict = (
        F.when(has_variance(), "mismatch")
        .when(F.col("break_count") > 0, "masked")
        .otherwise("clean")
    )
    return with_variances(daily_totals).select(
        DATE_COLUMN,
        verdict.alias("verdict"),
        "item_count",
        "break_count",
        F.expr("(item_count - break_count) / item_count").alias("match_rate"),
        "gross_volume",
        "gross_revenue",
    )


def bridge_variances(entries_df: DataFrame) -> DataFrame:
    """Decompose each day's variance, per measure, into components that sum to it exactly."""
    categories = ("null_key", "source_only", "target_only", "null_target", "differing")
    items = aggregate_sides_per_key(entries_df, ITEM_KEYS)
    bridges = []
    for name in MEASURES:
        category = (
            F.when(~has_keys(), "null_key")
            .when(~has_rows(TARGET), "source_only")
            .when(~has_rows(SOURCE), "target_only")
            .when(F.isnull(f"target_{name}"), "null_target")
            .otherwise("differing")
        )
        items = items.withColumns(
            {f"{name}_part": category, f"{name}_variance": variance(name)}
        )
        total_variance = (total(f"source_{name}") - total(f"target_{name}")).alias(
            "total_variance"
        )
        category_totals = (
            total(F.when(F.col(f"{name}_part") == c, F.col(f"{name}_variance"))).alias(
                c
            )
            for c in categories
        )
        bridges.append(
            F.struct(F.lit(name).alias("measure"), total_variance, *category_totals)
        )
    daily_bridges = (
        items.groupBy(DATE_COLUMN)
        .agg(F.array(*bridges).alias("bridges"))
        .select(DATE_COLUMN, F.inline("bridges"))
    )
    return daily_bridges.withColumn(
        "rounding", F.expr(" - ".join(["total_variance", *categories]))
    )


def count_row_copies(entries_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on each side, treating null measures as 0."""
    counts = (F.count_if(on_side(side)).alias(f"{side}_count") for side in SIDES)
    return with_zero_measures(entries_df).groupBy(*ITEM_KEYS, *MEASURES).agg(*counts)


def find_row_differences(entries_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the sides, which sums can hide. ``surplus`` is target minus source."""
    row_counts = count_row_copies(entries_df).withColumn(
        "surplus", F.expr("target_count - source_count")
    )
    return row_counts.filter("surplus != 0").withColumnRenamed("volume", "quantity")


def apply_tolerance(
    entries_df: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Summarize each day's breaks as tolerated (small enough to write off) or material."""
    # Reduce the precision: when comparing 38-digit decimals, Spark would first round the threshold to cents.
    abs_variance, abs_revenue = (
        F.abs(name).cast("decimal(30,2)")
        for name in ("revenue_variance", "source_revenue")
    )
    threshold = F.greatest(
        F.lit(tolerance.revenue), abs_revenue * tolerance.revenue_share
    )
    within_tolerance = (F.abs("volume_variance") <= tolerance.volume) & (
        abs_variance <= threshold
    )
    is_tolerated = has_variance() & within_tolerance
    is_material = ~within_tolerance
    revenue_variance = F.col("revenue_variance")
    status = (
        F.when(F.bool_or(is_material), "material")
        .when(F.bool_or(is_tolerated), "tolerated")
        .otherwise("clean")
    )
    return (
        compute_item_balances(entries_df)
        .groupBy(DATE_COLUMN)
        .agg(
            status.alias("status"),
            F.count_if(is_tolerated).alias("tolerated_breaks"),
            F.count_if(is_material).alias("material_breaks"),
            total(F.when(is_tolerated, revenue_variance)).alias("tolerated_revenue"),
            total(F.when(is_material, revenue_variance)).alias("material_revenue"),
        )
    )


def find_order_breaks(entries_df: DataFrame) -> DataFrame:
    """Return orders whose totals across all days and products differ, so misallocations within an order net out."""
    orders = aggregate_sides_per_key(
        entries_df.filter(F.isnotnull("order_id")),
        ["order_id"],
        first_date=F.min(DATE_COLUMN),
        last_date=F.max(DATE_COLUMN),
    )
    return (
        with_variances(orders)
        .filter(has_variance())
        .select("order_id", "first_date", "last_date", *metric_column_names())
    )


def get_largest_breaks(entries_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` largest breaks, with their share of that day's gross revenue variance.

    Spark also applies the row number limit before the shuffle, so a large day never ends up in a single task. This
    requires sorting each task's breaks, so large inputs are first repartitioned into fixed-size partitions.
    """
    breaks_df = materialize(breaks(entries_df).select(*ITEM_KEYS, *VARIANCES))
    abs_variance = F.abs("revenue_variance")
    rank_window = Window.partitionBy(DATE_COLUMN).orderBy(
        abs_variance.desc(), F.abs("volume_variance").desc(), *KEYS
    )
    return (
        repartition_by_keys(breaks_df, ITEM_KEYS, estimate_partition_count(breaks_df))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            broadcast_days(
                breaks_df.groupBy(DATE_COLUMN).agg(
                    F.sum(abs_variance).alias("day_cost")
                )
            ),
            DATE_COLUMN,
        )
        .select(
            DATE_COLUMN,
            "place",
            *KEYS,
            *VARIANCES,
            share(abs_variance, F.col("day_cost")).alias("day_share"),
        )
    )


def rank_products(entries_df: DataFrame) -> DataFrame:
    """Rank the products that have breaks by gross revenue variance, and add their cumulative share of it."""
    gross_col = "gross_revenue_variance"
    products = materialize(
        compute_item_balances(entries_df)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(has_variance()).alias("break_count"),
            F.count_distinct(F.when(has_variance(), F.col(DATE_COLUMN))).alias(
                "break_days"
            ),
            F.sum("revenue_variance").alias("net_revenue_variance"),
            F.sum(F.abs("revenue_variance")).alias(gross_col),
        )
        .filter("break_count > 0")
    )
    tie_groups = products.groupBy(gross_col).agg(
        F.count("*").alias("products"), F.sum(gross_col).alias("gross")
    )
    ranks = with_running_totals(
        tie_groups, [], [F.desc(gross_col)], ["products", "gross"]
    ).select(
        gross_col,
        F.expr("running_products - products + 1").alias("place"),
        share(F.col("running_gross"), F.col("total_gross")).alias("cumulative_share"),
    )
    return join_to_aggregate(products, ranks, [gross_col])


def _break_kind() -> Column:
    return label_by_presence("source_only", "target_only", "differs").alias("kind")
