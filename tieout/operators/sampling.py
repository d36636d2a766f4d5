"""Monetary-unit sampling: select items for audit with probability proportional to their amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.operators.entries import SOURCE, TARGET, build_side_entries
from tieout.operators.joins import null_safe_join
from tieout.operators.running import with_running_totals
from tieout.sales import DATE_COLUMN, ITEM_KEYS, KEYS
from tieout.sources.scratch import materialize

# A block holds one day's items for a range of 2 ** BLOCK_BITS consecutive order ids.
BLOCK_BITS = 8

_BLOCK_KEYS = (DATE_COLUMN, "block")


def monetary_unit_sample(
    source: DataFrame, target: DataFrame, points: int = 1000
) -> DataFrame:
    """Sample source items at evenly spaced points along their cumulative absolute revenue.

    ``hits`` is the number of sampling points in an item. Cumulative totals are computed over blocks first, and only
    the items in blocks that contain a point are sorted. Those blocks and the sample have at most one row per point,
    so both are broadcast and the full target is never shuffled.
    """
    source_entries = build_side_entries(source, SOURCE).withColumn(
        "block", F.shiftright("order_id", BLOCK_BITS)
    )
    blocks = (
        _items(source_entries)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum("length").alias("length"))
    )
    sampled_blocks = materialize(
        with_running_totals(blocks, [], _BLOCK_KEYS, ["length"])
        .selectExpr(
            *_BLOCK_KEYS,
            "running_length - length AS block_start",
            "length",
            "total_length AS whole",
        )
        .filter(_count_hits("block_start", points) > 0)
        .drop("length")
    )

    candidates = _items(
        null_safe_join(
            source_entries, F.broadcast(sampled_blocks), _BLOCK_KEYS, "left_semi"
        )
    )
    sample = materialize(
        null_safe_join(
            with_running_totals(candidates, _BLOCK_KEYS, KEYS, ["length"]),
            F.broadcast(sampled_blocks),
            _BLOCK_KEYS,
        )
        .withColumn("item_start", F.expr("block_start + running_length - length"))
        .select(
            *ITEM_KEYS,
            _count_hits("item_start", points).alias("hits"),
            "source_revenue",
        )
        .filter("hits > 0")
    )

    target_items = null_safe_join(
        build_side_entries(target, TARGET), F.broadcast(sample), ITEM_KEYS, "left_semi"
    )
    target_items = target_items.groupBy(*ITEM_KEYS).agg(
        total("revenue").alias("target_revenue")
    )
    return null_safe_join(sample, target_items, ITEM_KEYS, "left").fillna(
        0, "target_revenue"
    )


def _items(entries_df: DataFrame) -> DataFrame:
    items = entries_df.groupBy(*_BLOCK_KEYS, *KEYS).agg(
        total("revenue").alias("source_revenue")
    )
    return items.withColumn("length", F.abs("source_revenue")).filter("length > 0")


def _count_hits(start_column: str, points: int) -> Column:
    """Count the sampling points (k - 0.5) * whole / points in the interval (start_column, start_column + length]."""

    def count_points_up_to(position: str) -> Column:
        return F.expr(f"({2 * points:d} * ({position}) + whole) div (2 * whole)")

    return count_points_up_to(f"{start_column} + length") - count_points_up_to(
        start_column
    )
