"""Group breaks into cases and segments for investigation."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null
from tieout.operators.breaks import breaks
from tieout.operators.components import connected_components
from tieout.operators.joins import aggregate_per_key, join_to_aggregate
from tieout.sales import DATE_COLUMN, ITEM_KEYS, VARIANCES
from tieout.sources.scratch import materialize
from tieout.sources.tables import create_lookup_df

DIMENSIONS = {"day": DATE_COLUMN, "order": "order_id", "product": "product_id"}


class Segment(NamedTuple):
    """The breaks of one day, order or product."""

    dimension: str
    value: str


class SegmentRank(NamedTuple):
    """Sort key for segment selection: size descending, then dimension and value."""

    minus_size: int
    segment: Segment


def assign_cases(entries_df: DataFrame) -> DataFrame:
    """Assign each break to a case: a connected component of linked breaks, identified by its smallest item key.

    Breaks are linked if they share an order, or share day and product and have exactly opposite variances.
    Pairwise edges are never enumerated: an order is a single node, and offsetting breaks are all
    connected to the minimum node in their group.
    """
    is_order_null = F.isnull("order_id")
    node = F.struct(
        "order_id",
        *(
            F.when(is_order_null, F.col(name)).alias(name)
            for name in (DATE_COLUMN, "product_id")
        )
    )
    breaks_df = materialize(
        breaks(entries_df).select(*ITEM_KEYS, *VARIANCES)
    ).withColumn("node", node)
    with_roots = join_to_aggregate(
        breaks_df,
        connected_components(_build_offsetting_edges(breaks_df)),
        ["node"],
        "left",
    )
    members = materialize(
        with_roots.select(
            *ITEM_KEYS, "revenue_variance", F.coalesce("root", "node").alias("root")
        )
    )
    min_key = F.min(F.struct(*ITEM_KEYS))
    cases = aggregate_per_key(
        members,
        ["root"],
        min_key[DATE_COLUMN].alias("case_date"),
        min_key["order_id"].alias("case_order_id"),
        min_key["product_id"].alias("case_product_id"),
        F.count("*").alias("case_size"),
        F.sum("revenue_variance").alias("case_revenue_variance"),
    )
    return join_to_aggregate(members, cases, ["root"]).drop("root", "revenue_variance")


def _build_offsetting_edges(breaks_df: DataFrame) -> DataFrame:
    is_shortfall = F.expr(
        "volume_variance > 0 OR (volume_variance = 0 AND revenue_variance > 0)"
    )
    normalized_variances = {
        name: F.when(is_shortfall, F.col(name)).otherwise(-F.col(name))
        for name in VARIANCES
    }
    join_keys = [DATE_COLUMN, "product_id", *VARIANCES]
    normalized_breaks = breaks_df.filter(F.isnotnull("product_id")).withColumns(
        {"short": is_shortfall, **normalized_variances}
    )
    has_both_signs = F.expr("min(short) != max(short)")
    hubs = aggregate_per_key(
        normalized_breaks,
        join_keys,
        F.min("node").alias("hub"),
        has_both_signs.alias("both"),
    )
    return join_to_aggregate(normalized_breaks, hubs.filter("both"), join_keys).select(
        "node", "hub"
    )


def drill_down(
    entries_df: DataFrame, steps: int = 30, shortlist: int = 120
) -> DataFrame:
    """Compute a greedy set cover: each step selects the day, order or product with the most uncovered breaks.

    One pass over the breaks usually resolves many steps. It counts the overlaps among the ``shortlist`` largest
    segments, in at most (shortlist / 3 + 1)^3 combinations. Segments only shrink, so selections from those counts
    are exact while they outrank the largest segment outside the shortlist; another pass then builds a new shortlist.
    """
    columns = (
        F.col(column).cast("string").alias(name) for name, column in DIMENSIONS.items()
    )
    breaks_df = materialize(
        breaks(entries_df).select(*columns, F.abs("revenue_variance").alias("gross"))
    )
    selected: list[Segment] = []
    while len(selected) < steps:
        next_segments = _select_next_segments(
            breaks_df.filter(F.isnull(_first_matching_segment(selected))),
            steps - len(selected),
            shortlist,
        )
        if not next_segments:
            break
        selected += next_segments

    lookup_rows = [
        (round_no, *segment) for round_no, segment in enumerate(selected, start=1)
    ]
    # This unpartitioned window sees only one row per selected segment, plus a final row for uncovered breaks.
    later_rounds = Window.orderBy(F.asc_nulls_last("round_no")).rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        breaks_df.groupBy(_first_matching_segment(selected).alias("round_no"))
        .agg(F.count("*").alias("break_count"), F.sum("gross").alias("gross_revenue"))
        .withColumn(
            "remaining_breaks", zero_if_null(F.sum("break_count").over(later_rounds))
        )
        .join(
            create_lookup_df(
                entries_df.sparkSession,
                lookup_rows,
                "round_no int, dimension string, segment string",
            ),
            "round_no",
        )
        .select(
            "round_no",
            "dimension",
            "segment",
            "break_count",
            "gross_revenue",
            "remaining_breaks",
        )
    )


def _first_matching_segment(segments: Sequence[Segment]) -> Column:
    """Return the 1-based index of the first segment that contains the break, or null if none does."""
    indices = (
        F.when(F.col(segment.dimension) == segment.value, index)
        for index, segment in enumerate(segments, start=1)
    )
    return F.coalesce(*indices, F.lit(None).cast("int"))


def _select_next_segments(
    uncovered_breaks: DataFrame, limit: int, shortlist: int
) -> list[Segment]:
    """Select up to ``limit`` segments from one shortlist. Returns at least one unless no breaks remain."""
    candidates = _get_largest_segments(uncovered_breaks, shortlist + 1)
    overlap_counts = _count_overlaps(
        uncovered_breaks, [candidate.segment for candidate in candidates[:shortlist]]
    )
    selected = []
    while len(selected) < limit:
        sizes = Counter()
        for segments, count in overlap_counts.items():
            sizes.update(dict.fromkeys(segments, count))
        best = min(
            (SegmentRank(-size, segment) for segment, size in sizes.items()),
            default=None,
        )
        if best is None or any(cutoff < best for cutoff in candidates[shortlist:]):
            break
        selected.append(best.segment)
        overlap_counts = {
            segments: count
            for segments, count in overlap_counts.items()
            if best.segment not in segments
        }
    return selected


def _get_largest_segments(uncovered_breaks: DataFrame, limit: int) -> list[SegmentRank]:
    segments = uncovered_breaks.unpivot(
        [], list(DIMENSIONS), "dimension", "value"
    ).dropna()
    sizes = aggregate_per_key(segments, segments.columns, F.count("*").alias("count"))
    top_segments = sizes.orderBy(F.desc("count"), "dimension", "value").take(limit)
    return [
        SegmentRank(-count, Segment(dimension, value))
        for dimension, value, count in top_segments
    ]


def _count_overlaps(
    uncovered_breaks: DataFrame, segments: Sequence[Segment]
) -> dict[tuple[Segment, ...], int]:
    """Count the breaks in each combination of the given segments."""
    values = {
        name: [segment.value for segment in segments if segment.dimension == name]
        for name in DIMENSIONS
    }
    grouped = uncovered_breaks.groupBy(
        *(
            F.when(F.col(name).isin(values[name]), F.col(name)).alias(name)
            for name in DIMENSIONS
        )
    )
    return {
        tuple(
            Segment(name, row[name]) for name in DIMENSIONS if row[name] is not None
        ): row["count"]
        for row in grouped.count().collect()
    }
