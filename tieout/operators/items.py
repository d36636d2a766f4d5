"""Line item comparison for the daily reconciliation. An item groups one side's rows by day, order and product.

The daily reconciliation has intentional limitations: null keys never match, and null measures are treated as 0
only in the source. See :mod:`tieout.operators.breaks` for a strict comparison without these limitations.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null, round_half_up
from tieout.functions.dates import is_in_dates
from tieout.operators.entries import (
    SOURCE,
    TARGET,
    has_rows,
    aggregate_sides_per_key,
    sum_column_names,
)
from tieout.operators.joins import broadcast_days, collect_days
from tieout.operators.totals import MISMATCH, summarize_days, has_status
from tieout.sales import SALES_SPEC
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation result: a ``summary`` with one row per day, and the differing ``items`` of mismatched days."""

    summary: DataFrame
    items: DataFrame
    spec: ReconSpec = SALES_SPEC

    def flattened(self) -> DataFrame:
        """Join each item to its day's summary, prefixing item sums with ``item_``. Days without items appear once."""
        date_column = self.spec.day.name
        items_df = materialize(self.items).withColumnsRenamed(
            {name: f"item_{name}" for name in sum_column_names(self.spec)}
        )
        summary_only_df = self.summary.join(
            items_df.select(date_column).distinct(), date_column, "left_anti"
        )
        return (
            broadcast_days(self.summary)
            .join(items_df, date_column)
            .unionByName(summary_only_df, allowMissingColumns=True)
        )


def reconcile(entries_df: DataFrame, spec: ReconSpec = SALES_SPEC) -> Reconciliation:
    """Compare the daily totals of the entries, and drill down to items only where they differ.

    Totals don't require shuffling the input rows. Only mismatched days are read again and shuffled by item.
    """
    summary_df = materialize(summarize_days(entries_df, spec))
    mismatched_days = collect_days(
        summary_df.filter(has_status(MISMATCH)), spec.day.name
    )
    return Reconciliation(
        summary_df,
        find_differing_items(
            entries_df.filter(is_in_dates(spec.day.name, mismatched_days)), spec
        ),
        spec,
    )


def aggregate_line_items(
    entries_df: DataFrame, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Return each item's rounded source and target sums. A target sum stays null if all its values are null."""
    rounded_sums = {}
    for name in spec.measure_names:
        rounded_sums[f"source_{name}"] = round_half_up(
            zero_if_null(f"source_{name}"), spec.places
        )
        rounded_sums[f"target_{name}"] = round_half_up(f"target_{name}", spec.places)
    source_target_df = entries_df.filter(F.col("side").isin(SOURCE, TARGET))
    return aggregate_sides_per_key(source_target_df, spec.item_names, spec).withColumns(
        rounded_sums
    )


def find_paired_items(entries_df: DataFrame, spec: ReconSpec = SALES_SPEC) -> DataFrame:
    """Return the items present on both sides, with their source and target sums."""
    return (
        aggregate_line_items(entries_df, spec)
        .filter(_is_paired(spec))
        .select(*spec.item_names, *sum_column_names(spec))
    )


def find_differing_items(
    entries_df: DataFrame, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Return the paired items where any sum differs. A null target sum never counts as a difference."""
    has_difference = reduce(
        or_,
        (
            F.col(f"source_{name}") != F.col(f"target_{name}")
            for name in spec.measure_names
        ),
    )
    return find_paired_items(entries_df, spec).filter(has_difference)


def find_unpaired_items(
    entries_df: DataFrame, side: str, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Return the items on ``side`` with no match on the other side, including those with a null key or zero sums."""
    sum_columns = [f"{side}_{name}" for name in spec.measure_names]
    return (
        aggregate_line_items(entries_df, spec)
        .filter(has_rows(side) & ~_is_paired(spec))
        .select(*spec.item_names, *sum_columns)
    )


def _is_paired(spec: ReconSpec) -> Column:
    return reduce(
        and_,
        (F.isnotnull(key.name) for key in spec.keys),
        has_rows(SOURCE) & has_rows(TARGET),
    )
