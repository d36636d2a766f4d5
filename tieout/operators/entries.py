"""Union source and target into one table of entries, and aggregate it by side.

Every comparison starts by unioning source and target under common column names, with a ``side`` column. Grouping
that table replaces two aggregations and a null-safe full outer join with a single shuffle, and partial
aggregation reduces a skewed key to one row per task before that shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from tieout.functions.amounts import cast_amount, zero_if_null, round_half_up
from tieout.operators.joins import aggregate_per_key
from tieout.sales import SALES_SPEC
from tieout.spec import Field, ReconSpec, SpecError

SOURCE, TARGET = "source", "target"
SIDES = (SOURCE, TARGET)

# Labels for entries on neither side. They carry metadata about a day or item and don't contribute to the sums.
EXCLUDED = "excluded"
MALFORMED = "malformed"
DELIVERY = "delivery"


def on_side(side: str) -> Column:
    return F.col("side") == side


def build_side_entries(
    table: DataFrame,
    side: str,
    spec: ReconSpec = SALES_SPEC,
    *,
    carry: Sequence[Field] = (),
    undated: bool = False,
    excluded: bool = False,
) -> DataFrame:
    """Map one side's rows to the common schema, casting measures to exact decimals.

    Rows with a null date are dropped unless ``undated`` is set. Rows that fail the side's filter are dropped
    unless ``excluded`` is set, which labels them ``EXCLUDED``. ``carry`` lists extra columns to pass through.
    Raises :class:`SpecError`, before any job runs, if the table doesn't match the spec.
    """
    fields = [*filter(None, [spec.day]), *spec.keys, *spec.measures, *carry]
    column_types = {column.name.lower(): column.dataType for column in table.schema}
    missing = [
        getattr(field, side)
        for field in fields
        if getattr(field, side).lower() not in column_types
    ]
    if missing:
        raise SpecError(f"the {side} has no column {', '.join(missing)}")

    columns = []
    for field in fields:
        name = getattr(field, side)
        value = F.col(f"`{name}`")
        data_type = column_types[name.lower()]
        if field == spec.day and not isinstance(data_type, DateType):
            raise SpecError(
                f"the {side}'s {name} must be a date, not {data_type.simpleString()}"
            )
        if field in spec.measures:
            if not isinstance(data_type, NumericType):
                raise SpecError(
                    f"the {side}'s {name} must be a number, not {data_type.simpleString()}"
                )
            value = cast_amount(value, data_type)
        columns.append(value.alias(field.name))

    condition = (spec.source_filter if side == SOURCE else spec.target_filter) or "true"
    try:
        # Validate with a projection, because a filter alone also resolves columns that were already dropped.
        table.selectExpr(condition)
        filtered_df = table.filter(condition)
    except AnalysisException as error:
        raise SpecError(
            f"the {side} filter {condition!r} doesn't fit the table"
        ) from error
    label = (
        F.when(F.expr(condition), side).otherwise(EXCLUDED) if excluded else F.lit(side)
    )
    entries_df = (table if excluded else filtered_df).select(
        label.alias("side"), *columns
    )
    return (
        entries_df
        if undated or not spec.day
        else entries_df.filter(F.isnotnull(spec.day.name))
    )


def entries(
    source: DataFrame, target: DataFrame, spec: ReconSpec = SALES_SPEC, **options
) -> DataFrame:
    """Return the union of source and target entries. ``options`` are passed to :func:`build_side_entries`."""
    left = build_side_entries(source, SOURCE, spec, **options)
    right = build_side_entries(target, TARGET, spec, **options)
    return union_entries(left, right, spec)


def union_entries(
    left: DataFrame, right: DataFrame, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Union two sides' entries. To avoid unsafe implicit casts, key types must match or both be numeric."""
    for key in spec.keys:
        key_types = {left.schema[key.name].dataType, right.schema[key.name].dataType}
        if len(key_types) > 1 and not all(
            isinstance(data_type, NumericType) for data_type in key_types
        ):
            raise SpecError(
                f"the keys {key.source} and {key.target} have types that can't be compared"
            )
    return left.unionByName(right)


def with_zero_measures(
    entries_df: DataFrame, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Fill null measures with 0 for row-level comparison."""
    return entries_df.withColumns(
        {name: zero_if_null(name) for name in spec.measure_names}
    )


def aggregate_sides(
    entries_df: DataFrame,
    group_keys: Sequence[str],
    spec: ReconSpec = SALES_SPEC,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate entries by ``group_keys`` into ``<side>_rows`` and ``<side>_<measure>``, plus any ``extra_aggs``.

    The sums are unrounded, and null where the side has no value.
    """
    return entries_df.groupBy(*group_keys).agg(*_side_aggregates(spec, extra_aggs))


def aggregate_sides_per_key(
    entries_df: DataFrame,
    group_keys: Sequence[str],
    spec: ReconSpec = SALES_SPEC,
    *,
    tallied: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate like :func:`aggregate_sides`, using fixed-size partitions for high-cardinality keys such as items."""
    return aggregate_per_key(
        entries_df, group_keys, *_side_aggregates(spec, extra_aggs), tallied=tallied
    )


def _side_aggregates(spec: ReconSpec, extra_aggs: dict[str, Column]) -> list[Column]:
    aggregates = []
    for side in SIDES:
        is_on_side = on_side(side)
        aggregates.append(F.count_if(is_on_side).alias(f"{side}_rows"))
        aggregates += [
            F.sum(F.when(is_on_side, F.col(name))).alias(f"{side}_{name}")
            for name in spec.measure_names
        ]
    return [*aggregates, *(value.alias(name) for name, value in extra_aggs.items())]


def sum_column_names(spec: ReconSpec = SALES_SPEC) -> list[str]:
    return [f"{side}_{name}" for name in spec.measure_names for side in SIDES]


def metric_column_names(spec: ReconSpec = SALES_SPEC) -> list[str]:
    """Return the source, target and variance column names for each measure, in output order."""
    patterns = ("source_{}", "target_{}", "{}_variance")
    return [pattern.format(name) for name in spec.measure_names for pattern in patterns]


def with_variances(sums: DataFrame, spec: ReconSpec = SALES_SPEC) -> DataFrame:
    """Round the sums, treating nulls as 0, and add ``<measure>_variance``."""
    rounded_sums = {
        name: round_half_up(zero_if_null(name), spec.places)
        for name in sum_column_names(spec)
    }
    variances = {
        f"{name}_variance": F.expr(f"source_{name} - target_{name}")
        for name in spec.measure_names
    }
    return sums.withColumns(rounded_sums).withColumns(variances)


def variance(measure: str) -> Column:
    """Return a measure's variance, leaving its sum columns unrounded for callers that aggregate them further."""
    return round_half_up(zero_if_null(f"source_{measure}")) - round_half_up(
        zero_if_null(f"target_{measure}")
    )


def has_variance(spec: ReconSpec = SALES_SPEC) -> Column:
    return reduce(or_, (F.col(f"{name}_variance") != 0 for name in spec.measure_names))


def has_rows(side: str) -> Column:
    return F.col(f"{side}_rows") > 0


def label_by_presence(source_only: str, target_only: str, both: str) -> Column:
    """Label a group of entries by whether it has rows in the source only, the target only, or both."""
    return (
        F.when(~has_rows(TARGET), source_only)
        .when(~has_rows(SOURCE), target_only)
        .otherwise(both)
    )
