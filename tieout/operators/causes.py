"""Root cause analysis: attribute breaks to loader errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import AMOUNT_SUM_TYPE, total
from tieout.operators.breaks import breaks, count_row_copies
from tieout.operators.entries import (
    EXCLUDED,
    SOURCE,
    TARGET,
    entries,
    has_rows,
    has_variance,
    on_side,
    build_side_entries,
    aggregate_sides,
    sum_column_names,
    with_variances,
    with_zero_measures,
)
from tieout.operators.joins import flag_with_bloom_filter, apply_bloom_filter
from tieout.operators.running import with_running_totals
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS, MEASURES, VARIANCES
from tieout.sources.scratch import materialize
from tieout.spec import Field

# Conditions are evaluated in order against a break's rounded sums; the first match determines the cause.
SIGNATURES = {
    "null_key": "order_id IS NULL OR product_id IS NULL",
    "not_loaded": "target_rows = 0",
    "not_in_source": "source_rows = 0",
    "null_measure": "has_null_measure",
    "rounding": "abs(volume_variance) <= 0.01 AND abs(revenue_variance) <= 0.01",
    "sign_flip": "target_volume = -source_volume AND target_revenue = -source_revenue",
    "doubled": "abs(target_volume - 2 * source_volume) <= 0.01 AND abs(target_revenue - 2 * source_revenue) <= 0.01",
    "cents_as_units": (
        "volume_variance = 0 AND source_revenue != 0 AND abs(target_revenue - 100 * source_revenue) <= 0.50"
    ),
    "revenue_only": "volume_variance = 0",
    "volume_only": "revenue_variance = 0",
    "other": "true",
}

_ROW_COLUMNS = (*ITEM_KEYS, *MEASURES)
_STATUS_FIELD = Field.named("transaction_status")


def classify_breaks(entries_df: DataFrame) -> DataFrame:
    """Count breaks and sum their variances by day and cause."""
    has_null_measure = F.bool_or(
        on_side(TARGET) & (F.isnull("volume") | F.isnull("revenue"))
    )
    cause = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in SIGNATURES.items())
    )
    return (
        breaks(entries_df, has_null_measure=has_null_measure)
        .groupBy(DATE_COLUMN, cause.alias("cause"))
        .agg(
            F.count("*").alias("break_count"),
            *(F.sum(name).alias(name) for name in VARIANCES),
        )
    )


def find_duplicate_loads(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the loads that wrote more copies of a row than the source has. The earliest copies count as valid.

    The first pass finds duplicated rows. The second counts those by row and load, and the rest only by day and load.
    """
    entries_df = with_zero_measures(entries(source, target, carry=[ARRIVAL_FIELD]))
    duplicates = count_row_copies(entries_df).filter(
        "source_count > 0 AND target_count > source_count"
    )
    masked_columns = {
        name: F.when(F.col("suspect"), F.col(name))
        for name in _ROW_COLUMNS
        if name != DATE_COLUMN
    }
    loaded_at = F.when(on_side(TARGET), F.col(ARRIVAL_FIELD.name))
    flagged = flag_with_bloom_filter(entries_df, duplicates, _ROW_COLUMNS).withColumns(
        masked_columns | {"loaded_at": loaded_at}
    )
    per_load = materialize(
        aggregate_sides(flagged, ["suspect", *_ROW_COLUMNS, "loaded_at"]).drop(
            *sum_column_names()
        )
    )
    surplus = (
        with_running_totals(
            per_load.filter("suspect"),
            _ROW_COLUMNS,
            ["loaded_at"],
            ["source_rows", "target_rows"],
        )
        .withColumn(
            "copies",
            F.least("target_rows", F.expr("running_target_rows - total_source_rows")),
        )
        .filter("total_source_rows > 0 AND copies > 0")
        .groupBy(DATE_COLUMN, "loaded_at")
        .agg(
            F.sum("copies").alias("surplus_rows"),
            *(
                F.sum(F.col("copies") * F.col(name))
                .cast(AMOUNT_SUM_TYPE)
                .alias(f"surplus_{name}")
                for name in MEASURES
            ),
        )
    )
    loads = per_load.groupBy(DATE_COLUMN, "loaded_at").agg(
        F.sum("target_rows").alias("load_rows")
    )
    return loads.join(surplus, [DATE_COLUMN, "loaded_at"])


def find_unsettled_loads(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the breaks where a target row matches one of the item's unsettled rows, with those rows' ``statuses``.

    Items with unsettled rows are aggregated first by row value, to match identical rows, and then by item.
    """
    source_entries = build_side_entries(
        source, SOURCE, carry=[_STATUS_FIELD], excluded=True
    )
    entries_df = source_entries.unionByName(
        build_side_entries(target, TARGET), allowMissingColumns=True
    )
    candidates = with_zero_measures(
        apply_bloom_filter(
            entries_df, source_entries.filter(on_side(EXCLUDED)), ITEM_KEYS
        )
    )
    unsettled_sums = {
        f"unsettled_{name}": F.sum(F.when(on_side(EXCLUDED), F.col(name)))
        for name in MEASURES
    }
    status = F.when(on_side(EXCLUDED), F.coalesce(_STATUS_FIELD.name, F.lit("(null)")))
    per_value = aggregate_sides(
        candidates, _ROW_COLUMNS, statuses=F.collect_set(status), **unsettled_sums
    )
    loaded_statuses = F.array_distinct(
        F.flatten(F.collect_set(F.when(has_rows(TARGET), F.sort_array("statuses"))))
    )
    per_item = per_value.groupBy(*ITEM_KEYS).agg(
        F.sort_array(loaded_statuses).alias("statuses"),
        *(F.sum(name).alias(name) for name in sum_column_names()),
        *(total(name).alias(name) for name in unsettled_sums),
    )
    breaks_df = with_variances(per_item).filter(
        has_variance() & (F.array_size("statuses") > 0)
    )
    return breaks_df.select(
        *ITEM_KEYS,
        F.array_join("statuses", "|").alias("statuses"),
        *unsettled_sums,
        *VARIANCES,
    )
