"""Bring the processed table into line with the extracts, by adjusting entries or by repairing a copy.

Only delivered days are touched, so a missing extract never wipes out a day. Nothing is rounded.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import AMOUNT_SUM_TYPE, zero_if_null
from tieout.operators.breaks import breaks
from tieout.operators.entries import (
    SOURCE,
    TARGET,
    label_by_presence,
    entries,
    has_rows,
    has_variance,
    on_side,
    build_side_entries,
    aggregate_sides,
    with_variances,
)
from tieout.operators.joins import (
    broadcast_days,
    cluster_by_day,
    collect_days,
    materialize_days,
    join_per_key,
    compute_daily_stats,
)
from tieout.sales import (
    ARRIVAL_FIELD,
    DATE_COLUMN,
    ITEM_KEYS,
    KEYS,
    MEASURES,
    SALES_SPEC,
)
from tieout.sources.scratch import materialize
from tieout.sources.stored import StoredTable

_UNROUNDED_SPEC = replace(SALES_SPEC, places=AMOUNT_SUM_TYPE.scale)
_TARGET_DATE_COLUMN = SALES_SPEC.day.target


class UnresolvedMismatchError(RuntimeError):
    """A correction would not have made every delivered day match, so it was not committed."""


def write_corrections(
    source: DataFrame, target: DataFrame, deliveries: DataFrame, store: str
) -> DataFrame:
    """Store and return the rows that, appended to the target, make every item of a delivered day agree.

    A rerun replaces the entries. They are committed only once the totals with them have been confirmed.
    """
    corrections = breaks(
        _filter_to_delivered_days(entries(source, target), deliveries), _UNROUNDED_SPEC
    ).select(
        F.col(DATE_COLUMN).alias(_TARGET_DATE_COLUMN),
        *KEYS,
        *(
            F.col(f"{measure.name}_variance").alias(measure.target)
            for measure in SALES_SPEC.measures
        ),
        label_by_presence("add", "reverse", "adjust").alias("kind"),
    )

    def confirm(written: DataFrame) -> None:
        validate_totals_match(
            source, target.unionByName(written, allowMissingColumns=True), deliveries
        )

    table = StoredTable(source.sparkSession, store)
    table.replace(corrections, check=confirm)
    return table.read()


def repair_target_copy(
    source: DataFrame, target: DataFrame, deliveries: DataFrame, store: str
) -> DataFrame:
    """Repair the working copy of the target in ``store``, making it first if need be, and report per day.

    A wrong item's rows give way to one row with the source's sums, or to none if the source has no rows. That
    row bears the item's latest arrival time, so that a restart writes the same table. Only days with wrong
    items are rewritten, all in one commit, and only once their totals have been confirmed.

    One tally of both sides sizes the steps and gives the source's totals. One pass over the stored table then serves
    both the confirmation and the report.
    """
    copy = StoredTable(source.sparkSession, store, partition_by=_TARGET_DATE_COLUMN)
    if copy.exists():
        before = copy.read()
    else:
        before = target.withColumns(
            {
                m.target: F.col(m.target).cast(AMOUNT_SUM_TYPE)
                for m in SALES_SPEC.measures
            }
        )
    tallied, totals = _compute_side_stats(source, before)
    rows_before = _get_target_day_counts(totals)
    if not copy.exists():
        copy.replace(
            cluster_by_day(before, _TARGET_DATE_COLUMN, counts=rows_before),
            clustered=True,
        )

    rows = _filter_to_delivered_days(
        entries(source, before, carry=[ARRIVAL_FIELD]), deliveries
    )
    fixes = materialize(
        breaks(
            rows,
            _UNROUNDED_SPEC,
            tallied=_filter_to_delivered_days(tallied, deliveries),
            loaded_at=F.max(ARRIVAL_FIELD.name),
        ).select(
            F.col(DATE_COLUMN).alias(_TARGET_DATE_COLUMN),
            *KEYS,
            *(
                F.col(f"source_{measure.name}").alias(measure.target)
                for measure in SALES_SPEC.measures
            ),
            "loaded_at",
            label_by_presence("inserted", "deleted", "updated").alias("action"),
        )
    )
    fixed = materialize_days(fixes.groupBy(_TARGET_DATE_COLUMN, "action").count())
    after = None

    def confirm(table: DataFrame) -> None:
        nonlocal after
        after = _combine_daily_sums(totals, table)
        validate_totals_match(source, table, deliveries, day_sums=after)

    days = collect_days(fixed, _TARGET_DATE_COLUMN)
    if days:
        wrong = fixes.select(_TARGET_DATE_COLUMN, *KEYS)
        kept = join_per_key(copy.read(days), wrong, wrong.columns, "left_anti")
        repaired = kept.unionByName(
            fixes.filter("action != 'deleted'").drop("action"), allowMissingColumns=True
        )
        at_most = rows_before.join(
            broadcast_days(fixed), _TARGET_DATE_COLUMN, "left_semi"
        ).unionByName(fixed.drop("action"))
        copy.replace(
            cluster_by_day(repaired, _TARGET_DATE_COLUMN, counts=at_most),
            days,
            check=confirm,
            clustered=True,
        )
    else:
        after = _combine_daily_sums(totals, copy.read())
    return _build_repair_summary(
        rows_before,
        fixed,
        _get_target_day_counts(after, *(f"target_{name}" for name in MEASURES)),
    )


def validate_totals_match(
    source: DataFrame,
    target: DataFrame,
    deliveries: DataFrame,
    day_sums: DataFrame | None = None,
) -> None:
    """Raise :class:`StillMismatched` unless the unrounded totals of every delivered day agree.

    Neither side is read if the caller already has their :func:`side_sums` by day, and gives them as ``day_sums``.
    """
    sums = _filter_to_delivered_days(
        (
            aggregate_sides(entries(source, target), [DATE_COLUMN])
            if day_sums is None
            else day_sums
        ),
        deliveries,
    )
    failing = collect_days(with_variances(sums, _UNROUNDED_SPEC).filter(has_variance()))
    if failing:
        raise UnresolvedMismatchError(
            f"{len(failing)} delivered days still differ, the first on {failing[0]}"
        )


def _filter_to_delivered_days(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_days(deliveries.select(DATE_COLUMN)), DATE_COLUMN, "left_semi"
    )


def _compute_side_stats(
    source: DataFrame, target: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The tally of both sides' items, and from it each day's ``target_rows`` and sums of the source's measures."""
    # Blanking the target's measures keeps them out of its scan.
    of_source = {name: F.when(on_side(SOURCE), F.col(name)) for name in MEASURES}
    summed = {"target_rows": on_side(TARGET).cast("int"), **of_source}
    sums = [F.sum(name).alias(name) for name in summed]
    tallied = materialize(
        compute_daily_stats(
            entries(source, target, undated=True).withColumns(summed), ITEM_KEYS, *sums
        )
    )
    return tallied, materialize_days(tallied.groupBy(DATE_COLUMN).agg(*sums))


def _combine_daily_sums(totals: DataFrame, table: DataFrame) -> DataFrame:
    """Both sides' sums by day: the source's from its ``totals``, and the target's read from ``table``."""
    source = totals.select(F.lit(SOURCE).alias("side"), DATE_COLUMN, *MEASURES)
    return materialize_days(
        aggregate_sides(
            source.union(
                build_side_entries(table, TARGET, undated=True).select(source.columns)
            ),
            [DATE_COLUMN],
        )
    )


def _get_target_day_counts(per_day: DataFrame, *columns: str) -> DataFrame:
    """The days on which the target has rows, with their ``count``."""
    count = F.col("target_rows").alias("count")
    return per_day.filter(has_rows(TARGET)).select(
        F.col(DATE_COLUMN).alias(_TARGET_DATE_COLUMN), count, *columns
    )


def _build_repair_summary(
    before: DataFrame, fixed: DataFrame, after: DataFrame
) -> DataFrame:
    """Put the counts by day of the three side by side."""
    counted = {
        **{f"{action}_items": action for action in ("inserted", "updated", "deleted")},
        **{f"rows_{stage}": stage for stage in ("before", "after")},
    }
    counts = {
        name: F.sum(F.when(F.col("what") == what, F.col("count")))
        for name, what in counted.items()
    }
    sums = {f"{name}_after": F.sum(f"target_{name}") for name in MEASURES}
    earlier = before.withColumn("what", F.lit("before")).unionByName(
        fixed.withColumnRenamed("action", "what")
    )
    return (
        earlier.unionByName(
            after.withColumn("what", F.lit("after")), allowMissingColumns=True
        )
        .groupBy(_TARGET_DATE_COLUMN)
        .agg(
            *(
                zero_if_null(value).alias(name)
                for name, value in (counts | sums).items()
            )
        )
    )
