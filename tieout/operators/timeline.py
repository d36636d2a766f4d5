"""Replay arrival events to reconstruct point-in-time reconciliation results.

Rows are aggregated by arrival time and running totals are computed in slices, so the work stays distributed
even for a skewed day or item where every row has its own timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null, round_half_up
from tieout.functions.dates import seconds_between
from tieout.operators.breaks import compute_item_balances
from tieout.operators.entries import (
    DELIVERY,
    entries,
    has_variance,
    aggregate_sides_per_key,
    on_side,
    aggregate_sides,
    sum_column_names,
    with_variances,
)
from tieout.operators.joins import join_to_aggregate, apply_bloom_filter
from tieout.operators.questions import get_reconciliation_calls
from tieout.operators.running import with_running_totals
from tieout.operators.totals import ERROR, MATCH, MISMATCH, build_archive_entries
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS, VARIANCES
from tieout.sources.scratch import materialize

# Inclusive upper bound of each aging bucket, in days. Older breaks go into an open-ended bucket.
AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGING_BUCKET = "91+"

_ARRIVAL_COLUMN = ARRIVAL_FIELD.name
_DAY_AMOUNT_COLUMNS = (*sum_column_names(), "deliveries")


def build_status_history(
    source: DataFrame, target: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each day's status history as ``valid_from``/``valid_to`` intervals.

    Rows are filtered to status changes first, so the ``lead`` window does not process every arrival.
    """
    arrivals = _aggregate_by_arrival(source, target, deliveries).withColumn(
        "moments", F.lit(1)
    )
    status = _status_at("running")
    changes = _with_cumulative_amounts(
        arrivals, [DATE_COLUMN], [_ARRIVAL_COLUMN], [*_DAY_AMOUNT_COLUMNS, "moments"]
    ).filter((F.col("prior_moments") == 0) | (status != _status_at("prior")))
    return changes.select(
        DATE_COLUMN,
        F.col(_ARRIVAL_COLUMN).alias("valid_from"),
        F.lead(_ARRIVAL_COLUMN)
        .over(Window.partitionBy(DATE_COLUMN).orderBy(_ARRIVAL_COLUMN))
        .alias("valid_to"),
        status.alias("status"),
        F.when(status != ERROR, _variance("running", "revenue")).alias(
            "revenue_variance"
        ),
    )


def compute_load_impact(
    source: DataFrame, target: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each day's status and revenue variance before and after each load."""
    snapshots = _with_cumulative_amounts(
        _aggregate_by_arrival(source, target, deliveries),
        [DATE_COLUMN],
        [_ARRIVAL_COLUMN],
        _DAY_AMOUNT_COLUMNS,
    )
    return snapshots.filter("target_rows > 0").select(
        DATE_COLUMN,
        F.col(_ARRIVAL_COLUMN).alias("loaded_at"),
        F.col("target_rows").alias("load_rows"),
        _status_at("prior").alias("status_before"),
        _status_at("running").alias("status_after"),
        _variance("prior", "revenue").alias("revenue_variance_before"),
        _variance("running", "revenue").alias("revenue_variance_after"),
    )


def find_stale_answers(
    tool_calls: DataFrame,
    requests: DataFrame,
    source: DataFrame,
    target: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Return tool calls, with their users, where the day's status at call time differs from its current status.

    Calls are unioned with the day's arrivals and sorted after any with the same timestamp, so they pick up the
    running totals as of call time. This avoids a range join from each call to all earlier arrivals.
    """
    calls = get_reconciliation_calls(tool_calls).filter(F.isnotnull(DATE_COLUMN))
    calls = calls.select(
        "call_id", "request_id", DATE_COLUMN, F.col("called_at").alias(_ARRIVAL_COLUMN)
    ).distinct()
    events = _aggregate_by_arrival(source, target, deliveries).unionByName(
        calls, allowMissingColumns=True
    )
    stale_calls = (
        _with_cumulative_amounts(
            events, [DATE_COLUMN], [_ARRIVAL_COLUMN, "call_id"], _DAY_AMOUNT_COLUMNS
        )
        .withColumns(
            {"status_then": _status_at("running"), "status_now": _status_at("total")}
        )
        .filter("call_id IS NOT NULL AND status_then != status_now")
    )
    with_users = join_to_aggregate(
        stale_calls,
        requests.select("request_id", "user_id").distinct(),
        ["request_id"],
        "left",
    )
    return with_users.select(
        "call_id", "user_id", DATE_COLUMN, "status_then", "status_now"
    )


def age_breaks(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each open break with the time it opened and its age as of the latest arrival overall.

    The first pass finds the breaks and collapses all other items into one row holding their latest arrival time.
    The second pass aggregates the breaks' rows by arrival time.
    """
    entries_df = entries(source, target, carry=[ARRIVAL_FIELD])
    break_keys = (F.when(has_variance(), F.col(name)).alias(name) for name in ITEM_KEYS)
    latest_arrivals = materialize(
        compute_item_balances(entries_df, latest=F.max(_ARRIVAL_COLUMN))
        .groupBy(*break_keys)
        .agg(F.max("latest").alias(_ARRIVAL_COLUMN))
    )
    arrivals = aggregate_sides_per_key(
        apply_bloom_filter(entries_df, latest_arrivals, ITEM_KEYS),
        [*ITEM_KEYS, _ARRIVAL_COLUMN],
    )
    # An open break starts at the latest arrival before which the item was still balanced.
    items = (
        _with_cumulative_amounts(
            arrivals, ITEM_KEYS, [_ARRIVAL_COLUMN], sum_column_names()
        )
        .groupBy(*ITEM_KEYS)
        .agg(
            F.max(F.when(_totals_match_at("prior"), F.col(_ARRIVAL_COLUMN))).alias(
                "opened_at"
            ),
            *(F.sum(name).alias(name) for name in sum_column_names()),
        )
    )
    as_of = latest_arrivals.agg(F.max(_ARRIVAL_COLUMN)).scalar()
    buckets = [
        F.when(F.col("age_days") <= max_days, label)
        for label, max_days in AGING_BUCKETS.items()
    ]
    return (
        with_variances(items)
        .filter(has_variance())
        .withColumn(
            "age_days",
            F.floor(seconds_between(F.col("opened_at"), as_of) / (24 * 3600)),
        )
        .select(
            *ITEM_KEYS,
            "opened_at",
            "age_days",
            F.coalesce(*buckets, F.lit(OLDEST_AGING_BUCKET)).alias("age_band"),
            *VARIANCES,
        )
    )


def _aggregate_by_arrival(
    source: DataFrame, target: DataFrame, deliveries: DataFrame
) -> DataFrame:
    entries_df = build_archive_entries(
        source, target, deliveries, carry=[ARRIVAL_FIELD], excluded=False
    )
    return aggregate_sides(
        entries_df,
        [DATE_COLUMN, _ARRIVAL_COLUMN],
        deliveries=F.count_if(on_side(DELIVERY)),
    )


def _with_cumulative_amounts(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    amount_columns: Sequence[str],
) -> DataFrame:
    """Add three sums per amount: ``prior_`` (before the row), ``running_`` (including it) and ``total_`` (whole partition)."""
    prior_totals = {
        f"prior_{name}": F.col(f"running_{name}") - zero_if_null(name)
        for name in amount_columns
    }
    return with_running_totals(df, partition_by, order_by, amount_columns).withColumns(
        prior_totals
    )


def _variance(prefix: str, measure: str) -> Column:
    return round_half_up(f"{prefix}_source_{measure}") - round_half_up(
        f"{prefix}_target_{measure}"
    )


def _totals_match_at(prefix: str) -> Column:
    return (_variance(prefix, "volume") == 0) & (_variance(prefix, "revenue") == 0)


def _status_at(prefix: str) -> Column:
    return (
        F.when(F.col(f"{prefix}_deliveries") == 0, ERROR)
        .when(_totals_match_at(prefix), MATCH)
        .otherwise(MISMATCH)
    )
