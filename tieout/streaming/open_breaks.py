"""Incrementally maintain a table of open reconciliation breaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.operators.entries import (
    entries,
    has_variance,
    aggregate_sides_per_key,
    sum_column_names,
    with_variances,
)
from tieout.operators.joins import (
    aggregate_per_key,
    cluster_by_day,
    collect_days,
    materialize_days,
    compute_daily_stats,
)
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, ITEM_KEYS, VARIANCES
from tieout.sources.scratch import materialized
from tieout.sources.stored import StoredTable
from tieout.streaming.runner import get_result_table, start


def maintain_open_breaks(
    source: DataFrame, target: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Open, update and close breaks in the result table as source and target rows arrive.

    Rows can arrive arbitrarily late, and detecting a break requires the item's unrounded sums. These are stored in
    a table partitioned by day rather than in streaming state, and each batch reads and rewrites only the affected
    partitions. The sums are committed with the batch ID, so a replayed batch isn't counted twice.
    """
    spark = source.sparkSession
    entries_df = entries(source, target, carry=[ARRIVAL_FIELD])
    sums_table = StoredTable(spark, f"{store}/sums", partition_by=DATE_COLUMN).created(
        _compute_item_sums(entries_df).schema
    )
    breaks_table = get_result_table(spark, store, partition_by=DATE_COLUMN).created(
        _select_breaks(sums_table.read([])).schema
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > sums_table.bookmark().get("batch_id", -1):
            with materialized(
                spark, compute_daily_stats(batch_df, ITEM_KEYS)
            ) as daily_stats:
                counts = materialize_days(
                    daily_stats.groupBy(DATE_COLUMN).agg(F.sum("count").alias("count"))
                )
                days = [day.isoformat() for day in collect_days(counts)]
                merged_sums = _merge_sums_by_day(
                    sums_table.read(days),
                    _compute_item_sums(batch_df, daily_stats),
                    counts,
                )
                sums_table.replace(
                    merged_sums,
                    days,
                    bookmark={"batch_id": batch_id, "days": days},
                    clustered=True,
                )
        days = sums_table.bookmark()["days"]
        breaks_table.replace(
            _select_breaks(sums_table.read(days)), days, clustered=True
        )

    return start(
        spark, entries_df.writeStream.foreachBatch(merge_batch), store, interval
    )


def _compute_item_sums(
    entries_df: DataFrame, daily_stats: DataFrame | None = None
) -> DataFrame:
    sums = aggregate_sides_per_key(
        entries_df,
        ITEM_KEYS,
        tallied=daily_stats,
        last_arrival=F.max(ARRIVAL_FIELD.name),
    )
    return sums.select(*ITEM_KEYS, *sum_column_names(), "last_arrival")


def _merge_sums_by_day(
    stored_sums: DataFrame, batch_sums: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Merge the sums and cluster them by day. ``batch_counts`` is a daily upper bound on the items in ``batch_sums``."""
    partial_sums = stored_sums.unionByName(batch_sums)
    stored_counts = materialize_days(stored_sums.groupBy(DATE_COLUMN).count())
    if stored_counts.isEmpty():
        return cluster_by_day(partial_sums, counts=batch_counts)
    counts = stored_counts.unionByName(batch_counts)
    return cluster_by_day(
        _aggregate_item_sums(
            partial_sums, at_most=sum(count for _, count in counts.collect())
        ),
        counts=counts,
    )


def _aggregate_item_sums(sums: DataFrame, at_most: int) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in sum_column_names())
    return aggregate_per_key(
        sums,
        ITEM_KEYS,
        *sum_exprs,
        F.max("last_arrival").alias("last_arrival"),
        at_most=at_most,
    )


def _select_breaks(sums: DataFrame) -> DataFrame:
    return (
        with_variances(sums)
        .filter(has_variance())
        .select(*ITEM_KEYS, *VARIANCES, "last_arrival")
    )
