"""Running totals and exact quantiles over groups of any size.

A window function processes each group in a single task. When skew would overload a task, the rows are first
range-partitioned into slices of roughly equal size. Windows then run within each slice, and groups that span
several slices get their starting offsets from a small broadcast table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null
from tieout.operators.joins import null_safe_join
from tieout.sources.scratch import materialize

# A task is overloaded if its row count exceeds both this threshold and twice the average per task.
SMALL_PARTITION_ROWS = 50_000


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Add ``running_<amount>`` (the inclusive cumulative sum) and ``total_<amount>`` (the group total).

    Nulls count as 0. ``order`` must be unique within a group: aggregate ties first, which also keeps the
    partitions balanced. An empty ``group`` treats the whole table as one group.
    """
    rows = materialize(rows)
    add_sums = (
        _with_sliced_window_sums
        if _overloads_a_task(rows, group)
        else _with_window_sums
    )
    return add_sums(rows, group, order, amounts)


def exact_percentiles(
    value_counts: DataFrame, group: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``count`` and named percentiles, using the nearest rank: ceil(percent / 100 * count).

    ``value_counts`` has one row per group and distinct non-null ``value_column``, with its frequency in ``count``.
    """
    scaled_rank = F.col("running_count") * 100
    total_count = F.col("total_count")
    aggregates = [
        F.min(F.when(scaled_rank >= total_count * percent, F.col(value_column))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    ranked = with_running_totals(value_counts, group, [value_column], ["count"])
    return ranked.groupBy(*group).agg(F.sum("count").alias("count"), *aggregates)


def _overloads_a_task(rows: DataFrame, group: Sequence[str]) -> bool:
    """Detect skew by counting the rows each task of a plain window would receive, without shuffling the rows."""
    if not group:
        return rows.count() > SMALL_PARTITION_ROWS
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    partition_sizes = rows.groupBy(
        F.pmod(F.hash(*group), F.lit(num_partitions))
    ).count()
    max_rows, total_rows = partition_sizes.agg(
        zero_if_null(F.max("count")), zero_if_null(F.sum("count"))
    ).first()
    return max_rows > max(SMALL_PARTITION_ROWS, 2 * total_rows / num_partitions)


def _with_window_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{prefix}_{name}": zero_if_null(F.sum(name).over(frames[prefix]))
            for name in amounts
            for prefix in frames
        }
    )


def _with_sliced_window_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    # Spark picks range boundaries by sampling. Materialize so that both reads below see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    (max_slice_id,) = partitioned.agg(zero_if_null(F.max("_slice"))).first()
    slice_keys = ["_slice", *group]
    local_sums = _with_window_sums(
        partitioned.repartitionById(max_slice_id + 1, "_slice"),
        slice_keys,
        order,
        amounts,
    )
    global_sums = {}
    for name in amounts:
        global_sums[f"running_{name}"] = F.col(f"running_{name}") + zero_if_null(
            f"_opening_{name}"
        )
        global_sums[f"total_{name}"] = F.coalesce(f"_total_{name}", f"total_{name}")
    offsets = F.broadcast(_compute_slice_offsets(partitioned, group, amounts))
    return (
        null_safe_join(local_sums, offsets, slice_keys, "left")
        .withColumns(global_sums)
        .select(*rows.columns, *global_sums)
    )


def _compute_slice_offsets(
    partitioned: DataFrame, group: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """For each slice of a group that spans several, return the sums of the preceding slices and the group totals.

    Only the first and last group in a slice can cross a boundary, so there are at most two rows per slice.
    """
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_sums = partitioned.groupBy("_slice", *group).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    return partial_sums.select(
        "_slice",
        *group,
        F.count("*").over(group_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_opening_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"_total_{name}") for name in amounts),
    ).filter("_pieces > 1")
