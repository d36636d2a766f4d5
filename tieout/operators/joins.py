"""Joins and aggregations for high-cardinality or skewed keys.

A DataFrame is broadcast only if its size is bounded by the number of days or has been measured. When it is too large,
hot keys are split off into a broadcast join and only the remaining rows are shuffled. If even the hot keys' rows are
too large to broadcast, those keys are salted. Partition counts for large shuffles are derived from the data size.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    ShortType,
    StringType,
    StructType,
)

from tieout.sales import DATE_COLUMN, KEYS
from tieout.sources import tables
from tieout.sources.scratch import materialize

# Approximate row count at which a key is considered hot, and the sample fraction used to estimate it.
BUSY_KEY_ROWS = 100_000
BUSY_KEY_SAMPLE = 0.001
MAX_HOT_KEYS = 10_000
BUSY_ROWS_BYTES = 16 * 2**20

# Target size per task: rows for an aggregation or sort, bytes for the build side of a hash join.
ROWS_PER_TASK = 1_000_000
TABLE_BYTES_PER_TASK = 64 * 2**20

# Inputs up to this size are aggregated without sampling first.
SMALL_INPUT_BYTES = 16 * 2**20

# Maximum number of 64-bit words in a Bloom filter table.
BLOOM_WORDS = 2**20

_HASH_TABLE_BYTES_PER_ROW = 56


class _SkewStats(NamedTuple):
    """Sample-based estimates: total row count, row count of the largest partition, and a hot key predicate."""

    rows: float
    largest_partition: float
    is_busy: Column


def broadcast_days(daily_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with one narrow row per day: at most 366 rows a year, regardless of data volume."""
    return F.broadcast(daily_df)


def collect_days(df: DataFrame, date_column: str = DATE_COLUMN) -> list[date]:
    """Collect the sorted distinct days for file and partition pruning. The date range bounds the result size."""
    return sorted(
        day for (day,) in df.select(date_column).dropna().distinct().collect()
    )


def materialize_days(daily_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame with a few narrow rows per day, so later steps can reuse it without a scan."""
    return daily_df.sparkSession.createDataFrame(daily_df.toArrow(), daily_df.schema)


def compute_daily_stats(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the row ``count`` and any ``aggregates`` by day, sampling ``keys`` in the same pass.

    Each day has one row per input partition and sampled key, and these rows sum to its exact totals. Once materialized,
    this small result lets :func:`aggregate_per_key` skip its own sampling scan.
    """
    sampled_key = F.when(F.rand(seed=0) < BUSY_KEY_SAMPLE, _key_hash(df, keys))
    tagged_df = df.withColumns({"_part": F.spark_partition_id(), "_key": sampled_key})
    return tagged_df.groupBy(DATE_COLUMN, "_part", "_key").agg(
        F.count("*").alias("count"), *aggregates
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it is within the size limit."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if left_df.schema[key].nullable
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    tallied: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Group and aggregate by high-cardinality keys, targeting a fixed number of rows per task.

    Partial aggregation barely reduces such data, yet keeps an entry for every key in an input partition. For large
    inputs, only hot keys are therefore aggregated before the shuffle. The remaining rows are repartitioned first, with
    a partition count based on the row count. An eager sample detects the hot keys and does not affect the result.

    The sampling scan is skipped if ``tallied`` holds the output of :func:`compute_daily_stats` for these keys, or if
    the caller knows there are no hot keys and passes an upper bound on the row count as ``at_most``.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if at_most is not None:
        # A task holds each key twice, in the partial and in the final aggregate, so it gets half the rows.
        num_partitions = 2 * max(
            ceil(at_most / ROWS_PER_TASK), _min_shuffle_partitions(df)
        )
        return aggregate(
            df.repartition(num_partitions, *keys)
            if 2 * at_most > ROWS_PER_TASK
            else df.repartition(*keys)
        )
    if df.isStreaming or _estimate_input_bytes(df) <= SMALL_INPUT_BYTES:
        return aggregate(df)
    skew_stats = (
        _estimate_skew_from_sample(df, keys)
        if tallied is None
        else _estimate_skew_from_stats(df, keys, tallied)
    )
    num_partitions = ceil(skew_stats.rows / ROWS_PER_TASK)
    if (
        skew_stats.largest_partition <= ROWS_PER_TASK
        and num_partitions <= _get_shuffle_partitions(df)
    ):
        return aggregate(df)
    non_hot_df = df.filter(~skew_stats.is_busy).repartition(
        max(num_partitions, _min_shuffle_partitions(df)), *keys
    )
    return aggregate(df.filter(skew_stats.is_busy)).unionByName(aggregate(non_hot_df))


def estimate_partition_count(df: DataFrame) -> int:
    """Derive a partition count from the row count. Runs a count, so ``df`` should be cheap to scan, e.g. materialized."""
    return ceil(df.count() / ROWS_PER_TASK)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Ensure at least ``num_partitions`` for the next sort, window or join. Each key must have few rows."""
    return (
        df
        if num_partitions <= _min_shuffle_partitions(df)
        else df.repartition(num_partitions, *keys)
    )


def cluster_by_day(
    df: DataFrame,
    date_column: str = DATE_COLUMN,
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition sales rows for a write by day, which sorts within tasks. Small days share a task; large ones are split.

    Daily row counts come from ``df``, or from ``like``, a DataFrame with similar counts that is cheaper to scan. Known
    counts or upper bounds can be passed as ``counts``: a few rows per day, whose ``count`` values are summed.
    """
    like = df if like is None else like
    day_key = F.xxhash64(date_column).alias("_day")
    rows_per_day = Counter()
    if counts is not None:
        for key, count in counts.select(day_key, "count").collect():
            rows_per_day[key] += count
    elif _estimate_input_bytes(like) > SMALL_INPUT_BYTES:
        rows_per_day.update(dict(like.groupBy(day_key).count().collect()))
    *start_offsets, total_rows = accumulate(rows_per_day.values(), initial=0)
    if total_rows <= ROWS_PER_TASK:
        return df.hint("rebalance", date_column)
    num_partitions = max(ceil(total_rows / ROWS_PER_TASK), _min_shuffle_partitions(df))
    day_ranges = zip(rows_per_day, start_offsets, rows_per_day.values())
    day_ranges_df = tables.create_local_df(
        df.sparkSession, day_ranges, "_day bigint, _start bigint, _size bigint"
    )
    # Salt the hash with the partition id so that a hot item's rows are distributed too.
    position = F.col("_start") + F.pmod(
        F.xxhash64(*KEYS, F.spark_partition_id()), F.col("_size")
    )
    return (
        df.select("*", day_key)
        .join(broadcast_days(day_ranges_df), "_day", "left")
        .withColumn("_task", (position / total_rows * num_partitions).cast("int"))
        .repartitionById(num_partitions, "_task")
        .drop("_task", *day_ranges_df.columns)
    )


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe inner, left, semi or anti join of a skewed ``df`` to a materialized ``lookup_df`` with unique keys.

    Sampling for hot keys only determines each row's join strategy and does not affect the result. Any key outside
    the ``MAX_HOT_KEYS`` most frequent accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    lookup_bytes = _measure_table_bytes(lookup_df)
    if lookup_bytes <= tables.BROADCAST_LIMIT_BYTES:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    row_count, _, is_hot_key = _estimate_skew_from_sample(df, keys)
    if _measure_table_bytes(lookup_df.filter(is_hot_key)) <= BUSY_ROWS_BYTES:
        hot_joined_df = null_safe_join(
            df.filter(is_hot_key), F.broadcast(lookup_df.filter(is_hot_key)), keys, how
        )
        num_partitions = ceil(
            max(row_count / ROWS_PER_TASK, lookup_bytes / TABLE_BYTES_PER_TASK)
        )
        return hot_joined_df.unionByName(
            _shuffle_hash_join(
                df.filter(~is_hot_key), lookup_df, keys, how, num_partitions
            )
        )
    num_salts = F.when(is_hot_key, _get_shuffle_partitions(df)).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_to_aggregate(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with :func:`join_per_key`, materializing it first so it is computed only once."""
    return join_per_key(df, materialize(aggregated_df), keys, how)


def flag_with_bloom_filter(
    df: DataFrame, filter_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``suspect`` column, true for all rows whose key is in ``filter_keys_df`` or is a false positive.

    The keys are broadcast as a fixed-size Bloom filter, so ``df`` is not shuffled however many there are. Beyond about
    eight million keys the false positive rate keeps climbing, so the next step must be correct for any key.
    """
    key_hash = _key_hash(df, keys)
    word_index = F.pmod(key_hash, F.lit(BLOOM_WORDS)).alias("_word")
    hash_bits = [
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _extract_six_bits(key_hash, offset)
        )
        for offset in (40, 46, 52, 58)
    ]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter_df = F.broadcast(
        filter_keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.select("*", word_index, bitmask.alias("_pattern")).join(
        bloom_filter_df, "_word", "left"
    )
    return probed_df.select(
        *df.columns, F.expr("(_bits & _pattern) <=> _pattern").alias("suspect")
    )


def apply_bloom_filter(
    df: DataFrame, filter_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by :func:`flag_with_bloom_filter`, to reduce the input to an expensive step."""
    return (
        flag_with_bloom_filter(df, filter_keys_df, keys)
        .filter("suspect")
        .drop("suspect")
    )


def _shuffle_hash_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Null-safe join over at least ``num_partitions``, with ``lookup_df`` as the build side and ``df`` streamed."""
    if num_partitions <= _min_shuffle_partitions(df):
        return null_safe_join(df, lookup_df, keys, how)
    num_partitions = max(num_partitions, _get_shuffle_partitions(df))
    # Nulls inside structs compare equal. A common key type avoids any shuffle beyond these two repartitions.
    key_schema = df.select(*keys).unionByName(lookup_df.select(*keys)).schema
    join_key = F.struct(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in key_schema
        )
    )
    build_side_df = (
        lookup_df.withColumn("_key", join_key)
        .drop(*keys)
        .repartition(num_partitions, "_key")
    )
    return (
        df.repartition(num_partitions, join_key)
        .join(build_side_df.hint("shuffle_hash"), join_key == F.col("_key"), how)
        .drop("_key")
    )


def _estimate_skew_from_sample(df: DataFrame, keys: Sequence[str]) -> _SkewStats:
    key_hash = _key_hash(df, keys)
    count = F.col("count")
    sample_df = df.select(*keys).sample(BUSY_KEY_SAMPLE, seed=0)
    counts_df = (
        sample_df.select(key_hash.alias("key"), F.spark_partition_id().alias("part"))
        .groupingSets([["key"], ["part"]], "key", "part")
        .count()
        .filter(F.isnull("key") | (count >= BUSY_KEY_ROWS * BUSY_KEY_SAMPLE))
    )
    partition_rows = F.when(F.isnull("key"), count / BUSY_KEY_SAMPLE)
    ranked_keys = F.sort_array(
        F.collect_list(F.when(F.isnotnull("key"), F.struct("count", "key"))), asc=False
    )
    top_keys = F.slice(ranked_keys["key"], 1, MAX_HOT_KEYS)
    total_rows, max_partition_rows, hot_keys = counts_df.agg(
        F.sum(partition_rows), F.max(partition_rows), top_keys
    ).first()
    return _SkewStats(total_rows or 0, max_partition_rows or 0, key_hash.isin(hot_keys))


def _estimate_skew_from_stats(
    df: DataFrame, keys: Sequence[str], daily_stats_df: DataFrame
) -> _SkewStats:
    count = F.col("count")
    counts_df = daily_stats_df.groupingSets([["_key"], ["_part"]], "_key", "_part").agg(
        F.sum(count).alias("count")
    )
    partition_rows = F.when(F.isnotnull("_part"), count)
    hot_key_entry = F.when(
        F.isnotnull("_key") & (count >= BUSY_KEY_ROWS * BUSY_KEY_SAMPLE),
        F.struct("count", "_key"),
    )
    top_keys = F.slice(
        F.sort_array(F.collect_list(hot_key_entry), asc=False)["_key"], 1, MAX_HOT_KEYS
    )
    total_rows, max_partition_rows, hot_keys = counts_df.agg(
        F.sum(partition_rows), F.max(partition_rows), top_keys
    ).first()
    return _SkewStats(
        total_rows or 0, max_partition_rows or 0, _key_hash(df, keys).isin(hot_keys)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _min_shuffle_partitions(df: DataFrame) -> int:
    """Return the minimum partition count to expect from a default shuffle, as AQE coalesces down to one per core."""
    return min(
        _get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size from plan statistics, without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _extract_six_bits(value: Column, offset: int) -> Column:
    return F.shiftrightunsigned(value, offset).bitwiseAND(63).cast("int")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``df``, since equal numbers of different types hash differently."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def _is_broadcastable(df: DataFrame) -> bool:
    return _measure_table_bytes(df) <= tables.BROADCAST_LIMIT_BYTES


def _measure_table_bytes(df: DataFrame) -> int:
    (size_bytes,) = df.agg(
        F.sum(
            _HASH_TABLE_BYTES_PER_ROW + _estimate_value_bytes(F.struct("*"), df.schema)
        )
    ).first()
    return size_bytes or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a Spark row: an eight-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("bigint")
    match data_type:
        case StructType(fields=fields):
            return sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                slot_bytes,
            )
        case ArrayType(elementType=ShortType()):
            return F.nvl(slot_bytes + 2 * F.array_size(value), slot_bytes)
        case ArrayType(elementType=element_type):
            return F.nvl(
                F.aggregate(
                    value,
                    slot_bytes,
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                ),
                slot_bytes,
            )
        case StringType() | BinaryType():
            return F.nvl(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes
