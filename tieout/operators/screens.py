"""Low-cost screening checks based on sketches and hashes."""

from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null, total
from tieout.functions.dates import is_in_dates
from tieout.operators.breaks import compute_item_balances
from tieout.operators.entries import SIDES, SOURCE, TARGET, on_side, build_side_entries
from tieout.operators.joins import broadcast_days
from tieout.operators.periods import roll_up
from tieout.sales import DATE_COLUMN, ITEM_KEYS, KEYS, MEASURES, has_keys
from tieout.sources import tables
from tieout.sources.scratch import materialize
from tieout.sources.stored import StoredTable
from tieout.sources.tables import create_lookup_df

# Memory overhead of a KeySummary bucket, excluding its fingerprints.
_BUCKET_BYTES = 64


def estimate_order_coverage(entries_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct orders per side by day, month and overall, merging one HyperLogLog sketch per day and side.

    The standard error is about 1 / sqrt(2 ** precision): under 1% by default.
    """
    sketches = (
        F.hll_sketch_agg(F.when(on_side(side), F.col("order_id")), precision).alias(
            side
        )
        for side in SIDES
    )
    daily_sketches = (
        entries_df.filter(F.isnotnull("order_id")).groupBy(DATE_COLUMN).agg(*sketches)
    )
    periods = roll_up(
        daily_sketches,
        ("day", "month"),
        *(F.hll_union_agg(side).alias(side) for side in SIDES),
    )
    return periods.withColumn("either", F.hll_union(*SIDES)).select(
        "grain",
        "period_start",
        *(
            F.hll_sketch_estimate(name).alias(f"{name}_orders")
            for name in (*SIDES, "either")
        ),
    )


def estimate_variance_quantiles(
    entries_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly quantiles of nonzero absolute item revenue variances, with rank error at most 1 / accuracy."""
    percentiles = (50, 90, 99)
    abs_variances = (
        compute_item_balances(entries_df)
        .select(DATE_COLUMN, F.abs("revenue_variance").alias("gap"))
        .filter("gap > 0")
    )
    quantiles = F.percentile_approx(
        "gap", [percent / 100 for percent in percentiles], accuracy
    )
    return abs_variances.groupBy(
        F.trunc(DATE_COLUMN, "month").alias("month_start")
    ).agg(
        F.count("*").alias("gap_count"),
        *(
            quantiles[i].alias(f"p{percent}_gap")
            for i, percent in enumerate(percentiles)
        ),
        F.max("gap").alias("max_gap"),
    )


def fingerprint_days(entries_df: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of item keys and sums per day and side, excluding items that net to zero.

    Item hashes are combined with XOR, so the result is independent of row order and partitioning. This detects
    accidental changes, not deliberate tampering.
    """
    item_counts, fingerprints = [], []
    for side in SIDES:
        sums = [F.col(f"{side}_{name}") for name in MEASURES]
        is_nonzero = (sums[0] != 0) | (sums[1] != 0)
        # xxhash64 skips nulls, so include an explicit null flag for each key.
        hash_inputs = [*KEYS, *map(F.isnull, KEYS), *sums]
        hashes = (
            zero_if_null(
                F.bit_xor(F.when(is_nonzero, F.xxhash64(F.lit(salt), *hash_inputs)))
            )
            for salt in (1, 2)
        )
        item_counts.append(F.count_if(is_nonzero).alias(f"{side}_items"))
        fingerprints.append(
            F.format_string("%016x%016x", *hashes).alias(f"{side}_print")
        )
    daily_df = (
        compute_item_balances(entries_df)
        .groupBy(DATE_COLUMN)
        .agg(*item_counts, *fingerprints)
    )
    return daily_df.withColumn("same_content", F.expr("source_print = target_print"))


class KeySummary:
    """A stored membership filter of target keys (about two bytes each), for screening extracts without a table scan.

    Each day's keys are hashed into buckets of 16-bit fingerprints. A key whose fingerprint is absent is definitely
    missing. About one missing key in a thousand goes undetected because of a fingerprint collision.
    """

    KEYS_PER_BUCKET = 64

    def __init__(self, spark: SparkSession, store: str) -> None:
        self._table = StoredTable(spark, store)

    def build(self, target: DataFrame) -> None:
        target_entries = build_side_entries(target, TARGET).filter(has_keys())
        bucket_counts = target_entries.groupBy(DATE_COLUMN).agg(
            F.ceil(F.count("*") / self.KEYS_PER_BUCKET).alias("buckets")
        )
        hashed = target_entries.join(
            broadcast_days(bucket_counts), DATE_COLUMN
        ).withColumns(_bucket_and_fingerprint())
        self._table.replace(
            hashed.groupBy(DATE_COLUMN, "buckets", "bucket").agg(
                F.collect_set("mark").alias("marks")
            )
        )

    def missing(self, source: DataFrame) -> DataFrame:
        """Return the source keys that the summary proves are missing from the target, with their revenue.

        The summary is broadcast in size-limited batches of days, so only the missing rows are shuffled. Days too
        large to broadcast are pre-aggregated by item, so their raw rows aren't shuffled either.
        """
        summary = self._table.read()
        source_entries = build_side_entries(source, SOURCE).filter(has_keys())
        size_bytes = F.sum(_BUCKET_BYTES + 2 * F.array_size("marks"))
        daily_stats = sorted(
            summary.groupBy(DATE_COLUMN, "buckets").agg(size_bytes).collect()
        )
        bucket_counts = create_lookup_df(
            source.sparkSession,
            [row[:2] for row in daily_stats],
            f"{DATE_COLUMN} date, buckets bigint",
        )
        batches, oversized_days = _plan_broadcast_batches(
            {day: size_bytes for day, _, size_bytes in daily_stats}
        )

        def find_unmatched(df: DataFrame, fingerprints: DataFrame) -> DataFrame:
            hashed = df.join(bucket_counts, DATE_COLUMN, "left").withColumns(
                _bucket_and_fingerprint()
            )
            joined = hashed.join(
                fingerprints.drop("buckets"), [DATE_COLUMN, "bucket"], "left"
            )
            return joined.filter(
                "marks IS NULL OR NOT array_contains(marks, mark)"
            ).select(df.columns)

        def sum_by_item(df: DataFrame) -> DataFrame:
            return df.groupBy(*ITEM_KEYS).agg(total("revenue").alias("source_revenue"))

        def find_missing_in_batch(date_filter: Column) -> DataFrame:
            return sum_by_item(
                find_unmatched(
                    source_entries.filter(date_filter),
                    F.broadcast(summary.filter(date_filter)),
                )
            )

        # Earlier batches are materialized sequentially. The last one also covers days missing from the summary.
        missing_dfs = [
            materialize(find_missing_in_batch(is_in_dates(DATE_COLUMN, batch)))
            for batch in batches[:-1]
        ]
        missing_dfs.append(
            find_missing_in_batch(
                ~is_in_dates(DATE_COLUMN, chain(oversized_days, *batches[:-1]))
            )
        )
        is_oversized = is_in_dates(DATE_COLUMN, oversized_days)
        return reduce(
            DataFrame.unionByName,
            missing_dfs,
            find_unmatched(
                sum_by_item(source_entries.filter(is_oversized)),
                summary.filter(is_oversized),
            ),
        )


def _plan_broadcast_batches(
    bytes_by_day: dict[date, int],
) -> tuple[list[list[date]], list[date]]:
    """Return batches of consecutive days within the broadcast limit, and the days that exceed it on their own."""
    batches = []
    oversized_days = []
    remaining_bytes = 0
    for day, size_bytes in bytes_by_day.items():
        if size_bytes > tables.BROADCAST_LIMIT_BYTES:
            oversized_days.append(day)
            continue
        if size_bytes > remaining_bytes:
            batches.append([])
            remaining_bytes = tables.BROADCAST_LIMIT_BYTES
        batches[-1].append(day)
        remaining_bytes -= size_bytes
    return batches, oversized_days


def _bucket_and_fingerprint() -> dict[str, Column]:
    """Return the bucket and 16-bit fingerprint expressions for a key.

    Days missing from the summary have no bucket count, so the full hash is used as the bucket to avoid skew.
    """
    key_hash = F.xxhash64(F.col("order_id").cast("bigint"), "product_id")
    return {
        "bucket": F.coalesce(F.pmod(key_hash, F.col("buckets")), key_hash),
        "mark": F.shiftright(key_hash, 48).cast("smallint"),
    }
