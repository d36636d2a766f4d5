"""Size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import join_to_aggregate
from tieout.sources.scratch import scratch_scope


def hash_sample(
    df: DataFrame, key: Column | str, size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows for at most ``size`` distinct ``key`` values in each group, independent of partitioning.

    Values are hashed into ``size`` buckets, and the minimum hash in each bucket is selected. Unlike a top-k, this
    doesn't shuffle all candidates to a single partition, and frequent values are no more likely to be sampled.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(key))
    buckets = hashed_df.groupBy(
        *per, F.pmod("_draw", F.lit(max(size, 1))).alias("_slot")
    )
    min_hashes_df = (
        buckets.agg(F.min("_draw").alias("_draw"))
        .filter(F.col("_slot") < size)
        .drop("_slot")
    )
    return join_to_aggregate(
        hashed_df, min_hashes_df, [*per, "_draw"], "left_semi"
    ).drop("_draw")


def collect_sample(df: DataFrame, size: int) -> list[str]:
    """Collect at most ``size`` distinct values from a single-column DataFrame. The caller must bound their length."""
    with scratch_scope():
        return sorted(
            text
            for (text,) in hash_sample(df, df.columns[0], size).distinct().collect()
        )
