"""Mix the sources of a corpus to target weights by Poisson resampling."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.tasks import map_chunks
from tieout.operators.joins import join_per_key, null_safe_join
from tieout.sources.scratch import materialize
from tieout.sources.tables import create_lookup_df

type Weights = Mapping[str | None, float]

ADDED_COLUMNS = ("target_weight", "rate", "n_copies", "copy", "shuffle_key")

# If a source's sampling rate exceeds this, replication of a single document is split across tasks.
COPIES_PER_TASK = 1024


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source matches its target weight in expectation, and shuffle the result.

    ``docs`` requires ``doc_id``, ``source`` and, unless ``size`` is given, ``text``. A source's share is measured by
    ``size``, which defaults to character count. ``weights`` are relative, and omitted sources get zero weight. By
    default, a source's weight is its size to the power ``1 / temperature``, which upsamples small sources. The
    expected output size is ``epochs`` times the input size.

    A source's ``rate`` is its target size divided by its actual size. Each document's copy count is Poisson
    distributed with that mean, sampled by inverse CDF from a hash of its id and ``seed``. The result is therefore
    independent of partitioning and retries.

    Returns the columns of ``docs`` plus ``target_weight``, ``rate``, ``n_copies``, ``copy`` (0-based) and
    ``shuffle_key``, sorted by that key. These replace input columns with the same names.

    A null source is treated as a regular source. Null or negative sizes count as 0, and a source of size 0 gets no
    copies. Weights of absent sources are redistributed among the others. Duplicate rows are replicated identically,
    and rows with a null id are sampled by a hash of their size and source. Empty input produces empty output.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and weights and epochs finite and not negative"
        )
    passthrough_columns = [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
        if name.lower() not in ADDED_COLUMNS
    ]
    doc_size = F.greatest(
        (F.length("text") if size is None else size).cast("bigint"), F.lit(0)
    )
    source = F.col("source").cast("string")
    doc_hash = F.when(F.col("doc_id").isNull(), F.xxhash64(source, doc_size)).otherwise(
        F.xxhash64("doc_id")
    )
    rows = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        source.alias("source"),
        doc_size.alias("size"),
        F.xxhash64(doc_hash, F.lit(seed)).alias("draw"),
    )

    rates = _compute_sampling_rates(
        materialize(rows.groupBy("source").agg(F.sum("size").alias("size"))),
        weights,
        temperature,
        epochs,
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    n_copies = F.col("fewest") + F.array_size(
        F.filter("cumulative", lambda cdf_value: cdf_value < uniform)
    )
    rows_with_counts = join_per_key(rows, rates, ["source"]).withColumn(
        "n_copies", n_copies
    )
    copies = _replicate(
        rows_with_counts,
        spread=not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty(),
    )
    keyed = copies.withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    return keyed.select("row.*", *ADDED_COLUMNS).orderBy("shuffle_key")


def poisson_table(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count.

    The truncated tails are less probable than the smallest uniform sample. Log ratios avoid underflow for large
    means.
    """
    if mean <= 0:
        return 0, np.ones(1)
    half_width = 9 * math.sqrt(mean) + 20
    min_count = max(math.floor(mean - half_width), 0)
    log_weights = np.cumsum(
        np.append(
            0, np.log(mean / np.arange(min_count + 1, math.ceil(mean + half_width)))
        )
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count, cumulative / cumulative[-1]


def _compute_sampling_rates(
    source_sizes: DataFrame, weights: Weights | None, temperature: float, epochs: float
) -> DataFrame:
    source_sizes = source_sizes.filter(F.col("size") > 0)
    total_size, max_size = source_sizes.agg(F.sum("size"), F.max("size")).first()
    if weights is None:
        weighted = source_sizes.withColumn(
            "weight", F.pow(F.col("size") / (max_size or 1), 1 / temperature)
        )
    else:
        positive_weights = [
            (source, float(weight)) for source, weight in weights.items() if weight > 0
        ]
        weight_lookup = create_lookup_df(
            source_sizes.sparkSession, positive_weights, "source string, weight double"
        )
        weighted = null_safe_join(source_sizes, weight_lookup, ["source"])
    target_weight = F.col("weight") / (weighted.agg(F.sum("weight")).first()[0] or 1)
    rate = target_weight * float(epochs * (total_size or 0)) / F.col("size")
    schema = "source string, target_weight double, rate double, fewest long, cumulative array<double>"
    rates = weighted.select(
        "source", target_weight.alias("target_weight"), rate.alias("rate")
    )
    return materialize(map_chunks(rates, _add_poisson_tables, schema))


def _add_poisson_tables(rates: pa.RecordBatch) -> Sequence:
    return *rates.columns, *zip(*map(poisson_table, rates["rate"].to_pylist()))


def _replicate(df: DataFrame, spread: bool) -> DataFrame:
    last_index = F.col("n_copies") - 1
    chunk_starts = F.when(
        last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_TASK))
    )
    chunks = df.withColumn("first", F.explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "draw",
            "first",
        )
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(
                "first", F.least(F.col("first") + COPIES_PER_TASK - 1, last_index)
            )
        ),
    )
