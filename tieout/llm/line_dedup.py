"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are first reduced to their earliest occurrence. MinHash signatures are computed over the character
shingles of the distinct lines, and lines that collide in an LSH band become candidates. Candidates are verified by
exact Jaccard similarity, and a distributed union-find groups the matches into connected components.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.count_min import KeyTest, scan_for_repeats
from tieout.llm.minhash import compute_band_keys
from tieout.llm.tasks import doc_id, run_steps, sanitize_text
from tieout.llm.tokens import character_shingles
from tieout.llm.verification import Similarity
from tieout.operators.joins import join_to_aggregate
from tieout.sources.scratch import materialize

MAX_SIGNATURE_LENGTH = 256


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_characters: int = 5,
    recall: float = 0.995,
    carry: Sequence[str] = (),
    drop_blank: bool = False,
) -> DataFrame:
    """Remove every line that is directly or transitively similar to an earlier line in the corpus.

    ``docs`` requires ``doc_id`` and ``text``. Lines are split on line feeds and ordered by ``doc_id``, then line
    number. Two lines are similar if their shingle sets have a Jaccard similarity of at least ``threshold``; a line
    shorter than a shingle only matches exact duplicates. Pairs at the threshold are found with probability
    ``recall``, more similar pairs with higher probability, and exact duplicates always. Dissimilar lines are never
    linked directly.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``, ``text`` (the retained lines) and the
    passthrough columns in ``carry``. With ``drop_blank``, documents left with only whitespace are dropped.

    Blank lines are always retained. A null text has no lines and stays null. Rows with the same id are duplicates
    of one document. Rows with a null id are excluded from deduplication and keep their text. Other columns are
    ignored, and empty input produces empty output.
    """
    similarity = Similarity(
        partial(character_shingles, width=shingle_characters), threshold
    )
    n_bands, rows_per_band = choose_lsh_params(threshold, recall)
    text = F.when(F.col("text").isNotNull(), sanitize_text()).alias("text")
    texts = docs.select(doc_id(), text).dropna()
    lines_to_keep = run_steps(
        docs.sparkSession,
        lambda: _select_lines_to_keep(texts, similarity, n_bands, rows_per_band),
    )

    joined = docs.select(
        doc_id(), text, F.struct(F.lit(0), *carry).alias("carried")
    ).join(lines_to_keep, "doc_id", "left")
    if drop_blank:
        joined = joined.filter(
            F.col("kept").isNotNull()
            | (F.col("doc_id").isNull() & ~_is_blank(F.col("text")))
        )
    lines = F.col("lines")
    exempt_indices = F.transform(
        lines,
        lambda line, index: F.when(_is_blank(line) | F.col("doc_id").isNull(), index),
    )
    retained_indices = F.sort_array(
        F.array_union(F.array_compact(exempt_indices), F.coalesce("kept", F.array()))
    )
    annotated = joined.withColumn("lines", F.split("text", "\n")).withColumn(
        "staying", retained_indices
    )
    return annotated.select(
        "doc_id",
        _count(lines).alias("n_lines"),
        (_count(lines) - _count(F.col("staying"))).alias("n_removed"),
        F.array_join(
            F.transform("staying", lambda index: F.get(lines, index)), "\n"
        ).alias("text"),
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def choose_lsh_params(threshold: float, recall: float) -> tuple[int, int]:
    """Return the most selective ``(bands, rows per band)`` that achieves ``recall`` at ``threshold``."""
    if not 0 < recall < 1:
        raise ValueError("recall must be between 0 and 1")

    def count_required_bands(rows_per_band: int) -> int:
        return math.ceil(
            math.log1p(-recall) / math.log1p(-min(threshold**rows_per_band, recall))
        )

    rows_per_band = max(
        (
            rows
            for rows in range(1, 17)
            if rows * count_required_bands(rows) <= MAX_SIGNATURE_LENGTH
        ),
        default=1,
    )
    return count_required_bands(rows_per_band), rows_per_band


def _select_lines_to_keep(
    texts: DataFrame, similarity: Similarity, n_bands: int, rows_per_band: int
) -> DataFrame:
    """Return, per ``doc_id``, the indices of the lines that come first in their connected component."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    first_position = F.min(F.struct("doc_id", "number")).alias("place")
    distinct_lines = (
        lines.filter(~_is_blank(F.col("text"))).groupBy("text").agg(first_position)
    )
    distinct_lines = materialize(
        distinct_lines.withColumn("id", F.monotonically_increasing_id())
    )

    candidates = materialize(
        _candidates(distinct_lines, similarity, n_bands, rows_per_band)
    )
    candidate_texts = join_to_aggregate(
        distinct_lines.select("id", "text"),
        candidates.select("id").distinct(),
        ["id"],
        "left_semi",
    )
    positions = distinct_lines.select("id", "place").join(
        similarity.connect(candidates, candidate_texts), "id", "left"
    )
    first_occurrences = (
        positions.groupBy(F.coalesce("component", "id"))
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    return first_occurrences.groupBy("doc_id").agg(
        F.collect_list("number").alias("kept")
    )


def _candidates(
    lines: DataFrame, similarity: Similarity, n_bands: int, rows_per_band: int
) -> DataFrame:
    """Return candidate groups of lines that share an LSH bucket.

    Similar lines collide in many bands. Buckets with the same minimum-rank line are merged into one group, so each
    text is shuffled to a few groups rather than once per band.
    """

    def compute_keys(batch: pa.RecordBatch) -> np.ndarray:
        return compute_band_keys(
            similarity.shingles_of(batch["text"]), n_bands, rows_per_band
        ).ravel()

    def find_shared_bands(batch: pa.RecordBatch, may_repeat: KeyTest) -> Sequence:
        keys = compute_keys(batch)
        indices = np.flatnonzero(may_repeat(keys))
        return (
            keys[indices].view(np.int64),
            batch["id"].take(indices // n_bands),
            batch["rank"].take(indices // n_bands),
        )

    ranked = lines.select("id", "text", F.xxhash64("text").alias("rank"))
    band_keys = scan_for_repeats(
        ranked,
        compute_keys,
        find_shared_bands,
        "band long, id long, rank long",
        keys_per_row=n_bands,
    )
    band_keys = materialize(band_keys)
    buckets = band_keys.groupBy("band").agg(
        F.min("rank").alias("group"), F.count("*").alias("size")
    )
    return (
        join_to_aggregate(
            band_keys, buckets.filter(F.col("size") > 1).drop("size"), ["band"]
        )
        .select("group", "id")
        .distinct()
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"(?U)\S")


def _count(values: Column) -> Column:
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")
