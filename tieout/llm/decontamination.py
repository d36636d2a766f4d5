"""Find benchmark items inside documents using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that fully contains it.
As in Zhu et al., "LSH Ensemble" (2016), the sets are therefore partitioned by size, and each partition converts the
containment threshold into its own Jaccard threshold. For a partition of items with up to ``n`` shingles, documents
are split into passages of ``2n`` shingles with 50% overlap. A copied item then falls within a single passage, so
the required similarity is independent of document length.

Items that are too short to form a shingle, or that use a script without word delimiters, are matched exactly in
separate partitions.

The items are the queries. They are indexed in bounded-size blocks, and each block is broadcast for one scan of
the corpus to avoid shuffling the documents.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    HashSet,
    Lists,
    odd_multipliers,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    find_runs,
)
from tieout.llm.tasks import doc_id, map_chunks, sanitize_text
from tieout.llm.tokens import (
    UNSPACED_SCRIPT_PATTERN,
    tokenize_alphanumeric,
    slices_to_binary_column,
    hash_windows,
    tokenize_multilingual,
)
from tieout.sources.scratch import materialize

# Target size of an item block, including both texts and signatures.
ITEM_BLOCK_BYTES = 16 * 2**20
_SIGNATURE_BYTES = 2048


def find_contained_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``docs_df`` requires ``doc_id`` and ``text``; ``items_df`` requires ``item_id`` and ``text``. Words are lowercased
    alphanumeric runs. A passage exactly at the threshold is found with probability ``recall``, and a complete copy of
    an item almost always. Returns ``doc_id``, ``item_id`` and ``containment``, the exact fraction of the item's
    distinct shingles present in the whole document.

    An item with fewer than ``shingle_words`` words has a containment of 1 in documents that contain all its words
    consecutively. The same applies to items of any length in a script without spaces, where each character is a word.

    Texts that are null or have no words match nothing, in either input. Items are deduplicated, and each row of
    ``docs_df`` is searched independently. Null ids are preserved. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must be between 0 and 1")
    texts_df = docs_df.select(doc_id(), sanitize_text())
    items_df = materialize(
        items_df.select(
            F.col("item_id").cast("bigint").alias("item_id"), sanitize_text()
        ).distinct()
    )
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length("text") + _SIGNATURE_BYTES)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / ITEM_BLOCK_BYTES)

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = docs_df.sparkSession.sparkContext.broadcast(
            ItemIndex(block_items, threshold, shingle_words, recall)
        )
        schema = "doc_id long, item_id long, containment double"
        matches_df = materialize(
            map_chunks(texts_df, lambda batch: index.value.search(batch), schema)
        )
        index.destroy()
        return matches_df

    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


def summarize_contamination(
    docs_df: DataFrame, items_df: DataFrame, **search_options: float
) -> DataFrame:
    """Summarize :func:`find_contained_items` per row of ``docs_df``, using the same parameters and matching rules.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the best match, with
    ties broken by the smallest id. A clean document has a null ``item_id`` and a containment of 0. Rows with a null
    ``doc_id`` are indistinguishable, so all of them are flagged as contaminated if any one is.
    """
    pairs_df = (
        find_contained_items(docs_df, items_df, **search_options)
        .distinct()
        .withColumnRenamed("doc_id", "found_in")
    )
    best_match = F.min(F.struct(-F.col("containment"), "item_id", "containment")).alias(
        "best"
    )
    summary_df = pairs_df.groupBy("found_in").agg(
        F.count("*").alias("n_items"), best_match
    )
    joined_df = docs_df.select(doc_id()).join(
        summary_df, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.containment", F.lit(0.0)).alias("containment"),
    )


def with_excerpts(
    items_df: DataFrame, passage_words: int = 13, shingle_words: int = 5
) -> DataFrame:
    """Return each item's ``item_id`` and ``text``, with additional rows for its lines and passages.

    Searching for these excerpts finds documents that contain only a small part of an item. Passages have
    ``passage_words`` words, overlap by 50% and cover the whole item. A line with fewer than ``shingle_words`` words,
    such as "Yes.", is too generic to identify its item. It appears only within passages, unless it has at least
    ``passage_words`` characters in a script without spaces.
    """
    texts_df = items_df.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitize_text()
    )
    return map_chunks(
        texts_df,
        lambda batch: _extract_excerpts(batch, passage_words, shingle_words),
        "item_id long, text string",
    )


@dataclass(frozen=True)
class _SizePartition:
    """An LSH index of similarly sized items, bucketed by each of their MinHash values."""

    stride: int
    bands: int
    buckets: HashSet
    bucket_starts: np.ndarray
    bucket_sizes: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, shingle_sets: Lists, threshold: float, recall: float
    ) -> "_SizePartition":
        min_size = int(shingle_sets.counts.min())
        max_size = int(shingle_sets.counts.max())
        min_jaccard = threshold * min_size / (2 * max_size + (1 - threshold) * min_size)
        num_bands = math.ceil(math.log1p(-recall) / math.log1p(-min_jaccard))
        keys = _compute_minhashes(
            shingle_sets.values, counts_to_offsets(shingle_sets.counts)[:-1], num_bands
        ).ravel()
        order = np.argsort(keys)
        return cls(
            max_size,
            num_bands,
            HashSet(keys),
            *find_runs(keys[order]),
            np.tile(items, num_bands)[order]
        )

    def probe(self, documents: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document, bucket) pairs where a passage hashes to the bucket, sorted by document."""
        segment_counts = -(-documents.counts // self.stride)
        doc_indices = counts_to_parent_indices(segment_counts)
        starts = counts_to_offsets(documents.counts)[
            doc_indices
        ] + self.stride * concat_ranges(0, segment_counts)
        next_segments = np.minimum(
            np.arange(len(doc_indices)) + 1,
            counts_to_offsets(segment_counts)[doc_indices + 1] - 1,
        )
        pairs = []
        for multiplier in odd_multipliers(self.bands):
            minhashes = np.minimum.reduceat(documents.values * multiplier, starts)
            passage_indices, bucket_indices = self.buckets.find(
                np.minimum(minhashes, minhashes[next_segments])
            )
            pairs.append(
                doc_indices[passage_indices] * len(self.bucket_sizes) + bucket_indices
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.bucket_sizes))

    def items_in(self, buckets: np.ndarray) -> np.ndarray:
        return np.unique(
            self.items[
                concat_ranges(self.bucket_starts[buckets], self.bucket_sizes[buckets])
            ]
        )


@dataclass(frozen=True)
class _ExactPartition:
    """Items that require an exact match, bucketed by their first ``width`` words."""

    width: int
    openings: HashSet
    buckets: list[list[tuple[int, bytes]]]

    @classmethod
    def of(cls, items: np.ndarray, words: Lists, width: int) -> "_ExactPartition":
        window_hashes = hash_windows(words, width)
        keys = window_hashes.values[counts_to_offsets(window_hashes.counts)[:-1]]
        prefixes = HashSet(keys)
        sequences = np.split(words.values, counts_to_offsets(words.counts)[1:-1])
        buckets = [[] for _ in prefixes.members]
        for bucket, item, sequence in zip(
            prefixes.find(keys)[1], items.tolist(), sequences
        ):
            buckets[bucket].append((item, sequence.tobytes()))
        return cls(width, prefixes, buckets)

    def matches(self, documents: Lists) -> Iterator[tuple[int, int]]:
        """Yield the distinct (document, item) pairs where the document contains the item's words consecutively."""
        window_hashes = hash_windows(documents, self.width)
        offsets = counts_to_offsets(documents.counts)
        positions, buckets = self.openings.find(window_hashes.values)
        doc_indices = counts_to_parent_indices(window_hashes.counts)[positions]
        for start, count in zip(*find_runs(doc_indices)):
            row = int(doc_indices[start])
            document = documents.values[offsets[row] : offsets[row + 1]].tobytes()
            for bucket in np.unique(buckets[start : start + count]):
                yield from (
                    (row, item)
                    for item, sequence in self.buckets[bucket]
                    if sequence in document
                )


class ItemIndex:
    """Index of one item block: shingle sets, a MinHash table per power-of-two size class, and exact-match tables."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, recall: float
    ) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._sets = _deduplicate_lists(self._shingles(items["text"].combine_chunks()))
        self._offsets = counts_to_offsets(self._sets.counts)
        self._known = HashSet(self._sets.values)
        size_class = np.frexp(self._sets.counts)[1]
        size_groups = (
            np.flatnonzero(size_class == bits)
            for bits in np.unique(size_class[size_class > 0])
        )
        self._partitions = [
            _SizePartition.of(rows, self._sets.take(rows), threshold, recall)
            for rows in size_groups
        ]
        self._exact = _build_exact_partitions(
            items["text"].combine_chunks(), self._sets.counts == 0, shingle_words
        )

    def search(self, batch: pa.RecordBatch) -> Sequence:
        documents = self._without_strangers(self._shingles(batch["text"]))
        offsets = counts_to_offsets(documents.counts)
        scores = {}
        for partition in self._partitions:
            doc_indices, buckets = partition.probe(documents)
            for start, count in zip(*find_runs(doc_indices)):
                row, candidates = doc_indices[start], partition.items_in(
                    buckets[start : start + count]
                )
                containment = self._containment(
                    candidates, documents.values[offsets[row] : offsets[row + 1]]
                )
                is_match = containment >= self._threshold
                scores |= {
                    (row, item): score
                    for item, score in zip(candidates[is_match], containment[is_match])
                }
        if self._exact:
            words = tokenize_multilingual(batch["text"]).hashes()
            scores |= {
                pair: 1.0
                for partition in self._exact
                for pair in partition.matches(words)
            }
        rows, items = np.array(list(scores), int).reshape(-1, 2).T
        return batch["doc_id"].take(rows), self._ids.take(items), list(scores.values())

    def _without_strangers(self, documents: Lists) -> Lists:
        """Empty the documents that share no shingle with any item. They can't match, so they need no signatures."""
        doc_indices = counts_to_parent_indices(documents.counts)
        has_overlap = np.zeros(len(documents.counts), bool)
        has_overlap[doc_indices[self._known.holds(documents.values)]] = True
        return Lists(
            documents.values[has_overlap[doc_indices]], documents.counts * has_overlap
        )

    def _containment(self, items: np.ndarray, document: np.ndarray) -> np.ndarray:
        sizes = self._sets.counts[items]
        is_present = HashSet(document).holds(
            self._sets.values[concat_ranges(self._offsets[items], sizes)]
        )
        return np.bincount(counts_to_parent_indices(sizes), is_present) / sizes

    def _shingles(self, texts: pa.Array) -> Lists:
        return hash_windows(tokenize_alphanumeric(texts).hashes(), self._shingle_words)


def _build_exact_partitions(
    texts: pa.Array, is_too_short: np.ndarray, shingle_words: int
) -> list[_ExactPartition]:
    words = tokenize_multilingual(texts).hashes()
    is_unspaced = pc.match_substring_regex(texts, UNSPACED_SCRIPT_PATTERN)
    widths = np.minimum(words.counts, shingle_words) * (
        is_too_short | is_unspaced.to_numpy(zero_copy_only=False)
    )
    rows_by_width = {
        width: np.flatnonzero(widths == width)
        for width in np.unique(widths[widths > 0]).tolist()
    }
    return [
        _ExactPartition.of(rows, words.take(rows), width)
        for width, rows in rows_by_width.items()
    ]


def _extract_excerpts(
    items: pa.RecordBatch, passage_words: int, shingle_words: int
) -> Sequence:
    lines_by_item = pc.split_pattern(items["text"], "\n")
    lines = lines_by_item.flatten()
    line_parents = lines_by_item.value_parent_indices().to_numpy()
    is_long_enough = (tokenize_alphanumeric(lines).counts >= shingle_words) | (
        tokenize_multilingual(lines).counts >= passage_words
    )

    words = tokenize_alphanumeric(items["text"])
    stride = max(passage_words // 2, 1)
    last_start = words.counts - passage_words
    counts = np.where(last_start > 0, 1 - (-last_start // stride), 0)
    passage_parents = counts_to_parent_indices(counts)
    first_word = counts_to_offsets(words.counts)[passage_parents] + np.minimum(
        stride * concat_ranges(0, counts), last_start[passage_parents]
    )
    passages = slices_to_binary_column(
        words.data, words.starts[first_word], words.ends[first_word + passage_words - 1]
    )

    ids = items["item_id"].take(
        np.concatenate(
            [np.arange(len(items)), line_parents[is_long_enough], passage_parents]
        )
    )
    return ids, pa.concat_arrays(
        [items["text"], lines.filter(is_long_enough), passages.cast(lines.type)]
    )


def _compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, num_bands: int
) -> np.ndarray:
    return np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in odd_multipliers(num_bands)
        ]
    )


def _deduplicate_lists(lists: Lists) -> Lists:
    parent_indices = counts_to_parent_indices(lists.counts)
    values = lists.values[np.lexsort((lists.values, parent_indices))]
    is_first = mark_run_starts(parent_indices, values)
    return Lists(
        values[is_first],
        np.bincount(parent_indices[is_first], minlength=len(lists.counts)),
    )
