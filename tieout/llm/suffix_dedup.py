"""Deduplicate byte strings using a suffix array sorted only on the first ``threshold`` bytes.

Two suffixes that share their first ``threshold`` bytes start with the same window. After a most-significant-digit
(MSD) radix sort to that depth, the groups of tied suffixes are therefore exactly the repeated windows.

The full array is never materialised. Suffixes are partitioned by their window's anchor (minimizer), which equal
windows share, and each task sorts its own partition. A suffix whose anchor occurs only once in the corpus cannot
be a duplicate, so it is filtered out before the shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    counts_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
    sliding_minima,
)
from tieout.llm.count_min import KeyTest, scan_for_repeats
from tieout.llm.tasks import doc_id, map_chunks, numbers, run_steps
from tieout.llm.tokens import (
    to_byte_lists,
    sliding_uint64,
    hash_slices,
    slices_to_binary_column,
    window_start_mask,
)
from tieout.llm.window_runs import (
    MAX_RUN_LENGTH,
    RUNS_SCHEMA,
    SPAN_LIST_TYPE,
    MergedSpans,
    remove_byte_ranges,
    find_repeated_spans,
    repeat_flags_to_spans,
)

DIGIT_BYTES = 8
_WINDOWS_AT_ONCE = 2**15
_SUFFIXES_AT_ONCE = 2**17


def remove_repeated_bytes(docs: DataFrame, threshold: int = 100) -> DataFrame:
    """Remove every substring of ``threshold`` bytes that also occurs earlier in the corpus.

    ``docs`` requires ``doc_id`` and ``text``, which is read as UTF-8. Earlier means in a document with a smaller ID,
    or at a smaller offset in the same document. Occurrences may overlap but never span documents, and are matched
    against the original input. The result is exact: hashes only route the suffixes, and the actual bytes are compared.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte
    ranges, end exclusive) and ``kept`` (the remaining bytes; binary, because a span may split a multibyte character).

    Null text is treated as empty. Rows with the same ID are treated as copies of one document and are not
    deduplicated against each other. Rows with a null ID are excluded from matching and keep their text. Other
    columns are ignored, and empty input gives empty output.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    texts_df = docs.select(doc_id(), F.col("text").cast("binary").alias("text"))
    spans_df = run_steps(
        docs.sparkSession, lambda: _find_duplicate_spans(texts_df.dropna(), threshold)
    )
    schema = f"doc_id long, n_bytes long, n_removed long, spans {SPAN_LIST_TYPE}, kept binary"
    return map_chunks(texts_df.join(spans_df, "doc_id", "left"), _remove_spans, schema)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes using a stable MSD radix sort.

    Returns the sort order and a mask marking the start of each group of equal suffixes. Each pass reads the next
    digit of the suffixes that are still tied, and reorders only the groups in which that digit differs.
    """
    limbs = sliding_uint64(data)
    order = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    tied, positions, group_ids = (
        order.copy(),
        starts.copy(),
        np.zeros(len(starts), np.int64),
    )
    for offset in range(0, depth, DIGIT_BYTES):
        digits = limbs[offset:][positions] << 8 * max(offset + DIGIT_BYTES - depth, 0)
        differs = (digits[1:] != digits[:-1]) & (group_ids[1:] == group_ids[:-1])
        groups_to_split = np.unique(group_ids[1:][differs])
        group_starts = np.searchsorted(group_ids, groups_to_split)
        indices = concat_ranges(
            group_starts,
            np.searchsorted(group_ids, groups_to_split, "right") - group_starts,
        )
        sorted_indices = indices[
            np.lexsort((digits[indices].byteswap(), group_ids[indices]))
        ]
        order[tied[indices]], positions[indices] = (
            order[tied[sorted_indices]],
            positions[sorted_indices],
        )
        new_starts, new_sizes = find_runs(group_ids[indices], digits[sorted_indices])
        is_group_start[tied[indices[new_starts]]] = True
        group_ids[indices] = np.repeat(tied[indices[new_starts]], new_sizes)
        singletons = indices[new_starts[new_sizes == 1]]
        if 8 * len(singletons) > len(tied):
            tied, positions, group_ids = (
                np.delete(column, singletons) for column in (tied, positions, group_ids)
            )
    return order, is_group_start


def _find_duplicate_spans(texts_df: DataFrame, threshold: int) -> DataFrame:
    runs = scan_for_repeats(
        texts_df,
        lambda piece: _find_anchor_runs(to_byte_lists(piece["text"]), threshold)[0],
        partial(_extract_candidate_runs, threshold=threshold),
        RUNS_SCHEMA,
        keys_per_byte=2 / (threshold - _choose_anchor_length(threshold) + 2),
    )
    tokens = F.col("tokens")
    window_starts = F.sequence(F.lit(1), F.length(tokens) - threshold + 1)
    windows = F.transform(
        window_starts, lambda start: F.substring(tokens, start, threshold)
    )
    kernel = partial(_find_later_occurrences, threshold=threshold)
    return find_repeated_spans(
        runs, threshold, kernel, windows, lambda occurrence, first: occurrence > first
    )


def _choose_anchor_length(threshold: int) -> int:
    """Choose a length that makes anchors long enough to be rare, but short enough to be shared by many windows."""
    return min(threshold, max(threshold // 3, DIGIT_BYTES))


def _find_anchor_runs(
    texts: Lists, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, first window offset and window count of each anchor occurrence."""
    anchor_length = _choose_anchor_length(threshold)
    n_candidates = threshold - anchor_length + 1
    limbs = sliding_uint64(texts.values)
    is_window_start = window_start_mask(texts.counts, threshold)
    multiplier = GOLDEN_GAMMA << np.uint64(8 * max(DIGIT_BYTES - anchor_length, 0))
    positions = np.arange(_WINDOWS_AT_ONCE + n_candidates, dtype=np.uint32)
    run_batches = [np.empty((3, 0), np.int64)]
    for base in range(0, len(is_window_start) - threshold + 1, _WINDOWS_AT_ONCE):
        n_windows = min(_WINDOWS_AT_ONCE, len(is_window_start) - threshold + 1 - base)
        # Pack the position into the low 32 bits so the minimum rank also gives its position (leftmost on ties).
        ranks = limbs[base : base + n_windows + n_candidates - 1] * multiplier
        ranks.view(np.uint32)[::2] = positions[: len(ranks)]
        min_ranks = sliding_minima(ranks, n_candidates)
        run_starts, run_lengths = find_runs(
            min_ranks, is_window_start[base : base + n_windows]
        )
        anchor_starts = min_ranks[run_starts].astype(np.uint32).astype(np.int64)
        run_batches.append(
            np.stack([base + anchor_starts, base + run_starts, run_lengths])[
                :, is_window_start[base + run_starts]
            ]
        )
    anchor_starts, run_starts, run_lengths = np.concatenate(run_batches, axis=1)
    return (
        hash_slices(texts.values, anchor_starts, anchor_starts + anchor_length),
        run_starts,
        run_lengths,
    )


def _extract_candidate_runs(
    piece: pa.RecordBatch, may_repeat: KeyTest, threshold: int
) -> Sequence:
    texts = to_byte_lists(piece["text"])
    offsets = counts_to_offsets(texts.counts)
    anchors, window_starts, window_counts = _find_anchor_runs(texts, threshold)
    text_idx = np.searchsorted(offsets, window_starts, "right") - 1
    first_idx, run_lengths = find_runs(
        anchors, text_idx, (window_starts - offsets[text_idx]) // MAX_RUN_LENGTH
    )
    candidates = may_repeat(anchors[first_idx])
    first_idx, last_idx = (
        first_idx[candidates],
        (first_idx + run_lengths - 1)[candidates],
    )
    start = window_starts[first_idx]
    end = window_starts[last_idx] + window_counts[last_idx] - 1 + threshold
    text_idx = text_idx[first_idx]
    location_columns = (
        piece["doc_id"].take(text_idx),
        start - offsets[text_idx],
        end - offsets[text_idx],
    )
    return (
        anchors[first_idx].view(np.int64),
        *location_columns,
        slices_to_binary_column(texts.values, start, end),
    )


def _find_later_occurrences(runs: pa.RecordBatch, threshold: int) -> Sequence:
    data, lengths = to_byte_lists(runs["tokens"])
    doc_ids, starts = numbers(runs, "doc_id", "start")
    offsets = counts_to_offsets(lengths)[:-1]
    window_counts = lengths - threshold + 1
    suffixes = concat_ranges(offsets, window_counts)
    suffix_to_run = np.repeat(np.arange(len(runs), dtype=np.int32), window_counts)
    is_duplicate = np.zeros(len(suffixes), bool)
    for bucket in _bucket_by_leading_byte(data[suffixes]):
        order, is_group_start = sort_suffixes(data, suffixes[bucket], threshold)
        sorted_indices = bucket[order]
        run_idx = suffix_to_run[sorted_indices]
        suffix_doc_ids = doc_ids[run_idx]
        positions = suffixes[sorted_indices] + (starts - offsets)[run_idx]
        first_idx = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        is_duplicate[sorted_indices] = (suffix_doc_ids != suffix_doc_ids[first_idx]) | (
            positions != positions[first_idx]
        )
    return repeat_flags_to_spans(runs, window_counts, is_duplicate, threshold)


def _bucket_by_leading_byte(leading_bytes: np.ndarray) -> list[np.ndarray]:
    """Bucket suffix indices by leading byte so that a frequent anchor's suffixes can be sorted in smaller batches."""
    order = np.argsort(leading_bytes, kind="stable")
    sizes = np.bincount(leading_bytes)
    offsets = counts_to_offsets(sizes)
    return [
        order[offsets[byte_range.start] : offsets[byte_range.stop]]
        for byte_range in slice_by_weight(sizes, _SUFFIXES_AT_ONCE)
    ]


def _remove_spans(piece: pa.RecordBatch) -> Sequence:
    texts = to_byte_lists(piece["text"])
    merged_spans = MergedSpans(piece["spans"], texts.counts)
    deduped_texts = remove_byte_ranges(
        texts, merged_spans.texts, merged_spans.starts, merged_spans.ends
    )
    return (
        piece["doc_id"],
        texts.counts,
        merged_spans.sizes(),
        merged_spans.span_lists(),
        deduped_texts,
    )
