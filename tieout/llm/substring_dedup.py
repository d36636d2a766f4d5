"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

The first pass sketches the frequency of each word window. Most windows occur once, so the second pass filters them
out locally. Only windows that the merged sketch estimates as repeated are shuffled and grouped by their words.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import counts_to_offsets, find_runs, sliding_minima
from tieout.llm.count_min import KeyTest, scan_for_repeats
from tieout.llm.tasks import doc_id, map_chunks, run_steps
from tieout.llm.tokens import (
    to_byte_lists,
    rolling_hashes,
    slices_to_binary_column,
    tokenize_on_whitespace,
    window_start_mask,
    hash_windows,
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

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ID.

    ``docs`` requires ``doc_id`` and ``text``. Words are split on ASCII whitespace and compared without normalisation.
    Windows are matched against the original input, and repeats within a document are kept. The result is exact.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed ranges of
    word indices, end exclusive) and ``text`` without those words and their trailing whitespace.

    Null text is treated as empty. Rows with the same ID are treated as copies of one document. Rows with a null ID
    are excluded from matching and keep their text. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts_df = docs.select(doc_id(), F.col("text").cast("binary").alias("text"))
    spans_df = run_steps(
        docs.sparkSession, lambda: _find_duplicate_spans(texts_df.dropna(), window)
    )
    schema = f"doc_id long, n_words long, n_removed long, spans {SPAN_LIST_TYPE}, text binary"
    result_df = map_chunks(
        texts_df.join(spans_df, "doc_id", "left"), _remove_spans, schema
    )
    return result_df.withColumn("text", F.col("text").cast("string"))


def _find_duplicate_spans(texts_df: DataFrame, window: int) -> DataFrame:
    runs = scan_for_repeats(
        texts_df,
        lambda piece: hash_windows(
            tokenize_on_whitespace(piece["text"]).hashes(), window
        ).values,
        partial(_extract_candidate_runs, window=window),
        RUNS_SCHEMA,
        keys_per_byte=1 / _TYPICAL_WORD_BYTES,
    )
    # Latin-1 maps bytes to characters one to one, whether or not they are valid UTF-8.
    normalized_text = F.regexp_replace(
        F.decode("tokens", "ISO-8859-1"), WHITESPACE_PATTERN, " "
    )
    windows = F.regexp_extract_all(
        normalized_text, F.lit(f"(?<![^ ])(?=((?:[^ ]++ ){{{window - 1}}}[^ ]++))")
    )
    kernel = partial(_find_repeats_in_later_documents, window=window)
    return find_repeated_spans(
        runs,
        window,
        kernel,
        windows,
        lambda occurrence, first: occurrence.doc_id > first.doc_id,
    )


def _extract_candidate_runs(
    piece: pa.RecordBatch, may_repeat: KeyTest, window: int
) -> Sequence:
    words = tokenize_on_whitespace(piece["text"])
    hashes = words.hashes()
    offsets = counts_to_offsets(words.counts)
    starts = np.flatnonzero(window_start_mask(words.counts, window))[
        may_repeat(hash_windows(hashes, window).values)
    ]
    anchor_length = (window + 2) // 3
    anchors = sliding_minima(
        rolling_hashes(hashes.values, anchor_length), window - anchor_length + 1
    )[starts]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    run_starts, run_lengths = find_runs(
        anchors, text_idx, starts - np.arange(len(starts)), starts // MAX_RUN_LENGTH
    )
    start = starts[run_starts]
    end = starts[run_starts] + run_lengths - 1 + window
    text_idx = text_idx[run_starts]
    location_columns = (
        piece["doc_id"].take(text_idx),
        start - offsets[text_idx],
        end - offsets[text_idx],
    )
    return (
        anchors[run_starts].view(np.int64),
        *location_columns,
        slices_to_binary_column(words.data, words.starts[start], words.ends[end - 1]),
    )


def _find_repeats_in_later_documents(runs: pa.RecordBatch, window: int) -> Sequence:
    words = pc.ascii_split_whitespace(
        runs["tokens"].cast(pa.binary()).view(pa.string())
    )
    lengths = words.value_lengths().to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    windows = sliding_window_view(word_ids, window)[
        np.flatnonzero(window_start_mask(lengths, window))
    ]
    packed = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    group_ids = packed.dictionary_encode().indices.to_numpy()
    window_counts = lengths - window + 1
    doc_ids = np.repeat(runs["doc_id"].to_numpy(), window_counts)
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return repeat_flags_to_spans(
        runs, window_counts, doc_ids > min_doc_ids[group_ids], window
    )


def _remove_spans(piece: pa.RecordBatch) -> Sequence:
    texts = to_byte_lists(piece["text"])
    words = tokenize_on_whitespace(piece["text"])
    merged_spans = MergedSpans(piece["spans"], words.counts)
    next_word_starts = np.append(words.starts, len(words.data))[merged_spans.ends]
    ends = np.minimum(
        next_word_starts, counts_to_offsets(texts.counts)[merged_spans.texts + 1]
    )
    deduped_texts = remove_byte_ranges(
        texts, merged_spans.texts, words.starts[merged_spans.starts], ends
    )
    return (
        piece["doc_id"],
        words.counts,
        merged_spans.sizes(),
        merged_spans.span_lists(),
        deduped_texts,
    )
