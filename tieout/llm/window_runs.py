"""Group identical token windows without shuffling each window individually.

A window's *anchor* is its minimizer (the substring with the smallest hash), so identical windows have the same anchor.
Adjacent windows usually share an anchor and are shuffled as a single *run* that stores each token once.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    Lists,
    ranges_to_mask,
    counts_to_offsets,
    counts_to_parent_indices,
    find_runs,
)
from tieout.llm.tasks import Kernel, map_groups, numbers
from tieout.llm.tokens import to_binary_column
from tieout.operators.joins import join_per_key, join_to_aggregate
from tieout.sources.scratch import materialize

type RepeatRule = Callable[[Column, Column], Column]

RUNS_SCHEMA = "anchor long, doc_id long, start long, end long, tokens binary"
_SPANS_SCHEMA = "doc_id long, start long, end long"
SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"

# Maximum windows per run. Longer runs, which occur in periodic text, are split.
MAX_RUN_LENGTH = 2**12

# Skew threshold: the maximum total size of one anchor's runs sent to a single task.
BUSY_ANCHOR_BYTES = 8 * 2**20


def find_repeated_spans(
    runs: DataFrame,
    width: int,
    find_repeats: Kernel,
    run_windows: Column,
    is_repeat: RepeatRule,
) -> DataFrame:
    """Return the token ``spans`` covered by repeated windows for each ``doc_id``. Spans are unordered and may overlap.

    ``find_repeats`` receives all runs for a batch of anchors, in corpus order. ``is_repeat`` decides whether a token
    sequence is a repeat, given its position and the position of its first occurrence.

    Hot anchors usually come from heavily duplicated passages, so their runs are first deduplicated by aggregation.
    If an anchor is still too large for one task, its remaining runs are exploded with ``run_windows`` and grouped
    by individual window.
    """
    runs, span_dfs = materialize(runs), []
    if not (hot_anchors := _find_hot_anchors(runs)).isEmpty():
        runs, hot_runs = _split(runs, hot_anchors)
        flagged = _flag_repeats(hot_runs, is_repeat)
        deduplicated = materialize(flagged.filter(~F.col("repeat")).drop("repeat"))
        non_hot_runs, hot_runs = _split(deduplicated, _find_hot_anchors(deduplicated))
        exploded = hot_runs.select(
            "doc_id", "start", F.posexplode(run_windows).alias("step", "tokens")
        )
        windows = exploded.selectExpr(
            "doc_id",
            "start + step AS start",
            f"start + step + {width:d} AS end",
            "tokens",
        )
        span_dfs = [
            flagged.filter("repeat"),
            _flag_repeats(windows, is_repeat).filter("repeat"),
        ]
        runs = runs.unionByName(non_hot_runs)
    span_dfs.append(
        map_groups(
            runs.drop("end"),
            ["anchor"],
            find_repeats,
            _SPANS_SCHEMA,
            order=["doc_id", "start"],
        )
    )
    spans = reduce(
        DataFrame.union,
        (
            df.select("doc_id", F.struct("start", "end").alias("span"))
            for df in span_dfs
        ),
    )
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _find_hot_anchors(runs: DataFrame) -> DataFrame:
    sizes = runs.groupBy("anchor").agg(F.sum(F.length("tokens")).alias("size"))
    return materialize(sizes.filter(F.col("size") > BUSY_ANCHOR_BYTES).select("anchor"))


def _split(runs: DataFrame, hot_anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    return join_per_key(runs, hot_anchors, ["anchor"], "left_anti"), join_per_key(
        runs, hot_anchors, ["anchor"], "left_semi"
    )


def _flag_repeats(spans: DataFrame, is_repeat: RepeatRule) -> DataFrame:
    """Add a ``repeat`` flag by comparing each row's position with the first occurrence of its ``tokens``."""
    position = F.struct("doc_id", "start")
    with_first = join_to_aggregate(
        spans, spans.groupBy("tokens").agg(F.min(position).alias("first")), ["tokens"]
    )
    return with_first.withColumn("repeat", is_repeat(position, F.col("first"))).drop(
        "first"
    )


def repeat_flags_to_spans(
    runs: pa.RecordBatch, window_counts: np.ndarray, repeat_mask: np.ndarray, width: int
) -> list[np.ndarray]:
    """Convert per-window repeat flags for a batch of runs into (``doc_id``, ``start``, ``end``) spans."""
    doc_ids, starts = numbers(runs, "doc_id", "start")
    window_to_run = counts_to_parent_indices(window_counts)
    first_window, num_windows = find_runs(window_to_run, repeat_mask)
    first_window, num_windows = (
        first_window[repeat_mask[first_window]],
        num_windows[repeat_mask[first_window]],
    )
    run_idx = window_to_run[first_window]
    span_starts = (
        starts[run_idx] + first_window - counts_to_offsets(window_counts)[run_idx]
    )
    return [doc_ids[run_idx], span_starts, span_starts + num_windows - 1 + width]


class MergedSpans:
    """Each text's spans after merging overlapping or adjacent ones, as offsets into the flattened token array."""

    def __init__(self, spans: pa.ListArray, token_counts: np.ndarray) -> None:
        self._offsets = counts_to_offsets(token_counts)
        text_idx = counts_to_parent_indices(
            spans.value_lengths().fill_null(0).to_numpy()
        )
        start, end = (
            np.minimum(spans.flatten().field(name).to_numpy(), token_counts[text_idx])
            + self._offsets[text_idx]
            for name in ("start", "end")
        )
        order = np.flatnonzero(start < end)
        order = order[np.argsort(start[order])]
        text_idx, start, max_end = (
            text_idx[order],
            start[order],
            np.maximum.accumulate(end[order]),
        )
        is_new_span = np.ones(len(text_idx), bool)
        is_new_span[1:] = (text_idx[1:] != text_idx[:-1]) | (start[1:] > max_end[:-1])
        self.texts = text_idx[is_new_span]
        self.starts = start[is_new_span]
        self.ends = max_end[np.roll(is_new_span, -1)]

    def sizes(self) -> np.ndarray:
        """Return the number of covered tokens in each text."""
        return np.bincount(
            self.texts, self.ends - self.starts, len(self._offsets) - 1
        ).astype(np.int64)

    def span_lists(self) -> pa.ListArray:
        """Return each text's merged spans, with offsets relative to the start of that text."""
        text_offsets = self._offsets[self.texts]
        spans = pa.StructArray.from_arrays(
            [self.starts - text_offsets, self.ends - text_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.texts, np.arange(len(self._offsets))), spans
        )


def remove_byte_ranges(
    texts: Lists, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts. The ranges must be sorted and disjoint."""
    removed_counts = np.bincount(text_idx, ends - starts, len(texts.counts)).astype(
        np.int64
    )
    return to_binary_column(
        Lists(
            texts.values[~ranges_to_mask(starts, ends, len(texts.values))],
            texts.counts - removed_counts,
        )
    )
