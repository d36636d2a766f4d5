"""Candidate generation for a set similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is represented
by a fixed number of MinHash tokens. Each bucket of sets samples ``1 / threshold`` positions on average and is split
recursively by the tokens at those positions. A similar pair therefore shares one child bucket on average, while
dissimilar pairs are quickly separated. Small buckets are compared by brute force, as are dense buckets, whose
members are too similar for splitting to separate them. Independent runs increase recall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    odd_multipliers,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from tieout.llm.tasks import map_groups, map_chunks, numbers
from tieout.llm.tokens import to_byte_lists
from tieout.llm.union_find import find_component_roots
from tieout.operators.joins import join_to_aggregate
from tieout.sources.scratch import materialize

# Tokens per set. The first split uses the full tokens; later splits use a sketch of one byte per token.
SKETCH_SIZE = 128
SMALL_BUCKET = 64
MAX_SPLIT_DEPTH = 12

# Buckets of up to this many sets finish their recursion within one task. Larger ones are split by a shuffle.
TASK_BUCKET = 8192

# Discard pairs whose sketch similarity is more than this many standard deviations below the threshold.
_SKETCH_SLACK = 6
_DENSE_THRESHOLD_RATIO = 0.9
_DENSITY_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class ChosenPath:
    threshold: float

    def runs_for(self, recall: float) -> int:
        """Return the number of runs needed to reach ``recall`` for a pair at the threshold and the maximum depth."""
        if not 0 < recall < 1:
            raise ValueError("recall must be between 0 and 1")
        match_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, count)) for count in match_counts]
        )
        pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        survival_prob = np.ones(SKETCH_SIZE + 1)
        for _ in range(MAX_SPLIT_DEPTH):
            child_survival_prob = survival_prob * match_counts / SKETCH_SIZE
            survival_prob = 1 - (1 - child_survival_prob) ** min_children * (
                1 - extra_child_prob * child_survival_prob
            )
        for runs in range(1, 1001):
            if pmf @ (1 - survival_prob) ** runs <= 1 - recall:
                return runs
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {self.threshold}"
        )

    def first_paths(self, tokens: np.ndarray, runs: int) -> Lists:
        """Return each set's bucket paths after the first split of every run."""
        set_indices = np.repeat(np.arange(len(tokens)), runs)
        paths, set_indices = self._split(
            np.tile(odd_multipliers(runs), len(tokens)), set_indices, tokens
        )
        return Lists(
            paths.view(np.int64), np.bincount(set_indices, minlength=len(tokens))
        )

    def candidates(self, sets_df: DataFrame) -> DataFrame:
        """Build groups (``group``, ``id``) to verify from a materialized table of ``id``, ``sketch``, ``paths``."""
        frontier_df = sets_df.select(F.explode("paths").alias("path"), "id")
        candidate_dfs = []
        hash_order = [F.xxhash64("id")]
        for depth in range(1, MAX_SPLIT_DEPTH + 1):
            buckets_df = frontier_df.groupBy("path").agg(
                F.count("*").alias("size"), F.min("id").alias("group")
            )
            collisions_df = materialize(
                join_to_aggregate(
                    frontier_df, buckets_df.filter(F.col("size") > 1), ["path"]
                )
            )
            fits_in_task = F.col("size") <= TASK_BUCKET
            sketches_df = collisions_df.join(sets_df.select("id", "sketch"), "id")
            recurse = partial(self._recurse, depth=depth)
            task_local_df = sketches_df.filter(fits_in_task).select(
                "path", "id", "sketch"
            )
            candidate_dfs.append(
                map_groups(
                    task_local_df, ["path"], recurse, "group long, id long", hash_order
                )
            )
            if collisions_df.filter(~fits_in_task).isEmpty():
                break

            large_df = sketches_df.filter(~fits_in_task)
            sample_df = large_df.filter(
                F.pmod(F.xxhash64("path", "id"), "size") < _DENSITY_SAMPLE_SIZE
            )
            density_df = map_groups(
                sample_df,
                ["path"],
                self._judge_samples,
                "path long, dense boolean",
                hash_order,
            )
            large_df = materialize(
                join_to_aggregate(large_df, density_df, ["path"], "left")
            )
            is_leaf = F.col("dense").eqNullSafe(True) | F.lit(depth == MAX_SPLIT_DEPTH)
            candidate_dfs.append(large_df.filter(is_leaf).select("group", "id"))
            frontier_df = materialize(
                map_chunks(
                    large_df.filter(~is_leaf), self._split_rows, "path long, id long"
                )
            )
        return reduce(DataFrame.unionByName, candidate_dfs).distinct()

    def _split(
        self, paths: np.ndarray, set_indices: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each set's path with its tokens at the positions sampled for that path."""
        child_counts = (1 / self.threshold + mix64(paths) / 2.0**64).astype(np.int64)
        set_indices = np.repeat(set_indices, child_counts)
        draws = mix64(
            np.repeat(paths, child_counts)
            + concat_ranges(1, child_counts).astype(np.uint64) * GOLDEN_GAMMA
        )
        return mix64(draws ^ tokens[set_indices, draws % SKETCH_SIZE]), set_indices

    def _split_rows(self, batch: pa.RecordBatch) -> Sequence:
        paths, ids = numbers(batch, "path", "id")
        paths, set_indices = self._split(
            paths.view(np.uint64), np.arange(len(ids)), _decode_sketches(batch)
        )
        return paths.view(np.int64), ids[set_indices]

    def _recurse(self, batch: pa.RecordBatch, depth: int) -> Sequence:
        """Split a batch of complete buckets down to their leaves, breadth-first."""
        paths, ids = numbers(batch, "path", "id")
        paths = paths.view(np.uint64)
        rows = np.arange(len(ids))
        sketches = _decode_sketches(batch)
        groups = []
        while len(rows):
            order = np.argsort(paths, kind="stable")
            paths, rows = paths[order], rows[order]
            starts, sizes = find_runs(paths)
            is_small = np.repeat(sizes <= SMALL_BUCKET, sizes)
            is_large_leaf = (
                np.repeat(
                    self._is_dense(sketches[rows], sizes) | (depth == MAX_SPLIT_DEPTH),
                    sizes,
                )
                & ~is_small
            )
            groups.append(
                _link_to_group_min(
                    self._brute_force(paths[is_small], sketches[rows[is_small]]),
                    ids[rows[is_small]],
                )
            )
            groups.append(
                _link_to_group_min(
                    np.repeat(starts, sizes)[is_large_leaf], ids[rows[is_large_leaf]]
                )
            )
            paths, rows = self._split(
                paths[~is_small & ~is_large_leaf],
                rows[~is_small & ~is_large_leaf],
                sketches,
            )
            depth += 1
        return list(np.concatenate(groups, axis=1))

    def _brute_force(self, paths: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Compare all sketches within each bucket and label rows by connected component of the candidate pairs."""
        stddev = math.sqrt(SKETCH_SIZE * self.threshold * (1 - self.threshold))
        min_matches = SKETCH_SIZE * self.threshold - _SKETCH_SLACK * stddev
        edges = [np.empty((2, 0), np.int64)]
        for offset in range(1, SMALL_BUCKET):
            rows = np.flatnonzero(paths[offset:] == paths[:-offset])
            if not len(rows):
                break
            rows = rows[
                _count_sketch_matches(sketches[rows], sketches[rows + offset])
                >= min_matches
            ]
            edges.append(np.stack([rows, rows + offset]))
        return find_component_roots(len(paths), *np.concatenate(edges, axis=1))

    def _is_dense(self, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Flag buckets whose mean similarity, estimated from adjacent rows in random order, nears the threshold."""
        bucket_ids = counts_to_parent_indices(sizes)
        match_counts = _count_sketch_matches(sketches[1:], sketches[:-1]) * (
            bucket_ids[1:] == bucket_ids[:-1]
        )
        similarity = np.bincount(bucket_ids[1:], match_counts, len(sizes)) / (
            SKETCH_SIZE * np.maximum(sizes - 1, 1)
        )
        return similarity >= _DENSE_THRESHOLD_RATIO * self.threshold

    def _judge_samples(self, batch: pa.RecordBatch) -> Sequence:
        paths = batch["path"].to_numpy()
        starts, sizes = find_runs(paths)
        return paths[starts], self._is_dense(_decode_sketches(batch), sizes)


def _decode_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return to_byte_lists(batch["sketch"]).values.reshape(-1, SKETCH_SIZE)


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1, dtype=np.int64)


def _link_to_group_min(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pair each id with the minimum id that has the same label, dropping singleton groups."""
    _, group_indices, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    min_ids = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_indices, ids)
    return np.stack([min_ids[group_indices], ids])[:, sizes[group_indices] > 1]
