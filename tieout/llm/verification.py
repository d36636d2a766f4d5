"""Exact Jaccard similarity within candidate groups, without materializing all pairs in a group.

Each group is split into slices of bounded size. A task uses matrix multiplication to compare a slice with itself or
with another slice (a *tile*), and emits at most one row per text: either spanning forest edges or link counts.
Members already known to be linked are marked ``settled`` and are not compared with each other. This keeps the cost
linear for very large groups of near-duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    Lists,
    counts_to_offsets,
    counts_to_parent_indices,
    mark_run_starts,
    find_runs,
)
from tieout.llm.tasks import map_groups, map_chunks, numbers
from tieout.llm.union_find import assign_components, find_component_roots
from tieout.operators.joins import join_per_key, join_to_aggregate
from tieout.sources.scratch import materialize

# Approximate limits on the text bytes and the number of texts per slice.
SLICE_BYTES = 2**19
SLICE_TEXTS = 1024

_MATRIX_CELLS = 2**22
_TILE_KEYS = ["group", "low", "high"]


def jaccard(sets: Lists, left: slice, right: slice) -> np.ndarray:
    """Return the ``left`` by ``right`` Jaccard similarity matrix. Sets must be non-empty and may contain duplicates."""
    num_sets = len(sets.counts)
    order = np.argsort(sets.values)
    cells = np.sort(
        (np.cumsum(mark_run_starts(sets.values[order])) - 1) * num_sets
        + counts_to_parent_indices(sets.counts)[order]
    )
    shingle_idx, set_idx = np.divmod(cells[mark_run_starts(cells)], num_sets)
    sizes = np.bincount(set_idx, minlength=num_sets)

    # Only shingles that occur in at least two sets need a column in the incidence matrix.
    doc_freqs = find_runs(shingle_idx)[1]
    set_idx = set_idx[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    chunk_size = max(_MATRIX_CELLS // num_sets, 1)
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk_freqs = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((num_sets, len(chunk_freqs)), np.float32)
        incidence[
            set_idx[offsets[start] : offsets[start + len(chunk_freqs)]],
            counts_to_parent_indices(chunk_freqs),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    is_self_pair = np.arange(num_sets)[left, None] == np.arange(num_sets)[right]
    return np.where(
        is_self_pair,
        1,
        intersections / (sizes[left, None] + sizes[right] - intersections),
    )


@dataclass(frozen=True)
class Similarity:
    """Links two texts when the Jaccard similarity of their shingles is at least ``threshold``."""

    shingles_of: Callable[[pa.Array], Lists]
    threshold: float

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def connect(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``id`` linked to another member of one of its groups.

        ``candidates`` has columns ``group`` and ``id``; ``texts`` has ``id`` and ``text``. Each slice is first compared
        with itself. In a multi-slice group this usually merges nearly all members into one component, so only the
        remaining members need to be compared with the whole group.
        """
        members = materialize(
            candidates.join(texts, "id").withColumn("settled", F.lit(False))
        )
        large_groups = _find_large_groups(members)
        diagonal_tiles = _assign_slices(members, large_groups).withColumns(
            {"low": F.col("slice"), "high": F.col("slice")}
        )
        components = assign_components(self._forests(diagonal_tiles))
        if large_groups.isEmpty():
            return components

        assigned = join_per_key(members, large_groups, ["group"], "left_semi").join(
            components, "id", "left"
        )
        assigned = materialize(
            assigned.withColumn("component", F.coalesce("component", "id"))
        )
        sizes = assigned.groupBy("group", "component").count()
        majority = sizes.groupBy("group").agg(
            F.max_by("component", "count").alias("majority")
        )
        flagged = join_to_aggregate(assigned, majority, ["group"]).withColumn(
            "settled", F.col("component") == F.col("majority")
        )
        return assign_components(
            self._forests(_replicate_to_tiles(flagged)).unionByName(
                components.withColumnRenamed("component", "other")
            )
        )

    def count_links(self, members: DataFrame) -> DataFrame:
        """For each ``id``, return the total ``weight`` of its linked group members as ``links``.

        ``members`` has columns ``group`` (the id of the centre member), ``id``, ``text`` and ``weight``. Jaccard
        distance satisfies the triangle inequality, so members within half the maximum distance of the centre are
        all linked and can be counted without pairwise comparison.
        """
        members = materialize(members.withColumn("settled", F.lit(False)))
        large_groups = _find_large_groups(members)
        if not large_groups.isEmpty():
            centres = members.filter(F.col("id") == F.col("group")).join(
                large_groups, "group", "left_semi"
            )
            with_centre = join_to_aggregate(
                members,
                centres.select("group", F.col("text").alias("centre")),
                ["group"],
                "left",
            )
            schema = "group long, id long, text string, weight long, settled boolean"
            members = materialize(
                map_chunks(with_centre, self._settle_near_centre, schema)
            )
        settled = members.filter("settled").select("group", "id", "weight")
        totals = join_to_aggregate(
            settled,
            settled.groupBy("group").agg(F.sum("weight").alias("total")),
            ["group"],
        )
        inferred_links = totals.select(
            "id", (F.col("total") - F.col("weight")).alias("links")
        )
        computed_links = map_groups(
            _replicate_to_tiles(members),
            _TILE_KEYS,
            self._link_weights,
            "id long, links long",
            ["slice"],
        )
        return (
            computed_links.unionByName(inferred_links)
            .groupBy("id")
            .agg(F.sum("links").alias("links"))
        )

    def _forests(self, tiled: DataFrame) -> DataFrame:
        tiles = tiled.select(*_TILE_KEYS, "slice", "id", "text")
        return map_groups(
            tiles, _TILE_KEYS, self._spanning_forest, "id long, other long", ["slice"]
        )

    def _compare(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tile, yield the row indices of the pairs that meet the similarity threshold."""
        group, low, high, slice_ids = numbers(tiles, *_TILE_KEYS, "slice")
        sets = self.shingles_of(tiles["text"])
        offsets = counts_to_offsets(sets.counts)
        starts, sizes = find_runs(group, low, high)
        for start, end in zip(
            starts[sizes > 1].tolist(), (starts + sizes)[sizes > 1].tolist()
        ):
            tile = Lists(
                sets.values[offsets[start] : offsets[end]], sets.counts[start:end]
            )
            if low[start] == high[start]:
                left, right = slice(0, None), slice(0, None)
            else:
                split_idx = int(np.searchsorted(slice_ids[start:end], high[start]))
                left = slice(0, split_idx)
                right = slice(split_idx, None)
            left_idx, right_idx = np.nonzero(
                jaccard(tile, left, right) >= self.threshold
            )
            right_idx += right.start
            yield start + left_idx[left_idx < right_idx], start + right_idx[
                left_idx < right_idx
            ]

    def _spanning_forest(self, tiles: pa.RecordBatch) -> Sequence:
        ids, node_idx = np.unique(tiles["id"].to_numpy(), return_inverse=True)
        endpoints = np.concatenate(
            [np.empty((2, 0), np.int64), *self._compare(tiles)], axis=1
        )
        roots = ids[find_component_roots(len(ids), *node_idx[endpoints])]
        return ids[ids != roots], roots[ids != roots]

    def _link_weights(self, tiles: pa.RecordBatch) -> Sequence:
        ids, weights = numbers(tiles, "id", "weight")
        link_weights = np.zeros(len(ids), np.int64)
        for left_idx, right_idx in self._compare(tiles):
            np.add.at(link_weights, left_idx, weights[right_idx])
            np.add.at(link_weights, right_idx, weights[left_idx])
        return ids, link_weights

    def _settle_near_centre(self, batch: pa.RecordBatch) -> Sequence:
        rows = np.flatnonzero(batch["centre"].is_valid().to_numpy(zero_copy_only=False))
        sets = self.shingles_of(
            pa.concat_arrays([batch["text"].take(rows), batch["centre"].take(rows)])
        )
        settled = np.zeros(len(batch), bool)
        for i, row in enumerate(rows):
            pair = sets.take(np.array([i, len(rows) + i]))
            settled[row] = (
                jaccard(pair, slice(0, 1), slice(1, 2)).item()
                > (1 + self.threshold) / 2
            )
        return batch["group"], batch["id"], batch["text"], batch["weight"], settled


def _find_large_groups(members: DataFrame) -> DataFrame:
    """Return slice counts for groups with multiple open (unsettled) slices or any settled slice."""
    min_bytes = SLICE_BYTES // SLICE_TEXTS
    max_bytes = SLICE_BYTES // 2
    clamped_bytes = F.greatest(
        F.least(F.octet_length("text"), F.lit(max_bytes)), F.lit(min_bytes)
    )

    def count_slices(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, clamped_bytes).otherwise(0)) / SLICE_BYTES
        )

    settled = F.col("settled")
    sizes = members.groupBy("group").agg(
        count_slices(~settled).alias("open_slices"),
        count_slices(settled).alias("settled_slices"),
    )
    return materialize(
        sizes.filter((F.col("open_slices") > 1) | (F.col("settled_slices") > 0))
    )


def _assign_slices(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each member a ``slice`` by hash. Within a group, open slices are numbered before settled ones."""
    with_counts = join_per_key(members, large_groups, ["group"], "left").fillna(
        {"open_slices": 1, "settled_slices": 0}
    )
    member_hash = F.xxhash64("group", "id")
    settled_slice = F.col("open_slices") + F.pmod(member_hash, "settled_slices")
    return with_counts.withColumn(
        "slice",
        F.when(F.col("settled"), settled_slice).otherwise(
            F.pmod(member_hash, "open_slices")
        ),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile containing its slice, skipping tiles where both slices are settled."""
    sliced = _assign_slices(members, _find_large_groups(members)).filter(
        F.col("open_slices") > 0
    )
    num_partners = F.col("open_slices") + F.when(F.col("settled"), 0).otherwise(
        F.col("settled_slices")
    )
    paired = sliced.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    return paired.withColumns(
        {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
    )
