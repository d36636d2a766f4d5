"""Distributed union-find for computing the connected components of a partitioned edge list."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import odd_multipliers, mix64
from tieout.llm.tasks import map_groups, numbers
from tieout.operators.joins import join_per_key, join_to_aggregate
from tieout.sources.scratch import materialize

LINKS_PER_TASK = 2**17


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def assign_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Assign each node in the edge list (``id``, ``other``) a ``component``, identified by one member's id.

    Edges are hash-partitioned evenly regardless of node degree, and union-find runs on each partition. When a node
    has different roots in different partitions, those roots are linked. The contracted graph is solved recursively
    until every node has one root. Roots are re-randomized at each level, so even a long chain shrinks by a constant
    factor.
    """
    links = materialize(links)
    num_partitions = max(math.ceil(links.count() / LINKS_PER_TASK), 1)
    partitioned = links.withColumn(
        "share", F.pmod(F.xxhash64("id", "other"), F.lit(num_partitions))
    )
    roots = materialize(
        map_groups(
            partitioned,
            ["share"],
            partial(_find_local_components, level=level),
            "id long, component long",
        )
    )
    if num_partitions == 1:
        return roots
    min_roots = materialize(roots.groupBy("id").agg(F.min("component").alias("root")))
    conflicts = join_per_key(roots, min_roots, ["id"]).filter(
        F.col("component") != F.col("root")
    )
    root_components = assign_components(
        conflicts.select("component", "root").distinct().toDF("id", "other"), level + 1
    )
    resolved = join_to_aggregate(
        min_roots, root_components.withColumnRenamed("id", "root"), ["root"], "left"
    )
    return materialize(
        resolved.select("id", F.coalesce("component", "root").alias("component"))
    )


def _find_local_components(links: pa.RecordBatch, level: int) -> Sequence:
    endpoints = np.concatenate(numbers(links, "id", "other"))
    ranks = mix64(endpoints.view(np.uint64) + odd_multipliers(level + 1)[level])
    _, first_idx, node_idx = np.unique(ranks, return_index=True, return_inverse=True)
    ids = endpoints[first_idx]
    return ids, ids[find_component_roots(len(ids), *np.split(node_idx, 2))]
