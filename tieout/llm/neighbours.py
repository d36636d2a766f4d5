"""Approximate nearest neighbour search using multi-probe LSH, ranked by exact distance.

Vectors are hash-partitioned by id into shards of bounded size, and each shard is indexed by the task that searches
it. This spreads skewed buckets across all shards. Queries are replicated to the shards in blocks of bounded size,
and only the top ``k`` results per query and shard are shuffled. The search requires no broadcast.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.arrays import HashSet, concat_ranges, find_runs
from tieout.llm.multiprobe import PROBES_PER_TABLE, HashTables
from tieout.llm.sampling import hash_sample
from tieout.llm.tasks import to_record_batch, prepare_tasks, run_steps
from tieout.sources.scratch import materialize

# Approximate limits on the rows and total vector components in a shard or query block.
SHARD_ROWS = 2**14
SHARD_COMPONENTS = 2**21

_MAX_HASHES = 16
_WIDTH_IN_RADII = 3.0
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    tables: int = 24,
    sample_queries: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by Euclidean distance, excluding its own id.

    Both inputs require ``vec_id`` and ``embedding``. Every vector is indexed. The cell width, hashes per table and
    probe count are tuned to reach ``recall`` against brute-force results for up to ``sample_queries`` queries.
    Queries with fewer than ``k`` results fall back to brute-force search.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double precision. Ties
    are broken by the smaller id.

    Rows with a null id are excluded, as are vectors that are null, all zero or have a null or non-finite component.
    Only vectors of the same dimension are compared. Rows are deduplicated by id. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")

    def run_search() -> DataFrame:
        valid_vectors = materialize(_clean_vectors(vectors))
        valid_queries = materialize(_clean_vectors(queries))
        query_sample = materialize(hash_sample(valid_queries, "id", sample_queries))
        neighbours = materialize(
            _search_shards(
                valid_vectors,
                valid_queries,
                k,
                _tune_hash_tables(valid_vectors, query_sample, k, recall, tables, seed),
            )
        )
        complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        fallback_queries = materialize(
            valid_queries.join(
                complete_ids, F.col("id") == F.col("query_id"), "left_anti"
            )
        )
        if fallback_queries.isEmpty():
            return neighbours
        return neighbours.join(complete_ids, "query_id", "left_semi").unionByName(
            _search_shards(valid_vectors, fallback_queries, k, None)
        )

    return run_steps(vectors.sparkSession, run_search)


def measure_recall(
    neighbours: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``neighbours`` against brute-force ground truth."""
    ground_truth = _search_shards(
        _clean_vectors(vectors), _clean_vectors(queries), k, None
    )
    hits = neighbours.select("query_id", "vec_id", F.lit(1).alias("hit"))
    n_expected, n_hits = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    return (
        typed.filter(F.col("id").isNotNull() & is_valid)
        .groupBy("id")
        .agg(F.min(vector).alias("vector"))
    )


def _tune_hash_tables(
    vectors: DataFrame,
    query_sample: DataFrame,
    k: int,
    recall: float,
    tables: int,
    seed: int,
) -> HashTables:
    """Choose the most selective LSH tables and the fewest probes that reach ``recall`` on the sampled queries."""
    ground_truth = _search_shards(vectors, query_sample, k, None).join(
        query_sample.toDF("query_id", "query"), "query_id"
    )
    pairs = vectors.toDF("vec_id", "vector").join(F.broadcast(ground_truth), "vec_id")
    per_query = pairs.groupBy("query_id", "query").agg(
        F.collect_list("vector"), F.max("score")
    )
    examples = [
        (np.array(query), np.array(neighbours), radius)
        for _, query, neighbours, radius in per_query.collect()
    ]
    radii = [radius for _, _, radius in examples if 0 < radius < math.inf]
    width = _WIDTH_IN_RADII * float(np.quantile(radii, 0.9)) if radii else 1.0
    max_probes = tables * PROBES_PER_TABLE
    for hashes in range(_MAX_HASHES, 0, -1):
        lsh = HashTables(width, hashes, tables, max_probes, seed)
        required_probes = np.concatenate(
            [
                [tables],
                *(
                    _count_required_probes(lsh, query, neighbours)
                    for query, neighbours, _ in examples
                ),
            ]
        )
        probes = int(np.quantile(required_probes, recall, method="higher"))
        if probes <= max_probes:
            return replace(lsh, probes=max(probes, tables))
    return lsh


def _count_required_probes(
    lsh: HashTables, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the number of probes needed to find each neighbour, or ``lsh.probes + 1`` if it is never found."""
    probe_ranks = {
        key: rank for rank, key in enumerate(lsh.probe_sequence(query).tolist(), 1)
    }
    not_found = lsh.probes + 1
    return np.array(
        [
            min(probe_ranks.get(key, not_found) for key in keys)
            for keys in lsh.buckets(neighbours).tolist()
        ]
    )


def _search_shards(
    vectors: DataFrame, queries: DataFrame, k: int, lsh: HashTables | None
) -> DataFrame:
    """Search every shard with every query block and merge the top ``k``. Use brute force if ``lsh`` is None."""
    arrow_schema = prepare_tasks(vectors.sparkSession, _NEIGHBOUR_SCHEMA)
    n_shards = _parts(vectors)
    n_blocks = _parts(queries)

    def assign_partition(n_partitions: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")

    def explode_partitions(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return arrow_schema.empty_table()
        index = _Shard(shard, lsh)
        results = [
            index.nearest(query_id, query, k)
            for query_id, query in zip(*_unpack_vectors(block))
        ]
        return pa.table(
            to_record_batch(
                [np.concatenate(column) for column in zip(*results)], arrow_schema
            )
        )

    group_keys = ["length", "shard", "block"]
    dimension = F.array_size("vector").alias("length")
    vector_shards = vectors.select(
        "*",
        dimension,
        assign_partition(n_shards).alias("shard"),
        explode_partitions(n_blocks).alias("block"),
    )
    query_blocks = queries.select(
        "*",
        dimension,
        explode_partitions(n_shards).alias("shard"),
        assign_partition(n_blocks).alias("block"),
    )
    candidates = (
        vector_shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search, _NEIGHBOUR_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _parts(df: DataFrame) -> int:
    n_rows, n_components = df.agg(F.count("*"), F.sum(F.array_size("vector"))).first()
    return math.ceil(max(n_rows / SHARD_ROWS, (n_components or 1) / SHARD_COMPONENTS))


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


class _Shard:
    """In-memory vectors of the same dimension, with an optional LSH bucket index."""

    def __init__(self, table: pa.Table, lsh: HashTables | None) -> None:
        self._ids, self._vectors = _unpack_vectors(table)
        self._hashing = lsh
        if lsh:
            keys = np.concatenate(
                [lsh.buckets(chunk) for chunk in np.array_split(self._vectors, 16)]
            ).ravel()
            order = np.argsort(keys)
            self._buckets = HashSet(keys)
            self._members = order // lsh.tables
            self._starts, self._sizes = find_runs(keys[order])

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidate_indices = np.flatnonzero(
            self._candidates(query) & (self._ids != query_id)
        )
        differences = self._vectors.take(candidate_indices, axis=0)
        differences -= query
        ids = self._ids[candidate_indices]
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        if len(candidate_indices) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            ids = ids[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort((ids, distances))[:k]
        return np.full(len(top_k), query_id), ids[top_k], distances[top_k]

    def _candidates(self, query: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors in the probed buckets, or of all vectors for brute-force search."""
        is_candidate = np.full(len(self._ids), self._hashing is None)
        if self._hashing:
            _, buckets = self._buckets.find(self._hashing.probe_sequence(query))
            is_candidate[
                self._members[
                    concat_ranges(self._starts[buckets], self._sizes[buckets])
                ]
            ] = True
        return is_candidate
