import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tieout.llm.multiprobe import HashTables, perturbations
from tieout.llm.neighbours import measure_recall, find_nearest_neighbours
from tieout.sources.tables import create_local_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )


def test_probes_start_at_query_buckets_and_decrease_in_hit_rate():
    rng = np.random.default_rng(0)
    hash_tables = HashTables(width=4.0, hashes=8, tables=4, probes=400)
    query = rng.standard_normal(16)
    probes = hash_tables.probe_sequence(query)
    assert len(set(probes)) == 400 and set(probes[:4]) == set(
        hash_tables.buckets(query[None])[0]
    )
    neighbour_buckets = hash_tables.buckets(
        query + rng.standard_normal((20_000, 16)) / 4
    ).ravel()
    hits = [np.isin(neighbour_buckets, chunk).sum() for chunk in np.split(probes, 4)]
    assert hits == sorted(hits, reverse=True)
    assert len(perturbations(3)) == 3**3


def test_recall_against_brute_force_with_skewed_bucket(spark, either_size):
    rng = np.random.default_rng(1)
    points = 50 * (
        rng.standard_normal((20, 24))[np.arange(1500) % 20]
        + rng.standard_normal((1500, 24)) / 2
    )
    points[1000:] = points[0]
    points = points.astype(np.float32).astype(float)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 15 = 0")
    result_df = find_nearest_neighbours(vectors_df, queries_df, sample_queries=40)
    rows, hits = sorted(result_df.collect()), 0
    for query_id in range(0, 1500, 15):
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours], rel=1e-13
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        hits += len({row.vec_id for row in neighbours} & set(expected_ids))
    assert measure_recall(result_df, vectors_df, queries_df) == hits / 1000 >= 0.9


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [1.0, 3.0]),
        (2, [4.0, 0.0]),
        (9, [1.0, 2.0**100]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = embeddings(
        spark,
        [
            *valid_rows,
            (7, [1.0] * 5000),
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
        ],
    )
    actual = sorted(
        map(tuple, find_nearest_neighbours(vectors_df, vectors_df).collect())
    )
    assert actual[:3] == [(0, 1, 2, 3.0), (0, 2, 5, 3.0), (0, 3, 9, 2.0**100)]
    assert [row[0] for row in actual] == sorted([0, 2, 5, 9] * 3)


def test_handles_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
