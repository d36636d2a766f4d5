import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tieout.llm.arrays import Lists, mix64
from tieout.llm.chosen_path import ChosenPath
from tieout.llm.jaccard_join import similar_documents
from tieout.llm.line_dedup import choose_lsh_params, remove_similar_lines
from tieout.llm.minhash import compute_band_keys, compute_signatures
from tieout.llm.tokens import character_shingles
from tieout.llm.union_find import assign_components
from tieout.llm.verification import jaccard
from tieout.sources.tables import create_local_df


def make_overlapping_set_pairs(
    num_pairs: int, shared: int, own: int
) -> tuple[Lists, Lists]:
    values = mix64(
        np.arange(1, num_pairs * (shared + 2 * own) + 1, dtype=np.uint64)
    ).reshape(num_pairs, -1)
    sizes = np.full(num_pairs, shared + own)
    return Lists(values[:, own:].ravel(), sizes), Lists(values[:, :-own].ravel(), sizes)


@pytest.mark.parametrize("own", [1, 5, 100])
def test_minhash_estimates_jaccard_and_lsh_finds_pairs_at_threshold(own):
    left, right = make_overlapping_set_pairs(2000, shared=8 * own, own=own)
    assert (
        compute_signatures(left, 128) == compute_signatures(right, 128)
    ).mean() == pytest.approx(0.8, abs=0.01)
    lsh_params = choose_lsh_params(0.8, 0.995)
    assert (
        compute_band_keys(left, *lsh_params) == compute_band_keys(right, *lsh_params)
    ).any(axis=1).mean() >= 0.99


def test_similarity_matrix_is_exact(monkeypatch):
    monkeypatch.setattr("tieout.llm.verification._MATRIX_CELLS", 50)
    lines = [
        replace_random_words(generate_text(0, 12, "east"), seed, seed % 5)
        for seed in range(12)
    ] + ["ab", "ab", "aaaaaaaa", "aaaaa"]
    shingle_sets = [brute_force.shingle_set(line, 5) for line in lines]
    actual = jaccard(
        character_shingles(pa.array(lines), 5), slice(0, None), slice(3, None)
    )
    assert actual.tolist() == [
        [len(left & right) / len(left | right) for right in shingle_sets[3:]]
        for left in shingle_sets
    ]


def test_union_find_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("tieout.llm.union_find.LINKS_PER_TASK", 100)
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    edges += [(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(200)]
    actual = collect_by_id(
        assign_components(create_local_df(spark, edges, "id long, other long"))
    )
    min_id_by_node = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: min_id_by_node[row.component] for node, row in actual.items()
    } == min_id_by_node
    assert len({row.component for row in actual.values()}) == len(
        set(min_id_by_node.values())
    )


def test_higher_recall_or_lower_threshold_requires_more_runs():
    assert (
        1
        == ChosenPath(1.0).runs_for(0.999)
        < ChosenPath(0.8).runs_for(0.9)
        < ChosenPath(0.8).runs_for(0.999)
    )
    assert ChosenPath(0.8).runs_for(0.999) < ChosenPath(0.5).runs_for(0.999)


def test_similar_documents_match_brute_force(spark, either_size):
    base_text = generate_text("popular", 150)
    shared_passage = generate_text("passage", 30)
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(60)]
    texts += [f"{generate_text(seed, 60)} {shared_passage}" for seed in range(30)]
    texts += [
        replace_random_words(
            generate_text(("pair", seed // 2), 100, "south"),
            seed,
            seed % 2 * (1 + seed % 3),
        )
        for seed in range(40)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "two words",
        "Two\twords",
        "two words more",
        base_text.upper(),
    ]
    texts = dict(zip(random.Random(3).sample(range(-20, 1000), len(texts)), texts))
    actual = collect_by_id(similar_documents(documents(spark, texts)))
    assert {
        doc_id: (row.class_id, row.n_links) for doc_id, row in actual.items()
    } == brute_force.cluster_similar_documents(texts)


def test_similar_documents_match_expected_clusters(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h i j"),
        (3, "a b c d e f g h i j"),
    ]
    rows += [
        (None, "a b c d e f g h"),
        (5, long_text),
        (6, replace_random_words(long_text, 0, 50)),
        (7, f"{long_text[:9000]} {generate_text(7, 5000)}"),
    ]
    actual = Counter(map(tuple, similar_documents(documents(spark, rows)).collect()))
    transitive_cluster = [(1, 1, 1), (2, 1, 2), (3, 1, 1), (3, 1, 1)]
    assert actual == Counter(
        [*transitive_cluster, (None, None, 0), (5, 5, 1), (6, 5, 1), (7, 7, 0)]
    )


def test_similar_lines_match_brute_force(spark, either_size):
    rng = random.Random(4)
    base_lines = [
        generate_text(("common", index), 25, language)
        for index, language in enumerate(["north", "east", "south"])
    ]

    def generate_line() -> str:
        variant = replace_random_words(
            rng.choice(base_lines), rng.random(), rng.choice([0, 1, 1, 2, 6])
        )
        return rng.choice(
            [
                variant,
                variant,
                generate_text(rng.random(), 12),
                rng.choice(["", " ", "ok", "Ok", "okay!"]),
            ]
        )

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(rng.randint(1, 8)))
        for doc_id in rng.sample(range(-9, 900), 70)
    }
    texts |= {1000: None, 1001: ""}
    actual = collect_by_id(
        remove_similar_lines(documents(spark, texts), recall=0.99999)
    )
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == brute_force.deduplicate_similar_lines(texts)


def test_remove_similar_lines_returns_expected_rows(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (2, "abcdefghij\n\nnew\nnew"),
        (1, "abcdefgh"),
        (3, "abcdefghi"),
        (0, "top"),
        (0, "top"),
        (None, "top"),
    ]
    rows += [
        (4, None),
        (5, long_text),
        (6, replace_random_words(long_text, 0, 50) + "\nend\n" * 50_000),
    ]
    actual = Counter(
        map(
            tuple,
            remove_similar_lines(documents(spark, rows), recall=0.99999).collect(),
        )
    )
    expected = [
        (2, 4, 2, "\nnew"),
        (1, 1, 0, "abcdefgh"),
        (3, 1, 1, ""),
        (0, 1, 0, "top"),
        (0, 1, 0, "top"),
    ]
    expected += [
        (None, 1, 0, "top"),
        (4, 0, 0, None),
        (5, 1, 0, long_text),
        (6, 100_001, 50_000, "end" + "\n" * 50_000),
    ]
    assert actual == Counter(expected)


@pytest.mark.parametrize("operator", [similar_documents, remove_similar_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, {})).collect() == []
