"""Tests for PII detection. All names, addresses and numbers are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tieout.llm.pii.detection import detect_spans, find_personal_data, train_detector
from tieout.llm.pii.examples import generate_starter_examples
from tieout.llm.pii.patterns import KINDS, pattern_spans
from tieout.llm.pii.skip_chain import propagate_beliefs

FRAGMENTS = [
    *"@.+- ()_éa07",
    "b.c",
    "a@b.c",
    "10.0",
    "255.256",
    ".0001",
    "4111 1111",
    "11111111",
    "+1 (555) 010",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_detector(documents(spark, {}))


def detect_entities(model, text):
    (spans,) = detect_spans(model, pa.array([text]))[1]
    return [(KINDS[kind], text[start:end]) for start, kind, end in spans]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [
        (KINDS[kind], start, end) for start, kind, end in pattern_spans(text)
    ] == brute_force.find_pattern_matches(text)


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[0], [4]], 1e-9), ([[0, 0], [3, 4]], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    edge_weights = list(rng.normal(size=(2, 3, 3)) / 2)
    edge_sets = [np.array([[0, 1, 2], [1, 2, 3]]), np.array(skips)]
    exact_sums = [np.zeros((3, 5)), np.zeros((3, 3)), np.zeros((3, 3))]
    for states in map(np.array, product(range(3), repeat=5)):
        indices = [
            (states, np.arange(5)),
            *(tuple(states[edges]) for edges in edge_sets),
        ]
        weight = np.exp(
            sum(
                log_potentials[index].sum()
                for log_potentials, index in zip([scores, *edge_weights], indices)
            )
        )
        for sums, index in zip(exact_sums, indices):
            np.add.at(sums, index, weight)
    for actual, sums in zip(
        propagate_beliefs(scores, edge_sets, edge_weights, sweeps=10), exact_sums
    ):
        assert actual == pytest.approx(sums / exact_sums[0][:, 0].sum(), abs=tolerance)


def test_name_label_propagates_from_titled_mention_to_distant_mentions(model):
    mentions = f"Then Okafor left for Lisbon, {generate_text(1, 500)}. " * 12
    assert detect_entities(model, mentions) == []
    assert (
        detect_entities(model, f"{mentions} We thank Dr. Okafor.")
        == [("name", "Okafor")] * 13
    )


@pytest.mark.parametrize(("title", "name"), [("Dr.", "Li"), ("Mr.", "Wu")])
def test_detects_repeated_mentions_of_two_letter_names(model, title, name):
    mentions = f"Then {name} left for Lisbon, {generate_text(1, 50)}. " * 3
    assert detect_entities(model, mentions) == []
    assert (
        detect_entities(model, f"We thank {title} {name} for this. {mentions}")
        == [("name", name)] * 4
    )


def test_detects_name_matching_email_local_part_but_not_domain(model):
    text = "Mail jose.doe@acme.example today. I told José Doe about Acme in 2019."
    assert detect_entities(model, text) == [
        ("email", "jose.doe@acme.example"),
        ("name", "José Doe"),
    ]


def test_classifies_numbers_by_context(model):
    text = "Phone: (020) 555-0199. Invoice 48213 is due on 2024-05-27. Again: 555-0199"
    assert detect_entities(model, text) == [
        ("phone", "(020) 555-0199"),
        ("phone", "555-0199"),
    ]


def test_mentions_in_other_documents_have_no_effect(model):
    _, spans = detect_spans(
        model,
        pa.array(
            [
                "We thank Dr.",
                "Okafor left.",
                "We thank Dr. Okafor",
                "Lisbon met Okafor.",
            ]
        ),
    )
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 1, 0]


def test_precision_and_recall_on_held_out_examples(model):
    texts, expected_spans = zip(*generate_starter_examples(900)[600:])
    _, actual_spans = detect_spans(model, pa.array(texts))
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(actual_spans, expected_spans)
    )
    assert true_positives >= 0.97 * max(
        sum(map(len, actual_spans)), sum(map(len, expected_spans))
    )


def test_handles_edge_case_documents(spark):
    long_text = f"{generate_text(1, 200_000)} {'a' * 300_000} {'1' * 300_000} and {'1.' * 50_000} é😀 a@b.example"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "at 10.0.0.1"),
        (5, long_text),
        (5, long_text),
        (6, "+3056 9309 0259 04"),
    ]
    docs_df = documents(spark, rows)
    actual = find_personal_data(docs_df, train_detector(docs_df)).collect()
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.spans for row in actual[:4]] == [[], [], [], [("ip", 3, 11)]]
    assert actual[4] == actual[5] and actual[4].spans[-1] == (
        "email",
        len(long_text) - 11,
        len(long_text),
    )
    assert actual[6].spans == [("phone", 0, 18), ("card", 1, 18)]
    assert all(set(row.pattern_spans) <= set(row.spans) for row in actual)


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "no capitals"}])
def test_handles_tables_without_tokens(spark, model, texts):
    assert [
        row.spans
        for row in find_personal_data(documents(spark, texts), model).collect()
    ] == [[]] * len(texts)
