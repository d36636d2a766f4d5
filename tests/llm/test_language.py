import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.language import (
    SEGMENT_BYTES,
    identify_languages,
    count_phrases,
    train_language_model,
)
from tieout.llm.suffix_automaton import SuffixAutomaton
from tieout.llm.tokens import to_byte_lists
from tieout.sources.tables import create_local_df


def labelled(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    counts = {"north": 400, "south": 40, "east": 2}
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang, count in counts.items()
        for seed in range(count)
    ]
    rows += [("north", "same old copy")] * 2000 + [
        (None, "unlabelled"),
        ("numbers", "123"),
        ("nothing", None),
    ]
    return train_language_model(labelled(spark, rows))


def count_greedy_phrases(reference: str, text: str) -> int:
    phrase_count = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        phrase_count, text = phrase_count + 1, text[max(match_length, 1) :]
    return phrase_count


@settings(deadline=None, max_examples=60)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
)
def test_automaton_parses_into_longest_matches(reference, texts):
    texts.append(texts[0] * 20)
    actual = count_phrases(
        [SuffixAutomaton.of(reference.encode())], to_byte_lists(pa.array(texts))
    )
    segmented_texts = [
        [
            text[start : start + SEGMENT_BYTES]
            for start in range(0, len(text), SEGMENT_BYTES)
        ]
        for text in texts
    ]
    assert actual[0].tolist() == [
        sum(count_greedy_phrases(reference, segment) for segment in segments)
        for segments in segmented_texts
    ]


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    assert (
        sorted(model) == sorted(SYLLABLES)
        and max(automaton.text_bytes for automaton in model.values()) <= 2**15
    )
    labels = dict(enumerate(list(SYLLABLES) * 50))
    texts = {
        doc_id: generate_text(("held out", doc_id), 3 + doc_id, lang).title()
        for doc_id, lang in labels.items()
    }
    predictions = collect_by_id(identify_languages(documents(spark, texts), model))
    assert {doc_id: row.lang_pred for doc_id, row in predictions.items()} == labels
    assert all(0.2 < row.score <= 1 for row in predictions.values())


@pytest.mark.parametrize("header_words", [60, 1000])
def test_shared_header_does_not_dominate_training(spark, header_words):
    header = generate_text("header", header_words, "east")
    labels = dict(enumerate(["north", "south"] * 20))
    rows = [
        (lang, f"{header}\n{generate_text(doc_id, 2 * header_words, lang)}")
        for doc_id, lang in labels.items()
    ]
    trained_model = train_language_model(labelled(spark, rows), training_bytes=4096)
    assert [automaton.text_bytes for automaton in trained_model.values()] == [
        4096,
        4096,
    ]
    texts = {
        doc_id: generate_text(("held out", doc_id), 30, lang)
        for doc_id, lang in labels.items()
    }
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), trained_model)
    )
    assert {doc_id: row.lang_pred for doc_id, row in predictions.items()} == labels


def test_handles_edge_case_texts(spark, model):
    mostly_south = f"{generate_text(1, 3000)} {generate_text(2, 200_000, 'south')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 — €"),
        (4, mostly_south),
        (5, "語語語"),
        (None, generate_text(3, 9)),
        (1, None),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(1, 0), (2, 0), (3, 0), (1, 0)]
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert (predictions_by_id[4].lang_pred, predictions_by_id[None].lang_pred) == (
        "south",
        "north",
    )
    assert predictions_by_id[5].lang_pred in model and predictions_by_id[5].score < 0.05


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        labelled(spark, [("b", "same text"), ("a", "same text")])
    )
    assert tuple(
        identify_languages(documents(spark, {1: "same"}), tied_model).first()
    ) == (1, "a", 0.0)


def test_training_does_not_depend_on_partitioning(spark):
    training_df = labelled(
        spark, [("north", generate_text(seed, 30)) for seed in range(100)]
    )
    first, second = (
        train_language_model(training_df.repartition(num_partitions), sample_texts=8)[
            "north"
        ]
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first.targets, second.targets)


def test_handles_empty_tables(spark, model):
    empty_model = train_language_model(labelled(spark, []))
    assert tuple(
        identify_languages(documents(spark, {1: "text"}), empty_model).first()
    ) == (1, "und", 0.0)
    assert identify_languages(documents(spark, {}), model).collect() == []
