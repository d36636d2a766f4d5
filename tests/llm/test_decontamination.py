import random
from collections import Counter

from tests.llm import brute_force
from tests.llm.corpora import documents, replace_random_words, generate_text
from tieout.llm.decontamination import (
    find_contained_items,
    summarize_contamination,
    with_excerpts,
)


def benchmark(spark, texts):
    return (
        documents(spark, texts).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


def test_finds_items_of_all_sizes_in_long_documents(spark, either_size):
    rng = random.Random(5)
    sizes = [5, 6, 9, 14, 20, 33, 60, 150, 700] * 2
    items = {
        item_id: generate_text(("item", item_id), size, "south")
        for item_id, size in enumerate(sizes)
    }
    texts = {}
    for doc_id in range(120):
        item = items[doc_id % len(items)]
        reformatted = item.upper().replace(" ", ",\n“")
        injected = rng.choice(
            [
                item,
                reformatted,
                replace_random_words(item, doc_id, 1),
                item[: len(item) // 3],
                "",
            ]
        )
        texts[doc_id] = (
            f"{generate_text(doc_id, rng.choice([0, 7, 3000]))} {injected} {generate_text(-doc_id, rng.choice([0, 500]))}"
        )
    texts[500] = f"{generate_text('long', 200_000)} {items[3]}"
    actual = find_contained_items(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    expected = brute_force.compute_containment_scores(texts, items, 0.5)
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    assert 50 < len(expected) < 100 and (500, 3) in expected


def test_contamination_summary_matches_known_values(spark):
    items = [
        (7, "a b c d e f g h"),
        (7, "a b c d e f g h"),
        (9, "A, b c d e f g h."),
        (1, "a b c"),
        (2, None),
        (3, ""),
    ]
    rows = [
        (1, "x a b c d e f g h"),
        (2, "a b c d e f"),
        (3, "a b c d e"),
        (4, None),
        (5, ""),
        (2, "a b c d e f"),
    ]
    rows.append((None, "c d e f g h"))
    actual = Counter(
        map(
            tuple,
            summarize_contamination(
                documents(spark, rows), benchmark(spark, items)
            ).collect(),
        )
    )
    clean_rows = [(doc_id, False, 0, None, 0.0) for doc_id in (4, 5)]
    rows_matching_all = [(doc_id, True, 3, 1, 1.0) for doc_id in (1, 2, 2)]
    assert actual == Counter(
        [*rows_matching_all, (3, True, 1, 1, 1.0), (None, True, 2, 7, 0.5), *clean_rows]
    )


def test_short_items_require_full_word_sequence_match(spark):
    items = {
        1: "Zugzwang",
        2: "red fox",
        3: "red fox runs",
        4: "Who wrote the Iliad?",
        5: "?!",
        6: "red hen",
    }
    texts = {
        1: "A RED,\nfox runs",
        2: "zugzwang",
        3: "so who wrote the iliad then",
        4: "fox red",
    }
    texts |= {
        5: "fox, red foxes?!",
        6: "who wrote the",
        7: "iliad",
        8: f"{generate_text(1, 5000)} red fox red fox",
        9: None,
    }
    actual = find_contained_items(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 2, 1.0),
        (1, 3, 1.0),
        (2, 1, 1.0),
        (3, 4, 1.0),
        (8, 2, 1.0),
    ]


def test_items_without_spaces_match_by_characters(spark):
    items = {
        1: "法国的首都是哪里？",
        2: "แมวกินปลา",
        3: "春天，夏天，秋天，冬天，四季",
        4: "这是一个很长很长的问题的第一行\n对",
    }
    texts = {
        1: "请问法国的首都是哪里呢",
        2: "วันนี้แมวกินปลาทู",
        3: "有春天，夏天，秋天，冬天，四季分明",
        4: items[3],
    }
    texts |= {5: "法国的首都是巴黎，对", 6: "他说这是一个很长很长的问题的第一行吗"}
    docs, items = documents(spark, texts), benchmark(spark, items)
    actual = find_contained_items(docs, items).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 3, 1.0),
        (4, 3, 1.0),
    ]
    assert {
        row.doc_id for row in find_contained_items(docs, with_excerpts(items)).collect()
    } == {1, 2, 3, 4, 6}


def test_handles_empty_tables(spark):
    texts = {1: generate_text(1, 20)}
    assert (
        summarize_contamination(documents(spark, {}), benchmark(spark, texts)).collect()
        == []
    )
    assert (
        not summarize_contamination(documents(spark, texts), benchmark(spark, {}))
        .first()
        .contaminated
    )
