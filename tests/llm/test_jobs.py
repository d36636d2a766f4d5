"""End-to-end tests for the LLM jobs and the corpus pipeline."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm import jobs
from tieout.sources.scratch import materialize
from tieout.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.001")


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_exact_dedup_digests_match_brute_force(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    assert collect_by_id(jobs.suffix_array_dedup(spark, sample)) == {
        doc_id: (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduped),
            len(spans),
            digest(deduped),
        )
        for doc_id, (spans, deduped) in brute_force.repeated_bytes(texts, 100).items()
    }
    assert collect_by_id(jobs.substring_dedup(spark, sample)) == {
        doc_id: (
            doc_id,
            size := len(brute_force.tokenize(texts[doc_id])),
            size - len(deduped),
            digest(" ".join(deduped)),
        )
        for doc_id, (_, deduped) in brute_force.remove_repeated_words(texts, 13).items()
    }


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    labels = read_column_by_id(sample, "documents", "lang")
    held_out = [
        row for row in jobs.language_id(spark, sample).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.95


def test_embedding_neighbours_meets_recall_target(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    ids, vectors = map(
        np.array, zip(*read_column_by_id(data_dir, "embeddings", "embedding").items())
    )
    expected = {
        (query_id, neighbour)
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour in ids[
            np.argsort(
                np.linalg.norm(vectors - query, axis=1) + 1e9 * (ids == query_id)
            )[:10]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.embedding_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_html_extraction_returns_article_text(spark, sample):
    pages = read_column_by_id(sample, "pages", "html")
    articles = {
        page_id: re.search("(?s)<article>.*</article>", page)[0]
        for page_id, page in pages.items()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", text)).split())
        for page_id, text in articles.items()
    }
    assert {
        page_id: row.text
        for page_id, row in collect_by_id(jobs.html_extraction(spark, sample)).items()
    } == expected


def test_personal_data_counts_matches_without_flagging_clean_documents(spark, sample):
    actual = collect_by_id(jobs.personal_data(spark, sample))
    for doc_id, text in read_column_by_id(sample, "documents", "text").items():
        matches = brute_force.find_pattern_matches(text)
        counts = Counter(kind for kind, _, _ in matches)
        span_strings = [":".join(map(str, span)) for span in matches]
        assert actual[doc_id][1:6] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
            digest(",".join(span_strings)),
        )
        assert set(span_strings) <= set(actual[doc_id].spans.split(",")) and bool(
            actual[doc_id].spans
        ) == bool(matches)


def test_pipeline_applies_each_stage(spark, tmp_path):
    benchmark_item = generate_text("item", 20)
    footer = generate_text("footer", 12)
    story = generate_text("story", 300)
    rewrapped = re.sub(r"((?:\S+ ){9}\S+) ", "\\1\n", replace_random_words(story, 0, 1))
    clean_texts = {
        doc_id: generate_text(
            doc_id, 200_000 if doc_id == 20 else 80, ["north", "south"][doc_id % 2]
        )
        for doc_id in range(20, 40)
    }
    rows = [
        (doc_id, text, ["north", "south"][doc_id % 2], "ab"[doc_id > 21], 0)
        for doc_id, text in clean_texts.items()
    ]
    rows += [rows[1], (None, generate_text("no id", 50), "north", "a", 0)]
    rows += [
        (1, None, "north", "a", None),
        (2, "12 34", None, "a", 5),
        (3, "語" * 50, None, "a", 50),
    ]
    rows += [
        (4, f"{story}\n{footer}", None, None, 0),
        (5, footer, "north", "a", 0),
        (6, rewrapped, "north", "a", 0),
    ]
    rows += [
        (7, f"{generate_text(7, 60)}\n{footer}!", "north", "a", 0),
        (8, f"{generate_text(8, 60)} {benchmark_item}", "north", "a", 0),
    ]
    with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(
        spark, [(1, benchmark_item)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    docs_df, remaining_ids_by_stage = (
        spark.read.parquet(str(tmp_path / "documents.parquet")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == create_local_df(spark, [], DOCUMENT_SCHEMA).dtypes
        remaining_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id").collect()
                if row.doc_id not in clean_texts
            )
        )
    assert remaining_ids_by_stage == [[4, 5, 6, 7, 8], [4, 6, 7, 8], [4, 7, 8], [4, 7]]
    actual = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_id(docs_df).items()
    }
    expected = clean_texts | {4: f"{story}\n{footer}", 7: generate_text(7, 60)}
    assert actual == {doc_id: (text, len(text)) for doc_id, text in expected.items()}

    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, str(tmp_path))
    assert (
        Counter(corpus_pipeline.run(spark, str(tmp_path)).collect())
        == Counter(mixed_df.collect())
        != Counter()
    )


def test_detects_contamination_remaining_after_line_dedup(spark, tmp_path):
    first = generate_text("first", 6)
    middle = generate_text("inner", 60)
    last = generate_text("last", 5)
    benchmark_item = f"{first}\n{middle}\nYes.\n{last}"
    injected_texts = {1: benchmark_item, 2: benchmark_item, 3: "Yes.", 4: ""}
    injected_texts |= {
        10 + start: " ".join(middle.split()[start : start + 13]) for start in range(48)
    }
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {text} {generate_text(-doc_id, 60)}",
            "north",
            "a",
            0,
        )
        for doc_id, text in injected_texts.items()
    ]
    benchmark_df = create_local_df(
        spark, [(1, benchmark_item), (2, None), (3, "")], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    deduped_df = materialize(
        corpus_pipeline.drop_repeated_lines(
            spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), ""
        )
    )
    deduped_by_id = collect_by_id(deduped_df)
    assert (
        deduped_by_id.keys() == injected_texts.keys()
        and f"{first}\n{last}" in deduped_by_id[2].text
    )
    assert sorted(
        collect_by_id(
            corpus_pipeline.drop_contaminated(spark, deduped_df, str(tmp_path))
        )
    ) == [3, 4]


@pytest.mark.parametrize(
    ("labels", "also_kept"), [(["north", "NORTH"], []), ([None, None], [-3])]
)
def test_language_filter_keeps_clean_documents_with_duplicate_or_null_labels(
    spark, labels, also_kept
):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 400),
            labels[doc_id % 2] if doc_id < 200 else None,
            "a",
            0,
        )
        for doc_id in range(300)
    ]
    rows += [
        (-1, None, None, "a", 0),
        (-2, "12 34", None, "a", 0),
        (-3, "語" * 50, None, "a", 0),
    ]
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert sorted(collect_by_id(filtered_df)) == [*also_kept, *range(300)]


def test_drop_near_duplicates_keeps_one_row_for_duplicate_ids(spark):
    story = generate_text("story", 300)
    rows = [
        (1, story),
        (1, story),
        (2, replace_random_words(story, 0, 1)),
        (2, replace_random_words(story, 0, 1)),
        (3, None),
        (3, None),
        (4, ""),
    ]
    docs_df = create_local_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    assert sorted(
        collect_by_id(corpus_pipeline.drop_near_duplicates(spark, docs_df, ""))
    ) == [1, 3, 4]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
