import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
)
from tieout.llm.arrays import Lists
from tieout.llm.count_min import compute_grid_size, filter_repeated_entries
from tieout.llm.substring_dedup import remove_repeated_passages
from tieout.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=200).map(bytes),
    st.integers(1, 30),
)
def test_radix_sort_orders_suffixes_to_given_depth_and_groups_ties(data, depth):
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    assert order.tolist() == sorted(
        starts, key=lambda start: data[start : start + depth]
    )
    windows = [data[start : start + depth] for start in order]
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(1)
    keys = rng.sample(range(2**31), 20_000)
    blocks = [Counter(rng.choices(keys, k=3000)) for _ in range(5)]
    entries = np.array(
        [key << 1 | (count > 1) for block in blocks for key, count in block.items()],
        np.uint32,
    )
    actual = filter_repeated_entries(
        Lists(entries, np.array([len(block) for block in blocks]))
    )
    true_duplicates = {
        key for key, count in sum(blocks, Counter()).items() if count > 1
    }
    estimated_duplicates = set((actual.values >> 1).tolist())
    assert (
        true_duplicates <= estimated_duplicates
        and len(estimated_duplicates - true_duplicates) < 50
    )
    assert actual.counts.tolist() == [
        len(estimated_duplicates & block.keys()) for block in blocks
    ]


@pytest.mark.parametrize("size", [10**9, 10**12, 10**14])
def test_grid_bounds_block_and_shard_sizes_and_avoids_small_messages(size):
    num_keys = size / 6
    num_blocks, num_shards = compute_grid_size(size, num_keys)
    assert (
        size / num_blocks <= 2**26
        and num_keys / num_shards <= 2**24
        and num_keys / (num_blocks * num_shards) > 7
    )


@pytest.mark.parametrize("threshold", [100, 7])
def test_byte_dedup_matches_brute_force(spark, either_size, threshold):
    texts = generate_overlapping_texts(threshold)
    actual = collect_by_id(remove_repeated_bytes(documents(spark, texts), threshold))
    assert {
        key: (row.spans, row.kept) for key, row in actual.items()
    } == brute_force.repeated_bytes(texts, threshold)
    for key, row in actual.items():
        assert (
            row.n_bytes
            == len((texts[key] or "").encode())
            == row.n_removed + len(row.kept)
        )


@pytest.mark.parametrize("window", [13, 2])
def test_passage_dedup_matches_brute_force(spark, either_size, window):
    texts = generate_overlapping_texts(window)
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts), window))
    expected = brute_force.remove_repeated_words(texts, window)
    assert {
        key: (row.spans, brute_force.tokenize(row.text)) for key, row in actual.items()
    } == expected
    assert all(
        row.n_words == row.n_removed + len(expected[key][1])
        for key, row in actual.items()
    )


def test_byte_dedup_matches_known_values(spark):
    rows = [
        (1, "abcd"),
        (2, "ef"),
        (3, "cdef"),
        (4, "xxxxx"),
        (5, "_bcd_abc"),
        (6, "uvwé"),
        (7, "vwè"),
        (8, None),
    ]
    rows += [(0, "pqrs"), (0, "pqrs"), (None, "pqrs")]
    actual = remove_repeated_bytes(documents(spark, rows), threshold=3).collect()
    expected = [
        b"abcd",
        b"ef",
        b"cdef",
        b"x",
        b"__",
        "uvwé".encode(),
        "è".encode()[1:],
        b"",
        b"pqrs",
        b"pqrs",
        b"pqrs",
    ]
    assert Counter((row.doc_id, bytes(row.kept)) for row in actual) == Counter(
        zip([row[0] for row in rows], expected)
    )


def test_passage_dedup_matches_known_values(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x\ta\nb  c\ny z"),
        (3, " z a b c "),
        (4, "A b c"),
        (5, None),
    ]
    rows += [(0, "p q r"), (0, "p q r"), (None, "p q r")]
    actual = remove_repeated_passages(documents(spark, rows), window=3).collect()
    expected = ["a b c a b c", "x\ty z", " z ", "A b c", "", "p q r", "p q r", "p q r"]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        zip([row[0] for row in rows], expected)
    )


def test_removes_duplicates_at_end_of_very_long_texts(spark):
    shared_suffix = generate_text("tail", 40)
    texts = {
        1: f"{generate_text(1, 150_000)} {shared_suffix}",
        2: f"{'w' * 10**6} {shared_suffix}",
    }
    docs = documents(spark, texts)
    assert [
        row.n_removed
        for row in remove_repeated_passages(docs).orderBy("doc_id").collect()
    ] == [0, 40]
    assert collect_by_id(remove_repeated_bytes(docs))[2].kept == b"w"


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_table_and_short_invalid_utf8_texts(spark, operator):
    assert operator(documents(spark, {})).collect() == []
    # Synthetic input with invalid UTF-8 bytes.
    invalid_df = spark.range(3).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF20C3")).cast("string").alias("text"),
    )
    assert [
        row.n_removed for row in operator(invalid_df).select("n_removed").collect()
    ] == [0, 0, 0]
