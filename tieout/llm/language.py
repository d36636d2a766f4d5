"""Identify languages by cross-parsing.

A text is greedily parsed, left to right, into the longest phrases that occur in a language's training text. The
phrase count times the bits needed to encode a phrase estimates the text's cross entropy under that language (Ziv and
Merhav, 1993). The predicted language is the one with the lowest encoding cost.
"""

import math
import random
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    Lists,
    ranges_to_mask,
    counts_to_offsets,
    counts_to_parent_indices,
)
from tieout.llm.sampling import hash_sample
from tieout.llm.suffix_automaton import PADDING_BYTE, SuffixAutomaton
from tieout.llm.tasks import (
    to_record_batch,
    doc_id,
    map_chunks,
    split_batches,
    prepare_tasks,
    sanitize_text,
)
from tieout.llm.tokens import to_binary_column, to_byte_lists, in_range
from tieout.sources.scratch import materialize

UNDETERMINED = "und"

# Segment size for vectorized parsing. Phrases never cross a segment boundary.
SEGMENT_BYTES = 256

# Maximum combined size of all training texts. The model is at most 36 times this size.
MODEL_TEXT_BYTES = 4 * 2**20
MIN_TRAINING_TEXT_BYTES = 1024

_PHRASE_LENGTH_BITS = 8
_SNIPPET_BYTES = 32
_BATCH_BYTES = 4 * 2**20
_PREDICTION_SCHEMA = "lang_pred string, score double, fit double"
_AUTOMATON_SCHEMA = "lang string, text_bytes long, sources array<int>, symbols array<int>, targets array<int>"

type LanguageModel = Mapping[str, SuffixAutomaton]


def train_language_model(
    labelled: DataFrame, sample_texts: int = 256, training_bytes: int = 2**15
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` from a bounded sample of its ``text``.

    Up to ``sample_texts`` distinct texts per language are sampled by hash and combined into a training text of at
    most ``training_bytes``. Snippets are taken from across each text so that a common header doesn't dominate.
    Rows with a null language or no letters are ignored, as are other columns. Empty input produces an empty model.
    """
    arrow_schema = prepare_tasks(labelled.sparkSession, _AUTOMATON_SCHEMA)
    valid_docs = labelled.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text()
    )
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )

    def extract_excerpts(batch: pa.RecordBatch) -> Sequence:
        texts = to_binary_column(normalize_texts(batch["text"])).to_pylist()
        return batch["lang"], [_sample_excerpt(text, training_bytes) for text in texts]

    sampled_docs = hash_sample(
        valid_docs, "text", sample_texts, per=["lang"]
    ).distinct()
    excerpts = materialize(
        map_chunks(sampled_docs, extract_excerpts, "lang string, text binary")
    )
    n_languages = excerpts.select("lang").distinct().count()
    if n_languages * MIN_TRAINING_TEXT_BYTES > MODEL_TEXT_BYTES:
        raise ValueError(
            f"lang has {n_languages} distinct values, too many to be languages"
        )
    byte_budget = min(training_bytes, MODEL_TEXT_BYTES // max(n_languages, 1))

    def build_automaton(texts: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            _build_training_text(sorted(texts["text"].to_pylist()), byte_budget)
        )
        row = (
            texts["lang"][0].as_py(),
            automaton.text_bytes,
            automaton.sources,
            automaton.symbols,
            automaton.targets,
        )
        return pa.table(to_record_batch([[value] for value in row], arrow_schema))

    automata = (
        excerpts.groupBy("lang")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    return {
        lang.as_py(): SuffixAutomaton(
            size.as_py(), *(column.values.to_numpy() for column in edges)
        )
        for lang, size, *edges in zip(*automata.columns)
    }


def predict_language_column(
    spark: SparkSession, model: LanguageModel, column: str = "text"
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``fit`` for the full text in ``column``.

    ``score`` is the fraction of bits the predicted language saves over the runner-up, or over one phrase per byte
    if that is cheaper. It is near 0 for text in an unknown language, for bilingual text, and when two labels denote
    nearly the same language. ``fit`` is independent of the other languages: it is the fraction of phrases saved
    over parsing the reversed bytes, a baseline with the language's letters but not its words.

    Null texts and texts without letters get ``und`` with a score and fit of 0, as do all texts if the model is
    empty. Ties are broken alphabetically.
    """
    arrow_schema = prepare_tasks(spark, _PREDICTION_SCHEMA)
    broadcast_model = spark.sparkContext.broadcast(dict(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        results = [
            to_record_batch(
                predict_languages(broadcast_model.value, batch["text"]), arrow_schema
            )
            for batch in batches
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and evaluate it twice.
    return predict.asNondeterministic()(sanitize_text(column))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, using :func:`predict_language_column` on ``text``."""
    predicted = docs.select(
        doc_id(), predict_language_column(docs.sparkSession, model).alias("found")
    )
    return predicted.select("doc_id", "found.lang_pred", "found.score")


def predict_languages(model: LanguageModel, texts: pa.Array) -> Sequence:
    """Return the predicted language, score and fit of each text."""
    if not model:
        return [UNDETERMINED] * len(texts), *np.zeros((2, len(texts)))
    labels = sorted(model)
    normalized = normalize_texts(texts)
    phrase_bits = np.array(
        [math.log2(model[label].text_bytes) + _PHRASE_LENGTH_BITS for label in labels]
    )
    automata = [model[label] for label in labels]
    bits = count_phrases(automata, normalized) * phrase_bits[:, None]
    best_indices = bits.argmin(axis=0)
    reversed_bits = (
        _count_reverse_phrases(automata, best_indices, normalized)
        * phrase_bits[best_indices]
    )
    best_bits, runner_up_bits = np.sort(
        np.vstack([bits, normalized.counts * phrase_bits[best_indices]]), axis=0
    )[:2]
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    languages = pa.array([*labels, UNDETERMINED]).take(
        np.where(has_letter, best_indices, len(labels))
    )
    return languages, *(
        np.maximum(1 - best_bits / np.maximum(baseline, 1), 0) * has_letter
        for baseline in (runner_up_bits, reversed_bits)
    )


def count_phrases(automata: Sequence[SuffixAutomaton], texts: Lists) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per text."""
    segment_counts = -(-texts.counts // SEGMENT_BYTES)
    starts = counts_to_offsets(segment_counts) * SEGMENT_BYTES
    padded = np.full(starts[-1], PADDING_BYTE, np.uint8)
    padded[ranges_to_mask(starts[:-1], starts[:-1] + texts.counts, len(padded))] = (
        texts.values
    )
    segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)
    text_indices = counts_to_parent_indices(segment_counts)
    counts = [
        np.bincount(text_indices, automaton.count_phrases(segments), len(texts.counts))
        for automaton in automata
    ]
    return np.array(counts) - (segment_counts * SEGMENT_BYTES - texts.counts)


def normalize_texts(texts: pa.Array) -> Lists:
    """Lowercase the texts and collapse each run of ASCII non-letters after a word into a single space."""
    data, counts = to_byte_lists(pc.utf8_lower(texts))
    offsets = counts_to_offsets(counts)
    is_letter = in_range(data, "a", "z") | (data >= 0x80)
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    dropped_counts = np.diff(np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    return Lists(
        np.maximum(data * is_letter, ord(" "))[keep_mask], counts - dropped_counts
    )


def _count_reverse_phrases(
    automata: Sequence[SuffixAutomaton], best_indices: np.ndarray, texts: Lists
) -> np.ndarray:
    """Count the phrases in each reversed text, using the automaton of its predicted language."""
    phrase_counts = np.zeros(len(best_indices))
    for lang_index in np.unique(best_indices):
        mask = best_indices == lang_index
        reversed_texts = Lists(
            texts.values[np.repeat(mask, texts.counts)][::-1], texts.counts[mask][::-1]
        )
        phrase_counts[mask] = count_phrases([automata[lang_index]], reversed_texts)[
            0, ::-1
        ]
    return phrase_counts


def _build_training_text(texts: Sequence[bytes], byte_budget: int) -> bytes:
    """Concatenate excerpts, splitting the budget evenly and reallocating unused bytes to longer texts."""
    excerpts = []
    for n_remaining, text in zip(range(len(texts), 0, -1), sorted(texts, key=len)):
        excerpts.append(_sample_excerpt(text, byte_budget // n_remaining))
        byte_budget -= len(excerpts[-1])
    return b"".join(excerpts)


def _sample_excerpt(text: bytes, max_bytes: int) -> bytes:
    """Sample up to ``max_bytes`` as snippets stratified by position, using the text as the random seed."""
    if len(text) <= max_bytes:
        return text
    rng = random.Random(text)
    excess_bytes = len(text) - max_bytes
    snippets = []
    for start, end in pairwise([*range(0, max_bytes, _SNIPPET_BYTES), max_bytes]):
        offset = rng.randint(
            excess_bytes * start // max_bytes, excess_bytes * end // max_bytes
        )
        snippets.append(text[start + offset : end + offset])
    return b"".join(snippets)
