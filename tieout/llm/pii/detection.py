"""Train the skip-chain CRF and use it to detect PII in a DataFrame of documents."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import find_runs
from tieout.llm.pii.examples import Example, generate_starter_examples
from tieout.llm.pii.features import Tokens
from tieout.llm.pii.patterns import KINDS, Span, pattern_spans
from tieout.llm.pii.skip_chain import SkipChain
from tieout.llm.sampling import collect_sample
from tieout.llm.tasks import doc_id, map_chunks, sanitize_text

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def train_detector(
    docs: DataFrame,
    annotated: Sequence[Example] = (),
    sample_size: int = 64,
    max_text_length: int = 1000,
    num_starter_examples: int = 600,
) -> SkipChain:
    """Fit the model on synthetic examples, any ``annotated`` texts, and a bounded sample of the ``text`` in ``docs``.

    Up to ``sample_size`` texts of at most ``max_text_length`` characters are sampled by hash and labelled by pattern
    matching, which exposes the model to the corpus's non-PII vocabulary. Empty input still yields a usable model.
    """
    eligible_docs = docs.select(sanitize_text()).filter(
        F.length("text").between(1, max_text_length)
    )
    weakly_labelled = [
        (text, pattern_spans(text))
        for text in collect_sample(eligible_docs, sample_size)
    ]
    return fit_examples(
        [*generate_starter_examples(num_starter_examples), *annotated, *weakly_labelled]
    )


def find_personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Detect PII spans in the full ``text`` of each document.

    Patterns match email addresses, IP addresses, valid card numbers and international phone numbers. These matches
    are always retained and also serve as CRF features. The CRF adds spans that don't overlap them: capitalised
    names, and numbers identified by their context or by another mention.

    Returns one row per input row: ``doc_id``, ``pattern_spans`` and ``spans`` (both pattern and CRF spans). Each span
    has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then in ``KINDS``
    order.

    Null text is treated as empty and has no spans. Null ids pass through, and rows are not deduplicated. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    schema = f"doc_id long, pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    return map_chunks(
        docs.select(doc_id(), sanitize_text()),
        partial(_detect_batch, model=model),
        schema,
    )


def fit_examples(examples: Sequence[Example]) -> SkipChain:
    texts, spans = zip(*examples)
    tokens = Tokens(pa.array(texts), [pattern_spans(text) for text in texts])
    return SkipChain.fit(tokens, tokens.labels_of(spans))


def detect_spans(
    model: SkipChain, texts: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the pattern spans and the combined pattern and CRF spans for each text."""
    strings = texts.to_pylist()
    matches = [pattern_spans(text) for text in strings]
    tokens = Tokens(texts, matches)
    labels = np.where(tokens.matched, 0, model.decode(tokens))
    run_starts, run_lengths = find_runs(labels, np.cumsum(~tokens.follows_closely()))
    spans = [list(text_matches) for text_matches in matches]
    for first, last in zip(
        run_starts[labels[run_starts] > 0],
        (run_starts + run_lengths - 1)[labels[run_starts] > 0],
    ):
        row = tokens.text[first]
        start, end = (
            int(offset - tokens.text_offsets[row])
            for offset in (tokens.starts[first], tokens.ends[last])
        )
        include_open_paren = (
            strings[row][start - 1 : start] == "(" and ")" in strings[row][start:end]
        )
        spans[row].append(Span(start - include_open_paren, int(labels[first]) - 1, end))
    return matches, [sorted(text_spans) for text_spans in spans]


def _detect_batch(piece: pa.RecordBatch, model: SkipChain) -> Sequence:
    detections = detect_spans(model, piece["text"])
    columns = (
        [[(KINDS[kind], start, end) for start, kind, end in spans] for spans in column]
        for column in detections
    )
    return piece["doc_id"], *columns
