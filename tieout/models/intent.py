"""Train an intent classifier on the tool call log to route reconciliation requests without an LLM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.conventions import TOOL_NAME
from tieout.functions.text import ascii_lower
from tieout.models.classifier import TermClassifier


def label_requests(requests: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """Deduplicate requests and set ``label`` to 1 if the assistant called the reconciliation tool, otherwise 0."""
    positive_labels = (
        tool_calls.filter(F.col("tool_name") == TOOL_NAME)
        .groupBy("request_id")
        .agg(F.lit(1).alias("label"))
    )
    messages = requests.select("request_id", "asked_at", "text").dropDuplicates(
        ["request_id"]
    )
    return messages.join(positive_labels, "request_id", "left").fillna(0, "label")


def train_intent(labelled: DataFrame) -> TermClassifier:
    """Train the intent classifier with balanced class weights, since most messages request a reconciliation."""
    examples = labelled.groupBy(_ngram_terms().alias("terms"), "label").count()
    return TermClassifier.fit(examples, features=2**15, shrinkage=3, balanced=True)


def score_intent(model: TermClassifier, requests: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` columns based only on the request text."""
    return model.score(requests, _ngram_terms()).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _ngram_terms() -> Column:
    """Extract the distinct unigrams and bigrams from the full text.

    Digits are normalized to 0 so that features capture a date's format rather than its value.
    """
    normalized = F.translate(
        ascii_lower(F.coalesce("text", F.lit(""))), "123456789", "0" * 9
    )
    cleaned = F.regexp_replace(normalized, r"[^\p{L}0]+", " ")
    unigrams = F.regexp_extract_all(cleaned, F.lit(r"\S+"), 0)
    bigrams = F.regexp_extract_all(cleaned, F.lit(r"(?<!\S)(?=(\S++ \S++))"), 1)
    return F.array_distinct(F.concat(unigrams, bigrams))
