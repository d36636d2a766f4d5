"""End-to-end jobs that each apply one operator to a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.decontamination import summarize_contamination
from tieout.llm.jaccard_join import similar_documents
from tieout.llm.language import identify_languages, train_language_model
from tieout.llm.line_dedup import remove_similar_lines
from tieout.llm.mixing import mix_sources
from tieout.llm.neighbours import find_nearest_neighbours
from tieout.llm.pages.extraction import extract_main_text, train_extractor
from tieout.llm.pii.detection import find_personal_data, train_detector
from tieout.llm.pii.patterns import PATTERN_KINDS
from tieout.llm.substring_dedup import remove_repeated_passages
from tieout.llm.suffix_dedup import remove_repeated_bytes
from tieout.sources.tables import InputTables

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and a hash of the remaining bytes."""
    result = remove_repeated_bytes(
        InputTables(spark, data_dir).read("documents"), threshold=100
    )
    n_spans = F.array_size("spans").cast("bigint").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = InputTables(spark, data_dir).read("documents")
    model = train_language_model(docs.filter(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(InputTables(spark, data_dir).read("documents"), temperature=2.0)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = InputTables(spark, data_dir).read("embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(InputTables(spark, data_dir).read("documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = InputTables(spark, data_dir).read("pages")
    return extract_main_text(pages, train_extractor(pages))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similar_documents(InputTables(spark, data_dir).read("documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    tables = InputTables(spark, data_dir)
    return summarize_contamination(tables.read("documents"), tables.read("benchmark"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a hash of each remaining text."""
    result = remove_repeated_passages(
        InputTables(spark, data_dir).read("documents"), window=13
    )
    normalized_text = F.trim(F.regexp_replace("text", _IRREGULAR_WHITESPACE, " "))
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a hash of those matches, and all PII spans."""
    docs = InputTables(spark, data_dir).read("documents")
    return find_personal_data(docs, train_detector(docs)).select(
        "doc_id",
        *(
            _count_spans_of_kind(kind, "pattern_spans").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def _count_spans_of_kind(kind: str, spans_column: str) -> Column:
    return F.array_size(F.filter(spans_column, lambda span: span["kind"] == kind)).cast(
        "bigint"
    )


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
