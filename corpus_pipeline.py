"""Pipeline that turns raw documents into a shuffled training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of Parquet tables. All stages except the last return exactly the columns of ``documents``.

Documents are keyed by ``doc_id``: rows with a null ID are dropped, and rows that share an ID are treated as copies of
one document. A null ``lang`` or ``source`` is passed through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.decontamination import find_contained_items, with_excerpts
from tieout.llm.jaccard_join import similar_documents
from tieout.llm.language import predict_language_column, train_language_model
from tieout.llm.line_dedup import remove_similar_lines
from tieout.llm.mixing import mix_sources
from tieout.llm.tasks import run_steps
from tieout.operators.joins import join_per_key, join_to_aggregate
from tieout.sources.scratch import materialize
from tieout.sources.tables import InputTables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# The predicted language must meet either the minimum score (fraction of bits saved over the runner-up) or minimum fit.
MIN_LANGUAGE_SCORE = 0.05
MIN_LANGUAGE_FIT = 0.2


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no letters or no matching language.

    A text that fits two labels equally well, such as ``en`` and ``en-US``, is kept. If there are no labelled documents
    to train on, every text that contains a letter is kept.
    """
    docs = _select_documents(docs)
    if not (model := train_language_model(docs)):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("found.score") >= MIN_LANGUAGE_SCORE) | (
        F.col("found.fit") >= MIN_LANGUAGE_FIT
    )
    return (
        docs.withColumn("found", predict_language_column(spark, model))
        .filter(is_identified)
        .drop("found")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, then drop blank documents and recompute ``n_chars``."""
    deduped_df = remove_similar_lines(
        _select_documents(docs), carry=["lang", "source"], drop_blank=True
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ``doc_id``.

    Duplicate IDs are counted without the text column, so full rows only need to be grouped for those IDs.
    """
    docs = _select_documents(docs)
    counts_df = (
        similar_documents(docs, count_links=False).groupBy("doc_id", "class_id").count()
    )
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates_df = materialize(
        counts_df.filter(~is_canonical | (F.col("count") > 1)).select(
            "doc_id", is_canonical.alias("leads")
        )
    )
    unique_df = join_per_key(
        docs, duplicates_df.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids_df = duplicates_df.filter("leads").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    return unique_df.unionByName(
        join_per_key(docs, repeated_ids_df, ["doc_id"], "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a line or passage of one.

    Line deduplication can leave arbitrarily small fragments of a copied item, so matching whole items isn't enough.
    """
    docs = _select_documents(docs)
    matches_df = find_contained_items(
        docs, with_excerpts(InputTables(spark, sf_dir).read("benchmark"))
    )
    return join_to_aggregate(
        docs, matches_df.select("doc_id").distinct(), ["doc_id"], "left_anti"
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its remaining size."""
    return mix_sources(_select_documents(docs), temperature=2.0)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written as Parquet for the next stage, and deleted once that stage's output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return InputTables(spark, sf_dir).read("documents")
        _, stage = STAGES[num_stages - 1]
        return run_steps(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _select_documents(docs: DataFrame) -> DataFrame:
    return docs.select(DOCUMENT_COLUMNS).filter(F.col("doc_id").isNotNull())
