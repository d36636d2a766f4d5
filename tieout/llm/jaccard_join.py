"""Self-join a corpus on the Jaccard similarity of word n-grams."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import Lists, counts_to_offsets
from tieout.llm.chosen_path import SKETCH_SIZE, ChosenPath
from tieout.llm.minhash import compute_signatures
from tieout.llm.tasks import doc_id, map_chunks, run_steps, sanitize_text
from tieout.llm.tokens import to_binary_column, word_shingles
from tieout.llm.verification import Similarity
from tieout.operators.joins import join_per_key, join_to_aggregate
from tieout.sources.scratch import materialize


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``docs`` requires ``doc_id`` and ``text``. Text is lowercased and split on ASCII whitespace; a text with fewer
    than ``shingle_words`` words forms a single shingle. Exact duplicates are collapsed before the join. The Chosen
    Path algorithm generates candidates, with enough runs to find the worst-case pair with probability ``recall``.
    Every link is verified against the full texts.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in its connected component) and
    ``n_links`` (the exact number of other documents in the cluster that are directly similar to it, including
    duplicates). Pass ``count_links=False`` to skip the counting and omit that column.

    Null texts and texts without words have no links. Rows with the same id are duplicates of one document and count
    once. A row with a null id has a null ``class_id`` and no links. Other columns are ignored, and empty input
    produces empty output.
    """
    similarity = Similarity(partial(word_shingles, width=shingle_words), threshold)
    runs = ChosenPath(threshold).runs_for(recall)
    texts = docs.select(doc_id(), sanitize_text()).dropna()
    clustered = run_steps(
        docs.sparkSession,
        lambda: _cluster_documents(texts, similarity, runs, count_links),
    )
    link_columns = (
        [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    )
    all_docs = docs.select(doc_id()).join(clustered, "doc_id", "left")
    return all_docs.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), *link_columns
    )


def _cluster_documents(
    texts: DataFrame, similarity: Similarity, runs: int, count_links: bool
) -> DataFrame:
    hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = "doc_id long, digest binary, sketch binary, paths array<long>"
    sketches = materialize(
        map_chunks(
            hashed,
            partial(_compute_sketches_and_paths, similarity=similarity, runs=runs),
            schema,
        )
    )
    doc_digests = sketches.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    canonical_docs = materialize(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("weight")
        )
    )
    unique_sketches = sketches.withColumnRenamed("doc_id", "id").join(
        canonical_docs, ["id", "digest"], "left_semi"
    )
    unique_sketches = materialize(
        unique_sketches.dropDuplicates(["id", "digest"]).drop("digest")
    )

    candidates = materialize(
        ChosenPath(similarity.threshold).candidates(unique_sketches)
    )
    candidate_texts = join_to_aggregate(
        texts.withColumnRenamed("doc_id", "id"),
        candidates.select("id").distinct(),
        ["id"],
        "left_semi",
    )
    candidate_texts = materialize(
        candidate_texts.groupBy("id").agg(F.max("text").alias("text"))
    )
    components = similarity.connect(candidates, candidate_texts)
    cluster_ids = components.groupBy("component").agg(F.min("id").alias("group"))
    clusters = materialize(
        canonical_docs.join(
            join_to_aggregate(components, cluster_ids, ["component"]).drop("component"),
            "id",
            "left",
        )
    )

    output_columns = [F.coalesce("group", "id").alias("class_id")]
    if count_links:
        members = (
            clusters.filter(F.col("group").isNotNull())
            .drop("digest")
            .join(candidate_texts, "id")
        )
        clusters = clusters.join(similarity.count_links(members), "id", "left")
        output_columns.append(
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        )
    digest_clusters = materialize(
        clusters.filter(F.col("group").isNotNull() | (F.col("weight") > 1)).select(
            "digest", *output_columns
        )
    )
    return join_per_key(doc_digests, digest_clusters, ["digest"]).drop("digest")


def _compute_sketches_and_paths(
    piece: pa.RecordBatch, similarity: Similarity, runs: int
) -> Sequence:
    shingle_sets = similarity.shingles_of(piece["text"])
    nonempty_indices = np.flatnonzero(shingle_sets.counts)
    signatures = compute_signatures(shingle_sets, SKETCH_SIZE)[nonempty_indices]
    sketches = Lists(
        signatures.astype(np.uint8).ravel(), np.full(len(signatures), SKETCH_SIZE)
    )
    paths = ChosenPath(similarity.threshold).first_paths(signatures, runs)
    path_lists = pa.ListArray.from_arrays(counts_to_offsets(paths.counts), paths.values)
    return (
        piece["doc_id"].take(nonempty_indices),
        piece["digest"].take(nonempty_indices),
        to_binary_column(sketches),
        path_lists,
    )
