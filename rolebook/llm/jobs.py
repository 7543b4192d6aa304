"""The operators applied to a folder of tables, each over its whole table.

Every job takes ``(spark, root)``, where ``root`` holds ``documents.parquet`` and, where
needed, ``labels.parquet``, ``benchmark.parquet`` or ``embeddings.parquet``.  Texts are returned as digests, so
results stay small; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook.llm import centroids, decontamination, exact_dedup, katz, line_dedup, mixing, near_dedup, quality, repeated_passages, token_counts, toxicity
from rolebook.llm.steps import stored

#: Documents with this score or more are called toxic, or good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str, parts: int, part: int = 1) -> Column:
    """Whether a document is kept from training: one part in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and where to cut it to fit 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, root, "documents"), path, 512)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because others have them, and a digest of the rest."""
    done = line_dedup.drop_repeated_lines(_table(spark, root, "documents"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words dropped from each document because an earlier one has the passage, and a digest of the rest."""
    done = repeated_passages.remove_repeated_passages(_table(spark, root, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    return toxicity.train(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out("sample_id", 3))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out from training."""
    scored = toxicity.with_score(_table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", held_out("doc_id", 3).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_weights(spark: SparkSession, root: str) -> DataFrame:
    """How often to draw each document so that all languages get equal shares of the tokens."""
    return mixing.weigh_documents(_table(spark, root, "documents"), "lang")


def document_fluency(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a model of the others."""
    return katz.score_documents(_table(spark, root, "documents"), held_out("doc_id", 5))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with its text."""
    index = exact_dedup.new_index(spark)
    try:
        return exact_dedup.mark_copies(_table(spark, root, "documents"), index)
    finally:
        index.close()


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding among 8, and how far it lies from the centroid."""
    points = centroids.whole_vectors(_table(spark, root, "embeddings"), size=64, scale=1024)
    found = centroids.cluster(points, clusters=8, rounds=10, seed=3)
    return found.withColumn("centroid_sha256", centroids.centroid_digest(F.col("centroid"))).drop("centroid")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from training."""
    described = stored(quality.text_statistics(_table(spark, root, "documents")), "text-statistics")
    model = quality.train(described, _table(spark, root, "labels").where(~held_out("doc_id", 4, 2)))
    scored = quality.scored(described, model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
