"""Preparing a corpus for training, stage by stage.

Each stage works on all documents that the stage before it kept:

1. ``toxicity`` removes documents that a classifier, learned from the labelled ones, calls toxic.
2. ``exact_dedup`` keeps one document of each text.
3. ``near_dedup`` keeps one document of each group of near duplicates.
4. ``decontamination`` removes documents that contain a benchmark passage.
5. ``mixing`` says how often to draw each document, so that languages get equal shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook.llm import decontamination, exact_dedup, jobs, mixing, near_dedup, toxicity
from rolebook.llm.steps import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~jobs.held_out("sample_id", 3))
    return toxicity.with_score(docs, model, score="__toxicity").where(F.col("__toxicity") < jobs.TOXIC_FROM).drop("__toxicity")


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    index = exact_dedup.new_index(spark)
    try:
        return exact_dedup.unique_documents(docs, index)
    finally:
        index.close()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.one_of_each(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weigh(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.weigh_documents(docs, "lang")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", weigh),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each writes its result, which the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
