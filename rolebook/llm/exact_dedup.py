"""Exact deduplication against a persistent digest index.

The index is a bucketed Parquet table of text digests, sorted by digest within
each bucket, that outlives the job.  A batch of documents is reduced to one row
per digest, a sort-merge anti-join finds the digests that the index lacks, and
those rows are appended.  The index is read past the batch without a shuffle or a
sort and never rewritten, so a daily batch costs one scan of the index besides its own size.

Two texts are equal when they are identical after every run of white space
(space, tab to carriage return) becomes one space.  A null text counts as empty.
The document with the smallest id represents its text; a text that an earlier
batch brought keeps the document of that batch.  Null ids rank last.  Rows that
repeat both id and text are one document: ``mark_copies`` gives each of them the
same verdict and ``unique_documents`` returns one.  Other columns are carried
along untouched, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook.llm.steps import freeing_shuffles, stored
from rolebook.sources.store import job_dir


def text_digest(text: str) -> Column:
    """SHA-256 of the text with white space runs made one space, as lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """The stored digests: ``digest``, the ``keep_id`` of its document, ``added`` copies then seen.

    ``path`` names the index's folder, for a new index or for one that an earlier
    session wrote with the same number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, added BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def held(self, batch: DataFrame) -> DataFrame:
        """The entries for the digests of ``batch``.

        The batch is dealt out like the index and hashed, and the index streams past it:
        it is neither shuffled nor sorted, and what comes out is no larger than the batch.
        """
        wanted = batch.select("digest").distinct().repartition(self.buckets, "digest")
        return self.entries().join(wanted.hint("shuffle_hash"), "digest", "left_semi")

    def add(self, digests: DataFrame, id_column: str = "doc_id") -> None:
        """Append one entry for each digest of the batch that the index does not hold."""
        batch = stored(digests.groupBy("digest").agg(F.min(id_column).alias("keep_id"), F.count("*").alias("added")), "batch-digests")
        new = batch.join(self.held(batch).select("digest").hint("merge"), "digest", "left_anti")
        with freeing_shuffles(self.spark):
            # The batch is written aside first: a table cannot be appended to while it is read.
            stored(new, "new-digests").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Forget the catalog entry; the files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the cluster's shared folder."""
    return DigestIndex(spark, job_dir(spark, "digest-index"))


def mark_copies(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its digest, the document that stays, and the size of its group.

    ``group_size`` counts the rows that had the text when it entered the index.
    Adds the batch to the index.
    """
    digests = stored(docs.select(F.col(id_column).alias("doc_id"), F.unhex(text_digest(text)).alias("digest")), "digests")
    index.add(digests)
    # Written first, so that both sides of the join are shuffled and a digest shared
    # by a large part of all rows can be split over many tasks.
    entries = stored(index.held(digests), "held-digests")
    return digests.join(entries, "digest").select(
        "doc_id",
        "keep_id",
        F.col("added").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def unique_documents(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns, whose text the index did not hold; one for each text.

    Copies meet in a map-side aggregation first, so a text that a large part of
    all rows share is moved once per task.  Adds the batch to the index.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = docs.groupBy(F.unhex(text_digest(text)).alias("__digest")).agg(
        F.min_by(row, F.struct(F.col(id_column).isNull(), F.col(id_column))).alias("__row")
    )
    first = stored(first, "first-documents")
    # Written before the index grows, so that the result does not change with it.
    known = stored(index.held(first.select(F.col("__digest").alias("digest"))).select(F.col("digest").alias("__digest")), "known-digests")
    kept = first.join(known, "__digest", "left_anti")
    index.add(kept.select(F.col("__digest").alias("digest"), F.col(f"__row.`{id_column}`").alias("doc_id")))
    return kept.select("__row.*")
