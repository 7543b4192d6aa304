"""Removing lines that many documents repeat, with levelled runs of line hashes.

Every batch of documents adds one run: a table of its lines' hashes, bucketed
and sorted by hash, with the number of documents that hold the line and the
largest id among them.  When a level holds ``FANOUT`` runs they are merged into
one run of the next level, so a line is rewritten once per level.  A new batch
is merge-anti-joined with the runs first and adds only entries that can still
change a verdict, so lines settled long ago cost nothing more.

Lines are cut at the newline character.  A line's key is the line without white
space at either end and with A to Z in lower case.  A key of at least
``min_chars`` characters that ``min_docs`` documents hold is removed everywhere
but in the document with the largest id that holds it.  A null or empty text is
one empty line.  Rows that share an id are one document for counting, and each
loses the same lines.  Null ids rank lowest.  An empty table gives an empty
result, and other columns are never looked at.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rolebook.llm.steps import freeing_shuffles, stored
from rolebook.sources.store import job_dir

#: Runs of one level that are merged into a run of the next.
FANOUT = 4
_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _UPPER.lower())


def lines_of(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _hashes(key: Column) -> list[Column]:
    """128 bits, so that different lines do not meet even among trillions."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]


@dataclass
class LineRuns:
    """The runs of line hashes, by level.  ``min_docs`` decides when a line is settled."""

    spark: SparkSession
    min_docs: int = 3
    levels: dict[int, list[str]] = field(default_factory=dict)

    def _write(self, entries: DataFrame, level: int) -> None:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        with freeing_shuffles(self.spark):
            entries.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY).option(
                "path", job_dir(self.spark, f"lines-{level}")
            ).saveAsTable(name)
        self.levels.setdefault(level, []).append(name)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(t) for level in sorted(self.levels) for t in self.levels[level]]

    def add(self, entries: DataFrame) -> None:
        """Add a batch's entries ``h1, h2, n_docs, last_id``, one per line key."""
        for run in self.runs():
            settled = run.where(F.col("n_docs") >= self.min_docs).select(*KEY, F.col("last_id").alias("settled_id"))
            same = [entries[k] == settled[k] for k in KEY]
            entries = entries.join(settled, [*same, F.coalesce(entries["last_id"], F.lit(-(1 << 63))) <= settled["settled_id"]], "left_anti")
        self._write(entries, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged = self.levels[level]
            self._write(_merged([self.spark.table(t) for t in merged]), level + 1)
            self.levels[level] = []
            for table in merged:
                self.spark.sql(f"DROP TABLE {table}")
            level += 1

    def repeated(self) -> DataFrame:
        """``h1, h2, last_id`` of every line that ``min_docs`` documents hold."""
        return _merged(self.runs()).where(F.col("n_docs") >= self.min_docs).select(*KEY, "last_id")

    def close(self) -> None:
        """Forget the catalog entries; the files stay."""
        for table in [t for tables in self.levels.values() for t in tables]:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merged(runs: list[DataFrame]) -> DataFrame:
    together = runs[0]
    for run in runs[1:]:
        together = together.unionByName(run)
    return together.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document ``doc_id, n_lines, n_dropped`` and the ``text`` that is left.

    The documents enter the runs in ``batches`` parts, from the largest ids down,
    so that most later entries are settled when they arrive.
    """
    spark = docs.sparkSession
    # A document is told from others with its id by its text, so that line numbers stay its own.
    base = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    lines = base.select("doc_id", "version", F.posexplode(lines_of("text")).alias("line", "content"))
    key = line_key(F.col("content"))
    held = stored(lines.where(F.length(key) >= min_chars).select("doc_id", "version", "line", *_hashes(key)), "line-keys")

    cuts = held.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    runs = LineRuns(spark, min_docs)
    for low, high in reversed(list(zip(bounds[:-1], bounds[1:]))):
        part = held.where((F.lit(True) if low is None else F.col("doc_id") >= low) & (F.lit(True) if high is None else F.col("doc_id") < high))
        if low is None:
            part = part.unionByName(held.where(F.col("doc_id").isNull())) if high is not None else held
        # Rows that share an id were one document: its keys count once.
        entries = part.select("doc_id", *KEY).distinct().groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        runs.add(entries)
    repeated = stored(runs.repeated(), "repeated-lines")
    runs.close()

    dropped = (
        held.join(repeated, KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
        .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
        .agg(F.collect_set("line").alias("drop"))
    )
    marked = base.join(dropped, base["doc_id"].eqNullSafe(dropped["id"]) & (base["version"] == dropped["of"]), "left")
    return marked.select(
        "doc_id",
        F.size(lines_of("text")).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(_remaining("text", "drop")).alias("text"),
    )


@F.pandas_udf(StringType())
def _remaining(values: pd.Series, drops: pd.Series) -> pd.Series:
    """The text without the lines of these numbers."""
    out = []
    for text, drop in zip(values, drops):
        numbers = set() if drop is None else set(drop.tolist())
        out.append("\n".join(line for i, line in enumerate((text or "").split("\n")) if i not in numbers) if numbers else "")
    return pd.Series(out)
