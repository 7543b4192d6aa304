"""Where jobs write: new folders under a shared root, never over their input.

A job's output root defaults to a fresh folder below the session's
``spark.checkpoint.dir``, which on a cluster names shared storage that every
executor can reach.  Tables are written with ``errorifexists``: a job never
replaces a folder it finds, so pointing a job at a folder that already holds
data fails instead of deleting anything.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{shared_root(spark)}/rolebook/{job}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Store:
    """A folder of Parquet tables written by one job run."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written rows, read back.

        Reading back cuts the lineage: later steps start from stored files, so a
        lost executor re-reads a file instead of recomputing the whole plan.
        """
        df.write.mode("errorifexists").parquet(self.path(name))
        return spark.read.parquet(self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


def counters_frame(spark: SparkSession, counters: dict[str, int]) -> DataFrame:
    """The key counters as a small table: one row per stored table."""
    return spark.createDataFrame(
        [(name, int(value)) for name, value in counters.items()],
        "table_name string, last_key bigint",
    )


def cut_lineage(df: DataFrame, job: str = "step") -> DataFrame:
    """Write ``df`` to a new folder in the shared root and read it back.

    Iterative jobs call this once per round.  The result is a plain file scan,
    so neither the plan nor the lineage grows with the number of rounds, and a
    lost executor re-reads a file instead of replaying earlier rounds.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
