"""Writing the intermediate tables of a job to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rolebook.sources.store import job_dir

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as it ends, for the queries run inside.

    A job of many steps then needs disk for its largest step, not for their sum.
    """
    before = spark.conf.get(_FREE, "false")
    spark.conf.set(_FREE, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return a scan of the written files.

    Later steps depend on files that any executor can read, so a lost executor
    costs its running tasks and nothing that was finished before.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    with freeing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tables_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted at the end of the block.

    Nothing that outlives the block may read them.
    """
    made = []

    def store(df: DataFrame, name: str) -> DataFrame:
        made.append(job_dir(spark, name))
        with freeing_shuffles(spark):
            df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield store
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
