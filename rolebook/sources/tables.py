"""Readers for the stored model, its change feeds and the legacy tables.

Every reader applies the declared schema of ``rolebook.schema``.  Persons and
customers may be stored in exact copies, which count once, so ``read_tables`` merges
them with ``distinct()``: a hash aggregate whose map-side combine collapses even a very
large group of copies before anything is shuffled.  Employee keys are unique, so
employees are read as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rolebook import schema


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, distinct: bool = False) -> DataFrame:
    """Read ``name`` under ``root`` with its declared schema."""
    df = spark.read.schema(schema.SCHEMAS[name]).parquet(table_path(root, name))
    return df.distinct() if distinct else df


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: feed rows with equal ``seq`` are repeated deliveries."""
    return feed.dropDuplicates(["seq"])


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A change feed with repeated deliveries merged."""
    return dedupe_feed(read_table(spark, root, name))


@dataclass(frozen=True)
class Tables:
    """The three stored tables, exact copies of persons and customers merged."""

    person: DataFrame
    customer: DataFrame
    employee: DataFrame

    @staticmethod
    def of(person: DataFrame, customer: DataFrame, employee: DataFrame) -> "Tables":
        return Tables(person.distinct(), customer.distinct(), employee)


def read_tables(spark: SparkSession, root: str) -> Tables:
    """The stored model under ``root``, each table with exact copies merged."""
    return Tables(
        read_table(spark, root, "person", distinct=True),
        read_table(spark, root, "customer_role", distinct=True),
        read_table(spark, root, "employee_role"),
    )


def read_rows(spark: SparkSession, root: str) -> Tables:
    """The stored model under ``root`` as it lies, for work that exact copies do not change."""
    return Tables(*(read_table(spark, root, name) for name in ("person", "customer_role", "employee_role")))
