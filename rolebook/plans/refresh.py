"""Bring the stored wide tables up to date after a run of change jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.operators import records
from rolebook.plans import changes, storage
from rolebook.sources.store import job_dir


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """``person_id, change`` for every person whose set of distinct records differs.

    Records are compared by two hashes, 96 bits in all, so that the wide rows need not be sent.
    """

    def hashed(records: DataFrame, is_after: bool) -> DataFrame:
        values = [F.struct(F.col(c).isNull(), c) for c in before.columns]  # a hash passes over nulls
        return records.select("person_id", F.xxhash64(*values).alias("__a"), F.hash(*values).alias("__b"), F.lit(is_after).alias("__after"))

    sides = hashed(before, False).unionByName(hashed(after, True))
    found = sides.groupBy("person_id", "__a", "__b").agg(F.bool_or(~F.col("__after")).alias("__old"), F.bool_or("__after").alias("__new"))
    persons = found.groupBy("person_id").agg(
        F.bool_or("__old").alias("had"), F.bool_or("__new").alias("has"), F.bool_or(F.col("__old") != F.col("__new")).alias("differs")
    )
    change = F.when(~F.col("had"), "added").when(~F.col("has"), "removed").otherwise("changed")
    return persons.where("differs").select("person_id", change.alias("change"))


def refresh_views(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, views: str | None = None) -> DataFrame:
    """Grant roles, patch persons, change points and remove persons, then refresh both wide tables.

    Each job starts from the tables that the one before it left, the first from a copy by key
    range, where exact copies of rows are merged once for all steps.  The wide tables are kept in
    ``views``, which may hold earlier versions of them.  Returns ``view_name, person_id, change``
    for every person whose records differ from those before the first job.
    """
    out = job_dir(spark, "refresh_views")
    changes.store_in_parts(spark, root, f"{out}/start")
    changes.add_roles(spark, root, now, out=f"{out}/roles", after=f"{out}/start")
    changes.update_persons(spark, root, now, out=f"{out}/patches", after=f"{out}/roles")
    changes.adjust_loyalty(spark, root, out=f"{out}/loyalty", after=f"{out}/patches")
    changes.delete_persons(spark, root, out=f"{out}/removals", after=f"{out}/loyalty")
    old = changes.current_state(spark, root, f"{out}/start").tables
    views = views or f"{out}/views"
    storage.store_views(spark, changes.current_state(spark, root, f"{out}/removals").tables, views)
    return reduce(
        DataFrame.unionByName,
        [
            changed_records(before, storage.stored_view(spark, views, name)).select(F.lit(name).alias("view_name"), "person_id", "change")
            for name, before in (("customer_complete", records.customer_complete(old)), ("employee_complete", records.employee_complete(old)))
        ],
    )
