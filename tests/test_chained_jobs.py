"""Jobs that start from the tables and keys an earlier job left."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rolebook import schema
from rolebook.plans import changes, refresh, storage


def test_removed_key_is_not_issued_again(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("person", "customer_role", "employee_role", "signups"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    top = spark.read.parquet(f"{root}/person.parquet").agg(F.max("person_id")).first()[0]
    spark.createDataFrame([(1, None, top, None)], schema.SCHEMAS["person_removals"]).write.parquet(f"{root}/person_removals.parquet")
    changes.delete_persons(spark, root, out=f"{root}/removed")
    issued = changes.insert_persons(spark, root, out=f"{root}/added", after=f"{root}/removed").where("person_id IS NOT NULL")
    keys = [r[0] for r in issued.orderBy("seq").select("person_id").collect()]
    assert keys == list(range(top + 1, top + 1 + len(keys))) and keys
    persons = changes.current_state(spark, root, f"{root}/added").tables.person
    assert persons.where(F.col("person_id") == top).isEmpty()


def test_views_follow_the_jobs(spark, small):
    views = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/views"
    storage.materialize_views(spark, small, out=views)
    old = storage.stored_view(spark, views, "customer_complete").collect()
    got = {r["person_id"]: r["change"] for r in refresh.refresh_views(spark, small, views=views).where("view_name = 'customer_complete'").collect()}
    new = storage.stored_view(spark, views, "customer_complete").collect()
    by_person = [{}, {}]
    for side, rows in zip(by_person, (old, new)):
        for r in rows:
            side.setdefault(r["person_id"], set()).add(tuple(r))
    before, after = by_person
    want = {p: "added" if p not in before else "removed" if p not in after else "changed" for p in before.keys() | after.keys() if before.get(p) != after.get(p)}
    assert got == want and set(want.values()) == {"added", "removed", "changed"}


def _rows(state) -> dict[str, set]:
    t = state.tables
    return {n: {tuple(r) for r in df.collect()} for n, df in zip(changes.TABLE_NAMES, (t.person, t.customer, t.employee))}


def test_jobs_rewrite_only_the_key_ranges_they_touch(spark, small):
    """The same jobs over whole files and over many small ranges end alike."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes.store_in_parts(spark, small, f"{out}/start", keys_per_part=20)
    jobs = [changes.insert_employees, changes.add_roles, changes.update_persons, changes.adjust_loyalty, changes.delete_persons, changes.rekey_persons]
    whole, parts = None, f"{out}/start"
    for i, job in enumerate(jobs):
        job(spark, small, out=f"{out}/whole-{i}", after=whole)
        job(spark, small, out=f"{out}/parts-{i}", after=parts)
        whole, parts = f"{out}/whole-{i}", f"{out}/parts-{i}"
    assert _rows(changes.current_state(spark, small, whole)) == _rows(changes.current_state(spark, small, parts))


def test_one_patched_person_writes_one_key_range(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes.store_in_parts(spark, small, f"{out}/start", keys_per_part=20)
    spark.createDataFrame([(1, None, 45, ["phone"], None, None, "555", None, None)], schema.SCHEMAS["person_patches"]).write.parquet(f"{out}/person_patches.parquet")
    assert [r.phone for r in changes.update_persons(spark, out, out=f"{out}/patched", after=f"{out}/start").collect()] == ["555"]
    before, after = (changes.current_state(spark, out, f"{out}/{x}").stored["person"].folders for x in ("start", "patched"))
    assert len(before) > 10 and set(after) - set(before) == {(2, f"{out}/patched/person/part=2")} and len(after) == len(before)


def test_copies_are_merged_when_a_range_is_written(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in changes.TABLE_NAMES:
        rows = spark.read.schema(schema.SCHEMAS[name]).parquet(f"{small}/{name}.parquet")
        (rows if name == "employee_role" else rows.unionByName(rows)).write.parquet(f"{out}/{name}.parquet")
    changes.store_in_parts(spark, out, f"{out}/start", keys_per_part=20)
    state = changes.current_state(spark, out, f"{out}/start")
    once = changes.current_state(spark, small).tables
    assert [state.tables.person.count(), state.tables.customer.count()] == [once.person.count(), once.customer.count()]
    assert "Aggregate" not in state.tables.person._jdf.queryExecution().optimizedPlan().toString()


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    before, after = (spark.createDataFrame([(1, *values), (2, "a", "b")], "person_id long, address string, phone string") for values in (("x", None), (None, "x")))
    assert [tuple(r) for r in refresh.changed_records(before, after).collect()] == [(1, "changed")]
