"""Loading, views and migration: counts, all-or-nothing writes and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rolebook import schema
from rolebook.operators import migration, records
from rolebook.plans import storage
from rolebook.sources.tables import read_table, read_tables
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_load_tables_is_all_or_nothing(spark):
    out = _out()
    report = {r["table_name"]: r for r in storage.load_tables(spark, _odd(), out=out).collect()}
    assert set(report) == {"person", "customer_role", "employee_role"}
    assert not any(r["written"] for r in report.values())
    assert sum(r["violations"] for r in report.values()) > 0
    assert not os.path.exists(os.path.join(out, "person"))


def test_load_tables_writes_clean_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    person = [(1, "Ann", None, None, "ann@x.test", "Customer", T0, T0)] * 2
    spark.createDataFrame(person, schema.PERSON).write.parquet(f"{root}/person.parquet")
    spark.createDataFrame([(5, 1, 10, None, "Gold")], schema.CUSTOMER).write.parquet(f"{root}/customer_role.parquet")
    spark.createDataFrame([], schema.EMPLOYEE).write.parquet(f"{root}/employee_role.parquet")
    out = _out()
    report = {r["table_name"]: r for r in storage.load_tables(spark, root, out=out).collect()}
    assert all(r["written"] for r in report.values())
    assert (report["person"]["rows_read"], report["person"]["distinct_rows"]) == (2, 1)
    counters = {r["table_name"]: r["last_key"] for r in spark.read.parquet(f"{out}/key_counters").collect()}
    assert counters == {"person": 1, "customer_role": 5, "employee_role": 0}


def test_clean_rows_partition_the_distinct_rows(spark):
    out = _out()
    report = {r["table_name"]: r for r in storage.load_clean_rows(spark, _odd(), out=out).collect()}
    t = read_tables(spark, _odd())
    for name, df in (("person", t.person), ("customer_role", t.customer), ("employee_role", t.employee)):
        assert report[name]["rows_kept"] + report[name]["rows_quarantined"] == df.count()
    kept = spark.read.parquet(f"{out}/employee_role")
    ids = {r[0] for r in kept.select("employee_id").collect()}
    assert all(m is None or m in ids for (m,) in kept.select("manager_id").collect())
    persons = {r[0] for r in spark.read.parquet(f"{out}/person").select("person_id").collect()}
    assert all(p in persons for (p,) in spark.read.parquet(f"{out}/customer_role").select("person_id").collect())


def test_views_hold_the_query_rows(spark):
    root = data_dir("sf0.001")
    out = _out()
    counts = {r["view_name"]: r["row_count"] for r in storage.materialize_views(spark, root, out=out).collect()}
    t = read_tables(spark, root)
    assert counts == {
        "customer_complete": records.customer_complete(t).count(),
        "employee_complete": records.employee_complete(t).count(),
    }
    stored = storage.stored_view(spark, out, "customer_complete")
    assert stored.exceptAll(records.customer_complete(t)).count() == 0


def test_migration_round_trip_without_conflicts(spark):
    root = data_dir("sf0.01")
    customers = read_table(spark, root, "legacy_customers")
    employees = read_table(spark, root, "legacy_employees")
    m = migration.extract_supertype(customers, employees)
    diffs = migration.migration_roundtrip(customers, employees, m)
    conflicts = migration.migration_conflicts(customers, employees)
    # Customer rows differ only where a null was filled from the employee side;
    # employee rows differ where the customer value replaced theirs, and the
    # non-null replacements are exactly the reported conflicts.
    replaced = diffs.where(F.col("original_value").isNotNull())
    assert replaced.where(F.col("source") == "customer").count() == 0
    assert replaced.count() == conflicts.count()
    assert diffs.where(F.col("rebuilt_value").isNull()).count() == 0
    # One person per accepted email, and every accepted row has a role row.
    assert m.tables.person.count() == m.tables.person.select("email").distinct().count()
    accepted = m.tables.customer.count() + m.tables.employee.count()
    assert accepted + m.rejected.count() == customers.count() + employees.count()
