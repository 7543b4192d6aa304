"""Merging duplicate persons: values, roles and the staff of dropped employees."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from rolebook import schema
from rolebook.operators import merging
from rolebook.plans import storage
from rolebook.sources.tables import Tables


def _day(n):
    return dt.datetime(2025, 1, n)


def test_merged_persons_keep_the_newest_values_and_all_roles(spark):
    # Made-up people: 1, 2 and 3 are the same, and so are 5 and 6.
    persons = [
        (1, "Ann B", None, "1", "a@x.test", "Customer", _day(1), None),
        (2, "Ann Bee", "old", None, "b@x.test", "Customer", _day(2), _day(5)),
        (3, None, "new", None, "c@x.test", "Employee", _day(3), _day(7)),
        (3, "Ann Be", "low", None, "c@x.test", "Employee", _day(3), _day(5)),
        (4, "Cy", None, None, None, "Both", None, None),
        (5, "Di", None, None, None, "Employee", None, None),
        (6, "Di", None, None, None, "other", None, None),
    ]
    customers = [(11, 2, 50, None, "Gold"), (10, 1, None, None, "Bronze"), (12, 3, 2_147_483_647, None, None), (13, 4, 7, None, None)]
    employees = [
        (20, 3, Decimal(1), "a", None, None, 22), (21, 1, Decimal(2), "b", None, None, None),
        (22, 4, Decimal(3), "c", None, None, 21), (23, 5, Decimal(4), "d", None, None, 20), (24, 99, None, None, None, None, 98),
    ]
    t = Tables.of(*[spark.createDataFrame(r, s) for r, s in ((persons, schema.PERSON), (customers, schema.CUSTOMER), (employees, schema.EMPLOYEE))])
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)], "person_id long, match_id long")
    merged = merging.merge_persons(t, groups)
    assert sorted(tuple(r) for r in merged.groups.collect()) == [
        (1, "Ann Be", "new", "1", "c@x.test", 3, 10, 2_147_483_697, 20),
        (5, "Di", None, None, None, 2, None, None, 23),
    ]
    people = {r.person_id: r for r in merged.tables.person.collect()}
    assert sorted(people) == [1, 4, 5] and [people[i].person_type for i in (1, 4, 5)] == ["Both", "Both", "Employee"]
    assert (people[1].created_date, people[1].last_modified) == (_day(1), _day(7))
    assert sorted((r.customer_id, r.person_id, r.loyalty_points, r.customer_tier) for r in merged.tables.customer.collect()) == [
        (10, 1, 2_147_483_697, "Bronze"), (13, 4, 7, None),
    ]
    assert sorted((r.employee_id, r.person_id, r.manager_id) for r in merged.tables.employee.collect()) == [
        (20, 1, 22), (22, 4, 20), (23, 5, 20), (24, 99, 98),
    ]


def test_nothing_is_lost_in_a_merge(spark, medium):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/merged"
    report = storage.merge_duplicate_persons(spark, medium, out=out)
    keys, person = (spark.read.parquet(f"{out}/{n}") for n in ("merged_keys", "person"))
    before = spark.read.parquet(f"{medium}/person.parquet").select("person_id").union(spark.read.parquet(f"{medium}/person_imports.parquet").select("person_id")).distinct()
    assert report.count() == keys.select("kept_id").distinct().count() > 100
    assert report.agg({"persons_merged": "sum"}).first()[0] == keys.count()
    assert person.select("person_id").distinct().count() == before.count() - keys.count() + report.count()
    old = {r.person_id for r in keys.where("person_id != kept_id").collect()}
    for name in ("person", "customer_role", "employee_role"):
        assert not old & {r.person_id for r in spark.read.parquet(f"{out}/{name}").select("person_id").collect()}
