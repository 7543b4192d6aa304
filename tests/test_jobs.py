"""Hierarchy, matching, learners and the change log against brute-force or
round-trip references, on the small test tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rolebook.operators import hierarchy, learn, matching
from rolebook.plans import change_log
from rolebook.sources.tables import Tables, read_tables
from tests.conftest import data_dir


def _odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _links(root):
    f = {}
    for r in pq.read_table(os.path.join(root, "employee_role.parquet")).to_pylist():
        f.setdefault(r["employee_id"], r["manager_id"])
    return {x: (m if m in f else None) for x, m in f.items()}


def test_hierarchy_matches_walks(spark):
    root = _odd()
    par = _links(root)
    chains, cycles, below = {}, {}, {x: set() for x in par}
    for x in par:
        path, y = [x], par[x]
        while y is not None and y not in path:
            below[y].add(x)
            path.append(y)
            y = par[y]
        if y is None:
            chains[x] = (path[-1], len(path) - 1, False)
        else:
            chains[x] = (None, None, True)
            if y == x:
                cycles[x] = (len(path), min(path))
    t = read_tables(spark, root)
    assert {r[0]: tuple(r[1:]) for r in hierarchy.management_chains(t).collect()} == chains
    assert {r[0]: tuple(r[1:]) for r in hierarchy.manager_cycles(t).collect()} == cycles
    direct = {x: sum(1 for y in par if par[y] == x and y != x) for x in par}
    want = {x: (direct[x], len(below[x] - {x})) for x in par}
    assert {r[0]: tuple(r[1:]) for r in hierarchy.transitive_reports(t).collect()} == want


def test_phone_numbers_are_compared_whole(spark):
    phones = ["+1 207 946 0958", "(207) 946-0958", "1-207-946-0958", "+44 20 7946 0958", "+44 (0)20 7946 0958", "0044 20 7946 0958", "011 44 20 7946 0958", "946-0958"]
    rows = [(i, "Ann Example", None, None, p) for i, p in enumerate(phones)]
    person = spark.createDataFrame(rows, "person_id long, name string, address string, email string, phone string")
    keys = {r.person_id: r.key for r in matching.match_keys(person).collect()}
    groups = {}
    for i, key in sorted(keys.items()):
        groups.setdefault(key, []).append(i)
    assert list(groups.values()) == [[0, 1, 2], [3, 4, 5, 6], [7]]


def test_misspelt_and_abbreviated_names(spark):
    # Made-up people; the third column groups those who are the same.
    people = [
        ("Soren Mavik", "5550001", 0), ("Sorn Mavikk", "555-0001", 0), ("S. Mavik", "555 0001", 0), ("Osren Mavik", "5550001", 0), ("Dana Mavik", "5550001", 1),
        ("Ann Bee", "5550002", 2), ("Abe Bee", "5550002", 3), ("A. Bee", "5550002", 4), ("Soren Mavick", "5550003", 5), ("Li Wu", "5550004", 6), ("Lo Wu", "5550004", 7),
    ]
    person = spark.createDataFrame([(i, n, None, None, p) for i, (n, p, _) in enumerate(people)], "person_id long, name string, address string, email string, phone string")
    got = {r.person_id: r.match_id for r in matching.duplicate_persons(Tables(person, person, person)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0}


def test_names_are_shortened_only_where_a_similar_one_is_near(spark):
    # Made-up people: a whole office behind one phone number, two of them with a similar last name.
    names = ["Soren Mavik", "Sorena Mavikk", "Dana Tolbert", "Ilse Quandam", "Dana Tolbert"]
    person = spark.createDataFrame([(i, n, None, None, "5550001") for i, n in enumerate(names)], "person_id long, name string, address string, email string, phone string")
    keys = matching.near_name_keys(person).groupBy("person_id").count().collect()
    assert {r.person_id for r in keys if r["count"] > 1} == {0, 1}


def test_first_names_are_shortened_only_beside_a_last_name_that_others_share(spark):
    # Made-up people behind one phone number.
    names = ["Soren Mavik", "Sorena Mavikk", "Ilse Quandam"]
    person = spark.createDataFrame([(i, n, None, None, "5550001") for i, n in enumerate(names)], "person_id long, name string, address string, email string, phone string")
    keys = [r.key.split("|") for r in matching.near_name_keys(person).where("person_id < 2").collect()]
    assert {last for *_, first, last in keys if f"{first} {last}" != "sorena mavikk"} == {"mavik"}


def test_matcher_groups_equal_union_find(spark):
    root = data_dir("sf0.01")
    t = read_tables(spark, root)
    keys = [tuple(r) for r in matching.match_keys(t.person).unionByName(matching.near_name_keys(t.person)).collect()]
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    by_key = {}
    for pid, kind, key in keys:
        by_key.setdefault((kind, key), []).append(pid)
    for pids in by_key.values():
        for p in pids[1:]:
            parent[find(p)] = find(pids[0])
    groups = {}
    for pid in {k[0] for k in keys}:
        groups.setdefault(find(pid), set()).add(pid)
    want = {p: min(g) for g in groups.values() if len(g) >= 2 for p in g}
    got = {r["person_id"]: r["match_id"] for r in matching.duplicate_persons(t).collect()}
    assert got == want


def test_learners_meet_quality_on_held_out_rows(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    tiers = learn.tier_classifier(t)
    assert tiers.count() == t.customer.select("customer_id").distinct().count()
    held = t.customer.where(F.col("customer_tier").isin("Bronze", "Silver", "Gold", "Platinum") & (F.col("customer_id") % 5 == 0))
    acc = held.join(tiers, "customer_id").agg(F.avg((F.col("predicted_tier") == F.col("customer_tier")).cast("double"))).first()[0]
    assert acc >= 0.85
    pay = learn.salary_estimator(t)
    assert pay.where("predicted_salary is null or predicted_salary <= 0").count() == 0
    err = (
        t.employee.where((F.col("salary") > 0) & (F.col("employee_id") % 5 == 0)).join(pay, "employee_id")
        .select((F.abs(F.col("predicted_salary") - F.col("salary")) / F.col("salary")).alias("e"))
        .agg(F.median("e")).first()[0]
    )
    assert err <= 0.15


def test_change_log_resumes(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    first = change_log.apply_change_log(spark, root, batches=2, out=out).orderBy("batch").collect()
    again = change_log.apply_change_log(spark, root, batches=2, out=out).orderBy("batch").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert [r["batch"] for r in first] == [0, 1]
