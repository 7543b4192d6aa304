"""Constraint rules and order statistics on rows built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rolebook import schema
from rolebook.functions import rules
from rolebook.operators import changes, checks, summaries
from rolebook.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)


def test_email_pattern(spark):
    cases = {
        "a@b.co": False, "no-at.example.com": True, "a@b.c": True, "a@b.com\n": True,
        "a@b.c|m": False, " a@b.com": True, "ä@b.com": True, None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "email string")
    got = {r["email"]: r["bad"] for r in df.select("email", rules.bad_email("email").alias("bad")).collect()}
    assert got == cases


def test_length_and_ranges(spark):
    df = spark.createDataFrame(
        [("x" * 100,), ("x" * 101,), ("",), ("x" * 100 + "   ",), ("x" * 100 + "\t",)], "name string"
    )
    got = [r[0] for r in df.select(rules.too_long("name", 100)).collect()]
    assert got == [False, True, False, False, True]
    sal = spark.createDataFrame([(Decimal("0.00"),), (Decimal("0.01"),), (None,)], "salary decimal(10,2)")
    assert [r[0] for r in sal.select(rules.below("salary", 0, inclusive=False)).collect()] == [True, False, False]


def _tables(spark, persons, customers=(), employees=()):
    return Tables.of(
        spark.createDataFrame(list(persons), schema.PERSON),
        spark.createDataFrame(list(customers), schema.CUSTOMER),
        spark.createDataFrame(list(employees), schema.EMPLOYEE),
    )


def test_planted_faults_are_found(spark):
    persons = [
        (1, "Ann", None, None, "ann@x.test", "Customer", T0, T0),
        (1, "Ann", None, None, "ann@x.test", "Customer", T0, T0),  # exact copy: not a violation
        (2, None, None, None, "ANN@x.test", "customer", T0, T0),
        (3, "Bo", None, None, "bo@x.test", "Both", T0, T0),
        (3, "Bob", None, None, "bo2@x.test", "Both", T0, T0),
    ]
    customers = [(10, 1, -1, None, "Diamond"), (11, 99, 5, None, None)]
    employees = [(20, 3, Decimal("0.00"), None, dt.date(2026, 7, 2), None, 77), (21, 3, None, "Ops", dt.date(2026, 7, 1), None, 21)]
    found = {tuple(r) for r in checks.validate(_tables(spark, persons, customers, employees)).collect()}
    assert found == {
        ("person", 2, "not_null", "name"),
        ("person", 2, "domain", "person_type"),
        ("person", 3, "unique", "person_id"),
        ("customer_role", 10, "domain", "customer_tier"),
        ("customer_role", 10, "range", "loyalty_points"),
        ("customer_role", 11, "person_ref", "person_id"),
        ("employee_role", 20, "not_null", "department"),
        ("employee_role", 20, "range", "salary"),
        ("employee_role", 20, "hire_date", "hire_date"),
        ("employee_role", 20, "manager_ref", "manager_id"),
        ("employee_role", 20, "unique", "person_id"),
        ("employee_role", 21, "unique", "person_id"),
    }


def test_copies_count_once_where_they_lie(spark):
    """Every row is stored twice, and none of that is a violation; two persons with one email are."""
    persons = [(i, "Ann", None, None, email, "Customer", T0, T0) for i, email in ((1, "a@x.test"), (2, "b@x.test"), (3, "b@x.test"))]
    stored = Tables(
        spark.createDataFrame(persons * 2, schema.PERSON),
        spark.createDataFrame([(10, 1, 0, None, "Gold"), (11, 9, 0, None, "Gold")] * 2, schema.CUSTOMER),
        spark.createDataFrame([(20, 1, Decimal("1.00"), "Ops", None, None, None)] * 2, schema.EMPLOYEE),
    )
    assert sorted(tuple(r) for r in checks.validate(stored).collect()) == [
        ("customer_role", 11, "person_ref", "person_id"),
        ("person", 2, "unique", "email"),
        ("person", 3, "unique", "email"),
    ]


def test_clean_tables_pass(spark):
    persons = [(1, "Ann", None, None, "ann@x.test", "Customer", T0, T0)]
    assert checks.validate(_tables(spark, persons, [(1, 1, 0, None, "Bronze")])).count() == 0


def test_timing_order_statistics(spark):
    rows = [(1, "w", i, float(v), T0) for i, v in enumerate(range(1, 101))] + [(1, "one", 0, 7.0, T0)]
    df = spark.createDataFrame(rows, schema.BENCH_TIMINGS)
    got = {r["name"]: r for r in summaries.timing_summary(df).collect()}
    assert (got["w"]["p95"], got["w"]["median"], got["w"]["iterations"]) == (96.0, 50.5, 100)
    assert (got["one"]["stdev"], got["one"]["p95"], got["one"]["median"]) == (0.0, 7.0, 7.0)


def test_approximate_quantiles_within_rank_error(spark):
    rows = [(1, "w", i, float(v), T0) for i, v in enumerate(range(1, 1001))]
    df = spark.createDataFrame(rows, schema.BENCH_TIMINGS)
    r = summaries.approx_timing_percentiles(df).collect()[0]
    for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
        assert abs(got - __import__("math").ceil(q * 1000)) <= 10


def test_hot_customers_bounds(spark):
    rows = [(i, 1 if i % 3 == 0 else 1000 + i, 1, T0, T0, None) for i in range(3000)]
    df = spark.createDataFrame(rows, schema.LOYALTY_ADJUSTMENTS)
    got = {r["customer_id"]: r["changes"] for r in summaries.hot_customers(df.unionByName(df)).collect()}
    assert got == {1: 1000}
    assert df.where(F.col("customer_id") == 1).count() == 1000


def test_exact_quantiles_on_large_groups(spark):
    """Groups that spread over several tasks, with many equal values, and a null group."""
    import random

    from rolebook.functions import stats

    rnd = random.Random(7)
    data = [("a", float(rnd.randint(0, 500))) for _ in range(20000)]
    data += [("b", float(v)) for v in range(1, 5002)] + [(None, 3.0)] * 4 + [(None, 9.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {
        r["g"]: (r["lo"], r["hi"], r["p95"])
        for r in stats.exact_quantiles(
            df, ["g"], "v",
            {
                "lo": stats.median_position_low,
                "hi": stats.median_position_high,
                "p95": lambda n: stats.percent_position(n, 95),
            },
        ).collect()
    }
    for g in ("a", "b", None):
        values = sorted(v for k, v in data if k == g)
        n = len(values)
        assert got[g] == (values[(n - 1) // 2], values[n // 2], values[(95 * n) // 100]), g


def test_patches_and_taken_emails(spark):
    persons = [
        (1, "Ann", None, None, "one@x.test", "Both", T0, T0),
        (2, "Bo", None, None, "shared@x.test", "Both", T0, T0),
        (3, "Cy", None, None, "shared@x.test", "Both", T0, T0),
        (4, "Di", None, None, "four@x.test", "Both", T0, T0),
    ]
    cases = [
        (2, ["phone"], "any@x.test", "applied"),  # the shared email is not set
        (3, ["email"], "shared@x.test", "applied"),  # its own stored email
        (4, ["email"], "shared@x.test", "unique"),
        (1, ["email", "name"], "new@x.test", "not_null"),  # a refused patch blocks nobody
        (4, ["email"], "new@x.test", "applied"),
        (1, ["email"], "new@x.test", "unique"),
        (4, ["email", "phone"], "new@x.test", "applied"),
        (1, ["email"], "four@x.test", "unique"),  # judged against the table before the batch
        (4, ["email"], "four@x.test", "applied"),
    ]
    feed = [(i, T0, p, columns, None, None, "1", email, None) for i, (p, columns, email, _) in enumerate(cases)]
    patches = spark.createDataFrame(feed, schema.SCHEMAS["person_patches"])
    judged = changes.patch_checks(_tables(spark, persons), patches).collect()
    assert {r.seq: r.rule or r.status for r in judged} == {i: c[3] for i, c in enumerate(cases)}
