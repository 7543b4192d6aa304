"""Approximate queries against exact answers computed from the same tables."""

from __future__ import annotations

import math
import os

import pytest

from rolebook.plans import reads
from tests.conftest import data_dir
from tests.models import distinct, feed, rows

WHERE = ["sf0.01", "odd"]


def _root(where):
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd") if where == "odd" else data_dir(where)


def _rank_ok(values, estimate, q):
    """The estimate is a value of the group whose rank is within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("where", WHERE)
def test_salary_quantiles(spark, where):
    root = _root(where)
    groups = {}
    for e in distinct(rows(root, "employee_role")):
        groups.setdefault(e["department"], [])
        if e["salary"] is not None:
            groups[e["department"]].append(e["salary"])
    got = {r["department"]: r for r in reads.approx_department_salary_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for dept, values in groups.items():
        r = got[dept]
        assert r["salary_count"] == len(values)
        if not values:
            assert r["p50"] is None and r["p90"] is None and r["p99"] is None
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (dept, col)


@pytest.mark.parametrize("where", WHERE)
def test_timing_percentiles(spark, where):
    root = _root(where) if where != "odd" else data_dir("sf0.01")
    groups = {}
    for t in rows(root, "bench_timings"):
        groups.setdefault(t["name"], []).append(t["value"])
    got = {r["name"]: r for r in reads.approx_timing_percentiles(spark, root).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        assert got[name]["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, got[name][col], q), (name, col)


@pytest.mark.parametrize("where", WHERE)
def test_email_domains(spark, where):
    root = _root(where)
    exact = {}
    for p in distinct(rows(root, "person")):
        e = p["email"]
        if e is not None and "@" in e:
            exact.setdefault(e.rsplit("@", 1)[1].lower(), set()).add(e)
    got = {r["domain"]: r["distinct_emails"] for r in reads.approx_email_domains(spark, root).collect()}
    assert set(got) == set(exact)
    for d, emails in exact.items():
        assert abs(got[d] - len(emails)) <= 0.05 * len(emails), d


@pytest.mark.parametrize("where", WHERE)
def test_hot_customers(spark, where):
    root = _root(where)
    counts = {}
    changes = feed(root, "loyalty_adjustments")
    for r in changes:
        counts[r["customer_id"]] = counts.get(r["customer_id"], 0) + 1
    n = len(changes)
    got = {r["customer_id"]: r["changes"] for r in reads.approx_hot_customers(spark, root).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n
