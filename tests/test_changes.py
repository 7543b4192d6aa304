"""Change jobs against the row-at-a-time models, on the test tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from rolebook import schema
from rolebook.operators import changes
from rolebook.sources.tables import read_feed, read_tables
from tests import models
from tests.conftest import data_dir

ROOTS = ["sf0.01", "odd"]


def _root(name: str) -> str:
    return data_dir(name) if name != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("where", ROOTS)
def test_signups_match_model(spark, where):
    root = _root(where)
    t = read_tables(spark, root)
    got = {
        r["seq"]: (r["kind"], r["status"], r["rule"])
        for r in changes.signup_checks(t, read_feed(spark, root, "signups")).collect()
    }
    assert got == models.signups(root)


@pytest.mark.parametrize("where", ROOTS)
def test_grants_match_model(spark, where):
    root = _root(where)
    t = read_tables(spark, root)
    got = {r["seq"]: (r["status"], r["rule"]) for r in changes.grant_checks(t, read_feed(spark, root, "role_grants")).collect()}
    assert got == models.grants(root)


@pytest.mark.parametrize("where", ROOTS)
def test_patches_match_model(spark, where):
    root = _root(where)
    t = read_tables(spark, root)
    got = {r["seq"]: (r["status"], r["rule"]) for r in changes.patch_checks(t, read_feed(spark, root, "person_patches")).collect()}
    assert got == models.patches(root)


@pytest.mark.parametrize("where", ROOTS)
def test_loyalty_matches_model(spark, where):
    root = _root(where)
    t = read_tables(spark, root)
    out = changes.adjust_loyalty(t, read_feed(spark, root, "loyalty_adjustments"))
    got = {r["seq"]: (r["customer_id"], r["status"], r["balance_after"]) for r in out.collect()}
    assert got == models.loyalty(root)


@pytest.mark.parametrize("where", ROOTS)
def test_removals_match_model(spark, where):
    root = _root(where)
    t = read_tables(spark, root)
    res = changes.delete_persons(t, read_feed(spark, root, "person_removals"))
    got = {
        r["seq"]: (r["status"], r["customers_removed"], r["employees_removed"], r["reports_cleared"])
        for r in res.outcomes.collect()
    }
    assert got == models.removals(root)


@pytest.mark.parametrize("where", ROOTS)
def test_rekeys_match_model(spark, where):
    root = _root(where)
    t = read_tables(spark, root)
    res = changes.rekey_persons(t, read_feed(spark, root, "person_rekeys"))
    got = {r["seq"]: (r["status"], r["rule"]) for r in res.outcomes.collect()}
    assert got == models.rekeys(root)


def test_loyalty_fold_with_copies_and_tiny_batches(spark):
    """Raw feed with repeated deliveries, Arrow batches of 7 rows: every
    customer's balance is carried across batch boundaries."""
    root = _root("odd")
    t = read_tables(spark, root)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        raw = spark.read.schema(schema.LOYALTY_ADJUSTMENTS).parquet(os.path.join(root, "loyalty_adjustments.parquet"))
        folded = changes.fold_loyalty(t, raw).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = models.loyalty(root)
    assert {r["seq"]: (r["customer_id"], r["status"], r["balance_after"]) for r in folded} == want
    assert len(folded) == len(want)
    # The plain-sum check, from the same model.
    stored = {c["customer_id"]: c["loyalty_points"] for c in models.distinct(models.rows(root, "customer_role"))}
    points = {r["seq"]: r["points"] for r in models.feed(root, "loyalty_adjustments")}
    per = {}
    for seq, (k, status, bal) in sorted(want.items()):
        if status == "not_found":
            continue
        s, _, refused = per.get(k, (0, None, 0))
        per[k] = (s + points[seq], bal, refused + (status == "rejected"))
    expect = {
        k: (stored[k], s, final, refused)
        for k, (s, final, refused) in per.items()
        if stored[k] is not None and stored[k] + s != final
    }
    got = {
        r["customer_id"]: (r["stored_points"], r["sum_points"], r["final_points"], r["refused"])
        for r in changes.loyalty_sum_mismatch(t, changes.fold_loyalty(t, raw)).collect()
    }
    assert got == expect


def test_added_queries_match_models(spark):
    """Defaults, key issuing, modification stamps and manager clearing, against
    the row-at-a-time models of the jobs they are parts of."""
    from rolebook.plans import changes as jobs

    root = _root("sf0.01")
    # Defaults: customer and employee signups, one row per seq.
    want = {
        r["seq"]: models.with_defaults(r) for r in models.feed(root, "signups") if r["kind"] in ("customer", "employee")
    }
    got = {r["seq"]: r for r in jobs.apply_defaults(spark, root).collect()}
    assert set(got) == set(want)
    for seq, w in want.items():
        cols = ("loyalty_points", "customer_tier", "registration_date") if w["kind"] == "customer" else (
            "hire_date", "position", "manager_id")
        assert all(got[seq][c] == w[c] for c in cols), seq
    # Keys: one per accepted signup, above every stored key, increasing with seq.
    accepted = {s for s, (_, status, _) in models.signups(root).items() if status == "applied"}
    keys = sorted((r["seq"], r["person_id"], r["role_key"]) for r in jobs.assign_keys(spark, root).collect())
    assert {k[0] for k in keys} == accepted
    top = max(p["person_id"] for p in models.rows(root, "person"))
    assert all(k[1] > top for k in keys)
    assert [k[1] for k in keys] == sorted(k[1] for k in keys) and len({k[1] for k in keys}) == len(keys)
    # Stamps: exactly the persons with an applied patch, stamped with now.
    judged = models.patches(root)
    patched = {r["person_id"] for r in models.feed(root, "person_patches") if judged[r["seq"]][0] == "applied"}
    stamps = jobs.stamp_modified(spark, root).collect()
    assert {r["person_id"] for r in stamps} == patched
    assert {r["last_modified"] for r in stamps} == {models.NOW}
    # Cleared managers: remaining employees whose manager a removal takes away.
    outcome = models.removals(root)
    gone = {r["person_id"] for r in models.feed(root, "person_removals") if outcome[r["seq"]][0] == "applied"}
    employees = models.distinct(models.rows(root, "employee_role"))
    gone_ids = {e["employee_id"] for e in employees if e["person_id"] in gone}
    want_cleared = {
        e["employee_id"] for e in employees if e["person_id"] not in gone and e["manager_id"] in gone_ids
    }
    assert {r["employee_id"] for r in jobs.clear_managers(spark, root).collect()} == want_cleared
