"""Physical plans: no Python UDF, no cartesian product and no unpartitioned
window in the read-only queries, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from rolebook.plans import reads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY = [
    "customer_complete", "employee_complete", "all_customers", "customer_by_id", "customers_by_tier",
    "high_value_customers", "department_statistics", "all_contacts", "both_roles", "customers_only",
    "unique_contacts", "contact_gaps", "timing_summary", "department_salary_median", "check_unique",
    "check_manager_refs", "person_type_drift", "manager_span",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_stays_in_the_jvm(spark, small, name):
    plan = _plan(getattr(reads, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_lookup_filter_reaches_scan(spark, small):
    plan = _plan(reads.customer_by_id(spark, small, [5]))
    assert "PushedFilters: [IsNotNull(customer_id), In(customer_id, [5])]" in plan or "EqualTo(customer_id,5)" in plan


def test_projection_is_pruned(spark, small):
    plan = _plan(reads.departments(spark, small))
    assert "ReadSchema: struct<department:string>" in plan


def test_loyalty_fold_is_one_shuffle_without_join(spark, small):
    from rolebook.operators import changes
    from rolebook.sources.tables import read_table, read_tables

    t = read_tables(spark, small)
    folded = changes.fold_loyalty(t, read_table(spark, small, "loyalty_adjustments"))
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    # One regroup by customer for the whole job; the only other exchange merges
    # exact copies of the stored customers.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("name", ["timing_summary", "department_salary_median", "check_unique", "all_contacts"])
def test_windows_are_partitioned(spark, small, name):
    plan = _plan(getattr(reads, name)(spark, small))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [" in line.split("Window [", 1)[1], line


def test_few_exchanges(spark, small):
    """Department statistics move partial results only; names are looked up for managers only."""
    assert _plan(reads.department_statistics(spark, small)).count("Exchange hashpartitioning") == 1
    plan = reads.employee_complete(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 1
    assert "cast(" not in _plan(reads.check_unique(spark, small))
