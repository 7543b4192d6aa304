"""The ten-person seed of the stored model, built in the test, with results
worked out by hand, plus edge cases of selection, sorting and grouping."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rolebook import schema
from rolebook.operators import records, roles, summaries
from rolebook.sources.tables import Tables

# Made-up people.
NAMES = [
    "Orla Fenn", "Bram Okoye", "Tilde Quist", "Ruben Sato", "Anouk Vale",
    "Imre Novak", "Sefa Lindqvist", "Noor Haddad", "Kofi Brandt", "Pia Moreau",
]
TYPES = ["Employee", "Customer", "Both", "Employee", "Customer", "Customer", "Employee", "Both", "Employee", "Customer"]
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def seed(spark):
    persons = [
        (i + 1, n, f"Lane {i + 1}", f"0700-{i + 1:03d}", n.lower().replace(" ", ".") + "@mail.example", TYPES[i], T0, T0)
        for i, n in enumerate(NAMES)
    ]
    since, hired = dt.date(2024, 2, 3), dt.date(2019, 5, 6)
    customers = [
        (1, 2, 640, since, "Silver"), (2, 3, 2210, since, "Platinum"), (3, 5, 1310, since, "Gold"),
        (4, 6, 90, since, "Bronze"), (5, 8, 1875, since, "Gold"), (6, 10, 3050, since, "Platinum"),
    ]
    employees = [
        (1, 1, Decimal("51200.00"), "Finance", hired, "Clerk", None),
        (2, 3, Decimal("88400.00"), "Support", hired, "Head", None),
        (3, 4, Decimal("47300.00"), "Finance", hired, "Clerk", None),
        (4, 7, Decimal("60900.00"), "Legal", hired, "Counsel", None),
        (5, 8, Decimal("97700.00"), "Finance", hired, "Head", None),
        (6, 9, Decimal("58800.00"), "Design", hired, "Artist", None),
    ]
    return Tables.of(
        spark.createDataFrame(persons, schema.PERSON),
        spark.createDataFrame(customers, schema.CUSTOMER),
        spark.createDataFrame(employees, schema.EMPLOYEE),
    )


def ids(df, col="person_id"):
    return [r[col] for r in df.collect()]


def test_sorted_reads(seed):
    assert ids(records.all_persons(seed)) == [5, 2, 6, 9, 8, 1, 10, 4, 7, 3]
    assert ids(records.all_customers(seed)) == [5, 2, 6, 8, 10, 3]
    assert ids(records.customers_by_tier(seed, "Gold")) == [8, 5]
    assert ids(records.employees_by_department(seed, "Finance")) == [8, 1, 4]
    assert [r["name"] for r in records.high_value_customers(seed, 1000).collect()] == [
        "Pia Moreau", "Tilde Quist", "Noor Haddad", "Anouk Vale"
    ]


def test_lookups(seed):
    row = records.customer_by_id(seed, [5]).collect()
    assert [(r["person_id"], r["loyalty_points"], r["customer_tier"]) for r in row] == [(8, 1875, "Gold")]
    assert len(records.customer_by_id(seed, [5]).columns) == 9
    row = records.employee_by_id(seed, [3]).collect()
    assert [(r["person_id"], r["manager_name"]) for r in row] == [(4, None)]
    assert records.person_by_id(seed, [None, 999]).count() == 0
    assert ids(records.customer_by_email(seed, ["noor.haddad@mail.example", "NOOR.HADDAD@mail.example"])) == [8]


def test_statistics(seed):
    rows = summaries.department_statistics(seed).collect()
    assert [r["department"] for r in rows] == ["Support", "Finance", "Legal", "Design"]
    finance = rows[1]
    assert (finance["employee_count"], round(finance["avg_salary"], 6)) == (3, 65400)
    assert (finance["min_salary"], finance["max_salary"], finance["total_salary"]) == (
        Decimal("47300.00"), Decimal("97700.00"), Decimal("196200.00")
    )
    assert [r["department"] for r in summaries.departments(seed).collect()] == ["Design", "Finance", "Legal", "Support"]


def test_sets(seed):
    contacts = roles.all_contacts(seed).collect()
    assert len(contacts) == 12
    assert sorted(ids(roles.both_roles(seed))) == [3, 8]
    assert sorted(ids(roles.customers_only(seed))) == [2, 5, 6, 10]
    assert sorted(ids(roles.employees_only(seed))) == [1, 4, 7, 9]
    assert sorted(ids(roles.unique_contacts(seed))) == list(range(1, 11))
    assert roles.persons_without_role(seed).count() == 0


def test_partition_law(seed):
    parts = [set(ids(f(seed))) for f in (roles.both_roles, roles.customers_only, roles.employees_only)]
    assert not (parts[0] & parts[1]) and not (parts[0] & parts[2]) and not (parts[1] & parts[2])
    assert parts[0] | parts[1] | parts[2] == set(ids(roles.unique_contacts(seed)))


def test_selection_edges(spark, seed):
    extra = spark.createDataFrame(
        [(7, 1, 999, None, "Gold"), (8, 2, 1000, None, "Gold"), (9, 4, None, None, "Gold")], schema.CUSTOMER
    )
    t = Tables.of(seed.person, seed.customer.unionByName(extra), seed.employee)
    hv = records.high_value_customers(t, 1000).collect()
    assert 999 not in [r["loyalty_points"] for r in hv] and None not in [r["loyalty_points"] for r in hv]
    assert 1000 in [r["loyalty_points"] for r in hv]
    gold = records.customers_by_tier(t, "Gold").collect()
    assert gold[0]["loyalty_points"] is None


def test_manager_name_from_other_department(spark, seed):
    emp = seed.employee.where("employee_id != 3").unionByName(
        spark.createDataFrame(
            [(3, 5, Decimal("47300.00"), "Finance", None, "Clerk", 4),
             (7, 6, Decimal("1.00"), "Finance", None, None, 7)],
            schema.EMPLOYEE,
        )
    )
    t = Tables.of(seed.person, seed.customer, emp)
    names = {r["employee_id"]: r["manager_name"] for r in records.employees_by_department(t, "Finance").collect()}
    assert names[3] == "Sefa Lindqvist"
    assert names[7] == "Imre Novak"


def test_department_without_salary_comes_first(spark, seed):
    emp = seed.employee.unionByName(
        spark.createDataFrame([(9, 2, None, "Interns", None, None, None)], schema.EMPLOYEE)
    )
    rows = summaries.department_statistics(Tables.of(seed.person, seed.customer, emp)).collect()
    assert rows[0]["department"] == "Interns" and rows[0]["employee_count"] == 1
    assert rows[0]["avg_salary"] is None and rows[0]["total_salary"] is None
