"""Full customer and employee records, and lookups over them.

A customer record is a ``customer_role`` row joined to its ``person`` row; an
employee record adds the name of the employee's direct manager, found through
the manager's own employee row.  Every operator takes DataFrames whose exact
copies are already merged (``Tables``) and returns a lazy DataFrame.

Lookups accept either a Python collection of keys, which Catalyst pushes into
the Parquet scan as an ``IN`` filter, or a DataFrame of keys, which is applied
as a left-semi join so a whole table of keys is looked up in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.sources.tables import Tables

CUSTOMER_RECORD = [
    "customer_id", "person_id", "name", "address", "phone", "email",
    "loyalty_points", "customer_tier", "registration_date", "created_date", "last_modified",
]
CUSTOMER_CONTACT = [
    "person_id", "name", "address", "phone", "email",
    "customer_id", "loyalty_points", "customer_tier", "registration_date",
]
EMPLOYEE_RECORD = [
    "employee_id", "person_id", "name", "address", "phone", "email",
    "salary", "department", "position", "hire_date", "manager_name",
]
PERSON_ROW = [
    "person_id", "name", "address", "phone", "email", "person_type",
    "created_date", "last_modified",
]

Keys = Iterable | DataFrame


def _restrict(df: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of ``keys``; null keys match nothing."""
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias(column)).where(F.col(column).isNotNull())
        return df.join(key_df, column, "left_semi")
    values = [k for k in keys if k is not None]
    return df.where(F.col(column).isin(values))


def customer_complete(t: Tables, narrowed: bool = False) -> DataFrame:
    """Every customer row joined to every person row with its person_id.

    ``narrowed`` says the customer side was filtered to a few rows: persons are
    then first reduced to those keys with a left-semi join, which Catalyst
    pushes below the merge of exact copies, so a lookup never shuffles the
    whole person table.
    """
    person = t.person
    if narrowed:
        person = person.join(t.customer.select("person_id"), "person_id", "left_semi")
    return person.join(t.customer, "person_id", "inner").select(*CUSTOMER_RECORD)


def _employee_records(person: DataFrame, staff: DataFrame, bosses: DataFrame) -> DataFrame:
    """Records of ``staff`` with the name of the manager found among ``bosses``."""
    managers = (
        bosses.select(F.col("employee_id").alias("manager_id"), F.col("person_id").alias("_mgr_person"))
        .join(
            person.select(F.col("person_id").alias("_mgr_person"), F.col("name").alias("manager_name")),
            "_mgr_person",
        )
        .select("manager_id", "manager_name")
    )
    return person.join(staff, "person_id", "inner").join(managers, "manager_id", "left").select(*EMPLOYEE_RECORD)


def employee_complete(t: Tables) -> DataFrame:
    """Every employee row with its person and the name of its direct manager.

    The manager's name comes from two lookups: manager_id to the manager's
    employee row, then that row's person_id to a person.  Both are outer joins,
    so an employee without a (known) manager keeps a null manager_name.  One
    link is followed; the manager may belong to any department.  Names are
    looked up for employees whom somebody reports to, not for all.
    """
    managers = t.employee.select(F.col("manager_id").alias("employee_id")).distinct()
    return _employee_records(t.person, t.employee, t.employee.join(managers, "employee_id", "left_semi"))


def _employee_lookup(t: Tables, staff: DataFrame) -> DataFrame:
    """Records of selected employees: only their managers' rows and the
    persons of both are read past the scan, via left-semi joins that Catalyst
    pushes below the merge of exact copies."""
    bosses = t.employee.join(staff.select(F.col("manager_id").alias("employee_id")), "employee_id", "left_semi")
    person = t.person.join(
        staff.select("person_id").unionByName(bosses.select("person_id")), "person_id", "left_semi"
    )
    return _employee_records(person, staff, bosses)


def all_persons(t: Tables) -> DataFrame:
    """Every person, ordered by name (code point order, nulls last), then key."""
    return t.person.select(*PERSON_ROW).orderBy(F.asc_nulls_last("name"), "person_id")


def all_customers(t: Tables) -> DataFrame:
    """All customer records ordered by name (nulls last), then customer key."""
    return customer_complete(t).orderBy(F.asc_nulls_last("name"), "customer_id")


def person_by_id(t: Tables, ids: Keys = (1,)) -> DataFrame:
    return _restrict(t.person, "person_id", ids).select(*PERSON_ROW)


def customer_by_id(t: Tables, ids: Keys = (1,)) -> DataFrame:
    """Customer records by customer key, nine columns (no timestamps)."""
    customers = _restrict(t.customer, "customer_id", ids)
    return customer_complete(Tables(t.person, customers, t.employee), narrowed=True).select(*CUSTOMER_CONTACT)


def employee_by_id(t: Tables, ids: Keys = (1,)) -> DataFrame:
    """Employee records by key; managers outside the key set still give their name."""
    return _employee_lookup(t, _restrict(t.employee, "employee_id", ids))


def customer_by_email(t: Tables, emails: Keys) -> DataFrame:
    """Customer records whose email equals one of ``emails`` exactly."""
    persons = _restrict(t.person, "email", emails)
    customers = t.customer.join(persons.select("person_id"), "person_id", "left_semi")
    return customer_complete(Tables(persons, customers, t.employee), narrowed=True)


def persons_by_name(t: Tables, name: str | None, person_type: str | None = None) -> DataFrame:
    """Persons with exactly this name and, if given, exactly this person type."""
    if name is None:
        return t.person.select(*PERSON_ROW).where(F.lit(False))
    out = t.person.where(F.col("name") == F.lit(name))
    if person_type is not None:
        out = out.where(F.col("person_type") == F.lit(person_type))
    return out.select(*PERSON_ROW)


def customers_by_tier(t: Tables, tier: str = "Gold") -> DataFrame:
    """Customer records of one exact tier, most points first (null points first)."""
    customers = t.customer.where(F.col("customer_tier") == F.lit(tier))
    return customer_complete(Tables(t.person, customers, t.employee)).orderBy(
        F.desc_nulls_first("loyalty_points"), F.asc_nulls_last("email"), "customer_id"
    )


def employees_by_department(t: Tables, department: str = "Engineering") -> DataFrame:
    """Employee records of one exact department, by name; managers from anywhere."""
    return (
        _employee_lookup(t, t.employee.where(F.col("department") == F.lit(department)))
        .orderBy(F.asc_nulls_last("name"), "employee_id")
    )


def employees_by_salary_range(
    t: Tables, low: Decimal = Decimal("50000.00"), high: Decimal = Decimal("100000.00")
) -> DataFrame:
    """Employee records with ``low <= salary <= high``, by salary then key."""
    lo = F.lit(Decimal(low)).cast("decimal(10,2)")
    hi = F.lit(Decimal(high)).cast("decimal(10,2)")
    return (
        _employee_lookup(t, t.employee.where(F.col("salary").between(lo, hi)))
        .orderBy("salary", "employee_id")
    )


def high_value_customers(t: Tables, threshold: int = 1000) -> DataFrame:
    """Name, email, points and tier of customers with at least ``threshold`` points."""
    customers = t.customer.where(F.col("loyalty_points") >= F.lit(int(threshold)))
    return (
        customer_complete(Tables(t.person, customers, t.employee))
        .select("name", "email", "loyalty_points", "customer_tier")
        .orderBy(F.desc("loyalty_points"), F.asc_nulls_last("email"), F.asc_nulls_last("name"))
    )


_DISTINCT = "(SELECT DISTINCT * FROM {t})"

CUSTOMER_COMPLETE_SQL = f"""
SELECT c.customer_id, p.person_id, p.name, p.address, p.phone, p.email,
       c.loyalty_points, c.customer_tier, c.registration_date, p.created_date, p.last_modified
FROM {_DISTINCT.format(t='person')} p
JOIN {_DISTINCT.format(t='customer_role')} c ON p.person_id = c.person_id
"""

EMPLOYEE_COMPLETE_SQL = f"""
SELECT e.employee_id, p.person_id, p.name, p.address, p.phone, p.email,
       e.salary, e.department, e.position, e.hire_date, m.name AS manager_name
FROM {_DISTINCT.format(t='person')} p
JOIN {_DISTINCT.format(t='employee_role')} e ON p.person_id = e.person_id
LEFT JOIN (
    SELECT me.employee_id AS manager_id, mp.name
    FROM {_DISTINCT.format(t='employee_role')} me
    JOIN {_DISTINCT.format(t='person')} mp ON me.person_id = mp.person_id
) m ON e.manager_id = m.manager_id
"""

ALL_PERSONS_SQL = f"SELECT * FROM {_DISTINCT.format(t='person')} p ORDER BY name NULLS LAST, person_id"

ALL_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_COMPLETE_SQL}) ORDER BY name NULLS LAST, customer_id"

PERSON_BY_ID_SQL = f"SELECT * FROM {_DISTINCT.format(t='person')} p WHERE person_id IN (1)"

CUSTOMER_BY_ID_SQL = f"""
SELECT {', '.join(CUSTOMER_CONTACT)} FROM ({CUSTOMER_COMPLETE_SQL}) WHERE customer_id IN (1)
"""

EMPLOYEE_BY_ID_SQL = f"SELECT * FROM ({EMPLOYEE_COMPLETE_SQL}) WHERE employee_id IN (1)"

CUSTOMERS_BY_TIER_SQL = f"""
SELECT * FROM ({CUSTOMER_COMPLETE_SQL}) WHERE customer_tier = 'Gold'
ORDER BY loyalty_points DESC NULLS FIRST, email NULLS LAST, customer_id
"""

EMPLOYEES_BY_DEPARTMENT_SQL = f"""
SELECT * FROM ({EMPLOYEE_COMPLETE_SQL}) WHERE department = 'Engineering'
ORDER BY name NULLS LAST, employee_id
"""

EMPLOYEES_BY_SALARY_RANGE_SQL = f"""
SELECT * FROM ({EMPLOYEE_COMPLETE_SQL}) WHERE salary BETWEEN 50000.00 AND 100000.00
ORDER BY salary, employee_id
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
SELECT name, email, loyalty_points, customer_tier FROM ({CUSTOMER_COMPLETE_SQL})
WHERE loyalty_points >= 1000 ORDER BY loyalty_points DESC, email NULLS LAST, name NULLS LAST
"""

CUSTOMER_BY_SIGNUP_EMAIL_SQL = f"""
SELECT * FROM ({CUSTOMER_COMPLETE_SQL}) WHERE email IN (SELECT email FROM signups WHERE email IS NOT NULL)
"""

VIEW_ROW_COUNTS_SQL = f"""
SELECT 'customer_complete' AS view_name, count(*)::BIGINT AS row_count FROM ({CUSTOMER_COMPLETE_SQL})
UNION ALL
SELECT 'employee_complete', count(*)::BIGINT FROM ({EMPLOYEE_COMPLETE_SQL})
"""
