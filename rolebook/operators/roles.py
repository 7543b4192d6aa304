"""Set operations over role membership.

Membership always comes from the role tables, never from the ``person_type``
label.  The role tables are first reduced to their distinct person keys, a
pre-aggregation that shrinks them before any join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.operators.records import PERSON_ROW
from rolebook.sources.tables import Tables


def customer_keys(t: Tables) -> DataFrame:
    return t.customer.select("person_id").distinct()


def employee_keys(t: Tables) -> DataFrame:
    return t.employee.select("person_id").distinct()


def role_flags(t: Tables) -> DataFrame:
    """Distinct person keys of either role with ``has_customer`` and ``has_employee``."""
    c = customer_keys(t).withColumn("has_customer", F.lit(True))
    e = employee_keys(t).withColumn("has_employee", F.lit(True))
    return c.join(e, "person_id", "full").select(
        "person_id",
        F.coalesce("has_customer", F.lit(False)).alias("has_customer"),
        F.coalesce("has_employee", F.lit(False)).alias("has_employee"),
    )


def all_contacts(t: Tables) -> DataFrame:
    """Contact data tagged by role: a person holding both roles appears twice."""
    tagged = customer_keys(t).withColumn("type", F.lit("Customer")).unionByName(
        employee_keys(t).withColumn("type", F.lit("Employee"))
    )
    return (
        t.person.join(tagged, "person_id")
        .select("name", "phone", "email", "type")
        .distinct()
        .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("email"), F.asc_nulls_last("phone"), "type")
    )


def both_roles(t: Tables) -> DataFrame:
    """Each person row with each of its customer rows and employee rows."""
    return (
        t.person.join(t.customer.select("person_id", "loyalty_points"), "person_id")
        .join(t.employee.select("person_id", "department"), "person_id")
        .select(*PERSON_ROW, "loyalty_points", "department")
    )


def customers_only(t: Tables) -> DataFrame:
    """Person and customer row pairs of persons who hold no employee row."""
    return (
        t.person.join(t.customer.select("person_id", "loyalty_points"), "person_id")
        .join(employee_keys(t), "person_id", "left_anti")
        .select(*PERSON_ROW, "loyalty_points")
    )


def employees_only(t: Tables) -> DataFrame:
    """Person and employee row pairs of persons who hold no customer row."""
    return (
        t.person.join(t.employee.select("person_id", "department", "salary"), "person_id")
        .join(customer_keys(t), "person_id", "left_anti")
        .select(*PERSON_ROW, "department", "salary")
    )


def unique_contacts(t: Tables) -> DataFrame:
    """One contact row per person row whose key holds any role, without a tag."""
    holders = customer_keys(t).unionByName(employee_keys(t)).distinct()
    return t.person.join(holders, "person_id", "left_semi").select("person_id", "name", "phone", "email")


def persons_without_role(t: Tables) -> DataFrame:
    """Person rows whose key holds neither role, whatever their label says."""
    holders = customer_keys(t).unionByName(employee_keys(t))
    return t.person.join(holders, "person_id", "left_anti").select(*PERSON_ROW)


def person_type_drift(t: Tables) -> DataFrame:
    """Persons whose label differs from the type their role rows give them."""
    derived = (
        t.person.select("person_id", "person_type")
        .join(role_flags(t), "person_id", "left")
        .select(
            "person_id",
            "person_type",
            F.when(F.col("has_customer") & F.col("has_employee"), "Both")
            .when(F.col("has_customer"), "Customer")
            .when(F.col("has_employee"), "Employee")
            .otherwise("None")
            .alias("derived_type"),
        )
    )
    return derived.where(~F.coalesce(F.col("person_type") == F.col("derived_type"), F.lit(False)))


def contact_gaps(t: Tables) -> DataFrame:
    """Persons missing an address or a phone, per role group (all three groups)."""
    flagged = t.person.select("person_id", "address", "phone").join(role_flags(t), "person_id", "left")
    hc = F.coalesce("has_customer", F.lit(False))
    he = F.coalesce("has_employee", F.lit(False))
    groups = {"Customer": hc, "Employee": he, "None": ~hc & ~he}
    aggs = []
    for name, member in groups.items():
        aggs += [
            F.count(F.when(member, 1)).alias(f"{name}_persons"),
            F.count(F.when(member & F.col("address").isNull(), 1)).alias(f"{name}_address"),
            F.count(F.when(member & F.col("phone").isNull(), 1)).alias(f"{name}_phone"),
        ]
    stack = ", ".join(f"'{n}', {n}_persons, {n}_address, {n}_phone" for n in groups)
    return flagged.agg(*aggs).selectExpr(
        f"stack(3, {stack}) AS (role, persons, missing_address, missing_phone)"
    )


_D = "(SELECT DISTINCT * FROM {t})"
_P, _C, _E = _D.format(t="person"), _D.format(t="customer_role"), _D.format(t="employee_role")

ALL_CONTACTS_SQL = f"""
SELECT DISTINCT p.name, p.phone, p.email, r.type
FROM {_P} p JOIN (
    SELECT DISTINCT person_id, 'Customer' AS type FROM customer_role
    UNION ALL SELECT DISTINCT person_id, 'Employee' AS type FROM employee_role
) r ON p.person_id = r.person_id
ORDER BY p.name NULLS LAST
"""

BOTH_ROLES_SQL = f"""
SELECT p.*, c.loyalty_points, e.department
FROM {_P} p JOIN {_C} c ON p.person_id = c.person_id JOIN {_E} e ON p.person_id = e.person_id
"""

CUSTOMERS_ONLY_SQL = f"""
SELECT p.*, c.loyalty_points FROM {_P} p JOIN {_C} c ON p.person_id = c.person_id
WHERE p.person_id NOT IN (SELECT person_id FROM employee_role)
"""

EMPLOYEES_ONLY_SQL = f"""
SELECT p.*, e.department, e.salary FROM {_P} p JOIN {_E} e ON p.person_id = e.person_id
WHERE p.person_id NOT IN (SELECT person_id FROM customer_role)
"""

UNIQUE_CONTACTS_SQL = f"""
SELECT person_id, name, phone, email FROM {_P} p
WHERE person_id IN (SELECT person_id FROM customer_role UNION SELECT person_id FROM employee_role)
"""

PERSONS_WITHOUT_ROLE_SQL = f"""
SELECT * FROM {_P} p
WHERE person_id NOT IN (SELECT person_id FROM customer_role UNION SELECT person_id FROM employee_role)
"""

PERSON_TYPE_DRIFT_SQL = f"""
SELECT person_id, person_type, derived_type FROM (
    SELECT p.person_id, p.person_type,
           CASE WHEN c.person_id IS NOT NULL AND e.person_id IS NOT NULL THEN 'Both'
                WHEN c.person_id IS NOT NULL THEN 'Customer'
                WHEN e.person_id IS NOT NULL THEN 'Employee' ELSE 'None' END AS derived_type
    FROM {_P} p
    LEFT JOIN (SELECT DISTINCT person_id FROM customer_role) c ON p.person_id = c.person_id
    LEFT JOIN (SELECT DISTINCT person_id FROM employee_role) e ON p.person_id = e.person_id
) WHERE person_type IS DISTINCT FROM derived_type
"""

CONTACT_GAPS_SQL = f"""
WITH f AS (
    SELECT p.address, p.phone,
           p.person_id IN (SELECT person_id FROM customer_role) AS hc,
           p.person_id IN (SELECT person_id FROM employee_role) AS he
    FROM {_P} p
), g AS (
    SELECT 'Customer' AS role, address, phone FROM f WHERE hc
    UNION ALL SELECT 'Employee', address, phone FROM f WHERE he
    UNION ALL SELECT 'None', address, phone FROM f WHERE NOT hc AND NOT he
)
SELECT r.role, count(g.role)::BIGINT AS persons,
       count(CASE WHEN g.role IS NOT NULL AND g.address IS NULL THEN 1 END)::BIGINT AS missing_address,
       count(CASE WHEN g.role IS NOT NULL AND g.phone IS NULL THEN 1 END)::BIGINT AS missing_phone
FROM (VALUES ('Customer'), ('Employee'), ('None')) r(role) LEFT JOIN g ON g.role = r.role
GROUP BY r.role
"""
