"""Constraints of the stored model, checked across whole tables.

Each check returns violations as ``table_name, row_key, rule, column_name``,
where ``row_key`` is the primary key of the offending row.  Tables may come with
exact copies, which count once, so a copy is never a violation; two different rows that
share a key are.  Every rule except ``not_null`` passes on null.

Row-local rules (not_null, domain, email_format, range, hire_date, length) of
one table are evaluated in a single scan that emits an array of violations per
row and explodes it.  Uniqueness and reference rules aggregate first, so each
join probes a table of distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.functions import rules
from rolebook.functions.rules import timestamp_ntz
from rolebook.sources.store import cut_lineage
from rolebook.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name"]
VIOLATION_SCHEMA = "table_name string, row_key bigint, rule string, column_name string"

ROW_RULES = ("not_null", "domain", "email_format", "range", "hire_date", "length")


def _tables(t: Tables) -> dict[str, DataFrame]:
    return {"person": t.person, "customer_role": t.customer, "employee_role": t.employee}


def _row_rules(table: str, now: Column) -> list[tuple[str, str, Column]]:
    """(rule, column, violation) triples of the row-local rules of ``table``."""
    out: list[tuple[str, str, Column]] = []
    for c in schema.REQUIRED[table]:
        out.append(("not_null", c, F.col(c).isNull()))
    if table == "person":
        out.append(("domain", "person_type", rules.outside("person_type", schema.PERSON_TYPES)))
        out.append(("email_format", "email", rules.bad_email("email")))
    if table == "customer_role":
        out.append(("domain", "customer_tier", rules.outside("customer_tier", schema.CUSTOMER_TIERS)))
        out.append(("range", "loyalty_points", rules.below("loyalty_points", 0)))
    if table == "employee_role":
        out.append(("range", "salary", rules.below("salary", 0, inclusive=False)))
        out.append(("hire_date", "hire_date", rules.after_date("hire_date", now)))
    for c, n in schema.LENGTH_LIMITS[table].items():
        out.append(("length", c, rules.too_long(c, n)))
    return out


def row_violations(t: Tables, only: tuple[str, ...] = ROW_RULES, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Violations of the row-local rules named in ``only``, one scan per table."""
    now_col = timestamp_ntz(now)
    parts = []
    for table, df in _tables(t).items():
        checks = [(r, c, v) for r, c, v in _row_rules(table, now_col) if r in only]
        if not checks:
            continue
        found = F.filter(
            F.array(*[F.when(v, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"))) for r, c, v in checks]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.select(F.col(schema.KEYS[table]).alias("row_key"), F.explode(found).alias("v")).select(
                F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name"
            )
        )
    return _union(parts).distinct()


def unique_violations(t: Tables) -> DataFrame:
    """Rows sharing a value that must be unique within their table.

    The values of all unique columns are counted in one pass, each in its own type.
    Only the few rows that hold a repeated value are then compared whole, because exact
    copies may share it.
    """
    held = []
    for table, df in _tables(t).items():
        values = [
            F.struct(
                F.lit(f"{table}.{c}").alias("_of"),
                (F.lit(None) if text else F.col(c)).cast("long").alias("_number"),
                (F.col(c) if text else F.lit(None)).cast("string").alias("_text"),
            )
            for c in schema.UNIQUE[table] for text in [dict(df.dtypes)[c] == "string"]
        ]
        held.append(df.select(F.inline(F.array(*values))).where("_number IS NOT NULL OR _text IS NOT NULL"))
    counted = _union(held).groupBy("_of", "_number", "_text").agg(F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(counted.where("_n > 1").drop("_n"), "repeated")
    parts = []
    for table, df in _tables(t).items():
        key = schema.KEYS[table]
        for c in schema.UNIQUE[table]:
            value = "_text" if dict(df.dtypes)[c] == "string" else "_number"
            mine = repeated.where(F.col("_of") == f"{table}.{c}").select(F.col(value).alias(c))
            holders = df.join(mine, c, "left_semi").distinct()
            shared = holders.groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(c)
            rows = shared if c == key else holders.select(key, c).join(shared, c, "left_semi")
            parts.append(rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.lit("unique").alias("rule"), F.lit(c).alias("column_name")))
    return _union(parts).distinct()


def person_ref_violations(t: Tables) -> DataFrame:
    """Role rows whose person_id names no person.

    The person keys of all tables meet in one aggregate, which leaves the unknown
    ones; only these few are then matched with the role rows.
    """
    roles = (("customer_role", t.customer), ("employee_role", t.employee))
    keys = _union([df.select("person_id", F.lit(stored).alias("_stored")) for df, stored in ((t.person, True), *((df, False) for _, df in roles))])
    known = keys.groupBy("person_id").agg(F.bool_or("_stored").alias("_known"))
    unknown = cut_lineage(known.where("NOT _known OR person_id IS NULL").select(F.col("person_id").alias("_unknown")), "unknown")
    parts = []
    for table, df in roles:
        parts.append(
            df.join(unknown, F.col("person_id").eqNullSafe(F.col("_unknown")), "left_semi").select(
                F.lit(table).alias("table_name"), F.col(schema.KEYS[table]).alias("row_key"),
                F.lit("person_ref").alias("rule"), F.lit("person_id").alias("column_name"),
            )
        )
    return _union(parts).distinct()


def manager_ref_violations(t: Tables) -> DataFrame:
    """Employees whose non-null manager_id names no employee.

    The distinct manager keys are checked first, so the anti join probes one
    row per manager however many staff report to them; only the (few) unknown
    managers are then matched back to their reports.
    """
    employees = t.employee.select(F.col("employee_id").alias("manager_id")).distinct()
    unknown = (
        t.employee.where(F.col("manager_id").isNotNull())
        .select("manager_id").distinct()
        .join(employees, "manager_id", "left_anti")
    )
    return (
        t.employee.join(unknown, "manager_id", "left_semi")
        .select(
            F.lit("employee_role").alias("table_name"), F.col("employee_id").alias("row_key"),
            F.lit("manager_ref").alias("rule"), F.lit("manager_id").alias("column_name"),
        )
        .distinct()
    )


def check_not_null(t: Tables) -> DataFrame:
    return row_violations(t, ("not_null",))


def check_domains(t: Tables) -> DataFrame:
    return row_violations(t, ("domain",))


def check_email(t: Tables) -> DataFrame:
    return row_violations(t, ("email_format",))


def check_ranges(t: Tables) -> DataFrame:
    return row_violations(t, ("range",))


def check_hire_date(t: Tables, now: str = schema.DEFAULT_NOW) -> DataFrame:
    return row_violations(t, ("hire_date",), now)


def check_types(t: Tables) -> DataFrame:
    return row_violations(t, ("length",))


def validate(t: Tables, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Every violation of every rule, one row per table, key, rule and column."""
    return _union(
        [
            row_violations(t, ROW_RULES, now),
            unique_violations(t),
            person_ref_violations(t),
            manager_ref_violations(t),
        ]
    ).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


_D = "(SELECT DISTINCT * FROM {t})"
_P, _C, _E = _D.format(t="person"), _D.format(t="customer_role"), _D.format(t="employee_role")
_EMAIL = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Z|a-z]{2,}"

CHECK_NOT_NULL_SQL = f"""
SELECT 'person' AS table_name, person_id AS row_key, 'not_null' AS rule, c AS column_name
FROM (SELECT person_id, unnest([
    CASE WHEN person_id IS NULL THEN 'person_id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN email IS NULL THEN 'email' END, CASE WHEN person_type IS NULL THEN 'person_type' END]) AS c
    FROM {_P}) WHERE c IS NOT NULL
UNION
SELECT 'customer_role', customer_id, 'not_null', 'person_id' FROM {_C} WHERE person_id IS NULL
UNION
SELECT 'customer_role', customer_id, 'not_null', 'customer_id' FROM {_C} WHERE customer_id IS NULL
UNION
SELECT 'employee_role', employee_id, 'not_null', c FROM (SELECT employee_id, unnest([
    CASE WHEN employee_id IS NULL THEN 'employee_id' END, CASE WHEN person_id IS NULL THEN 'person_id' END,
    CASE WHEN department IS NULL THEN 'department' END]) AS c FROM {_E}) WHERE c IS NOT NULL
"""

CHECK_UNIQUE_SQL = f"""
SELECT DISTINCT 'person' AS table_name, person_id AS row_key, 'unique' AS rule, 'person_id' AS column_name
FROM {_P} WHERE person_id IN (SELECT person_id FROM {_P} GROUP BY 1 HAVING count(*) > 1)
UNION SELECT 'person', person_id, 'unique', 'email' FROM {_P}
WHERE email IN (SELECT email FROM {_P} GROUP BY 1 HAVING count(*) > 1)
UNION SELECT 'customer_role', customer_id, 'unique', 'customer_id' FROM {_C}
WHERE customer_id IN (SELECT customer_id FROM {_C} GROUP BY 1 HAVING count(*) > 1)
UNION SELECT 'customer_role', customer_id, 'unique', 'person_id' FROM {_C}
WHERE person_id IN (SELECT person_id FROM {_C} GROUP BY 1 HAVING count(*) > 1)
UNION SELECT 'employee_role', employee_id, 'unique', 'employee_id' FROM {_E}
WHERE employee_id IN (SELECT employee_id FROM {_E} GROUP BY 1 HAVING count(*) > 1)
UNION SELECT 'employee_role', employee_id, 'unique', 'person_id' FROM {_E}
WHERE person_id IN (SELECT person_id FROM {_E} GROUP BY 1 HAVING count(*) > 1)
"""

CHECK_DOMAINS_SQL = f"""
SELECT DISTINCT 'person' AS table_name, person_id AS row_key, 'domain' AS rule, 'person_type' AS column_name
FROM {_P} WHERE person_type NOT IN ('Customer', 'Employee', 'Both')
UNION SELECT 'customer_role', customer_id, 'domain', 'customer_tier' FROM {_C}
WHERE customer_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')
"""

CHECK_EMAIL_SQL = f"""
SELECT DISTINCT 'person' AS table_name, person_id AS row_key, 'email_format' AS rule, 'email' AS column_name
FROM {_P} WHERE NOT regexp_full_match(email, '{_EMAIL}')
"""

CHECK_RANGES_SQL = f"""
SELECT DISTINCT 'customer_role' AS table_name, customer_id AS row_key, 'range' AS rule,
       'loyalty_points' AS column_name FROM {_C} WHERE loyalty_points < 0
UNION SELECT 'employee_role', employee_id, 'range', 'salary' FROM {_E} WHERE salary <= 0
"""

CHECK_HIRE_DATE_SQL = f"""
SELECT DISTINCT 'employee_role' AS table_name, employee_id AS row_key, 'hire_date' AS rule,
       'hire_date' AS column_name FROM {_E} WHERE hire_date > DATE '2026-07-01'
"""

CHECK_TYPES_SQL = f"""
SELECT DISTINCT table_name, row_key, 'length' AS rule, column_name FROM (
    SELECT 'person' AS table_name, person_id AS row_key, unnest([
        CASE WHEN length(rtrim(name, ' ')) > 100 THEN 'name' END,
        CASE WHEN length(rtrim(address, ' ')) > 255 THEN 'address' END,
        CASE WHEN length(rtrim(phone, ' ')) > 20 THEN 'phone' END,
        CASE WHEN length(rtrim(email, ' ')) > 100 THEN 'email' END,
        CASE WHEN length(rtrim(person_type, ' ')) > 20 THEN 'person_type' END]) AS column_name
    FROM {_P}
    UNION ALL SELECT 'customer_role', customer_id,
        CASE WHEN length(rtrim(customer_tier, ' ')) > 20 THEN 'customer_tier' END FROM {_C}
    UNION ALL SELECT 'employee_role', employee_id, unnest([
        CASE WHEN length(rtrim(department, ' ')) > 50 THEN 'department' END,
        CASE WHEN length(rtrim(position, ' ')) > 100 THEN 'position' END]) FROM {_E}
) WHERE column_name IS NOT NULL
"""

CHECK_PERSON_REFS_SQL = f"""
SELECT DISTINCT 'customer_role' AS table_name, customer_id AS row_key, 'person_ref' AS rule,
       'person_id' AS column_name FROM {_C} WHERE person_id NOT IN (SELECT person_id FROM person)
UNION SELECT 'employee_role', employee_id, 'person_ref', 'person_id' FROM {_E}
WHERE person_id NOT IN (SELECT person_id FROM person)
"""

CHECK_MANAGER_REFS_SQL = f"""
SELECT DISTINCT 'employee_role' AS table_name, employee_id AS row_key, 'manager_ref' AS rule,
       'manager_id' AS column_name FROM {_E}
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employee_role)
"""

VALIDATE_TABLES_SQL = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        CHECK_NOT_NULL_SQL, CHECK_UNIQUE_SQL, CHECK_DOMAINS_SQL, CHECK_EMAIL_SQL, CHECK_RANGES_SQL,
        CHECK_HIRE_DATE_SQL, CHECK_TYPES_SQL, CHECK_PERSON_REFS_SQL, CHECK_MANAGER_REFS_SQL,
    )
)

LOAD_REPORT_SQL = f"""
WITH v AS ({VALIDATE_TABLES_SQL}),
counts AS (
    SELECT 'person' AS table_name, (SELECT count(*) FROM person)::BIGINT AS rows_read,
           (SELECT count(*) FROM {_P})::BIGINT AS distinct_rows
    UNION ALL SELECT 'customer_role', (SELECT count(*) FROM customer_role), (SELECT count(*) FROM {_C})
    UNION ALL SELECT 'employee_role', (SELECT count(*) FROM employee_role), (SELECT count(*) FROM {_E})
)
SELECT c.table_name, c.rows_read, c.distinct_rows,
       (SELECT count(*) FROM v WHERE v.table_name = c.table_name)::BIGINT AS violations,
       (SELECT count(*) FROM v) = 0 AS written
FROM counts c
"""
