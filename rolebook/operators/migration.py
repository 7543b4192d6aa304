"""Migration of flat legacy customer and employee tables into the shared model.

People are merged by exact email, the one natural unique key.  A legacy row
is accepted unless its email is null or repeated within its own table.  An
accepted customer and an accepted employee with the same email become one
person; contact values come from the customer side when it has them.  The
merge is a full outer join of two tables that are unique on email after the
acceptance step, so no email is a hot join key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.functions.rules import timestamp_ntz
from rolebook.sources.tables import Tables

CONTACT = ("name", "address", "phone")
CUSTOMER_TEXT = (*CONTACT, "email", "customer_tier")
EMPLOYEE_TEXT = (*CONTACT, "email", "department", "position")


@dataclass(frozen=True)
class Migration:
    tables: Tables
    rejected: DataFrame
    conflicts: DataFrame


def _accept(df: DataFrame, key: str, source: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into accepted rows and rejected ``(source, legacy_id, reason)``."""
    repeated = (
        df.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select("email", F.lit(True).alias("_repeated"))
    )
    marked = df.join(repeated, "email", "left").withColumn(
        "_reason",
        F.when(F.col("email").isNull(), "null_email").when(F.col("_repeated"), "repeated_email"),
    )
    accepted = marked.where(F.col("_reason").isNull()).drop("_repeated", "_reason")
    rejected = marked.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"), F.col(key).alias("legacy_id"), F.col("_reason").alias("reason")
    )
    return accepted, rejected


def _matched(customers: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    c_ok, c_bad = _accept(customers, "customer_id", "customer")
    e_ok, e_bad = _accept(employees, "employee_id", "employee")
    offset = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0]
    c = c_ok.select("email", "customer_id", *[F.col(x).alias(f"c_{x}") for x in CONTACT])
    e = e_ok.select("email", "employee_id", *[F.col(x).alias(f"e_{x}") for x in CONTACT])
    pairs = c.join(e, "email", "full").withColumn(
        "person_id", F.coalesce(F.col("customer_id"), F.lit(int(offset)) + F.col("employee_id"))
    )
    return pairs, c_ok, e_ok, c_bad.unionByName(e_bad)


def extract_supertype(customers: DataFrame, employees: DataFrame, now: str = schema.DEFAULT_NOW) -> Migration:
    """Person, customer and employee tables from the two flat legacy tables.

    person_id is the customer_id when a customer matches, else the highest
    legacy customer_id plus the employee_id.  Role rows keep their legacy keys
    and every role column, manager_id included.
    """
    pairs, c_ok, e_ok, rejected = _matched(customers, employees)
    now_col = timestamp_ntz(now)
    both = F.col("customer_id").isNotNull() & F.col("employee_id").isNotNull()
    person = pairs.select(
        "person_id",
        *[F.coalesce(F.col(f"c_{x}"), F.col(f"e_{x}")).alias(x) for x in CONTACT],
        "email",
        F.when(both, "Both").when(F.col("customer_id").isNotNull(), "Customer").otherwise("Employee").alias("person_type"),
        now_col.alias("created_date"),
        now_col.alias("last_modified"),
    )
    keys = pairs.select("email", "person_id")
    customer = c_ok.join(keys, "email").select(*schema.CUSTOMER_COLUMNS)
    employee = e_ok.join(keys, "email").select(*schema.EMPLOYEE_COLUMNS)
    return Migration(Tables(person, customer, employee), rejected, _conflicts(pairs))


def _conflicts(pairs: DataFrame) -> DataFrame:
    parts = F.array(
        *[
            F.when(
                F.col(f"c_{x}").isNotNull() & F.col(f"e_{x}").isNotNull() & (F.col(f"c_{x}") != F.col(f"e_{x}")),
                F.struct(F.lit(x).alias("column_name"), F.col(f"c_{x}").alias("customer_value"), F.col(f"e_{x}").alias("employee_value")),
            )
            for x in CONTACT
        ]
    )
    return (
        pairs.where(F.col("customer_id").isNotNull() & F.col("employee_id").isNotNull())
        .select("email", "person_id", F.explode(F.filter(parts, lambda v: v.isNotNull())).alias("v"))
        .select("email", "person_id", "v.column_name", "v.customer_value", "v.employee_value")
    )


def migration_conflicts(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Contact values on which a matched customer and employee disagree."""
    pairs, *_ = _matched(customers, employees)
    return _conflicts(pairs)


def shared_attributes(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """How many values each text column of one flat table shares with each of the other.

    Every value is grouped once, with the columns it occurs in; values compare exactly.
    """
    sides = {"c": (customers, CUSTOMER_TEXT), "e": (employees, EMPLOYEE_TEXT)}
    values = [
        df.select(F.explode(F.array(*[F.struct(F.lit(f"{side}_{c}").alias("place"), F.col(c).alias("value")) for c in columns])).alias("x")).select("x.*")
        for side, (df, columns) in sides.items()
    ]
    places = [f"{side}_{c}" for side, (_, columns) in sides.items() for c in columns]
    held = values[0].unionByName(values[1]).where(F.col("value").isNotNull()).groupBy("value").agg(
        *[F.bool_or(F.col("place") == p).alias(p) for p in places]
    )
    pairs = [(c, e) for c in CUSTOMER_TEXT for e in EMPLOYEE_TEXT]
    counts = held.agg(
        *[F.count_if(F.col(p)).alias(p) for p in places],
        *[F.count_if(F.col(f"c_{c}") & F.col(f"e_{e}")).alias(f"{c}_{e}") for c, e in pairs],
    )
    rows = [
        F.struct(
            F.lit(c).alias("customer_column"), F.lit(e).alias("employee_column"), F.col(f"c_{c}").alias("customer_values"),
            F.col(f"e_{e}").alias("employee_values"), F.col(f"{c}_{e}").alias("common_values"),
        )
        for c, e in pairs
    ]
    smaller = F.least("customer_values", "employee_values")
    return counts.select(F.inline(F.array(*rows))).withColumn("overlap", F.when(smaller > 0, F.col("common_values") / smaller))


def supertype_savings(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Contact values and bytes in the accepted flat rows, and in the person rows made of them."""
    pairs, *_ = _matched(customers, employees)
    pairs = pairs.withColumns({f"{side}_email": F.when(F.col(key).isNotNull(), F.col("email")) for side, key in (("c", "customer_id"), ("e", "employee_id"))})
    sums = []
    for x in (*CONTACT, "email"):
        c, e = F.col(f"c_{x}"), F.col(f"e_{x}")
        size = [F.coalesce(F.sum(F.octet_length(v)), F.lit(0)) for v in (c, e, F.coalesce(c, e))]
        sums.append(
            F.struct(
                F.lit(x).alias("column_name"), (F.count(c) + F.count(e)).alias("flat_values"), F.count(F.coalesce(c, e)).alias("model_values"),
                (size[0] + size[1]).alias("flat_bytes"), size[2].alias("model_bytes"),
            )
        )
    rows = pairs.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))
    return rows.withColumn("saved_share", F.when(F.col("flat_bytes") > 0, 1 - F.col("model_bytes") / F.col("flat_bytes")))


def migration_roundtrip(customers: DataFrame, employees: DataFrame, migrated: Migration) -> DataFrame:
    """Contact values of accepted legacy rows that the migrated model does not give back.

    Each accepted legacy row is rebuilt by joining its migrated role row to its
    person row, then compared column by column (two nulls are equal).
    """
    t = migrated.tables
    contact = t.person.select("person_id", *[F.col(x).alias(f"r_{x}") for x in CONTACT])
    parts = []
    for source, flat, role, key in (
        ("customer", customers, t.customer, "customer_id"),
        ("employee", employees, t.employee, "employee_id"),
    ):
        rebuilt = role.select(key, "person_id").join(contact, "person_id")
        both = flat.select(key, *CONTACT).join(rebuilt, key)
        diffs = F.array(
            *[
                F.when(
                    ~F.col(x).eqNullSafe(F.col(f"r_{x}")),
                    F.struct(F.lit(x).alias("column_name"), F.col(x).alias("original_value"), F.col(f"r_{x}").alias("rebuilt_value")),
                )
                for x in CONTACT
            ]
        )
        parts.append(
            both.select(F.lit(source).alias("source"), F.col(key).alias("legacy_id"), F.explode(F.filter(diffs, lambda v: v.isNotNull())).alias("v"))
            .select("source", "legacy_id", "v.column_name", "v.original_value", "v.rebuilt_value")
        )
    return parts[0].unionByName(parts[1])


_ACCEPT = """
{t}_ok AS (
    SELECT * FROM {t} WHERE email IS NOT NULL
      AND email NOT IN (SELECT email FROM {t} WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
)"""

_PAIRS = f"""
WITH {_ACCEPT.format(t='legacy_customers')}, {_ACCEPT.format(t='legacy_employees')},
pairs AS (
    SELECT coalesce(c.email, e.email) AS email, c.customer_id, e.employee_id,
           coalesce(c.customer_id, (SELECT max(customer_id) FROM legacy_customers) + e.employee_id) AS person_id,
           c.name AS c_name, e.name AS e_name, c.address AS c_address, e.address AS e_address,
           c.phone AS c_phone, e.phone AS e_phone
    FROM legacy_customers_ok c FULL JOIN legacy_employees_ok e ON c.email = e.email
)"""

EXTRACT_SUPERTYPE_SQL = f"""{_PAIRS}
SELECT person_id, coalesce(c_name, e_name) AS name, coalesce(c_address, e_address) AS address,
       coalesce(c_phone, e_phone) AS phone, email,
       CASE WHEN customer_id IS NOT NULL AND employee_id IS NOT NULL THEN 'Both'
            WHEN customer_id IS NOT NULL THEN 'Customer' ELSE 'Employee' END AS person_type,
       TIMESTAMP '2026-07-01 00:00:00' AS created_date, TIMESTAMP '2026-07-01 00:00:00' AS last_modified
FROM pairs
"""

MIGRATION_CONFLICTS_SQL = f"""{_PAIRS}
SELECT email, person_id, column_name, customer_value, employee_value FROM (
    SELECT email, person_id, 'name' AS column_name, c_name AS customer_value, e_name AS employee_value FROM pairs
    UNION ALL SELECT email, person_id, 'address', c_address, e_address FROM pairs
    UNION ALL SELECT email, person_id, 'phone', c_phone, e_phone FROM pairs
) WHERE customer_value IS NOT NULL AND employee_value IS NOT NULL AND customer_value <> employee_value
"""

MIGRATION_ROUNDTRIP_SQL = f"""{_PAIRS}
SELECT source, legacy_id, column_name, original_value, rebuilt_value FROM (
    SELECT 'customer' AS source, customer_id AS legacy_id, 'name' AS column_name, c_name AS original_value,
           coalesce(c_name, e_name) AS rebuilt_value FROM pairs WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'customer', customer_id, 'address', c_address, coalesce(c_address, e_address) FROM pairs WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'customer', customer_id, 'phone', c_phone, coalesce(c_phone, e_phone) FROM pairs WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'employee', employee_id, 'name', e_name, coalesce(c_name, e_name) FROM pairs WHERE employee_id IS NOT NULL
    UNION ALL SELECT 'employee', employee_id, 'address', e_address, coalesce(c_address, e_address) FROM pairs WHERE employee_id IS NOT NULL
    UNION ALL SELECT 'employee', employee_id, 'phone', e_phone, coalesce(c_phone, e_phone) FROM pairs WHERE employee_id IS NOT NULL
) WHERE original_value IS DISTINCT FROM rebuilt_value
"""

SHARED_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"""
SELECT *, CASE WHEN least(customer_values, employee_values) > 0 THEN common_values / least(customer_values, employee_values) END AS overlap
FROM (SELECT '{c}' AS customer_column, '{e}' AS employee_column,
    (SELECT count(DISTINCT {c}) FROM legacy_customers) AS customer_values,
    (SELECT count(DISTINCT {e}) FROM legacy_employees) AS employee_values,
    (SELECT count(DISTINCT {c}) FROM legacy_customers WHERE {c} IN (SELECT {e} FROM legacy_employees)) AS common_values)"""
    for c in CUSTOMER_TEXT
    for e in EMPLOYEE_TEXT
)

SUPERTYPE_SAVINGS_SQL = f"""
WITH {_ACCEPT.format(t='legacy_customers')}, {_ACCEPT.format(t='legacy_employees')},
flat AS (SELECT {', '.join(CONTACT)}, email FROM legacy_customers_ok UNION ALL SELECT {', '.join(CONTACT)}, email FROM legacy_employees_ok),
model AS ({EXTRACT_SUPERTYPE_SQL})
SELECT *, CASE WHEN flat_bytes > 0 THEN 1 - model_bytes / flat_bytes END AS saved_share FROM (""" + " UNION ALL ".join(
    f"""
SELECT '{x}' AS column_name, (SELECT count({x}) FROM flat) AS flat_values, (SELECT count({x}) FROM model) AS model_values,
    (SELECT coalesce(sum(strlen({x})), 0)::BIGINT FROM flat) AS flat_bytes, (SELECT coalesce(sum(strlen({x})), 0)::BIGINT FROM model) AS model_bytes"""
    for x in (*CONTACT, "email")
) + ")\n"
