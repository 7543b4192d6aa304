"""Declared types, limits and allowed values of the stored model and its feeds.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails at read time instead of producing silently different rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

from rolebook.functions.folds import MAX_POINTS

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERSON = _struct(
    ("person_id", _L), ("name", _S), ("address", _S), ("phone", _S), ("email", _S),
    ("person_type", _S), ("created_date", _TS), ("last_modified", _TS),
)
CUSTOMER = _struct(
    ("customer_id", _L), ("person_id", _L), ("loyalty_points", _I),
    ("registration_date", _D), ("customer_tier", _S),
)
EMPLOYEE = _struct(
    ("employee_id", _L), ("person_id", _L), ("salary", _MONEY), ("department", _S),
    ("hire_date", _D), ("position", _S), ("manager_id", _L),
)

_ROLE_COLUMNS = (
    ("loyalty_points", _I), ("customer_tier", _S), ("registration_date", _D),
    ("salary", _MONEY), ("department", _S), ("position", _S), ("manager_id", _L),
    ("hire_date", _D), ("supplied_columns", T.ArrayType(_S)),
)
SIGNUPS = _struct(
    ("seq", _L), ("received_at", _TS), ("kind", _S), ("name", _S), ("address", _S),
    ("phone", _S), ("email", _S), ("person_type", _S), *_ROLE_COLUMNS,
)
ROLE_GRANTS = _struct(
    ("seq", _L), ("received_at", _TS), ("person_id", _L), ("role", _S), *_ROLE_COLUMNS,
)
PERSON_PATCHES = _struct(
    ("seq", _L), ("received_at", _TS), ("person_id", _L), ("set_columns", T.ArrayType(_S)),
    ("name", _S), ("address", _S), ("phone", _S), ("email", _S), ("person_type", _S),
)
LOYALTY_ADJUSTMENTS = _struct(
    ("seq", _L), ("customer_id", _L), ("points", _I), ("requested_at", _TS),
    ("received_at", _TS), ("channel", _S),
)
PERSON_REMOVALS = _struct(("seq", _L), ("received_at", _TS), ("person_id", _L), ("reason", _S))
PERSON_REKEYS = _struct(("seq", _L), ("received_at", _TS), ("person_id", _L), ("new_person_id", _L))
LEGACY_CUSTOMERS = _struct(
    ("customer_id", _L), ("name", _S), ("address", _S), ("phone", _S), ("email", _S),
    ("loyalty_points", _I), ("registration_date", _D), ("customer_tier", _S),
)
LEGACY_EMPLOYEES = _struct(
    ("employee_id", _L), ("name", _S), ("address", _S), ("phone", _S), ("email", _S),
    ("salary", _MONEY), ("department", _S), ("hire_date", _D), ("position", _S),
    ("manager_id", _L),
)
BENCH_TIMINGS = _struct(
    ("run_id", _L), ("name", _S), ("iteration", _I), ("value", T.DoubleType()),
    ("measured_at", _TS),
)

__all__ = ["MAX_POINTS"]

SCHEMAS: dict[str, T.StructType] = {
    "person": PERSON,
    "person_imports": PERSON,
    "customer_role": CUSTOMER,
    "employee_role": EMPLOYEE,
    "signups": SIGNUPS,
    "role_grants": ROLE_GRANTS,
    "person_patches": PERSON_PATCHES,
    "loyalty_adjustments": LOYALTY_ADJUSTMENTS,
    "person_removals": PERSON_REMOVALS,
    "person_rekeys": PERSON_REKEYS,
    "legacy_customers": LEGACY_CUSTOMERS,
    "legacy_employees": LEGACY_EMPLOYEES,
    "bench_timings": BENCH_TIMINGS,
}

# Primary key of each stored table.
KEYS = {"person": "person_id", "customer_role": "customer_id", "employee_role": "employee_id"}

PERSON_COLUMNS = [f.name for f in PERSON.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]
EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE.fields]

# Allowed values of the two constrained labels, compared exactly.
PERSON_TYPES = ("Customer", "Employee", "Both")
CUSTOMER_TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# Declared text limits in characters (VARCHAR(n) of the stored model).
LENGTH_LIMITS = {
    "person": {"name": 100, "address": 255, "phone": 20, "email": 100, "person_type": 20},
    "customer_role": {"customer_tier": 20},
    "employee_role": {"department": 50, "position": 100},
}

# Columns that must never be null.
REQUIRED = {
    "person": ["person_id", "name", "email", "person_type"],
    "customer_role": ["customer_id", "person_id"],
    "employee_role": ["employee_id", "person_id", "department"],
}

# Columns whose values must be unique within their table.
UNIQUE = {
    "person": ["person_id", "email"],
    "customer_role": ["customer_id", "person_id"],
    "employee_role": ["employee_id", "person_id"],
}

# Email form of the stored model: local part, '@', domain, a dot, and a suffix of
# two or more letters; the suffix class also admits a literal vertical bar.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"


# Default point in time of the change jobs, a timestamp without time zone.
DEFAULT_NOW = "2026-07-01 00:00:00"

# Person columns a patch may set, exact names.
PATCHABLE = ("name", "address", "phone", "email", "person_type")
