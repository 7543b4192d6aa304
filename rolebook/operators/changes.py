"""Bulk change jobs: one outcome per feed row, and the new stored tables.

Every job takes the stored tables and a deduplicated batch (one row per
``seq``) and judges each row against the tables *as they were before the
batch*; conflicts inside the batch are settled by ``seq``, the call order.
Outcomes carry ``status`` (``applied``, ``rejected``, ``not_found`` or
``no_op``) and the first ``rule`` that failed.

Scale notes.  Conflicts inside a batch ("a lower-seq row already took this
email") are settled by aggregating first (the lowest passing ``seq`` per
value, map-side combined) and then joining on the pair ``(value, seq)``,
which is unique, so no hot value funnels its rows into one task.  New keys
count up by one from the last key issued, in ``seq`` order; rows are numbered
range by range (``functions.numbering``), so no task sees them all.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.functions import folds, rules
from rolebook.functions.numbering import numbered
from rolebook.functions.rules import timestamp_ntz
from rolebook.operators.records import PERSON_ROW
from rolebook.sources.store import cut_lineage
from rolebook.sources.tables import Tables

APPLIED, REJECTED, NOT_FOUND, NO_OP = "applied", "rejected", "not_found", "no_op"


@dataclass(frozen=True)
class Outcome:
    """Result of a change job: the per-row outcomes, the new tables and the last keys issued.

    By table name, ``added`` holds the rows that a job only adds, and ``touched`` the
    keys of those it changes or removes.
    """

    outcomes: DataFrame
    tables: Tables
    counters: dict[str, int]
    added: dict[str, DataFrame] = field(default_factory=dict)
    touched: dict[str, DataFrame] = field(default_factory=dict)


# ---------------------------------------------------------------------------
# Role values with defaults


def _optional(column: str, default: Column) -> Column:
    """The supplied value (null included) if the caller named it, else the default."""
    return F.when(F.array_contains(F.col("supplied_columns"), column), F.col(column)).otherwise(default)


def with_role_defaults(batch: DataFrame, now: Column) -> DataFrame:
    """Fill omitted optional role columns with their defaults.

    Customer: 0 points, tier Bronze, registered on the date of ``now``.
    Employee: hired on the date of ``now``, no position, no manager.
    A column the caller supplied keeps its value, even when that is null.
    """
    null = F.lit(None)
    return batch.withColumns(
        {
            "loyalty_points": _optional("loyalty_points", F.lit(0)),
            "customer_tier": _optional("customer_tier", F.lit("Bronze")),
            "registration_date": _optional("registration_date", F.to_date(now)),
            "hire_date": _optional("hire_date", F.to_date(now)),
            "position": _optional("position", null.cast("string")),
            "manager_id": _optional("manager_id", null.cast("long")),
        }
    )


def _unknown_managers(batch: DataFrame, t: Tables) -> DataFrame:
    """Distinct non-null manager keys of ``batch`` that name no stored employee."""
    known = t.employee.select(F.col("employee_id").alias("manager_id")).distinct()
    return (
        batch.where(F.col("manager_id").isNotNull()).select("manager_id").distinct()
        .join(known, "manager_id", "left_anti")
        .withColumn("_bad_manager", F.lit(True))
    )


def _flag_managers(batch: DataFrame, t: Tables) -> DataFrame:
    return batch.join(_unknown_managers(batch, t), "manager_id", "left").withColumn(
        "_bad_manager", F.coalesce("_bad_manager", F.lit(False))
    )


def _customer_rules(is_customer: Column) -> list[tuple[str, Column]]:
    return [
        ("domain", is_customer & rules.outside("customer_tier", schema.CUSTOMER_TIERS)),
        ("length", is_customer & rules.too_long("customer_tier", 20)),
        ("range", is_customer & rules.below("loyalty_points", 0)),
    ]


def _employee_rules(is_employee: Column, now: Column) -> dict[str, Column]:
    return {
        "not_null": is_employee & F.col("department").isNull(),
        "length": is_employee & (rules.too_long("department", 50) | rules.too_long("position", 100)),
        "range": is_employee & rules.below("salary", 0, inclusive=False),
        "hire_date": is_employee & rules.after_date("hire_date", now),
        "manager_ref": is_employee & F.col("_bad_manager"),
    }


# ---------------------------------------------------------------------------
# New persons, customers and employees from the signups feed

SIGNUP_KINDS = ("person", "customer", "employee")


def signup_checks(t: Tables, signups: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Every signup of a known kind with defaults applied, ``rule`` and ``status``.

    Row-local rules are checked in the order not_null, domain, email_format,
    length, range, hire_date, manager_ref; then ``unique``: the email is held
    by a stored person, or a lower-``seq`` signup of any kind that passes its
    own other rules carries it.
    """
    now_col = timestamp_ntz(now)
    batch = _flag_managers(with_role_defaults(signups.where(F.col("kind").isin(*SIGNUP_KINDS)), now_col), t)
    is_c = F.col("kind") == "customer"
    is_e = F.col("kind") == "employee"
    person = dict(rules.person_row_rules())
    cust = dict((n, c) for n, c in _customer_rules(is_c))
    emp = _employee_rules(is_e, now_col)
    ordered = [
        ("not_null", person["not_null"] | emp["not_null"]),
        ("domain", person["domain"] | cust["domain"]),
        ("email_format", person["email_format"]),
        ("length", person["length"] | emp["length"] | cust["length"]),
        ("range", cust["range"] | emp["range"]),
        ("hire_date", emp["hire_date"]),
        ("manager_ref", emp["manager_ref"]),
    ]
    checked = batch.withColumn("_local", rules.first_failure(ordered))
    return _settle_unique(checked, t)


def _settle_unique(checked: DataFrame, t: Tables) -> DataFrame:
    """Add ``rule``/``status``: among rows passing their local rules, the lowest
    ``seq`` per email wins, unless a stored person already holds the email."""
    candidates = checked.where(F.col("_local").isNull())
    winners = candidates.groupBy("email").agg(F.min("seq").alias("seq"))
    taken = t.person.where(F.col("email").isNotNull()).select("email").distinct().withColumn("_taken", F.lit(True))
    free_winners = (
        winners.join(taken, "email", "left")
        .where(F.col("_taken").isNull())
        .select("email", "seq", F.lit(True).alias("_wins"))
    )
    rule = F.when(F.col("_local").isNotNull(), F.col("_local")).when(
        F.col("_wins").isNull(), F.lit("unique")
    )
    return (
        checked.join(free_winners, ["email", "seq"], "left")
        .withColumn("rule", rule)
        .withColumn("status", F.when(F.col("rule").isNull(), APPLIED).otherwise(REJECTED))
        .drop("_local", "_wins", "_bad_manager")
    )


def insert_signups(
    t: Tables, signups: DataFrame, kind: str, now: str = schema.DEFAULT_NOW, issued: dict[str, int] | None = None
) -> Outcome:
    """Insert the signups of one ``kind``; a customer or employee comes with a new
    person, and the pair is accepted or rejected together."""
    checked = cut_lineage(signup_checks(t, signups, now), "judged")
    mine = checked.where(F.col("kind") == kind)
    issued = issued_keys(t, issued)
    last_p, last_c, last_e = issued["person"], issued["customer_role"], issued["employee_role"]
    ok = F.col("status") == APPLIED
    keyed = numbered(mine, {"_n": ok}).withColumns(
        {"person_id": last_p + F.col("_n"), "customer_id": last_c + F.col("_n"), "employee_id": last_e + F.col("_n")}
    )
    now_col = timestamp_ntz(now)
    added = keyed.where(ok)
    rows = {
        "person": added.select(
            "person_id", "name", "address", "phone", "email", "person_type",
            now_col.alias("created_date"), now_col.alias("last_modified"),
        )
    }
    persons, customers, employees = t.person.unionByName(rows["person"]), t.customer, t.employee
    new = mine.where(ok).count()
    counters = {"person": last_p + new, "customer_role": last_c, "employee_role": last_e}
    if kind == "customer":
        rows["customer_role"] = added.select(*schema.CUSTOMER_COLUMNS)
        customers = customers.unionByName(rows["customer_role"])
        counters["customer_role"] = last_c + new
        cols = ["person_id", "customer_id", "loyalty_points", "customer_tier", "registration_date"]
    elif kind == "employee":
        rows["employee_role"] = added.select(*schema.EMPLOYEE_COLUMNS)
        employees = employees.unionByName(rows["employee_role"])
        counters["employee_role"] = last_e + new
        cols = ["person_id", "employee_id", "hire_date", "manager_id"]
    else:
        cols = ["person_id"]
    outcomes = keyed.select(
        "seq", "status", "rule", *[F.when(ok, F.col(c)).alias(c) for c in cols]
    )
    return Outcome(outcomes, Tables(persons, customers, employees), counters, added=rows)


def issued_keys(t: Tables, issued: dict[str, int] | None = None) -> dict[str, int]:
    """Highest key issued per table: carried counters where known, else the
    tables' highest keys, all found in one job."""
    issued = dict(issued or {})
    missing = [
        (name, df, key)
        for name, df, key in (
            ("person", t.person, "person_id"),
            ("customer_role", t.customer, "customer_id"),
            ("employee_role", t.employee, "employee_id"),
        )
        if not issued.get(name)
    ]
    if missing:
        parts = [df.agg(F.lit(name).alias("t"), F.max(key).cast("long").alias("k")) for name, df, key in missing]
        found = reduce(DataFrame.unionByName, parts).collect()
        for r in found:
            issued[r["t"]] = int(r["k"]) if r["k"] is not None else 0
    return issued


def with_signup_keys(checked: DataFrame, issued: dict[str, int]) -> DataFrame:
    """Judged signups of all kinds with the keys issued to the accepted ones."""
    ok = F.col("status") == APPLIED
    groups = {"person_id": ok, "customer_id": ok & (F.col("kind") == "customer"), "employee_id": ok & (F.col("kind") == "employee")}
    last = dict(zip(groups, (issued["person"], issued["customer_role"], issued["employee_role"])))
    return numbered(checked, groups).withColumns({key: F.col(key) + last[key] for key in groups})


def _counted_up(issued: dict[str, int], added: DataFrame, groups: dict[str, Column]) -> dict[str, int]:
    """The last key of each table after one more for every added row of its group."""
    new = added.agg(*[F.count_if(rows).alias(name) for name, rows in groups.items()]).first()
    return issued | {name: issued[name] + new[name] for name in groups}


def insert_all_signups(
    t: Tables, signups: DataFrame, now: str = schema.DEFAULT_NOW, issued: dict[str, int] | None = None
) -> Outcome:
    """Insert the signups of all three kinds in one pass: one judgement of the
    whole feed, then persons, customers and employees appended together."""
    checked = cut_lineage(signup_checks(t, signups, now), "judged")
    issued = issued_keys(t, issued)
    keyed = with_signup_keys(checked, issued)
    ok = F.col("status") == APPLIED
    now_col = timestamp_ntz(now)
    added = keyed.where(ok)
    persons = t.person.unionByName(
        added.select(
            "person_id", "name", "address", "phone", "email", "person_type",
            now_col.alias("created_date"), now_col.alias("last_modified"),
        )
    )
    customers = t.customer.unionByName(added.where(F.col("kind") == "customer").select(*schema.CUSTOMER_COLUMNS))
    employees = t.employee.unionByName(added.where(F.col("kind") == "employee").select(*schema.EMPLOYEE_COLUMNS))
    counters = _counted_up(issued, added, {"person": F.lit(True), "customer_role": F.col("kind") == "customer", "employee_role": F.col("kind") == "employee"})
    outcomes = keyed.select(
        "seq", "kind", "status", "rule",
        F.col("person_id"), F.coalesce("customer_id", "employee_id").alias("role_key"),
    )
    return Outcome(outcomes, Tables(persons, customers, employees), counters)


# ---------------------------------------------------------------------------
# Roles for existing persons

ROLES = ("customer", "employee")


def grant_checks(t: Tables, grants: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Every role grant with defaults applied, ``rule`` and ``status``.

    Rules in order: person_ref, not_null, domain, length, range, hire_date,
    manager_ref, unique (the person already holds the role, or a lower-``seq``
    grant of the same role to the same person passes its other rules).
    """
    now_col = timestamp_ntz(now)
    persons = t.person.select("person_id").distinct().withColumn("_known", F.lit(True))
    batch = _flag_managers(with_role_defaults(grants, now_col), t).join(persons, "person_id", "left")
    is_c = F.col("role") == "customer"
    is_e = F.col("role") == "employee"
    cust = dict(_customer_rules(is_c))
    emp = _employee_rules(is_e, now_col)
    ordered = [
        ("person_ref", F.col("_known").isNull()),
        ("not_null", emp["not_null"]),
        ("domain", ~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)) | cust["domain"]),
        ("length", emp["length"] | cust["length"]),
        ("range", cust["range"] | emp["range"]),
        ("hire_date", emp["hire_date"]),
        ("manager_ref", emp["manager_ref"]),
    ]
    checked = batch.withColumn("_local", rules.first_failure(ordered)).drop("_known", "_bad_manager")
    candidates = checked.where(F.col("_local").isNull())
    first = candidates.groupBy("person_id", "role").agg(F.min("seq").alias("seq"))
    holders = (
        t.customer.select("person_id").distinct().withColumn("role", F.lit("customer"))
        .unionByName(t.employee.select("person_id").distinct().withColumn("role", F.lit("employee")))
        .withColumn("_holds", F.lit(True))
    )
    winners = (
        first.join(holders, ["person_id", "role"], "left")
        .where(F.col("_holds").isNull())
        .select("person_id", "role", "seq", F.lit(True).alias("_wins"))
    )
    rule = F.when(F.col("_local").isNotNull(), F.col("_local")).when(F.col("_wins").isNull(), F.lit("unique"))
    return (
        checked.join(winners, ["person_id", "role", "seq"], "left")
        .withColumn("rule", rule)
        .withColumn("status", F.when(F.col("rule").isNull(), APPLIED).otherwise(REJECTED))
        .drop("_local", "_wins")
    )


def add_roles(
    t: Tables, grants: DataFrame, now: str = schema.DEFAULT_NOW, issued: dict[str, int] | None = None
) -> Outcome:
    checked = cut_lineage(grant_checks(t, grants, now), "judged")
    issued = issued_keys(t, issued)
    ok = F.col("status") == APPLIED
    groups = {"customer_id": ok & (F.col("role") == "customer"), "employee_id": ok & (F.col("role") == "employee")}
    keyed = numbered(checked, groups).withColumns(
        {"customer_id": F.col("customer_id") + issued["customer_role"], "employee_id": F.col("employee_id") + issued["employee_role"]}
    )
    rows = {
        "customer_role": keyed.where(F.col("customer_id").isNotNull()).select(*schema.CUSTOMER_COLUMNS),
        "employee_role": keyed.where(F.col("employee_id").isNotNull()).select(*schema.EMPLOYEE_COLUMNS),
    }
    customers, employees = t.customer.unionByName(rows["customer_role"]), t.employee.unionByName(rows["employee_role"])
    outcomes = keyed.select(
        "seq", "person_id", "role", "status", "rule",
        F.coalesce("customer_id", "employee_id").alias("role_key"),
    )
    counters = _counted_up(issued, checked.where(ok), {"customer_role": F.col("role") == "customer", "employee_role": F.col("role") == "employee"})
    return Outcome(outcomes, Tables(t.person, customers, employees), counters, added=rows)


# ---------------------------------------------------------------------------
# Person patches

_PATCH_RULE_ORDER = ("unknown_column", "not_null", "domain", "email_format", "length", "unique")


def _merged(column: str) -> Column:
    return F.when(F.array_contains(F.col("set_columns"), column), F.col(f"_new_{column}")).otherwise(F.col(column))


def patch_checks(t: Tables, patches: DataFrame) -> DataFrame:
    """Judge each patch: ``seq, person_id, status, rule`` plus the patch itself.

    A patch is checked against the stored row with its named columns set.  If
    two different stored rows share the key, each is checked and the first
    failing rule over both is reported.

    Only a patch that sets an email can break ``unique``.  An email that the
    person already holds may be set again.  Any other must be free: no stored
    person holds it, and the first patch to take it, among those that pass the
    other rules, is one of the same person.
    """
    renamed = patches.select(
        "seq", "received_at", "person_id", "set_columns",
        *[F.col(c).alias(f"_new_{c}") for c in schema.PATCHABLE],
    )
    stored = t.person.select(*PERSON_ROW).withColumn("_found", F.lit(True))
    joined = renamed.join(stored, "person_id", "left").withColumn("_own", F.col("email") == F.col("_new_email"))
    merged = joined.withColumns({c: _merged(c) for c in schema.PATCHABLE})
    pr = dict(rules.person_row_rules())
    bad_name = F.exists(F.col("set_columns"), lambda c: ~F.coalesce(c.isin(*schema.PATCHABLE), F.lit(False)))
    local = rules.first_failure(
        [
            ("unknown_column", bad_name),
            ("not_null", pr["not_null"]),
            ("domain", pr["domain"]),
            ("email_format", pr["email_format"]),
            ("length", pr["length"]),
        ]
    )
    rank = {r: i for i, r in enumerate(_PATCH_RULE_ORDER)}
    rank_of = F.create_map(*[x for r, i in rank.items() for x in (F.lit(i), F.lit(r))])

    def rank_expr(c: Column) -> Column:
        e = F.lit(None).cast("int")
        for r, i in rank.items():
            e = F.when(c == r, F.lit(i)).otherwise(e)
        return e

    per_seq = merged.withColumn("_local", local).groupBy("seq").agg(
        F.first("person_id").alias("person_id"),
        F.first("received_at").alias("received_at"),
        F.first("set_columns").alias("set_columns"),
        *[F.first(f"_new_{c}").alias(f"_new_{c}") for c in schema.PATCHABLE],
        F.max("_found").alias("_found"),
        F.min(rank_expr(F.col("_local"))).alias("_local_rank"),
        F.max("_own").alias("_own"),
    )
    sets_email = F.array_contains("set_columns", "email")
    takers = per_seq.where(F.col("_found") & F.col("_local_rank").isNull() & sets_email & ~F.coalesce("_own", F.lit(False)))
    taken = t.person.select(F.col("email").alias("_new_email"))
    first = (
        takers.groupBy("_new_email").agg(F.min_by("person_id", "seq").alias("person_id"))
        .join(taken, "_new_email", "left_anti")
        .withColumn("_free", F.lit(True))
    )
    judged = per_seq.join(first, ["_new_email", "person_id"], "left")
    clash = sets_email & ~F.coalesce("_own", F.lit(False)) & F.col("_free").isNull()
    rule = (
        F.when(~F.coalesce("_found", F.lit(False)), F.lit(None))
        .when(F.col("_local_rank") == 0, F.lit("unknown_column"))
        .when(F.size("set_columns") == 0, F.lit(None))
        .when(F.col("_local_rank").isNotNull(), rank_of[F.col("_local_rank")])
        .when(clash, F.lit("unique"))
    )
    status = (
        F.when(~F.coalesce("_found", F.lit(False)), NOT_FOUND)
        .when(F.col("_local_rank") == 0, REJECTED)
        .when(F.size("set_columns") == 0, NO_OP)
        .when(F.col("rule").isNotNull(), REJECTED)
        .otherwise(APPLIED)
    )
    return (
        judged.withColumn("rule", rule)
        .withColumn("status", status)
        .select(
            "seq", "person_id", "status", "rule", "received_at", "set_columns",
            *[f"_new_{c}" for c in schema.PATCHABLE],
        )
    )


def patched_columns(applied: DataFrame, stamp: Column) -> DataFrame:
    """Per person: for each patchable column, whether an applied patch names it and
    the value of the highest-``seq`` such patch; plus the new ``last_modified``."""
    aggs = []
    for c in schema.PATCHABLE:
        names = F.array_contains("set_columns", c)
        order = F.when(names, F.col("seq"))
        aggs.append(F.max(order).alias(f"_set_{c}"))
        aggs.append(F.max_by(F.col(f"_new_{c}"), order).alias(f"_val_{c}"))
    aggs.append(F.max(stamp).alias("_stamp"))
    return applied.groupBy("person_id").agg(*aggs)


def update_persons(
    t: Tables, patches: DataFrame, now: str = schema.DEFAULT_NOW, stamp_with_arrival: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the patches: (changed person rows, new person table, outcomes).

    Each named column takes the value of the highest-``seq`` applied patch
    naming it; ``last_modified`` becomes ``now`` (or, for a stream, the latest
    arrival time among the person's applied patches) even if nothing changed.
    """
    judged = cut_lineage(patch_checks(t, patches), "judged")
    applied = judged.where(F.col("status") == APPLIED)
    stamp = F.col("received_at") if stamp_with_arrival else timestamp_ntz(now)
    changes = patched_columns(applied, stamp).withColumn("_patched", F.lit(True))
    joined = t.person.join(changes, "person_id", "left")
    cols = {
        c: F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_val_{c}")).otherwise(F.col(c))
        for c in schema.PATCHABLE
    }
    cols["last_modified"] = F.when(F.col("_patched"), F.col("_stamp")).otherwise(F.col("last_modified"))
    table = joined.withColumns(cols)
    changed = table.where(F.col("_patched")).select(*PERSON_ROW)
    return changed, table.select(*PERSON_ROW), judged.select("seq", "person_id", "status", "rule")


# ---------------------------------------------------------------------------
# Loyalty point changes

def fold_loyalty(t: Tables, adjustments: DataFrame) -> DataFrame:
    """``seq, customer_id, points, status, balance_after`` for every distinct change.

    The stored customers are unioned in as marker rows carrying the stored
    balance, and everything is regrouped once by customer and sorted marker
    first, then by ``seq``.  One Arrow batch function then walks each
    customer's rows in order.  This single shuffle replaces a dedupe, a lookup
    join and a regroup, and no join is left that could split a customer's rows.
    Repeated deliveries (equal ``seq``) are merged in the same pass, so the
    feed may be passed with its copies.  The order dependence is the
    semantics: a change's fate depends on the balance every earlier change of
    the same customer left.
    """
    markers = t.customer.select(
        F.lit(0).cast("long").alias("seq"), "customer_id", F.lit(0).alias("points"),
        F.col("loyalty_points").alias("stored_points"), F.lit(True).alias("marker"),
    )
    changes = adjustments.select(
        "seq", "customer_id", "points", F.lit(None).cast("int").alias("stored_points"), F.lit(False).alias("marker")
    )
    return (
        markers.unionByName(changes)
        .repartition("customer_id")
        .sortWithinPartitions("customer_id", F.desc("marker"), "seq")
        .mapInPandas(folds.fold_balances, folds.FOLD_SCHEMA)
    )


def adjust_loyalty(t: Tables, adjustments: DataFrame) -> DataFrame:
    """One outcome per distinct change: ``seq, customer_id, status, balance_after``.

    Changes of unknown customers are ``not_found``; the others are applied in
    ``seq`` order per customer, a change that would leave 0..2147483647 being
    refused and leaving the balance as it was.
    """
    return fold_loyalty(t, adjustments).select("seq", "customer_id", "status", "balance_after")


def loyalty_balances(t: Tables, outcomes: DataFrame) -> DataFrame:
    """The customer table with each changed customer's final balance."""
    final = (
        outcomes.where(F.col("status") != NOT_FOUND)
        .groupBy("customer_id")
        .agg(F.max_by("balance_after", "seq").alias("_final"), F.lit(True).alias("_changed"))
    )
    return t.customer.join(final, "customer_id", "left").select(
        "customer_id", "person_id",
        F.when(F.col("_changed"), F.col("_final")).otherwise(F.col("loyalty_points")).alias("loyalty_points"),
        "registration_date", "customer_tier",
    )


def loyalty_sum_mismatch(t: Tables, folded: DataFrame) -> DataFrame:
    """Customers whose ordered, range-checked balance differs from a plain sum.

    ``folded`` is the output of ``fold_loyalty``, which carries each change's points.
    """
    per = (
        folded.where(F.col("status") != NOT_FOUND)
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("points").cast("long")).alias("sum_points"),
            F.max_by("balance_after", "seq").alias("final_points"),
            F.count(F.when(F.col("status") == REJECTED, 1)).alias("refused"),
        )
    )
    stored = t.customer.select("customer_id", F.col("loyalty_points").alias("stored_points")).where(
        F.col("stored_points").isNotNull()
    )
    return (
        stored.join(per, "customer_id")
        .where(F.col("stored_points").cast("long") + F.col("sum_points") != F.col("final_points").cast("long"))
        .select("customer_id", "stored_points", "sum_points", "final_points", "refused")
    )


# ---------------------------------------------------------------------------
# Removals and rekeys


def delete_persons(t: Tables, removals: DataFrame, issued: dict[str, int] | None = None) -> Outcome:
    """Remove persons with their role rows; clear the manager of their reports.

    A removal is ``not_found`` for an unknown person or one that a lower
    ``seq`` of the batch already removes.  Reports of a removed employee stay,
    with a null manager.  Counts per removal are computed from per-key
    aggregates (rows per person, reports per manager), so a manager with a
    very large staff is one pre-aggregated row, not a hot join key.
    """
    known = t.person.select("person_id").distinct()
    first = removals.join(known, "person_id", "left_semi").groupBy("person_id").agg(F.min("seq").alias("seq"))
    gone_c = t.customer.groupBy("person_id").agg(F.count(F.lit(1)).alias("customers_removed"))
    gone_e = t.employee.groupBy("person_id").agg(F.count(F.lit(1)).alias("employees_removed"))
    removed_emps = t.employee.join(first, "person_id").select("employee_id", "seq")
    remaining = t.employee.join(first, "person_id", "left_anti")
    staff = remaining.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count(F.lit(1)).alias("_n"))
    cleared = (
        removed_emps.join(staff, removed_emps["employee_id"] == staff["manager_id"])
        .groupBy("seq").agg(F.sum("_n").alias("reports_cleared"))
    )
    applied = (
        first.join(gone_c, "person_id", "left").join(gone_e, "person_id", "left").join(cleared, "seq", "left")
        .select(
            "seq", F.lit(True).alias("_applied"),
            F.coalesce("customers_removed", F.lit(0)).cast("int").alias("customers_removed"),
            F.coalesce("employees_removed", F.lit(0)).cast("int").alias("employees_removed"),
            F.coalesce("reports_cleared", F.lit(0)).cast("int").alias("reports_cleared"),
        )
    )
    outcomes = removals.select("seq", "person_id").join(applied, "seq", "left").select(
        "seq", "person_id",
        F.when(F.col("_applied"), APPLIED).otherwise(NOT_FOUND).alias("status"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("customers_removed", "employees_removed", "reports_cleared")],
    )
    gone_ids = removed_emps.select(F.col("employee_id").alias("manager_id")).distinct().withColumn("_gone", F.lit(True))
    employees = remaining.join(gone_ids, "manager_id", "left").withColumn(
        "manager_id", F.when(F.col("_gone").isNull(), F.col("manager_id"))
    ).select(*schema.EMPLOYEE_COLUMNS)
    tables = Tables(
        t.person.join(first, "person_id", "left_anti"),
        t.customer.join(first, "person_id", "left_anti"),
        employees,
    )
    touched = {
        "person": first.select("person_id"),
        "customer_role": t.customer.join(first, "person_id", "left_semi").select("customer_id"),
        "employee_role": removed_emps.select("employee_id").unionByName(remaining.join(gone_ids, "manager_id", "left_semi").select("employee_id")),
    }
    return Outcome(outcomes, tables, issued_keys(t, issued), touched=touched)


def rekey_decisions(t: Tables, rekeys: DataFrame) -> DataFrame:
    """``seq, person_id, new_person_id, status, rule`` for every rekey request.

    Requests are settled in ``seq`` order: one applies unless its person is
    unknown (``not_found``), its new key is null (``not_null``), an earlier
    applied request moved the same person (``conflict``), or the new key is
    held by a stored person or was taken by an earlier applied request
    (``unique``).  Decisions are reached in rounds; each round applies every
    undecided request that is the lowest ``seq`` for both its person and its
    new key and rejects the later requests sharing either, so a round count
    above one needs chains of competing requests.
    """
    known = t.person.select("person_id").distinct().withColumn("_known", F.lit(True))
    held = t.person.select(F.col("person_id").alias("new_person_id")).distinct().withColumn("_held", F.lit(True))
    base = rekeys.select("seq", "person_id", "new_person_id").join(known, "person_id", "left").join(
        held, "new_person_id", "left"
    )
    pending = base.where(F.col("_known") & F.col("new_person_id").isNotNull())
    # Requests whose new key is stored can still lose to an earlier applied move
    # of the same person (conflict) - they are settled alongside the rounds.
    open_ = pending.where(F.col("_held").isNull()).select("seq", "person_id", "new_person_id")
    decided = []
    spark = rekeys.sparkSession
    applied_all = spark.createDataFrame([], "seq long, person_id long, new_person_id long")
    open_ = cut_lineage(open_, "rekey")
    sizes = open_.agg(F.count(F.lit(1)), F.countDistinct("person_id"), F.countDistinct("new_person_id")).first()
    if sizes[0] == sizes[1] == sizes[2]:
        # No two requests share a person or a new key: every open request applies.
        applied_all, open_ = open_, open_.where(F.lit(False))
    while not open_.isEmpty():
        by_person = open_.groupBy("person_id").agg(F.min("seq").alias("seq"))
        by_key = open_.groupBy("new_person_id").agg(F.min("seq").alias("seq"))
        winners = open_.join(by_person, ["person_id", "seq"], "left_semi").join(by_key, ["new_person_id", "seq"], "left_semi")
        winners = cut_lineage(winners, "rekey")
        w_person = winners.select("person_id", F.col("seq").alias("_wseq_p"))
        w_key = winners.select("new_person_id", F.col("seq").alias("_wseq_k"))
        rest = (
            open_.join(winners.select("seq"), "seq", "left_anti")
            .join(w_person, "person_id", "left")
            .join(w_key, "new_person_id", "left")
        )
        lost = rest.where(F.col("_wseq_p").isNotNull() | F.col("_wseq_k").isNotNull()).select(
            "seq", "person_id", "new_person_id"
        )
        decided.append(cut_lineage(lost, "rekey"))
        applied_all = applied_all.unionByName(winners.select("seq", "person_id", "new_person_id"))
        open_ = cut_lineage(
            rest.where(F.col("_wseq_p").isNull() & F.col("_wseq_k").isNull()).select("seq", "person_id", "new_person_id"),
            "rekey",
        )
    applied_all = cut_lineage(applied_all, "rekey")
    first_move = applied_all.select("person_id", F.col("seq").alias("_moved_at"))
    # Why a request lost is known only now: a later round may have applied an
    # earlier move of the same person.
    lost_all = pending.where(F.col("_held")).select("seq", "person_id", "new_person_id")
    for part in decided:
        lost_all = lost_all.unionByName(part)
    rejected = lost_all.join(first_move, "person_id", "left").select(
        "seq", F.when(F.col("_moved_at") < F.col("seq"), F.lit("conflict")).otherwise(F.lit("unique")).alias("rule")
    )
    result = (
        base.select("seq", "person_id", "new_person_id", "_known")
        .join(rejected.select("seq", "rule"), "seq", "left")
        .join(applied_all.select("seq", F.lit(True).alias("_applied")), "seq", "left")
    )
    status = (
        F.when(F.col("_known").isNull(), NOT_FOUND)
        .when(F.col("_applied"), APPLIED)
        .otherwise(REJECTED)
    )
    rule = (
        F.when(F.col("_known").isNull(), F.lit(None))
        .when(F.col("new_person_id").isNull(), F.lit("not_null"))
        .when(F.col("_applied"), F.lit(None))
        .otherwise(F.col("rule"))
    )
    return result.select("seq", "person_id", "new_person_id", status.alias("status"), rule.alias("rule"))


def rekey_persons(
    t: Tables, rekeys: DataFrame, now: str = schema.DEFAULT_NOW, issued: dict[str, int] | None = None
) -> Outcome:
    """Move persons to new keys, carrying the key into both role tables."""
    outcomes = cut_lineage(rekey_decisions(t, rekeys), "judged")
    moves = outcomes.where(F.col("status") == APPLIED).select("person_id", "new_person_id")
    now_col = timestamp_ntz(now)
    persons = t.person.join(moves, "person_id", "left").select(
        F.coalesce("new_person_id", "person_id").alias("person_id"),
        *[c for c in PERSON_ROW[1:-1]],
        F.when(F.col("new_person_id").isNotNull(), now_col).otherwise(F.col("last_modified")).alias("last_modified"),
    )

    def carry(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.join(moves, "person_id", "left").withColumn(
            "person_id", F.coalesce("new_person_id", "person_id")
        ).select(*cols)

    top = moves.agg(F.max("new_person_id")).first()[0]
    counters = issued_keys(t, issued)
    if top is not None:
        counters["person"] = max(counters["person"], int(top))
    return Outcome(
        outcomes,
        Tables(persons, carry(t.customer, schema.CUSTOMER_COLUMNS), carry(t.employee, schema.EMPLOYEE_COLUMNS)),
        counters,
        touched={
            "person": moves.select(F.explode(F.array("person_id", "new_person_id")).alias("person_id")),
            "customer_role": t.customer.join(moves, "person_id", "left_semi").select("customer_id"),
            "employee_role": t.employee.join(moves, "person_id", "left_semi").select("employee_id"),
        },
    )


SIGNUP_DEFAULTS_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS r FROM signups) WHERE r = 1)
SELECT seq, kind,
       CASE WHEN kind = 'customer' THEN
            CASE WHEN list_contains(supplied_columns, 'loyalty_points') THEN loyalty_points ELSE 0 END END AS loyalty_points,
       CASE WHEN kind = 'customer' THEN
            CASE WHEN list_contains(supplied_columns, 'customer_tier') THEN customer_tier ELSE 'Bronze' END END AS customer_tier,
       CASE WHEN kind = 'customer' THEN
            CASE WHEN list_contains(supplied_columns, 'registration_date') THEN registration_date
                 ELSE DATE '2026-07-01' END END AS registration_date,
       CASE WHEN kind = 'employee' THEN
            CASE WHEN list_contains(supplied_columns, 'hire_date') THEN hire_date ELSE DATE '2026-07-01' END END AS hire_date,
       CASE WHEN kind = 'employee' AND list_contains(supplied_columns, 'position') THEN position END AS position,
       CASE WHEN kind = 'employee' AND list_contains(supplied_columns, 'manager_id') THEN manager_id END AS manager_id
FROM s WHERE kind IN ('customer', 'employee')
"""


_REMOVALS = """
r AS (SELECT seq, person_id FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM person_removals) WHERE rn = 1),
first_removal AS (
    SELECT person_id, min(seq) AS seq FROM r WHERE person_id IN (SELECT person_id FROM person) GROUP BY person_id
),
e AS (SELECT DISTINCT * FROM employee_role),
remaining AS (SELECT * FROM e WHERE person_id NOT IN (SELECT person_id FROM first_removal))"""

REMOVAL_OUTCOMES_SQL = f"""
WITH {_REMOVALS},
c AS (SELECT DISTINCT * FROM customer_role)
SELECT r.seq, r.person_id,
       CASE WHEN f.seq IS NOT NULL THEN 'applied' ELSE 'not_found' END AS status,
       (CASE WHEN f.seq IS NOT NULL THEN (SELECT count(*) FROM c WHERE c.person_id = r.person_id) ELSE 0 END)::INT
           AS customers_removed,
       (CASE WHEN f.seq IS NOT NULL THEN (SELECT count(*) FROM e WHERE e.person_id = r.person_id) ELSE 0 END)::INT
           AS employees_removed,
       (CASE WHEN f.seq IS NOT NULL THEN (
            SELECT count(*) FROM remaining m
            WHERE m.manager_id IN (SELECT employee_id FROM e WHERE e.person_id = r.person_id)
        ) ELSE 0 END)::INT AS reports_cleared
FROM r LEFT JOIN first_removal f ON f.seq = r.seq
"""

CLEARED_MANAGERS_SQL = f"""
WITH {_REMOVALS}
SELECT employee_id, person_id, manager_id AS cleared_manager_id FROM remaining
WHERE manager_id IN (SELECT employee_id FROM e WHERE person_id IN (SELECT person_id FROM first_removal))
"""


_SIGNUP_JUDGEMENT = """
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM signups) WHERE rn = 1),
d AS (
    SELECT *,
        CASE WHEN list_contains(supplied_columns, 'loyalty_points') THEN loyalty_points ELSE 0 END AS f_points,
        CASE WHEN list_contains(supplied_columns, 'customer_tier') THEN customer_tier ELSE 'Bronze' END AS f_tier,
        CASE WHEN list_contains(supplied_columns, 'registration_date') THEN registration_date
             ELSE DATE '2026-07-01' END AS f_registered,
        CASE WHEN list_contains(supplied_columns, 'hire_date') THEN hire_date ELSE DATE '2026-07-01' END AS f_hired,
        CASE WHEN list_contains(supplied_columns, 'position') THEN position END AS f_position,
        CASE WHEN list_contains(supplied_columns, 'manager_id') THEN manager_id END AS f_manager
    FROM s WHERE kind IN ('person', 'customer', 'employee')
),
l AS (
    SELECT *, CASE
        WHEN name IS NULL OR email IS NULL OR person_type IS NULL OR (kind = 'employee' AND department IS NULL)
            THEN 'not_null'
        WHEN person_type NOT IN ('Customer', 'Employee', 'Both')
            OR (kind = 'customer' AND f_tier IS NOT NULL AND f_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum'))
            THEN 'domain'
        WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Z|a-z]{2,}') THEN 'email_format'
        WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(address, ' ')) > 255 OR length(rtrim(phone, ' ')) > 20
            OR length(rtrim(email, ' ')) > 100 OR length(rtrim(person_type, ' ')) > 20
            OR (kind = 'employee' AND (length(rtrim(department, ' ')) > 50 OR length(rtrim(f_position, ' ')) > 100))
            OR (kind = 'customer' AND length(rtrim(f_tier, ' ')) > 20)
            THEN 'length'
        WHEN (kind = 'customer' AND f_points < 0) OR (kind = 'employee' AND salary <= 0) THEN 'range'
        WHEN kind = 'employee' AND f_hired > DATE '2026-07-01' THEN 'hire_date'
        WHEN kind = 'employee' AND f_manager IS NOT NULL
            AND f_manager NOT IN (SELECT employee_id FROM employee_role) THEN 'manager_ref'
    END AS local_rule FROM d
),
w AS (SELECT email, min(seq) AS wseq FROM l WHERE local_rule IS NULL GROUP BY email),
j AS (
    SELECT l.*, CASE
        WHEN local_rule IS NOT NULL THEN local_rule
        WHEN l.seq <> w.wseq OR l.email IN (SELECT email FROM person WHERE email IS NOT NULL) THEN 'unique'
    END AS rule
    FROM l LEFT JOIN w ON l.email = w.email
)"""

SIGNUP_OUTCOMES_SQL = f"""
WITH {_SIGNUP_JUDGEMENT}
SELECT seq, kind, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS status, rule FROM j
"""

NEW_PERSONS_SQL = f"""
WITH {_SIGNUP_JUDGEMENT}
SELECT seq, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS status, rule,
       CASE WHEN rule IS NULL THEN
           (SELECT coalesce(max(person_id), 0) FROM person) + count(*) FILTER (WHERE rule IS NULL) OVER (ORDER BY seq)
       END AS person_id
FROM j WHERE kind = 'person'
"""

NEW_CUSTOMERS_SQL = f"""
WITH {_SIGNUP_JUDGEMENT}
SELECT seq, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS status, rule,
       CASE WHEN rule IS NULL THEN
           (SELECT coalesce(max(person_id), 0) FROM person) + count(*) FILTER (WHERE rule IS NULL) OVER (ORDER BY seq)
       END AS person_id,
       CASE WHEN rule IS NULL THEN
           (SELECT coalesce(max(customer_id), 0) FROM customer_role) + count(*) FILTER (WHERE rule IS NULL) OVER (ORDER BY seq)
       END AS customer_id,
       CASE WHEN rule IS NULL THEN f_points END AS loyalty_points,
       CASE WHEN rule IS NULL THEN f_tier END AS customer_tier,
       CASE WHEN rule IS NULL THEN f_registered END AS registration_date
FROM j WHERE kind = 'customer'
"""

NEW_EMPLOYEES_SQL = f"""
WITH {_SIGNUP_JUDGEMENT}
SELECT seq, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS status, rule,
       CASE WHEN rule IS NULL THEN
           (SELECT coalesce(max(person_id), 0) FROM person) + count(*) FILTER (WHERE rule IS NULL) OVER (ORDER BY seq)
       END AS person_id,
       CASE WHEN rule IS NULL THEN
           (SELECT coalesce(max(employee_id), 0) FROM employee_role) + count(*) FILTER (WHERE rule IS NULL) OVER (ORDER BY seq)
       END AS employee_id,
       CASE WHEN rule IS NULL THEN f_hired END AS hire_date,
       CASE WHEN rule IS NULL THEN f_manager END AS manager_id
FROM j WHERE kind = 'employee'
"""


GRANT_OUTCOMES_SQL = """
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM role_grants) WHERE rn = 1),
d AS (
    SELECT *,
        CASE WHEN list_contains(supplied_columns, 'loyalty_points') THEN loyalty_points ELSE 0 END AS f_points,
        CASE WHEN list_contains(supplied_columns, 'customer_tier') THEN customer_tier ELSE 'Bronze' END AS f_tier,
        CASE WHEN list_contains(supplied_columns, 'hire_date') THEN hire_date ELSE DATE '2026-07-01' END AS f_hired,
        CASE WHEN list_contains(supplied_columns, 'position') THEN position END AS f_position,
        CASE WHEN list_contains(supplied_columns, 'manager_id') THEN manager_id END AS f_manager
    FROM g
),
l AS (
    SELECT *, CASE
        WHEN person_id NOT IN (SELECT person_id FROM person) THEN 'person_ref'
        WHEN role = 'employee' AND department IS NULL THEN 'not_null'
        WHEN role NOT IN ('customer', 'employee')
            OR (role = 'customer' AND f_tier IS NOT NULL AND f_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum'))
            THEN 'domain'
        WHEN (role = 'employee' AND (length(rtrim(department, ' ')) > 50 OR length(rtrim(f_position, ' ')) > 100))
            OR (role = 'customer' AND length(rtrim(f_tier, ' ')) > 20) THEN 'length'
        WHEN (role = 'customer' AND f_points < 0) OR (role = 'employee' AND salary <= 0) THEN 'range'
        WHEN role = 'employee' AND f_hired > DATE '2026-07-01' THEN 'hire_date'
        WHEN role = 'employee' AND f_manager IS NOT NULL
            AND f_manager NOT IN (SELECT employee_id FROM employee_role) THEN 'manager_ref'
    END AS local_rule FROM d
),
w AS (SELECT person_id, role, min(seq) AS wseq FROM l WHERE local_rule IS NULL GROUP BY person_id, role),
holders AS (
    SELECT DISTINCT person_id, 'customer' AS role FROM customer_role
    UNION SELECT DISTINCT person_id, 'employee' AS role FROM employee_role
),
j AS (
    SELECT l.*, CASE
        WHEN local_rule IS NOT NULL THEN local_rule
        WHEN l.seq <> w.wseq
            OR EXISTS (SELECT 1 FROM holders h WHERE h.person_id = l.person_id AND h.role = l.role) THEN 'unique'
    END AS rule
    FROM l LEFT JOIN w ON l.person_id = w.person_id AND l.role = w.role
)
SELECT seq, person_id, role, CASE WHEN rule IS NULL THEN 'applied' ELSE 'rejected' END AS status, rule,
       CASE WHEN rule IS NULL AND role = 'customer' THEN
                (SELECT coalesce(max(customer_id), 0) FROM customer_role) + count(*) FILTER (WHERE rule IS NULL AND role = 'customer') OVER (ORDER BY seq)
            WHEN rule IS NULL AND role = 'employee' THEN
                (SELECT coalesce(max(employee_id), 0) FROM employee_role) + count(*) FILTER (WHERE rule IS NULL AND role = 'employee') OVER (ORDER BY seq)
       END AS role_key
FROM j
"""


_PATCH_JUDGEMENT = """
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM person_patches) WHERE rn = 1),
st AS (SELECT DISTINCT * FROM person),
v AS (
    SELECT p.seq, p.person_id, p.set_columns, p.email AS new_email, st.person_id IS NOT NULL AS found, st.email AS old_email,
        CASE WHEN list_contains(p.set_columns, 'name') THEN p.name ELSE st.name END AS m_name,
        CASE WHEN list_contains(p.set_columns, 'address') THEN p.address ELSE st.address END AS m_address,
        CASE WHEN list_contains(p.set_columns, 'phone') THEN p.phone ELSE st.phone END AS m_phone,
        CASE WHEN list_contains(p.set_columns, 'email') THEN p.email ELSE st.email END AS m_email,
        CASE WHEN list_contains(p.set_columns, 'person_type') THEN p.person_type ELSE st.person_type END AS m_type
    FROM p LEFT JOIN st ON p.person_id = st.person_id
),
lv AS (
    SELECT *, CASE
        WHEN m_name IS NULL OR m_email IS NULL OR m_type IS NULL THEN 1
        WHEN m_type NOT IN ('Customer', 'Employee', 'Both') THEN 2
        WHEN NOT regexp_full_match(m_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Z|a-z]{2,}') THEN 3
        WHEN length(rtrim(m_name, ' ')) > 100 OR length(rtrim(m_address, ' ')) > 255
            OR length(rtrim(m_phone, ' ')) > 20 OR length(rtrim(m_email, ' ')) > 100
            OR length(rtrim(m_type, ' ')) > 20 THEN 4
    END AS lrank
    FROM v
),
ps AS (
    SELECT seq, any_value(person_id) AS person_id, any_value(set_columns) AS set_columns,
           any_value(new_email) AS new_email, bool_or(found) AS found, min(lrank) AS lrank,
           coalesce(bool_or(old_email = new_email), false) AS own
    FROM lv GROUP BY seq
),
flags AS (
    SELECT *, len(list_filter(set_columns, lambda x: x IS NULL OR x NOT IN ('name', 'address', 'phone', 'email', 'person_type'))) > 0
        AS unknown_name
    FROM ps
),
takers AS (
    SELECT seq, person_id, new_email, min(seq) OVER (PARTITION BY new_email) AS first_seq FROM flags
    WHERE found AND NOT unknown_name AND lrank IS NULL AND list_contains(set_columns, 'email') AND NOT own
),
clashing AS (
    SELECT k.seq FROM takers k JOIN takers f ON f.seq = k.first_seq
    WHERE f.person_id <> k.person_id OR EXISTS (SELECT 1 FROM st WHERE st.email = k.new_email)
),
judged AS (
SELECT f.seq, f.person_id,
    CASE WHEN NOT f.found THEN 'not_found'
         WHEN f.unknown_name THEN 'rejected'
         WHEN len(f.set_columns) = 0 THEN 'no_op'
         WHEN f.lrank IS NOT NULL OR c.seq IS NOT NULL THEN 'rejected'
         ELSE 'applied' END AS status,
    CASE WHEN NOT f.found THEN NULL
         WHEN f.unknown_name THEN 'unknown_column'
         WHEN len(f.set_columns) = 0 THEN NULL
         WHEN f.lrank = 1 THEN 'not_null' WHEN f.lrank = 2 THEN 'domain'
         WHEN f.lrank = 3 THEN 'email_format' WHEN f.lrank = 4 THEN 'length'
         WHEN c.seq IS NOT NULL THEN 'unique' END AS rule
FROM flags f LEFT JOIN clashing c ON f.seq = c.seq
)"""

PATCH_OUTCOMES_SQL = f"WITH {_PATCH_JUDGEMENT} SELECT seq, person_id, status, rule FROM judged"


def _patched_persons_sql(stamp: str) -> str:
    picks = ",\n    ".join(
        f"max(seq) FILTER (WHERE list_contains(set_columns, '{c}')) AS s_{c}, "
        f"arg_max({{'v': {c}}}, seq) FILTER (WHERE list_contains(set_columns, '{c}')) AS v_{c}"
        for c in schema.PATCHABLE
    )
    cols = ", ".join(
        f"CASE WHEN s_{c} IS NOT NULL THEN v_{c}.v ELSE st.{c} END AS {c}" for c in schema.PATCHABLE
    )
    return f"""WITH {_PATCH_JUDGEMENT},
ap AS (SELECT p.* FROM p JOIN judged j ON p.seq = j.seq WHERE j.status = 'applied'),
agg AS (SELECT person_id, {picks}, max(received_at) AS last_arrival FROM ap GROUP BY person_id)
SELECT st.person_id, {cols}, st.created_date, {stamp} AS last_modified
FROM st JOIN agg ON st.person_id = agg.person_id"""


# The person rows changed by the patch feed, stamped with the job's time.
UPDATED_PERSONS_SQL = _patched_persons_sql("TIMESTAMP '2026-07-01 00:00:00'")

# The same rows as a stream keeps them: stamped with the latest arrival time.
STREAMED_PERSONS_SQL = _patched_persons_sql("agg.last_arrival")


# The loyalty fold as a recursive walk, one change per customer per step.
_LOYALTY_WALK = """
a AS (
    SELECT seq, customer_id, points
    FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM loyalty_adjustments) WHERE rn = 1
),
c AS (SELECT DISTINCT * FROM customer_role),
known AS (
    SELECT a.seq, a.customer_id, a.points, row_number() OVER (PARTITION BY a.customer_id ORDER BY a.seq) AS i
    FROM a JOIN c ON a.customer_id = c.customer_id
),
walk(customer_id, i, seq, points, bal, status, is_null) AS (
    SELECT customer_id, 0::BIGINT, NULL::BIGINT, 0, loyalty_points::BIGINT, NULL::VARCHAR, loyalty_points IS NULL FROM c
    UNION ALL
    SELECT k.customer_id, k.i, k.seq, k.points,
        CASE WHEN w.is_null THEN NULL
             WHEN w.bal + k.points BETWEEN 0 AND 2147483647 THEN w.bal + k.points ELSE w.bal END,
        CASE WHEN w.is_null OR w.bal + k.points BETWEEN 0 AND 2147483647 THEN 'applied' ELSE 'rejected' END,
        w.is_null
    FROM walk w JOIN known k ON k.customer_id = w.customer_id AND k.i = w.i + 1
)"""

LOYALTY_OUTCOMES_SQL = f"""
WITH RECURSIVE {_LOYALTY_WALK}
SELECT seq, customer_id, status, bal::INT AS balance_after FROM walk WHERE i > 0
UNION ALL
SELECT seq, customer_id, 'not_found', NULL FROM a WHERE customer_id NOT IN (SELECT customer_id FROM c)
"""

LOYALTY_BALANCES_SQL = f"""
WITH RECURSIVE {_LOYALTY_WALK},
steps AS MATERIALIZED (SELECT customer_id, i, bal FROM walk WHERE i > 0),
last AS (SELECT customer_id, max(i) AS i FROM known GROUP BY customer_id),
final AS (SELECT s.customer_id, s.bal AS b FROM steps s JOIN last l ON s.customer_id = l.customer_id AND s.i = l.i)
SELECT c.customer_id, c.person_id,
       CASE WHEN f.customer_id IS NOT NULL THEN f.b::INT ELSE c.loyalty_points END AS loyalty_points,
       c.registration_date, c.customer_tier
FROM c LEFT JOIN final f ON c.customer_id = f.customer_id
"""

LOYALTY_MISMATCH_SQL = f"""
WITH RECURSIVE {_LOYALTY_WALK},
steps AS MATERIALIZED (SELECT customer_id, i, points, bal, status FROM walk WHERE i > 0),
last AS (SELECT customer_id, max(i) AS i FROM known GROUP BY customer_id),
per AS (
    SELECT s.customer_id, sum(s.points)::BIGINT AS sum_points,
           max(CASE WHEN s.i = l.i THEN s.bal END) AS final_points,
           count(*) FILTER (WHERE s.status = 'rejected')::BIGINT AS refused
    FROM steps s JOIN last l ON s.customer_id = l.customer_id GROUP BY s.customer_id
)
SELECT c.customer_id, c.loyalty_points AS stored_points, per.sum_points, per.final_points::INT AS final_points,
       per.refused
FROM c JOIN per ON c.customer_id = per.customer_id
WHERE c.loyalty_points IS NOT NULL AND c.loyalty_points + per.sum_points <> per.final_points
"""


# Rekey requests settled one at a time in seq order, carrying the persons
# already moved and the keys already taken.
REKEY_OUTCOMES_SQL = """
WITH RECURSIVE
r AS (
    SELECT seq, person_id, new_person_id, row_number() OVER (ORDER BY seq) AS i
    FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM person_rekeys) WHERE rn = 1
),
walk(i, seq, person_id, new_person_id, verdict, moved, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT x.i, x.seq, x.person_id, x.new_person_id, x.verdict,
           CASE WHEN x.verdict = 'applied' THEN list_append(x.moved, x.person_id) ELSE x.moved END,
           CASE WHEN x.verdict = 'applied' THEN list_append(x.taken, x.new_person_id) ELSE x.taken END
    FROM (
        SELECT r.i, r.seq, r.person_id, r.new_person_id, w.moved, w.taken,
            CASE WHEN r.person_id NOT IN (SELECT person_id FROM person) THEN 'not_found'
                 WHEN r.new_person_id IS NULL THEN 'not_null'
                 WHEN list_contains(w.moved, r.person_id) THEN 'conflict'
                 WHEN r.new_person_id IN (SELECT person_id FROM person) OR list_contains(w.taken, r.new_person_id)
                     THEN 'unique'
                 ELSE 'applied' END AS verdict
        FROM walk w JOIN r ON r.i = w.i + 1
    ) x
)
SELECT seq, person_id, new_person_id,
       CASE WHEN verdict IN ('not_found', 'applied') THEN verdict ELSE 'rejected' END AS status,
       CASE WHEN verdict NOT IN ('not_found', 'applied') THEN verdict END AS rule
FROM walk WHERE i > 0
"""

MODIFICATION_STAMPS_SQL = f"""
WITH {_PATCH_JUDGEMENT}
SELECT DISTINCT person_id, last_modified AS previous_modified, TIMESTAMP '2026-07-01 00:00:00' AS last_modified
FROM st WHERE person_id IN (SELECT person_id FROM judged WHERE status = 'applied')
"""
