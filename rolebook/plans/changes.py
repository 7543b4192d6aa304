"""Change jobs: apply one feed to the stored tables and write the result.

Each job reads the stored tables and one feed under ``root``, settles every
feed row, and writes under ``out`` (by default a new folder below the shared
``spark.checkpoint.dir``): ``outcomes``, the key ranges of the tables that it changed or
added, the last key issued in each table (``key_counters``) and where every table now lies
(``current``).  Ranges without a change are not copied.  Name that folder as ``after`` in the next
job, and it starts from these tables and keys instead of those under ``root``.  A table
still in the files under ``root`` is one range; ``store_in_parts`` splits it beforehand.
The returned DataFrame is read back from the written files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.operators import changes, loyalty, versions
from rolebook.sources.parts import KEYS_PER_PART, StoredTable
from rolebook.sources.store import Store, counters_frame, cut_lineage, job_dir
from rolebook.sources.tables import Tables, read_feed, read_rows, read_table, read_tables, table_path

TABLE_NAMES = ("person", "customer_role", "employee_role")


def _store(spark: SparkSession, job: str, out: str | None) -> Store:
    return Store(out or job_dir(spark, job))


@dataclass(frozen=True)
class State:
    """The stored tables, where they lie, and the last keys issued where these are known."""

    tables: Tables
    stored: dict[str, StoredTable]
    issued: dict[str, int] | None = None


def current_state(spark: SparkSession, root: str, after: str | None = None) -> State:
    """The tables under ``root``, or as the job that wrote to ``after`` left them."""
    if after is None:
        return State(read_tables(spark, root), {n: StoredTable(n, ((None, table_path(root, n)),)) for n in TABLE_NAMES})
    store = Store(after)
    folders = store.read(spark, "current").collect()
    stored = {
        n: StoredTable(n, tuple((r.part, r.path) for r in folders if r.table_name == n), next(r.keys_per_part for r in folders if r.table_name == n))
        for n in TABLE_NAMES
    }
    issued = dict(store.read(spark, "key_counters").select("table_name", "last_key").collect())
    return State(Tables(*[stored[n].merged(spark) for n in TABLE_NAMES]), stored, issued)


def _save_state(spark: SparkSession, store: Store, stored: dict[str, StoredTable], counters: dict[str, int]) -> None:
    store.write(spark, "key_counters", counters_frame(spark, counters))
    rows = [(n, part, path, t.keys_per_part) for n, t in stored.items() for part, path in t.folders]
    store.write(spark, "current", spark.createDataFrame(rows, "table_name string, part long, path string, keys_per_part long"))


def _save(spark: SparkSession, store: Store, before: State, result: changes.Outcome) -> DataFrame:
    outcomes = store.write(spark, "outcomes", result.outcomes)
    frames = dict(zip(TABLE_NAMES, (result.tables.person, result.tables.customer, result.tables.employee)))
    stored = dict(before.stored)
    for name, rows in result.added.items():
        stored[name] = stored[name].with_rows(spark, rows, store.path(name))
    for name, keys in result.touched.items():
        stored[name] = stored[name].with_changes(spark, frames[name], keys, store.path(name))
    _save_state(spark, store, stored, result.counters)
    return outcomes


def store_in_parts(spark: SparkSession, root: str, out: str, keys_per_part: int = KEYS_PER_PART) -> None:
    """Store the tables under ``root`` by key range in ``out``, which a change job can name as ``after``."""
    rows, store = read_rows(spark, root), Store(out)
    tables = dict(zip(TABLE_NAMES, (rows.person, rows.customer, rows.employee)))
    stored = {n: StoredTable(n, (), keys_per_part).with_rows(spark, t, store.path(n)) for n, t in tables.items()}
    _save_state(spark, store, stored, changes.issued_keys(rows))


def _insert(spark, root, kind, now, out, after):
    state = current_state(spark, root, after)
    result = changes.insert_signups(state.tables, read_feed(spark, root, "signups"), kind, now, state.issued)
    return _save(spark, _store(spark, f"insert_{kind}", out), state, result)


def insert_persons(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None, after: str | None = None) -> DataFrame:
    """Add the person signups; outcome per row: seq, status, rule, person_id."""
    return _insert(spark, root, "person", now, out, after)


def insert_customers(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None, after: str | None = None) -> DataFrame:
    """Add the customer signups, each with a new person, accepted as a pair."""
    return _insert(spark, root, "customer", now, out, after)


def insert_employees(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None, after: str | None = None) -> DataFrame:
    """Add the employee signups, each with a new person, accepted as a pair."""
    return _insert(spark, root, "employee", now, out, after)


def add_roles(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None, after: str | None = None) -> DataFrame:
    """Give existing persons a customer or employee role from the grants feed."""
    state = current_state(spark, root, after)
    result = changes.add_roles(state.tables, read_feed(spark, root, "role_grants"), now, state.issued)
    return _save(spark, _store(spark, "add_roles", out), state, result)


def patch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Judge each person patch: applied, not_found, no_op or rejected with a rule."""
    t = read_tables(spark, root)
    return changes.patch_checks(t, read_feed(spark, root, "person_patches")).select(
        "seq", "person_id", "status", "rule"
    )


def update_persons(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None, after: str | None = None) -> DataFrame:
    """Apply the patch feed; returns the changed person rows after the batch."""
    state = current_state(spark, root, after)
    changed, table, outcomes = changes.update_persons(state.tables, read_feed(spark, root, "person_patches"), now)
    store = _store(spark, "update_persons", out)
    changed = store.write(spark, "changed", changed)
    counters = changes.issued_keys(state.tables, state.issued)
    _save(spark, store, state, changes.Outcome(outcomes, replace(state.tables, person=table), counters, touched={"person": changed.select("person_id")}))
    return changed


def adjust_loyalty(spark: SparkSession, root: str, out: str | None = None, after: str | None = None) -> DataFrame:
    """Apply loyalty changes in call order; one outcome per change."""
    state = current_state(spark, root, after)
    t = state.tables
    store = _store(spark, "adjust_loyalty", out)
    feed = read_table(spark, root, "loyalty_adjustments")
    folded = cut_lineage(changes.adjust_loyalty(t, feed), "folded")
    touched = folded.where(F.col("status") == changes.APPLIED).select("customer_id")
    table = replace(t, customer=changes.loyalty_balances(t, folded))
    return _save(spark, store, state, changes.Outcome(folded, table, changes.issued_keys(t, state.issued), touched={"customer_role": touched}))


def loyalty_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The customer table after every loyalty change of the feed."""
    t = read_tables(spark, root)
    store = _store(spark, "loyalty_balances", out)
    feed = read_table(spark, root, "loyalty_adjustments")
    outcomes = store.write(spark, "outcomes", changes.adjust_loyalty(t, feed))
    return store.write(spark, "customer_role", changes.loyalty_balances(t, outcomes))


def loyalty_sum_mismatch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customers whose ordered, range-checked balance differs from a plain sum."""
    t = read_tables(spark, root)
    feed = read_table(spark, root, "loyalty_adjustments")
    store = _store(spark, "loyalty_sum_mismatch", out)
    folded = store.write(spark, "outcomes", changes.fold_loyalty(t, feed))
    return changes.loyalty_sum_mismatch(t, folded)


def tier_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored tier is not the one that their balance after all changes earns."""
    return loyalty.tier_drift(loyalty_balances(spark, root))


def loyalty_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: points earned and redeemed, refused changes, closing balance."""
    t = read_tables(spark, root)
    feed = read_table(spark, root, "loyalty_adjustments")
    return loyalty.monthly_statements(t, cut_lineage(changes.fold_loyalty(t, feed), "statements"), feed)


def person_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the persons that the patch feed changes, with the patches between them."""
    t = read_tables(spark, root)
    judged = changes.patch_checks(t, read_feed(spark, root, "person_patches"))
    return versions.person_versions(t, cut_lineage(judged, "judged"))


def delete_persons(spark: SparkSession, root: str, out: str | None = None, after: str | None = None) -> DataFrame:
    """Remove persons with their role rows and clear their reports' manager."""
    state = current_state(spark, root, after)
    result = changes.delete_persons(state.tables, read_feed(spark, root, "person_removals"), state.issued)
    return _save(spark, _store(spark, "delete_persons", out), state, result)


def rekey_persons(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None, after: str | None = None) -> DataFrame:
    """Move persons to new keys, carrying them into both role tables."""
    state = current_state(spark, root, after)
    result = changes.rekey_persons(state.tables, read_feed(spark, root, "person_rekeys"), now, state.issued)
    return _save(spark, _store(spark, "rekey_persons", out), state, result)


def stamp_modified(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Persons whose modification time the patch feed stamps: the stored and the
    new ``last_modified`` of every stored row of a person with an applied patch."""
    from rolebook.functions.rules import timestamp_ntz

    t = read_tables(spark, root)
    judged = changes.patch_checks(t, read_feed(spark, root, "person_patches"))
    patched = judged.where(F.col("status") == changes.APPLIED).select("person_id").distinct()
    return (
        t.person.join(patched, "person_id", "left_semi")
        .select("person_id", F.col("last_modified").alias("previous_modified"), timestamp_ntz(now).alias("last_modified"))
        .distinct()
    )


def clear_managers(spark: SparkSession, root: str) -> DataFrame:
    """Remaining employees whose manager is removed by the removal feed, with the
    manager key that is cleared; they keep their rows and lose the manager."""
    t = read_tables(spark, root)
    result = changes.delete_persons(t, read_feed(spark, root, "person_removals"))
    kept = result.tables.employee.select("employee_id", F.col("manager_id").alias("_now"))
    return (
        t.employee.where(F.col("manager_id").isNotNull())
        .join(kept, "employee_id")
        .where(F.col("_now").isNull())
        .select("employee_id", "person_id", F.col("manager_id").alias("cleared_manager_id"))
    )


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys issued to the accepted signups of the feed, all kinds in one batch:
    ``seq, kind, person_id, role_key``; keys exceed every stored key and grow with seq."""
    t = read_tables(spark, root)
    judged = cut_lineage(changes.signup_checks(t, read_feed(spark, root, "signups")), "judged")
    keyed = changes.with_signup_keys(judged, changes.issued_keys(t)).where(F.col("status") == changes.APPLIED)
    return keyed.select("seq", "kind", "person_id", F.coalesce("customer_id", "employee_id").alias("role_key"))


def apply_defaults(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """Role values of every customer and employee signup after defaults: an
    omitted optional column takes its default, a supplied null stays null."""
    from rolebook.functions.rules import timestamp_ntz

    feed = read_feed(spark, root, "signups").where(F.col("kind").isin("customer", "employee"))
    filled = changes.with_role_defaults(feed, timestamp_ntz(now))
    customer = F.col("kind") == "customer"
    employee = F.col("kind") == "employee"
    return filled.select(
        "seq", "kind",
        F.when(customer, F.col("loyalty_points")).alias("loyalty_points"),
        F.when(customer, F.col("customer_tier")).alias("customer_tier"),
        F.when(customer, F.col("registration_date")).alias("registration_date"),
        F.when(employee, F.col("hire_date")).alias("hire_date"),
        F.when(employee, F.col("position")).alias("position"),
        F.when(employee, F.col("manager_id")).alias("manager_id"),
    )
