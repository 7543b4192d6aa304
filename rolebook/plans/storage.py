"""Jobs that validate, load, migrate and materialize whole tables.

Each job writes under ``out`` (by default a new folder below the shared
``spark.checkpoint.dir``) and returns a small report read back from it.
Counts are taken from the written files, so they describe what was stored.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.operators import checks, loading, matching, merging, migration, records
from rolebook.sources.store import Store, counters_frame, job_dir
from rolebook.sources.tables import Tables, read_rows, read_table, read_tables

TABLES = ("person", "customer_role", "employee_role")


def _frames(t: Tables) -> dict[str, DataFrame]:
    return dict(zip(TABLES, (t.person, t.customer, t.employee)))


def _counters(t: dict[str, DataFrame]) -> dict[str, int]:
    out = {}
    for name, df in t.items():
        v = df.agg(F.max(schema.KEYS[name])).first()[0]
        out[name] = int(v) if v is not None else 0
    return out


def validate_tables(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Every constraint violation of the three stored tables, written as a report."""
    store = Store(out or job_dir(spark, "validate_tables"))
    return store.write(spark, "violations", checks.validate(read_rows(spark, root), now))


def load_tables(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Check the three tables as a whole and store them only if all rules pass.

    Output per table: rows read, distinct rows, violations, and whether the
    tables were written (all three or none).
    """
    store = Store(out or job_dir(spark, "load_tables"))
    raw = {n: read_table(spark, root, n) for n in TABLES}
    clean = Tables.of(raw["person"], raw["customer_role"], raw["employee_role"])
    violations = store.write(spark, "violations", checks.validate(Tables(*raw.values()), now))
    per_table = dict(violations.groupBy("table_name").count().collect())
    ok = sum(per_table.values()) == 0
    if ok:
        written = {n: store.write(spark, n, df) for n, df in _frames(clean).items()}
        store.write(spark, "key_counters", counters_frame(spark, _counters(written)))
    rows = [
        (n, raw[n].count(), _frames(clean)[n].count(), int(per_table.get(n, 0)), ok)
        for n in TABLES
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, distinct_rows bigint, violations bigint, written boolean"
    )


def load_clean_rows(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Store the rows that pass every rule; quarantine the rest with their rules."""
    store = Store(out or job_dir(spark, "load_clean_rows"))
    t = read_tables(spark, root)
    violations = store.write(spark, "violations", checks.validate(read_rows(spark, root), now))
    kept, quarantined, cleared = loading.split_clean(t, violations)
    q = store.write(spark, "quarantine", quarantined)
    written = {n: store.write(spark, n, df) for n, df in _frames(kept).items()}
    store.write(spark, "key_counters", counters_frame(spark, _counters(written)))
    n_cleared = store.write(spark, "managers_cleared", cleared).count()
    q_counts = dict(q.groupBy("table_name").count().collect())
    rows = [
        (n, written[n].count(), int(q_counts.get(n, 0)), n_cleared if n == "employee_role" else 0)
        for n in TABLES
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_kept bigint, rows_quarantined bigint, managers_cleared bigint"
    )


def materialize_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store full customer and employee records as wide tables, rewritten in full.

    Each run writes a version of its own below ``out`` and then names it in the
    ``versions`` table, so readers see the last complete refresh (``stored_view``).
    """
    rows = store_views(spark, read_tables(spark, root), out or job_dir(spark, "materialize_views"))
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def store_views(spark: SparkSession, t: Tables, out: str) -> list[tuple[str, int]]:
    """Write a version of both wide tables below ``out`` and make it the current one."""
    version = uuid.uuid4().hex
    store = Store(f"{out}/{version}")
    rows = []
    for name, view in (
        ("customer_complete", records.customer_complete(t)),
        ("employee_complete", records.employee_complete(t)),
    ):
        rows.append((name, store.write(spark, name, view).count()))
    entry = spark.createDataFrame([(version, time.time_ns())], "version string, written bigint")
    entry.write.mode("append").parquet(f"{out}/versions")
    return rows


def stored_view(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A stored wide table as of its last complete refresh."""
    last = spark.read.parquet(f"{out}/versions").agg(F.max_by("version", "written")).first()[0]
    return spark.read.parquet(f"{out}/{last}/{name}")


def _legacy(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "legacy_customers"), read_table(spark, root, "legacy_employees")


def extract_supertype(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Migrate the legacy tables; returns the written person table."""
    store = Store(out or job_dir(spark, "extract_supertype"))
    m = migration.extract_supertype(*_legacy(spark, root), now)
    store.write(spark, "rejected", m.rejected)
    store.write(spark, "conflicts", m.conflicts)
    written = {n: store.write(spark, n, df) for n, df in _frames(m.tables).items()}
    store.write(spark, "key_counters", counters_frame(spark, _counters(written)))
    return written["person"]


def migration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return migration.migration_conflicts(*_legacy(spark, root))


def migration_roundtrip(spark: SparkSession, root: str, now: str = schema.DEFAULT_NOW) -> DataFrame:
    customers, employees = _legacy(spark, root)
    return migration.migration_roundtrip(customers, employees, migration.extract_supertype(customers, employees, now))


def shared_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes the two flat tables have in common, by the values they hold."""
    return migration.shared_attributes(*_legacy(spark, root))


def supertype_savings(spark: SparkSession, root: str) -> DataFrame:
    """How much contact data the shared person table saves against the flat tables."""
    return migration.supertype_savings(*_legacy(spark, root))


def merge_duplicate_persons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge persons, and those of ``person_imports``, that are likely the same human.

    Writes the three tables after the merge and ``merged_keys``, the old and the kept key of
    every merged person; ``loyalty_points`` of the new customer table is a long, as it holds sums.
    Returns one row per merged person.
    """
    t = read_tables(spark, root)
    t = Tables(t.person.unionByName(read_table(spark, root, "person_imports", distinct=True)), t.customer, t.employee)
    merged = merging.merge_persons(t, matching.duplicate_persons(t))
    store = Store(out or job_dir(spark, "merge_duplicate_persons"))
    for name, df in _frames(merged.tables).items():
        store.write(spark, name, df)
    store.write(spark, "merged_keys", merged.keys)
    return store.write(spark, "merged_persons", merged.groups)
