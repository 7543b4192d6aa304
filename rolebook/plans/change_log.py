"""Apply all six change feeds to the stored tables as a sequence of batches.

The feeds share one call order, ``seq``.  The seq range of all rows that wait to
be applied is cut into equal slices; each slice is applied as one batch, its jobs in
a fixed order (new persons, customers and employees, role grants, patches,
loyalty changes, removals, rekeys), every job seeing the tables left by the
previous one.  Each step's outcomes are written under
``steps/batch=<i>/attempt=<id>``.  After each batch the three tables and the key counters are
written to a new folder ``state/batch=<i>/attempt=<id>``, with the ``seq`` of every feed row
the batch took, and then a one-row
report naming that folder to ``report/batch=<i>/attempt=<id>``; a committed
report marks the batch as done.  Run again with the same ``out`` folder, the
job continues from the last saved state with the feed rows that no finished batch
took, whether they are new or of a lower ``seq`` but arrived late.  A late row is
judged against the tables as they are when it is applied.
An interrupted batch is simply redone in a fresh attempt folder, so nothing
is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolebook import schema
from rolebook.operators import changes
from rolebook.sources.store import Store, counters_frame, cut_lineage, job_dir
from rolebook.sources.tables import Tables, read_feed, read_tables

FEEDS = ("signups", "role_grants", "person_patches", "loyalty_adjustments", "person_removals", "person_rekeys")
REPORT = (
    "batch int, seq_from bigint, seq_to bigint, signups_applied bigint, grants_applied bigint, "
    "patches_applied bigint, changes_applied bigint, removals_applied bigint, rekeys_applied bigint, "
    "persons bigint, customers bigint, employees bigint, state string"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _cut(t: Tables) -> Tables:
    return Tables(cut_lineage(t.person, "log"), cut_lineage(t.customer, "log"), cut_lineage(t.employee, "log"))


def _cut_some(*frames: DataFrame) -> list[DataFrame]:
    return [cut_lineage(f, "log") for f in frames]


def apply_change_log(
    spark: SparkSession, root: str, batches: int = 2, now: str = schema.DEFAULT_NOW, out: str | None = None
) -> DataFrame:
    """One report row per batch: its seq range, rows applied per feed, table sizes.

    A first run makes ``batches`` batches, a resumed one those still missing, and
    at least one if any feed row waits.
    """
    store = Store(out or job_dir(spark, "apply_change_log"))
    done = _done_reports(spark, store)
    feeds = {n: read_feed(spark, root, n) for n in FEEDS}
    if done:
        taken = spark.read.parquet(*[store.path(f"{state}/taken") for state in done.values()])
        feeds = {n: f.join(taken.where(F.col("feed") == n).select("seq"), "seq", "left_anti") for n, f in feeds.items()}
    spans = [f.agg(F.min("seq"), F.max("seq")).first() for f in feeds.values()]
    lows = [s[0] for s in spans if s[0] is not None]
    highs = [s[1] for s in spans if s[1] is not None]
    if not lows:
        return _reports(spark, store).dropDuplicates(["batch"])
    lo, hi = min(lows), max(highs)
    start = max(done, default=-1) + 1
    slices = max(1, batches - start)
    width = -(-(hi - lo + 1) // slices)

    t = read_tables(spark, root)
    issued = changes.issued_keys(t)
    if start:
        state = done[start - 1]
        t = Tables(*(store.read(spark, f"{state}/{n}") for n in ("person", "customer_role", "employee_role")))
        issued = {r["table_name"]: r["last_key"] for r in store.read(spark, f"{state}/key_counters").collect()}

    for b in range(start, start + slices):
        s_from = lo + (b - start) * width
        s_to = min(hi, s_from + width - 1)
        part = {n: f.where(F.col("seq").between(s_from, s_to)) for n, f in feeds.items()}
        steps = Store(store.path(f"steps/batch={b}/attempt={uuid.uuid4().hex[:12]}"))
        applied = {}

        def outcome(name: str, df: DataFrame) -> None:
            written = steps.write(spark, name, df)
            applied[name] = written.where(F.col("status") == changes.APPLIED).count()

        r = changes.insert_all_signups(t, part["signups"], now, issued)
        outcome("signups", r.outcomes)
        t, issued = _cut(r.tables), r.counters
        r = changes.add_roles(t, part["role_grants"], now, issued)
        outcome("role_grants", r.outcomes)
        t, issued = Tables(t.person, *_cut_some(r.tables.customer, r.tables.employee)), r.counters
        _, person, outcomes = changes.update_persons(t, part["person_patches"], now)
        outcome("person_patches", outcomes)
        t = Tables(cut_lineage(person, "log"), t.customer, t.employee)
        loyalty = steps.write(spark, "loyalty_adjustments", changes.adjust_loyalty(t, part["loyalty_adjustments"]))
        applied["loyalty_adjustments"] = loyalty.where(F.col("status") == changes.APPLIED).count()
        t = Tables(t.person, cut_lineage(changes.loyalty_balances(t, loyalty), "log"), t.employee)
        r = changes.delete_persons(t, part["person_removals"], issued)
        outcome("person_removals", r.outcomes)
        t, issued = _cut(r.tables), r.counters
        r = changes.rekey_persons(t, part["person_rekeys"], now, issued)
        outcome("person_rekeys", r.outcomes)
        t, issued = r.tables, r.counters
        signups_applied, grants_applied = applied["signups"], applied["role_grants"]
        patches_applied, changes_applied = applied["person_patches"], applied["loyalty_adjustments"]
        removals_applied, rekeys_applied = applied["person_removals"], applied["person_rekeys"]
        attempt = uuid.uuid4().hex[:12]
        state = f"state/batch={b}/attempt={attempt}"
        t = Tables(
            store.write(spark, f"{state}/person", t.person),
            store.write(spark, f"{state}/customer_role", t.customer),
            store.write(spark, f"{state}/employee_role", t.employee),
        )
        store.write(spark, f"{state}/key_counters", counters_frame(spark, issued))
        store.write(spark, f"{state}/taken", reduce(DataFrame.unionByName, [f.select(F.lit(n).alias("feed"), "seq") for n, f in part.items()]))
        row = (
            b, s_from, s_to, signups_applied, grants_applied, patches_applied, changes_applied,
            removals_applied, rekeys_applied, t.person.count(), t.customer.count(), t.employee.count(), state,
        )
        store.write(spark, f"report/batch={b}/attempt={attempt}", spark.createDataFrame([row], REPORT))
    return _reports(spark, store).dropDuplicates(["batch"])


def _reports(spark: SparkSession, store: Store) -> DataFrame:
    if not _exists(spark, store.path("report")):
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(store.path("report/batch=*/attempt=*"))


def _done_reports(spark: SparkSession, store: Store) -> dict[int, str]:
    """Batch number to saved-state folder, for every batch with a committed report."""
    return {r["batch"]: r["state"] for r in _reports(spark, store).select("batch", "state").collect()}
