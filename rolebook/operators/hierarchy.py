"""The manager hierarchy: chains to the top, loops, and report counts.

Every employee has at most one manager link, so the links form a functional
graph: trees hanging off tops, and possibly loops.  All three operators use
pointer doubling: in round ``k`` every unresolved employee jumps ``2**k``
links at once by joining the pointer table with itself.  Rounds grow with the
logarithm of the longest chain, not with its length, and each round joins
only the employees still unresolved, so the many staff of a top manager drop
out after the first round.  Each round's table is written to the shared folder and
read back, so plans stay flat however many rounds run.

Report counts add one for every link on each employee's path to its top.
A path of length ``L`` is cut into at most ``log2 L`` aligned segments of
``2**k`` links (binary lifting); segment counts are aggregated per
``(start, k)`` and pushed down level by level, so no path is ever listed link
by link.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.sources.store import cut_lineage
from rolebook.sources.tables import Tables


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a loop round as a table in the shared folder."""
    return cut_lineage(df, "hierarchy")


def links(t: Tables) -> DataFrame:
    """``node, parent``: parent is the manager if it names an employee, else null."""
    nodes = t.employee.select(F.col("employee_id").alias("node"), "manager_id").dropDuplicates(["node"])
    known = nodes.select(F.col("node").alias("manager_id")).distinct().withColumn("_known", F.lit(True))
    return nodes.join(known, "manager_id", "left").select(
        "node", F.when(F.col("_known"), F.col("manager_id")).alias("parent")
    )


def _resolve(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pointer doubling to the top.

    Returns ``resolved`` (node, top, depth) for every node whose chain ends,
    and ``looping`` (node, ptr) for the nodes whose chain enters a loop, with
    ``ptr`` some node further along the chain.  A round in which no node
    reaches its top proves that every node left is bound for a loop: depths
    along a chain are consecutive, so a chain still being walked would finish
    some node in every round.
    """
    roots = edges.where(F.col("parent").isNull()).select("node")
    root_flag = roots.select(F.col("node").alias("ptr"), F.lit(True).alias("_root"))
    done_parts = [roots.select("node", F.col("node").alias("top"), F.lit(0).alias("depth"))]
    state = edges.where(F.col("parent").isNotNull()).select("node", F.col("parent").alias("ptr"), F.lit(1).alias("dist"))
    state = _cut(state.join(root_flag, "ptr", "left"))
    while True:
        newly, still_open = state.agg(
            F.count(F.when(F.col("_root"), 1)), F.count(F.when(F.col("_root").isNull(), 1))
        ).first()
        done_parts.append(
            state.where(F.col("_root")).select("node", F.col("ptr").alias("top"), F.col("dist").alias("depth"))
        )
        open_ = state.where(F.col("_root").isNull()).select("node", "ptr", "dist")
        resolved = reduce(DataFrame.unionByName, done_parts)
        if newly == 0 or still_open == 0:
            return resolved, open_.select("node", "ptr")
        # Jump: the pointer's own pointer, from the open set or the resolved set.
        hop_open = open_.select(F.col("node").alias("ptr"), F.col("ptr").alias("_next"), F.col("dist").alias("_d"))
        hop_done = resolved.select(F.col("node").alias("ptr"), F.col("top").alias("_next"), F.col("depth").alias("_d"))
        jumped = open_.join(hop_open.unionByName(hop_done), "ptr").select(
            "node", F.col("_next").alias("ptr"), (F.col("dist") + F.col("_d")).alias("dist")
        )
        state = _cut(jumped.join(root_flag, "ptr", "left"))


def _double(pointers: DataFrame, rounds: int) -> DataFrame:
    """Apply ``ptr := ptr(ptr)`` ``rounds`` times over a closed set of nodes."""
    for _ in range(rounds):
        nxt = pointers.select(F.col("node").alias("ptr"), F.col("ptr").alias("_next"))
        pointers = _cut(pointers.join(nxt, "ptr").select("node", F.col("_next").alias("ptr")))
    return pointers


def _rounds(n: int) -> int:
    return max(1, (max(n, 1) - 1).bit_length() + 1)


def _cycles(looping: DataFrame, edges: DataFrame) -> DataFrame:
    """``employee_id, cycle_length, cycle_min_id`` for every node on a loop."""
    m = looping.count()
    if m == 0:
        return looping.sparkSession.createDataFrame([], "employee_id long, cycle_length int, cycle_min_id long")
    rounds = _rounds(m)
    far = _double(looping, rounds)
    on_cycle = far.select(F.col("ptr").alias("node")).distinct()
    step = on_cycle.join(edges, "node").select("node", F.col("parent").alias("ptr"), F.least("node", "parent").alias("low"))
    state = _cut(step)
    for _ in range(rounds):
        nxt = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("_next"), F.col("low").alias("_low"))
        state = _cut(
            state.join(nxt, "ptr").select("node", F.col("_next").alias("ptr"), F.least("low", "_low").alias("low"))
        )
    sizes = state.groupBy("low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return state.join(sizes, "low").select(
        F.col("node").alias("employee_id"), "cycle_length", F.col("low").alias("cycle_min_id")
    )


def management_chains(t: Tables) -> DataFrame:
    """Per employee: the top of its manager chain and the links to it, or a loop flag."""
    edges = _cut(links(t))
    resolved, looping = _resolve(edges)
    ends = resolved.select(
        F.col("node").alias("employee_id"), F.col("top").alias("top_employee_id"),
        F.col("depth").cast("int").alias("depth"), F.lit(False).alias("reaches_cycle"),
    )
    loops = looping.select(
        F.col("node").alias("employee_id"), F.lit(None).cast("long").alias("top_employee_id"),
        F.lit(None).cast("int").alias("depth"), F.lit(True).alias("reaches_cycle"),
    )
    return ends.unionByName(loops)


def manager_cycles(t: Tables) -> DataFrame:
    """Employees on a loop of manager links, with the loop's size and smallest key."""
    edges = _cut(links(t))
    _, looping = _resolve(edges)
    return _cycles(looping, edges)


def transitive_reports(t: Tables) -> DataFrame:
    """Per employee: direct reports and all reports at any depth below it."""
    edges = _cut(links(t))
    resolved, looping = _resolve(edges)
    cycles = _cut(_cycles(looping, edges))
    # Cut every loop open: loop members become tops of the trees hanging off them.
    cut_edges = _cut(
        edges.join(cycles.select(F.col("employee_id").alias("node"), F.lit(True).alias("_loop")), "node", "left")
        .select("node", F.when(F.col("_loop").isNull(), F.col("parent")).alias("parent"))
    )
    # Depths in the opened forest: a chain that ends keeps its depth; nodes bound
    # for a loop are resolved again within their own (small) subgraph, where
    # loop members are the tops.
    bound = cut_edges.join(looping.select("node"), "node", "left_semi")
    tails, _ = _resolve(bound)
    depth = resolved.select("node", "depth").unionByName(tails.select("node", "depth"))
    below = _descendants(cut_edges, depth)
    direct = (
        edges.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("node")))
        .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    per_loop = (
        cycles.join(below, cycles["employee_id"] == below["node"], "left")
        .groupBy("cycle_min_id").agg((F.sum(F.coalesce("below", F.lit(0)) + 1) - 1).alias("_loop_reports"))
    )
    loop_reports = cycles.join(per_loop, "cycle_min_id").select(
        F.col("employee_id").alias("node"), "_loop_reports"
    )
    return (
        edges.select("node")
        .join(direct, "node", "left")
        .join(below, "node", "left")
        .join(loop_reports, "node", "left")
        .select(
            F.col("node").alias("employee_id"),
            F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
            F.coalesce("_loop_reports", "below", F.lit(0)).cast("long").alias("all_reports"),
        )
    )


def _descendants(forest: DataFrame, depth: DataFrame) -> DataFrame:
    """``node, below``: how many nodes have ``node`` as a proper ancestor, in a
    forest whose nodes' link counts to their tops are given by ``depth``."""
    # Ancestor tables: level k maps a node to its 2**k-th ancestor.
    levels = [_cut(forest.where(F.col("parent").isNotNull()).select("node", F.col("parent").alias("anc")))]
    while True:
        last = levels[-1]
        up = last.select(F.col("node").alias("anc"), F.col("anc").alias("_up"))
        nxt = _cut(last.join(up, "anc").select("node", F.col("_up").alias("anc")))
        if nxt.isEmpty():
            break
        levels.append(nxt)
    # Each node's path to its top, cut into aligned segments of 2**k links.
    walkers = _cut(
        forest.where(F.col("parent").isNotNull()).join(depth, "node")
        .select(F.col("parent").alias("cur"), F.col("depth").cast("long").alias("rem"))
    )
    segments = []
    for k, level in enumerate(levels):
        take = F.shiftright(F.col("rem"), k).bitwiseAND(F.lit(1)) == 1
        segments.append(walkers.where(take).groupBy("cur").agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit(k)))
        moved = walkers.where(take).join(level.select(F.col("node").alias("cur"), "anc"), "cur").select(
            F.col("anc").alias("cur"), "rem"
        )
        stay = walkers.where(~take)
        walkers = _cut(moved.unionByName(stay).where(F.shiftright(F.col("rem"), k + 1) > 0))
    counts = {k: seg for k, seg in enumerate(segments)}
    # Push segment counts down: a 2**k segment at z is a 2**(k-1) segment at z
    # and another at z's 2**(k-1)-th ancestor.
    for k in range(len(levels) - 1, 0, -1):
        seg = counts[k]
        here = seg.select("cur", "n")
        there = seg.join(levels[k - 1].select(F.col("node").alias("cur"), "anc"), "cur").select(
            F.col("anc").alias("cur"), "n"
        )
        counts[k - 1] = _cut(
            counts[k - 1].select("cur", "n").unionByName(here).unionByName(there)
            .groupBy("cur").agg(F.sum("n").alias("n"))
        )
    return counts[0].select(F.col("cur").alias("node"), F.col("n").alias("below")) if levels else (
        forest.select("node", F.lit(0).alias("below"))
    )


# Every employee's walk up its manager links, one link per step, stopping at a
# top or at the first employee already on the path.
_WALK = """
e AS (SELECT DISTINCT employee_id, manager_id FROM employee_role),
links AS (
    SELECT employee_id AS node,
           CASE WHEN manager_id IN (SELECT employee_id FROM e) THEN manager_id END AS parent
    FROM e
),
walk(start, cur, depth, path, looped) AS (
    SELECT node, node, 0, [node], false FROM links
    UNION ALL
    SELECT w.start, l.parent, w.depth + 1, list_append(w.path, l.parent), list_contains(w.path, l.parent)
    FROM walk w JOIN links l ON l.node = w.cur
    WHERE l.parent IS NOT NULL AND NOT w.looped
)"""

MANAGEMENT_CHAINS_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT start AS employee_id,
       CASE WHEN bool_or(looped) THEN NULL ELSE arg_max(cur, depth) END AS top_employee_id,
       (CASE WHEN bool_or(looped) THEN NULL ELSE max(depth) END)::INT AS depth,
       bool_or(looped) AS reaches_cycle
FROM walk GROUP BY start
"""

MANAGER_CYCLES_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT start AS employee_id, depth::INT AS cycle_length, list_min(path) AS cycle_min_id
FROM walk WHERE looped AND cur = start
"""

TRANSITIVE_REPORTS_SQL = f"""
WITH RECURSIVE {_WALK},
below AS (SELECT cur AS node, count(DISTINCT start) AS n FROM walk WHERE depth >= 1 AND cur <> start GROUP BY cur),
direct AS (
    SELECT manager_id AS node, count(*) AS n FROM e
    WHERE manager_id IS NOT NULL AND manager_id <> employee_id GROUP BY manager_id
)
SELECT l.node AS employee_id, coalesce(d.n, 0)::BIGINT AS direct_reports, coalesce(b.n, 0)::BIGINT AS all_reports
FROM links l LEFT JOIN direct d ON l.node = d.node LEFT JOIN below b ON l.node = b.node
"""
