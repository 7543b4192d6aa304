"""A digest index that several batches share, and texts of very many lines."""

from __future__ import annotations

import time

from rolebook.llm import exact_dedup, line_dedup, repeated_passages
from rolebook.llm.steps import tables_for_now

SCHEMA = "doc_id long, text string, digest string"


def _batches(spark):
    rows = [
        [(1, "a b", "x"), (2, "a  b", "x"), (3, None, "x"), (4, "", "x")],
        [(5, "a\tb", "y"), (6, "new", "y"), (6, "new", "y"), (None, "unnamed", "y")],
        [(0, "new", "z"), (7, "last", "z"), (8, " ", "z")],
    ]
    return [spark.createDataFrame(r, SCHEMA) for r in rows]


def test_batches_against_one_index(spark):
    index = exact_dedup.new_index(spark)
    kept = [[tuple(r) for r in exact_dedup.unique_documents(b, index).collect()] for b in _batches(spark)]
    assert [sorted(k, key=str) for k in kept] == [
        [(1, "a b", "x"), (3, None, "x")],
        [(6, "new", "y"), (None, "unnamed", "y")],
        [(7, "last", "z"), (8, " ", "z")],
    ]
    assert index.entries().count() == 6
    index.close()
    # A later session finds the stored index again.
    again = exact_dedup.DigestIndex(spark, index.path, index.buckets)
    marks = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.mark_copies(_batches(spark)[2], again).collect()}
    assert marks == {0: (6, False), 7: (7, True), 8: (8, True)} and again.entries().count() == 6
    assert exact_dedup.mark_copies(_batches(spark)[0].limit(0), again).collect() == []
    again.close()


def test_the_index_is_neither_shuffled_nor_sorted(spark):
    index = exact_dedup.new_index(spark)
    exact_dedup.mark_copies(_batches(spark)[0], index).collect()
    digests = spark.createDataFrame([(b"x",)], "digest binary")
    plan = index.held(digests)._jdf.queryExecution().executedPlan().toString()
    side = plan[plan.index("ShuffledHashJoin") :].split("FileScan parquet")[0]
    assert "Exchange" not in side and "Sort" not in plan
    index.close()


def test_texts_of_many_lines(spark):
    # Made-up lines; every second one stands in three documents.
    lines = [f"this is line number {i} of a long document" for i in range(60_000)]
    rows = [(i, "\n".join(x if k % 2 else f"{x} {i}" for k, x in enumerate(lines)), "") for i in range(3)]
    began = time.time()
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(got[i].n_lines, got[i].n_dropped) for i in range(3)] == [(60_000, 30_000), (60_000, 30_000), (60_000, 0)]
    assert got[0].text == "\n".join(f"{x} 0" for x in lines[::2]) and got[2].text == rows[2][1]
    assert time.time() - began < 60


def test_stretches_that_only_occur_together_become_one_path(spark):
    # 1-2-3-4 always follow each other; 5 also occurs elsewhere; 7 ends every text that has it.
    rows = [(1, 2, 2, 3, 10), (2, 3, 2, 3, 20), (3, 4, 2, 3, 5), (4, 5, 2, 3, 7), (5, None, 3, 1, 9), (6, 7, 2, 8, 4), (7, 7, 2, 8, 6)]
    anchors = spark.createDataFrame(rows, "anchor long, after long, places long, first long, n int")
    with tables_for_now(spark) as store:
        got = sorted(map(tuple, repeated_passages.compacted(anchors, store).collect()))
    assert got == [(1, 3, 42), (5, 1, 9), (6, 8, 10)]
