"""Removing passages of words that an earlier document already has.

The texts form a De Bruijn graph of overlapping windows of ``size`` words.  Where one
document repeats another, the graph runs on without branching for a long way, so such
paths are compacted and handled as a whole:

1. Each document is cut into stretches: runs of windows whose smallest hash of
   ``ANCHOR`` words is the same.  Equal windows have equal anchors wherever they are,
   so all places a window occurs in lie in stretches of one anchor.  Stretches are the
   edges of the graph, and each knows the one that follows it.
2. Grouping by anchor finds the anchors of several documents.  An anchor whose
   stretches all read the same is unbranched.  Two unbranched anchors that only ever occur
   one after the other are linked, and joins that double the distance covered each time
   lead every anchor to the head of its path.
3. A path occurs whole wherever its head does, so every document but the first loses
   it from there, over the length of the path.
4. Where the stretches of an anchor differ, at the ends of a copied passage, their
   source text is read again at the stored coordinates and the windows are compared
   one by one.

Words are runs of characters other than space, tab to carriage return.  A word is
removed if a window that covers it also starts in a document with a smaller id.  Null
ids rank last; rows that share an id do not take words from each other.  Null and
empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import U64, stretch_hashes, texts, window_hashes, word_bounds
from rolebook.llm.steps import stored, tables_for_now

ANCHOR = 16
_LAST = (1 << 63) - 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in time linear in their number."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), ~U64(0), U64)
    blocks.ravel()[: len(values)] = values
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(onward[:n], upto[width - 1 : width - 1 + n])


def stretches(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content hash, first window and number of windows of each stretch."""
    if len(words) < size:
        return np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchor = min(ANCHOR, size)
    smallest = sliding_minimum(window_hashes(words, anchor), size - anchor + 1)
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    count = np.diff(np.append(first, len(smallest)))
    return smallest[first], stretch_hashes(words, first, first + count - 1 + size), first, count


def _hashes(text: np.ndarray) -> np.ndarray:
    return stretch_hashes(text, *word_bounds(text))


def _batch(parts: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    """Rows from lists of equally long arrays."""
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (zip(*parts) if parts else [[]] * len(names))]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == U64 else c, k) for c, k in zip(columns, kinds)], names)


def _cut(docs: DataFrame, size: int) -> DataFrame:
    """The stretches of all documents; ``after`` is the next one's anchor, at the end of a text the own one."""
    names = ["rank", "version", "anchor", "after", "content", "start", "n"]
    kinds = [pa.int64()] * 5 + [pa.int32()] * 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            parts = []
            for i, text in enumerate(texts(batch.column(2))):
                anchor, content, first, count = stretches(_hashes(text), size)
                parts.append((np.full(len(anchor), ids[i]), np.full(len(anchor), versions[i]), anchor, np.append(anchor[1:], anchor[-1:]), content, first, count))
            yield _batch(parts, names, kinds)

    return docs.mapInArrow(cut, "rank long, version long, anchor long, after long, content long, start int, n int")


def compacted(anchors: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``anchor, first, n`` of every path's head: the first document that has the path, and its windows.

    ``anchors`` are unbranched, with the anchor that always comes ``after`` them, if it is
    always the same, and the number of ``places`` they occur in.  Each text ends, so no path is a loop.
    """
    following = anchors.select(F.col("anchor").alias("up"), F.col("after").alias("anchor"), "places").where("up != anchor")
    links = store(anchors.select("anchor", "places").join(following, ["anchor", "places"]).select("anchor", "up"), "path-links")
    moved = not links.isEmpty()
    while moved:
        further = links.select(F.col("anchor").alias("up"), F.col("up").alias("further"))
        jumped = links.join(further, "up", "left").select("anchor", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved"))
        links = store(jumped, "path-links")
        moved = not links.where("moved").isEmpty()
        links = links.drop("moved")
    heads = anchors.join(links, "anchor", "left").groupBy(F.coalesce("up", "anchor").alias("anchor"))
    return heads.agg(F.min("first").alias("first"), F.sum("n").cast("int").alias("n"))


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """The windows of the stretches listed in ``places``, one row each."""
    names = ["rank", "version", "anchor", "window", "start"]
    kinds = [pa.int64()] * 4 + [pa.int32()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            for i, text in enumerate(texts(batch.column(2))):
                places = batch.column(3)[i].values
                anchor, start, n = (places.field(k).to_numpy() for k in range(3))
                windows = window_hashes(_hashes(text), size, 0xE7037ED1A0B428DB)
                at = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield _batch([(np.full(len(at), ids[i]), np.full(len(at), versions[i]), np.repeat(anchor, n), windows[at], at)], names, kinds)

    return docs.mapInArrow(read, "rank long, version long, anchor long, window long, start int")


def without(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, size: int) -> tuple[int, int, bytes]:
    """Words, removed words, and the rest joined by spaces, given runs of windows to remove."""
    first, end = word_bounds(text)
    covered = np.zeros(len(first) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + counts - 1 + size, -1)
    kept = np.cumsum(covered)[:-1] == 0
    padded = np.append(text, np.uint8(32))
    padded[end] = 32
    edge = np.zeros(len(padded) + 1, np.int8)
    edge[first[kept]] += 1
    edge[end[kept] + 1] -= 1
    return len(first), int(len(first) - kept.sum()), padded[np.cumsum(edge[:-1], dtype=np.int8) > 0][:-1].tobytes()


def remove_repeated_passages(docs: DataFrame, size: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id, n_words, n_removed`` and the ``text`` that is left, one row for each row."""
    key = ["rank", "version"]
    base = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("rank"), F.xxhash64(text).alias("version"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    cut = stored(_cut(base, size), "stretches")
    with tables_for_now(docs.sparkSession) as store:
        shared = store(
            cut.groupBy("anchor")
            .agg(
                F.min("rank").alias("first"),
                F.max("rank").alias("last"),
                (F.min("content") == F.max("content")).alias("unbranched"),
                F.when(F.min("after") == F.max("after"), F.min("after")).alias("after"),
                F.count("*").alias("places"),
                F.min("n").alias("n"),
            )
            .where("first < last"),
            "shared-anchors",
        )
        paths = compacted(shared.where("unbranched"), store).select("anchor", "first", F.col("n").alias("length"))
        found = paths.unionByName(shared.where("NOT unbranched").select("anchor", "first", F.lit(None).cast("int").alias("length")))
        places = cut.join(found, "anchor").where("length IS NULL OR rank > first")
        places = stored(places.select(*key, "anchor", "start", F.coalesce("length", "n").alias("n"), F.col("length").isNotNull().alias("unbranched")), "shared-stretches")

    branching = places.where("NOT unbranched").groupBy(*key).agg(F.collect_list(F.struct("anchor", "start", "n")).alias("places"))
    windows = stored(_windows(base.dropDuplicates(key).join(branching, key).select(*key, "text", "places"), size), "windows")
    origins = stored(windows.groupBy("anchor", "window").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last").drop("last"), "origins")
    single = windows.join(origins, ["anchor", "window"]).where("rank > first").select(*key, "start", F.lit(1).alias("n"))

    removed = places.where("unbranched").select(*key, "start", "n").unionByName(single).groupBy(*key).agg(F.collect_list(F.struct("start", "n")).alias("removed"))
    removed = stored(removed, "removed-windows")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int32)
        for batch in batches:
            rows = []
            for i, value in enumerate(texts(batch.column(1))):
                runs = batch.column(2)[i].values
                starts, counts = (runs.field(k).to_numpy() for k in range(2)) if runs is not None else (none, none)
                rows.append(without(value, starts, counts, size))
            words, gone, left = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())], ["rank", "n_words", "n_removed", "text"]
            )

    whole = base.join(removed, key, "left").select("rank", "text", "removed").mapInArrow(rest, "rank long, n_words long, n_removed long, text string")
    return whole.select(F.nullif("rank", F.lit(_LAST)).alias("doc_id"), "n_words", "n_removed", "text")
