"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text's word shingles are weighted by how often they occur.  Every shingle emits
arrivals of a Poisson process at the rate of its weight, each into a random
register; a register keeps the shingle that arrived first.  Two texts agree in a
register with a probability equal to their probability Jaccard similarity, and
arrivals stop once no register can change.  Texts that agree in all registers of a
band share a bucket.  With 25 bands of 4 registers, a pair at similarity 0.8 shares
none with a probability of 2 in a million.

Texts with equal shingle counts are one class from the start and are represented
by one document.  Within a bucket all representatives are compared with the first.
Those that this leaves outside the bucket's largest component are then compared with
every document of the bucket, a block of them at a time, so each pair of a bucket
is either compared or already connected.  No bucket is capped.  Similarity is the number of
shared shingles over all shingles of both, each as often as it occurs; it never exceeds
the probability Jaccard similarity, so banding loses no more than stated.

Texts without words are copies of each other.  Rows that share an id are one document
with several texts.  A document with a null id is given a class but represents one
only if no other document can, and is then not compared further.  The smallest id
of a class names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import U64, mix, shingles, stretch_hashes, texts
from rolebook.llm.components import joined_components
from rolebook.llm.steps import stored, tables_for_now

BANDS, ROWS = 25, 4
REGISTERS = BANDS * ROWS
#: Documents that are compared with another one at once, and the most that meet them in one task.
BLOCK, MEETING = 256, 20_000


def signature(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The element that arrived first in each register."""
    first = np.full(REGISTERS, np.inf)
    winner = np.zeros(REGISTERS, U64)
    clock = np.zeros(len(elements))
    arrival = 0
    while len(elements):
        # As many arrivals at once as may fill the registers, whatever the number of elements.
        ahead = 1 + 800 // len(elements)
        turns = mix(np.arange(arrival, arrival + ahead, dtype=U64) + U64(0x1234567))
        random = mix(elements[:, None] ^ turns)
        waits = -np.log(((random >> U64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights[:, None]
        times = clock[:, None] + np.cumsum(waits, 1)
        into = ((mix(random + U64(0x51ED27)) >> U64(32)) * U64(REGISTERS) >> U64(32)).astype(np.int64)
        row, turn = np.nonzero(times < first[into])
        t = times[row, turn]
        register = into[row, turn]
        np.minimum.at(first, register, t)
        won = t == first[register]
        winner[register[won]] = elements[row[won]]
        active = times[:, -1] < first.max()
        elements, weights, clock = elements[active], weights[active], times[active, -1]
        arrival += ahead
    return winner


class Block:
    """Shingle lists arranged for comparing all of them with another list at once."""

    def __init__(self, ids: list[int], packed: list[bytes]):
        lists = [np.unique(np.frombuffer(p, np.uint32), return_counts=True) for p in packed]
        self.ids = np.array(ids, np.int64)
        self.totals = np.array([c.sum() for _, c in lists])
        shingle = np.concatenate([s for s, _ in lists])
        order = np.argsort(shingle, kind="stable")
        self.shingle, self.count = shingle[order], np.concatenate([c for _, c in lists])[order]
        self.owner = np.repeat(np.arange(len(lists)), [len(s) for s, _ in lists])[order]
        #: Lists that links reported so far connect have the same number.
        self.part = np.arange(len(lists))

    def links(self, node: int, packed: bytes, threshold: float) -> np.ndarray:
        """Ids of similar lists, one for each part that is not yet connected with ``node``."""
        near = self.similar(packed, threshold)
        own = np.unique(self.part[self.ids == node])
        parts, first = np.unique(self.part[near], return_index=True)
        self.part[np.isin(self.part, np.concatenate([own, parts]))] = min([*own, *parts], default=0)
        return self.ids[near[first[~np.isin(parts, own)]]]

    def similar(self, packed: bytes, threshold: float) -> np.ndarray:
        """Positions of the lists that are at least ``threshold`` similar to this one."""
        own, count = np.unique(np.frombuffer(packed, np.uint32), return_counts=True)
        start, end = np.searchsorted(self.shingle, own), np.searchsorted(self.shingle, own, "right")
        n = end - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.owner[at], np.minimum(self.count[at], np.repeat(count, n)), len(self.ids))
        return np.flatnonzero(shared >= threshold * (self.totals + count.sum() - shared) - 1e-9)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document a 128-bit key of its shingle counts and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands = [], np.zeros((len(batch), BANDS), U64)
            for i, text in enumerate(texts(batch.column(1))):
                own, counts = np.unique(shingles(text, words), return_counts=True)
                weighed = mix(own ^ mix(counts.astype(U64)))
                keys.append((int(weighed.sum(dtype=U64)), int(mix(weighed).sum(dtype=U64))))
                registers = signature(own, counts)
                starts = np.arange(0, REGISTERS, ROWS)
                bands[i] = mix(stretch_hashes(registers, starts, starts + ROWS) + np.arange(BANDS, dtype=U64))
            k = np.array(keys, U64).reshape(-1, 2).view(np.int64)
            flat = pa.array(bands.ravel().view(np.int64))
            offsets = pa.array(np.arange(0, BANDS * len(batch) + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(k[:, 0]), pa.array(k[:, 1]), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "k1", "k2", "bands"])

    return docs.mapInArrow(sign, "doc_id long, k1 long, k2 long, bands array<long>")


def _sorted_shingles(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the upper halves of its shingle hashes, packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.sort((shingles(t, words) >> U64(32)).astype(np.uint32)).tobytes() for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(pack, "doc_id long, shingles binary")


def _linked(blocks: DataFrame, members: DataFrame, packed: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect each member of a block's ``name`` with the similar documents of the block.

    ``blocks`` and ``members`` hold ``name, doc_id``, ``packed`` the shingles.  A task gets
    the documents of a block first, once, and then the members it is compared with.  Many members are
    dealt to several tasks.  What a block's links connect already is not linked again.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, lists, block = None, [], [], None
        for batch in batches:
            found = []
            for this, share, meets, doc_id, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if (this, share) != name:
                    name, ids, lists, block = (this, share), [], [], None
                if not meets:
                    ids.append(doc_id)
                    lists.append(shingles)
                    continue
                if block is None:
                    block, lists = Block(ids, lists), []
                found += [(doc_id, int(b)) for b in block.links(doc_id, shingles, threshold)]
            a, b = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    shares = members.groupBy("name").agg(F.ceil(F.count("*") / MEETING).alias("shares"))
    members = members.join(shares, "name").select("name", F.pmod(F.xxhash64("doc_id"), "shares").alias("share"), F.lit(True).alias("meets"), "doc_id")
    blocks = blocks.join(shares, "name").select("name", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.lit(False).alias("meets"), "doc_id")
    rows = blocks.unionByName(members).join(packed, "doc_id").select("name", "share", "meets", "doc_id", "shingles")
    return rows.repartition("name", "share").sortWithinPartitions("name", "share", "meets").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``, the smallest id among its near duplicates."""
    base = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(_signatures(base, words), "signatures")
    copies = stored(signed.groupBy("k1", "k2").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "copy-classes")

    with tables_for_now(docs.sparkSession) as stored_for_now:
        buckets = copies.where("node IS NOT NULL").select(F.explode("bands").alias("bucket"), "node")
        full = buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("other")).where("centre < other")
        members = stored_for_now(buckets.join(full.select("bucket", "centre"), "bucket"), "buckets")
        candidates = members.select(F.col("node").alias("doc_id")).distinct()
        packed = stored_for_now(_sorted_shingles(base.join(candidates, "doc_id"), words), "shingles")

        # Every representative against the first of each of its buckets.
        pairs = members.where("node != centre").select(F.col("centre").alias("name"), F.col("node").alias("doc_id")).distinct()
        centres = pairs.select("name", F.col("name").alias("doc_id")).distinct()
        components = copies.where("node IS NOT NULL").select("node", F.col("node").alias("component")).distinct()
        components = joined_components(components, stored_for_now(_linked(centres, pairs, packed, threshold), "near-centres"))

        # What lies outside the largest component of a bucket, against the whole bucket.
        placed = stored_for_now(members.join(components, "node").select("bucket", "node", "component"), "placed")
        sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        split = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0")
        split = stored_for_now(placed.join(split, "bucket"), "split-buckets")
        name = F.xxhash64("bucket", "part").alias("name")
        parts = F.ceil(F.col("outside") / BLOCK)
        blocks = split.where("component != main").withColumn("part", F.pmod(F.xxhash64("node"), parts)).select(name, F.col("node").alias("doc_id"))
        within = split.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(name, F.col("node").alias("doc_id"))
        components = joined_components(components, stored_for_now(_linked(blocks, within, packed, threshold), "near-others"))

    names = components.join(components.groupBy("component").agg(F.min("node").alias("class_id")), "component").select("node", "class_id")
    classes = stored(copies.select("k1", "k2", "node").join(names, "node", "left").select("k1", "k2", "class_id"), "classes")
    return signed.select("doc_id", "k1", "k2").join(classes, ["k1", "k2"]).select("doc_id", "class_id")


def one_of_each(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class, all columns: the one with the smallest id.

    Every row is a document of its own here, also if its id is null or repeated.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
    classes = near_duplicates(rows, words, threshold, "__row", text)
    ids = rows.select(F.col("__row").alias("doc_id"), F.col(id_column).cast("long").alias("id"))
    smallest = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_id"))
    named = classes.join(ids, "doc_id")
    first = named.groupBy("class_id").agg(smallest.alias("first")).select("class_id", F.col("first.doc_id").alias("kept"))
    # The rows to drop are far fewer than those to keep.
    dropped = stored(classes.join(first, "class_id").where("doc_id != kept").select(F.col("doc_id").alias("__row")), "near-copies")
    return rows.join(dropped, "__row", "left_anti").drop("__row")
