"""Finding passages of benchmark items inside documents.

Each document is read in windows as long as a benchmark item.  A window's
SimHash, a 64-bit fingerprint of its word shingles, is compared with the items'
fingerprints through a multi-index: both are cut into eight blocks, and two
fingerprints within ``RADIUS`` bits must have a block within two bits, so no item
inside the radius is missed.  The exact similarity of the shingle counts then
decides.  A window can only reach the threshold if it shares most of its
shingles with the items, so fingerprints are made for such windows alone.

Documents are scanned where they lie, without a shuffle.  The items travel with
the tasks in blocks of bounded size, with one scan for each block.

Null or empty texts, items without words and empty tables match nothing.  Items
shorter than a shingle are compared as one shingle.  Rows that repeat are
reported for each row, items that repeat for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import U64, texts, window_hashes, word_hashes

#: Fingerprints this many bits apart or less are always compared in full.
RADIUS = 23
#: Most words of benchmark text that travel with one scan.
BLOCK_WORDS = 500_000

_BITS = np.arange(64, dtype=U64)
_NEAR = np.array([[bin(a ^ b).count("1") <= RADIUS // 8 for b in range(256)] for a in range(256)])


def fingerprint(shingles: np.ndarray) -> int:
    """SimHash: each bit is the majority of that bit over the shingles."""
    votes = ((shingles[:, None] >> _BITS) & U64(1)).sum(0) * 2 >= len(shingles)
    return int((votes.astype(U64) << _BITS).sum())


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total shingles, each as often as it occurs."""
    x, n = np.unique(a, return_counts=True)
    y, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(a) + len(b) - shared)


class ItemIndex:
    """Benchmark items by fingerprint."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], words: int, threshold: float):
        self.words, self.threshold = words, threshold
        self.ids = [i for i, _ in items]
        self.size = np.array([len(w) for _, w in items])
        self.shingles = [window_hashes(w, min(words, len(w))) for _, w in items]
        self.prints = np.array([fingerprint(s) for s in self.shingles], U64)
        blocks = self.prints.view(np.uint8).reshape(-1, 8)
        #: ``near[k][v]``: the items whose block ``k`` is close to ``v``.
        self.near = [_NEAR[:, blocks[:, k]] for k in range(8)]
        # A table of 2^20 flags dismisses nearly every shingle of a document at once.
        self.known = {n: np.unique(np.concatenate([s for s, w in zip(self.shingles, self.size) if min(words, w) == n])) for n in set(np.minimum(words, self.size).tolist())}
        self.flags = {n: np.bincount((s >> U64(44)).astype(np.int64), minlength=1 << 20) > 0 for n, s in self.known.items()}

    def candidates(self, print_: int) -> np.ndarray:
        """Items whose fingerprint is within ``RADIUS`` bits."""
        parts = np.array([print_], U64).view(np.uint8)
        close = np.flatnonzero(reduce(np.logical_or, (self.near[k][v] for k, v in enumerate(parts))))
        return close[np.bitwise_count(self.prints[close] ^ U64(print_)) <= RADIUS]

    def find(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """``(item id, first word, end word, similarity)``: the best window for each item found."""
        best: dict[int, tuple[int, int, float]] = {}
        for n, known in self.known.items():
            shingles = window_hashes(words, n)
            hit = self.flags[n][(shingles >> U64(44)).astype(np.int64)]
            at = np.flatnonzero(hit)
            place = np.minimum(np.searchsorted(known, shingles[at]), len(known) - 1)
            hit[at] = known[place] == shingles[at]
            at = np.flatnonzero(hit)
            if not len(at):
                continue
            before = np.concatenate([[0], np.cumsum(hit)])
            # Similarity s of windows of a and m shingles needs (a + m)s / (1 + s) shared ones.
            for size in np.unique(self.size[np.minimum(self.words, self.size) == n]):
                m = int(size) - n + 1
                length = min(m, len(shingles))  # a text shorter than the item is one window
                need = int(np.ceil((length + m) * self.threshold / (1 + self.threshold) - 1e-9))
                if need > before[-1]:
                    continue
                last = max(0, len(shingles) - m)
                # The first of them lies at most length - need shingles into the window.
                starts = np.unique(np.clip((at[:, None] - np.arange(length - need + 1)).ravel(), 0, last))
                ends = np.minimum(starts + m, len(shingles))
                for start, end in zip(starts[before[ends] - before[starts] >= need], ends[before[ends] - before[starts] >= need]):
                    window = shingles[start:end]
                    for i in self.candidates(fingerprint(window)):
                        if self.size[i] != size:
                            continue
                        s = weighted_similarity(window, self.shingles[i])
                        if s >= self.threshold and s > best.get(i, (0, 0, 0.0))[2]:
                            best[i] = (int(start), int(end) + n - 1, s)
        return [(self.ids[i], *x) for i, x in best.items()]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with words, in blocks of at most ``BLOCK_WORDS`` words or one item."""
    block, held = [], 0
    for row in items.select(F.col(item_id), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        words = word_hashes(np.frombuffer(row[1].encode(), np.uint8))
        if not len(words):
            continue
        if block and held + len(words) > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((row[0], words))
        held += len(words)
    if block:
        yield block


def find_passages(
    docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``doc_id, item_id, first_word, end_word, similarity`` of each item found in each document."""
    schema = "doc_id long, item_id long, first_word long, end_word long, similarity double"
    base = docs.select(F.col(id_column).cast("long"), F.col(text))

    def scan(block):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, words, threshold)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(i, *x) for i, t in zip(ids, texts(batch.column(1))) for x in index.find(word_hashes(t))]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.float64()])], ["doc_id", "item_id", "first_word", "end_word", "similarity"]
                )

        return base.mapInArrow(search, schema)

    scans = [scan(block) for block in _blocks(items, item_id, item_text)]
    return reduce(DataFrame.unionByName, scans) if scans else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark item is found."""
    for block in _blocks(items, item_id, item_text):
        docs = docs.where(_clean(block, words, threshold)(F.col(text)))
    return docs


def _clean(block: list[tuple[int, np.ndarray]], words: int, threshold: float):
    """A function of a text column: whether no item of the block is found."""

    @F.pandas_udf("boolean")
    def clean(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(block, words, threshold)
        for value in values:
            yield pd.Series([not index.find(word_hashes(t)) for t in texts(pa.array(value, pa.string(), from_pandas=True))], dtype=bool)

    return clean
