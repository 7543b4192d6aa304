"""Hashed word features of texts, and bounded samples of them for fitting models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import LOWER, U64, stretch_hashes, texts, word_bounds

#: A text's words are hashed into this many buckets.
BITS = 20
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_buckets(text: np.ndarray) -> np.ndarray:
    """The bucket of every word: letters and digits, in lower case, without punctuation."""
    text = LOWER[text]
    return (stretch_hashes(text, *word_bounds(text, _GAPS)) >> U64(64 - BITS)).astype(np.int32)


def sample_rows(docs: DataFrame, ids: DataFrame, id_column: str, text: str, label: str) -> tuple[list[np.ndarray], list]:
    """Word buckets and labels of the documents that ``ids`` (``sample_id``, ``label``) names.

    ``ids`` must be bounded: it is sent to every task, and the result to the driver.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([word_buckets(t).tobytes() for t in texts(batch.column(0))], pa.binary()), batch.column(1).cast(pa.string())], ["words", "label"]
            )

    base = docs.select(F.col(id_column).alias("sample_id"), F.col(text).alias("text"))
    rows = base.join(F.broadcast(ids), "sample_id").select("text", F.col(label).cast("string")).mapInArrow(encode, "words binary, label string").toArrow()
    return [np.frombuffer(w, np.int32) for w in rows["words"].to_pylist()], rows["label"].to_pylist()


class Rows:
    """A sparse matrix: the distinct buckets of each text, with a value per entry."""

    def __init__(self, words: list[np.ndarray], share: bool = False):
        pairs = [np.unique(w, return_counts=True) for w in words]
        self.n = len(words)
        self.row = np.repeat(np.arange(self.n), [len(b) for b, _ in pairs])
        self.column = np.concatenate([b for b, _ in pairs]) if pairs else np.zeros(0, np.int32)
        values = [c / c.sum() if share else np.ones(len(c)) for _, c in pairs]
        self.value = np.concatenate(values).astype(np.float32) if values else np.zeros(0, np.float32)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n)

    def back(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.column, self.value * errors[self.row], size)

    def only(self, columns: np.ndarray) -> None:
        """Renumber to the given sorted columns and drop the entries of all others."""
        at = np.searchsorted(columns, self.column)
        found = columns[np.minimum(at, len(columns) - 1)] == self.column if len(columns) else np.zeros(len(at), bool)
        self.row, self.column, self.value = self.row[found], at[found], self.value[found]
