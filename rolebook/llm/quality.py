"""Quality scores of texts by a regularised quadratic discriminant.

Every text is described by a few statistics of its words, characters and lines.
Each class, good and poor, is a normal distribution over them with a covariance
of its own, because good prose is alike while poor text is poor in many ways.
A class with few examples would get an unreliable covariance, so each is shrunk
towards the common one, and that towards the variances alone.  The score is the
probability of the good class: the difference of the two log densities, each a
Mahalanobis distance worked out with the Cholesky factor kept in the model.

The texts are read once.  Means and covariances come from sums over all labelled
documents, so no sample is drawn and nothing that grows reaches the driver.

A null text counts as empty; both are described by zero words and get a score like
any other text.  Repeated rows get equal scores.  Repeated labels each count, null
labels and null ids do not.  With labels of one class only, every score is that
class; without labels it is 0.5.  An empty table gives an empty result.  Other
columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import stretch_hashes, texts, word_bounds, word_hashes

STATISTICS = (
    "words", "word length", "spread of word lengths", "capitals", "digits", "symbols", "sentence ends", "other marks",
    "distinct words", "repeats of the word before", "most frequent word", "words per line", "distinct lines",
)
#: Weight of the common covariance in each class's own, and of the variances alone in both.
TOWARDS_COMMON, TOWARDS_VARIANCES = 0.1, 0.05
_BYTES = np.arange(256)
_LETTER = np.array([b > 127 or chr(b).isalpha() for b in _BYTES])
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_END = np.isin(_BYTES, list(b".!?"))
_MARK = np.isin(_BYTES, list(b",;:'\"()-"))
_SYMBOL = (_BYTES > 32) & ~(_LETTER | _DIGIT | _END | _MARK)


def describe(text: np.ndarray) -> np.ndarray:
    """The statistics of one text; shares are taken as logarithms, so that rare marks still tell texts apart."""
    starts, ends = word_bounds(text)
    lengths, n = ends - starts, len(starts)
    if not n:
        return np.zeros(len(STATISTICS))
    kinds = np.bincount(text, minlength=256)
    letters = kinds[_LETTER].sum()
    hashes = word_hashes(text)
    counts = np.unique(hashes, return_counts=True)[1]
    breaks = np.concatenate([[0], np.searchsorted(starts, np.flatnonzero(text == 10)), [n]])
    lines = np.flatnonzero(np.diff(breaks))
    line_hashes = stretch_hashes(hashes, breaks[lines], breaks[lines + 1])
    share = np.array([
        kinds[_UPPER].sum() / max(letters, 1), kinds[_DIGIT].sum() / len(text), kinds[_SYMBOL].sum() / len(text), kinds[_END].sum() / n,
        kinds[_MARK].sum() / n,
    ])
    repeats = np.array([(hashes[1:] == hashes[:-1]).mean() if n > 1 else 0, counts.max() / n])
    return np.concatenate([
        [np.log(n), np.log(lengths.mean()), np.log(1 + lengths.std())],
        np.log(0.01 + share),
        [np.log(len(counts)) - np.log(n)],
        np.log(0.01 + repeats),
        [np.log(n / len(lines)), np.log(len(np.unique(line_hashes)) / len(lines))],
    ])


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``statistics`` of every text, in the order of ``STATISTICS``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([describe(t) for t in texts(batch.column(1))]).reshape(-1)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(rows, pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(each, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Normal:
    """A class: its mean and the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray, share: float) -> Normal:
        factor = np.linalg.cholesky(covariance)
        return Normal(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.offset - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1)


@dataclass(frozen=True)
class QualityModel:
    """``centre`` and ``scale`` bring the statistics to a common size."""

    centre: np.ndarray
    scale: np.ndarray
    poor: Normal | None
    good: Normal | None

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if self.poor is None or self.good is None:
            return np.full(len(statistics), 0.5 if self.poor is self.good else float(self.poor is None))
        x = (statistics - self.centre) / self.scale
        return 1 / (1 + np.exp(np.clip(self.poor.log_density(x) - self.good.log_density(x), -700, 700)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QualityModel:
    """The model from each class's number of texts, sums of statistics and sums of their products."""
    size = sums.shape[1]
    if not counts.all():
        return QualityModel(np.zeros(size), np.ones(size), *(Normal(np.zeros(size), np.eye(size), 0.0) if n else None for n in counts))
    means = sums / counts[:, None]
    within = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    common = within.sum(0) / counts.sum()
    centre, scale = sums.sum(0) / counts.sum(), np.sqrt(np.maximum(np.diag(common), 1e-6))
    unit = scale[:, None] * scale
    classes = []
    for n, mean, own in zip(counts, means, within):
        # The common covariance counts as some more examples, so a small class leans on it.
        trust = (1 - TOWARDS_COMMON) * n / (n + size)
        covariance = (trust * own / n + (1 - trust) * common) / unit
        covariance = (1 - TOWARDS_VARIANCES) * covariance + TOWARDS_VARIANCES * np.diag(np.diag(covariance)) + 1e-4 * np.eye(size)
        classes.append(Normal.of((mean - centre) / scale, covariance, n / counts.sum()))
    return QualityModel(centre, scale, *classes)


def train(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", good: str = "quality") -> QualityModel:
    """Fit on all documents that ``labels`` calls good (1) or poor (0)."""
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, y = batch.column(0).flatten().to_numpy().reshape(-1, size), batch.column(1).to_numpy()
            for k in range(2):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(total))], ["label", "total"])

    wanted = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(good).cast("int").alias("label")).where("label IN (0, 1)")
    parts = statistics.join(wanted, "doc_id").select("statistics", "label").mapInArrow(add_up, "label int, total array<double>")
    rows = parts.select("label", F.posexplode("total")).groupBy("label", "pos").agg(F.sum("col").alias("total")).collect()
    total = np.zeros((2, 1 + size + size * size))
    for row in rows:
        total[row.label, row.pos] = row.total
    return fit(total[:, 0], total[:, 1 : 1 + size], total[:, 1 + size :].reshape(2, size, size))


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every described text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x), pa.float64())], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(each, "doc_id long, score double")
