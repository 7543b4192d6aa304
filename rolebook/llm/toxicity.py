"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few corpora have trustworthy examples of clean text, so the classifier learns
from positive and unlabelled documents only.  The risk of a linear model over
hashed words is estimated as

    prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)])

where the second part corrects for the toxic documents hidden among the
unlabelled ones, and is kept non-negative: while it is below zero, steps undo
the overfit instead of deepening it.  Training runs in numpy on a bounded
sample; scoring runs over all documents where they lie, without a shuffle.

Null and empty texts get the score of a text without words.  Repeated rows get
equal scores.  Without a single confirmed toxic example every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import texts
from rolebook.llm.features import BITS, Rows, sample_rows, word_buckets

#: Most toxic and most unlabelled documents that a model is fitted on.
MAX_TOXIC, MAX_UNLABELLED = 4_000, 12_000
#: A word is used if toxic documents hold it this many times as often as all do, or 0.6 of
#: the most that is possible where toxic text is common.
LIFT = 6


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """A weight for every bucket."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.buckets] = self.weights
        return table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.1, sparsity: float = 3e-5) -> ToxicityModel:
    """Minimise the non-negative risk over word buckets; ``prior`` is the share of toxic text."""
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -40.0)
    p, u = Rows(toxic), Rows(unlabelled)
    # Only words that toxic text favours can tell it from other text; a word in
    # one toxic document alone says nothing about others.
    seen, usual = (np.bincount(x.column, minlength=1 << BITS) for x in (p, u))
    columns = np.flatnonzero((seen >= 2) & (seen / p.n > min(LIFT, 0.6 / prior) * usual / u.n))
    p.only(columns)
    u.only(columns)
    size = len(columns)
    w, b = np.zeros(size), float(np.log(prior / (1 - prior)))
    mean, square, mean_b, square_b = np.zeros(size), np.zeros(size), 0.0, 0.0
    for t in range(1, steps + 1):
        zp, zu = p.times(w) + b, u.times(w) + b
        sp, su = _sigmoid(zp), _sigmoid(zu)
        corrected = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        if corrected >= 0:
            gp, gu = prior * ((sp - 1) - sp) / p.n, su / u.n
        else:
            gp, gu = prior * sp / p.n, -su / u.n
        g, gb = p.back(gp, size) + u.back(gu, size), gp.sum() + gu.sum()
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        mean_b, square_b = 0.9 * mean_b + 0.1 * gb, 0.999 * square_b + 0.001 * gb * gb
        scale = np.sqrt(square / (1 - 0.999**t)) + 1e-8
        w -= rate * mean / (1 - 0.9**t) / scale
        w = np.sign(w) * np.maximum(0, np.abs(w) - rate * sparsity / scale)
        b -= rate * mean_b / (1 - 0.9**t) / (np.sqrt(square_b / (1 - 0.999**t)) + 1e-8)
    return ToxicityModel(columns, w, b)


def train(
    docs: DataFrame, labels: DataFrame, usable: Column, prior: float | None = None, id_column: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> ToxicityModel:
    """Fit on documents for whose id ``usable`` (over a column ``sample_id``) holds.

    ``prior`` defaults to the share of toxic rows among the usable labels.
    """
    labels = labels.select(F.col(id_column).alias("sample_id"), F.col(toxic).alias("toxic")).where(usable)
    order = [F.xxhash64("sample_id"), F.col("sample_id")]
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-4), 0.5)
    confirmed = labels.where("toxic = 1").select("sample_id").distinct().orderBy(*order).limit(MAX_TOXIC)
    other = docs.select(F.col(id_column).alias("sample_id")).where(usable).distinct().orderBy(*order).limit(MAX_UNLABELLED)
    ids = confirmed.withColumn("part", F.lit("toxic")).unionByName(other.withColumn("part", F.lit("unlabelled")))
    words, parts = sample_rows(docs, ids, id_column, text, "part")
    return fit([w for w, x in zip(words, parts) if x == "toxic"], [w for w, x in zip(words, parts) if x != "toxic"], prior)


def with_score(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` and the ``score``, from 0 to 1."""
    table = docs.sparkSession.sparkContext.broadcast(model.table())  # 4 MB at any size of corpus
    bias = model.bias

    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        weights = table.value
        sums = [weights[np.unique(word_buckets(t))].sum() for t in texts(pa.array(values, pa.string(), from_pandas=True))]
        return pd.Series(_sigmoid(np.array(sums, np.float64) + bias))

    return docs.withColumn(score, scored(F.col(text)))
