"""Document weights that bring a corpus to a wanted mix of domains.

A document can belong to several domains in part, so a classifier fitted on
labelled rows first gives each document a share in every domain.  The expected
tokens of a domain are the sum, over documents, of tokens times share times
rate.  The rates, how often a document is to be drawn, start at 1 and must not be
negative; projected gradient steps bring the expected tokens to the targets in
least squares.  Each step sums one number for each domain over all documents, and
the driver sees those sums only.

Documents without text hold no tokens and share the average document's domains.
Labels that are null are never learned from.  Repeated rows get equal rates.  With
no labelled row there is one domain for all.  An empty table gives an empty result.
Other columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import texts
from rolebook.llm.features import BITS, Rows, sample_rows, word_buckets
from rolebook.llm.steps import stored

#: Most labelled documents that the domain classifier is fitted on.
MAX_LABELLED = 8_000


@dataclass(frozen=True)
class DomainModel:
    domains: list[str]
    columns: np.ndarray
    weights: np.ndarray  # column by domain
    bias: np.ndarray

    def shares(self, words: np.ndarray) -> np.ndarray:
        """The text's share in each domain."""
        at = np.searchsorted(self.columns, words)
        at = at[self.columns[np.minimum(at, len(self.columns) - 1)] == words] if len(self.columns) else at[:0]
        logits = self.bias + (self.weights[at].sum(0) / len(words) if len(at) else 0)
        e = np.exp(logits - logits.max())
        return e / e.sum()


def fit_domains(words: list[np.ndarray], labels: list[str], steps: int = 150, rate: float = 2.0) -> DomainModel:
    """Softmax regression on the frequency of each word bucket."""
    domains = sorted(set(labels)) or ["all"]
    if len(domains) == 1:
        return DomainModel(domains, np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(1))
    rows = Rows(words, share=True)
    columns = np.flatnonzero(np.bincount(rows.column, minlength=1 << BITS) >= max(3, rows.n // 500))
    rows.only(columns)
    wanted = np.array([[x == d for d in domains] for x in labels], float)
    weights, bias = np.zeros((len(columns), len(domains))), np.log(wanted.mean(0))
    square = np.full(weights.shape, 1e-12)
    for _ in range(steps):
        z = bias + np.stack([rows.times(weights[:, d]) for d in range(len(domains))], 1)
        p = np.exp(z - z.max(1, keepdims=True))
        errors = (p / p.sum(1, keepdims=True) - wanted) / rows.n
        g = np.stack([rows.back(errors[:, d], len(columns)) for d in range(len(domains))], 1)
        square += g * g
        weights -= rate * g / np.sqrt(square)
    return DomainModel(domains, columns, weights, bias)


def train_domains(docs: DataFrame, label: str, id_column: str = "doc_id", text: str = "text") -> DomainModel:
    """Fit on at most ``MAX_LABELLED`` rows that have a label, chosen by a hash of their id."""
    labelled = docs.where(F.col(label).isNotNull()).select(F.col(id_column).alias("sample_id"), F.col(label).cast("string").alias("part"))
    ids = labelled.dropDuplicates(["sample_id"]).orderBy(F.xxhash64("sample_id"), "sample_id").limit(MAX_LABELLED)
    words, labels = sample_rows(docs, ids, id_column, text, "part")
    return fit_domains(words, labels)


def _rates(shares: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after all steps so far, each clipped at zero."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(0, rates - shares @ step)
    return rates


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, targets: np.ndarray, most_steps: int = 60, tolerance: float = 1e-4) -> tuple[np.ndarray, float]:
    """The gradient steps after which the tokens by domain meet ``targets``, and the gap that is left.

    ``members`` has ``n_tokens`` and ``shares``.  Steps are scaled by the inverse of
    the domains' token overlap, taken anew over the documents whose rate is above
    zero, so a mix that needs no clipping takes one step and others a few.
    """
    width = len(targets)

    def sums(of) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total = of(np.asarray(batch.column(0), float), _matrix(batch.column(1), width)).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, pa.float64())], ["k", "v"])

        rows = members.select("n_tokens", "shares").mapInArrow(partial, "k int, v double").groupBy("k").agg(F.sum("v")).collect()
        return np.array([v for _, v in sorted(map(tuple, rows))] or [0.0])

    def now(n: np.ndarray, shares: np.ndarray, steps: np.ndarray) -> np.ndarray:
        rates = _rates(shares, steps)
        # Documents at zero hardly count: they do not follow a step down.
        weight = n * np.where(rates > 0, 1, 1e-3)
        return np.vstack([(n * rates) @ shares, (shares * weight[:, None]).T @ shares])

    steps = np.zeros((0, width))
    while True:
        held, *overlap = np.resize(sums(lambda n, s, steps=steps: now(n, s, steps)), (width + 1, width))
        gap = float(np.abs(held - targets).max() / max(targets.sum(), 1))
        if gap <= tolerance or len(steps) == most_steps or np.sum(overlap) <= 0:
            return steps, gap
        steps = np.vstack([steps, np.linalg.pinv(np.array(overlap), rcond=1e-9) @ (held - targets)])


def weigh_documents(
    docs: DataFrame, label: str, mix: dict[str, float] | None = None, tokens: int | None = None, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document ``doc_id, n_tokens, domain, shares, rate, gap``, one row for each row of ``docs``.

    ``mix`` gives each domain's part of the tokens (equal parts by default; domains
    it leaves out get none) and ``tokens`` the wanted total (the present one).
    Tokens are words here.  ``domain`` is the one with the largest share.  ``gap`` is the same
    in all rows: how far the domain that is worst off stays from its target, as a part of all
    tokens.  It is over 0.0001 only where no rates reach the mix, or none were found in 60 steps.
    """
    model = train_domains(docs, label, id_column, text)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_buckets(t) for t in texts(batch.column(1))]
            shares = [model.shares(w) for w in words]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array([model.domains[int(s.argmax())] for s in shares], pa.string()),
                    pa.array([s.tolist() for s in shares], pa.list_(pa.float64())),
                ],
                ["doc_id", "n_tokens", "domain", "shares"],
            )

    schema = "doc_id long, n_tokens long, domain string, shares array<double>"
    members = stored(docs.select(F.col(id_column).cast("long"), text).mapInArrow(assign, schema), "domain-shares")
    total = tokens if tokens is not None else members.agg(F.sum("n_tokens")).first()[0] or 0
    parts = np.array([(mix or dict.fromkeys(model.domains, 1.0)).get(d, 0.0) for d in model.domains])
    steps, gap = fit_rates(members, total * parts / max(parts.sum(), 1e-12))

    @F.pandas_udf("double")
    def rate(shares: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(shares), steps) if len(shares) else np.zeros(0))

    return members.withColumns({"rate": rate("shares"), "gap": F.lit(gap)})
