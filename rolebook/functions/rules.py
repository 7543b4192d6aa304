"""Constraint rules of the stored model as Spark column expressions.

A rule is a boolean column that is true when a value *violates* it.  Except
for ``not_null``, rules pass on null, as SQL ``CHECK`` constraints do, so every
predicate is wrapped as ``not coalesce(ok, true)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolebook import schema

# Anchored form of the email pattern.  Java's '$' would also match before a
# final newline, so the end is anchored with '\z'.
EMAIL_REGEX = "^" + schema.EMAIL_PATTERN + r"\z"


def _violates(ok: Column) -> Column:
    return ~F.coalesce(ok, F.lit(True))


def is_null(c: str | Column) -> Column:
    return F.col(c).isNull() if isinstance(c, str) else c.isNull()


def bad_email(c: str | Column = "email") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return _violates(col.rlike(EMAIL_REGEX))


def outside(c: str | Column, allowed: Iterable[str]) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return _violates(col.isin(list(allowed)))


def too_long(c: str | Column, limit: int) -> Column:
    """Longer than ``limit`` code points once trailing spaces (U+0020) are cut."""
    col = F.col(c) if isinstance(c, str) else c
    return _violates(F.length(F.rtrim(col)) <= limit)


def below(c: str | Column, low, *, inclusive: bool = True) -> Column:
    """Violates a lower bound: ``c >= low`` (inclusive) or ``c > low``."""
    col = F.col(c) if isinstance(c, str) else c
    return _violates(col >= low if inclusive else col > low)


def after_date(c: str | Column, now: Column) -> Column:
    """A date later than the date of ``now``."""
    col = F.col(c) if isinstance(c, str) else c
    return _violates(col <= F.to_date(now))


def any_of(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose violation column is true, else null."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in rules], F.lit(None).cast("string"))


def length_violation(table: str, extra: dict[str, int] | None = None) -> Column:
    limits = dict(schema.LENGTH_LIMITS[table])
    if extra:
        limits.update(extra)
    return any_of([too_long(c, n) for c, n in limits.items()])


def person_row_rules() -> list[tuple[str, Column]]:
    """Row-local checks of a person record, in the order they are reported."""
    return [
        ("not_null", any_of([is_null(c) for c in ("name", "email", "person_type")])),
        ("domain", outside("person_type", schema.PERSON_TYPES)),
        ("email_format", bad_email("email")),
        ("length", length_violation("person")),
    ]


def timestamp_ntz(value: str) -> Column:
    """A timestamp without time zone, independent of the session time zone."""
    return F.lit(value).cast("timestamp_ntz")
