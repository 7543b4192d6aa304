"""Operators without an exact plain result: planted cases, held-out accuracy, reached targets."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rolebook.llm import decontamination, mixing, near_dedup, revisits, toxicity


def _prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("", "n", "r", "st")]


def test_benchmark_passages(spark):
    rng = random.Random(1)
    items = [(i, _prose(rng, WORDS, 30)) for i in range(5)] + [(8, None), (9, ""), (None, _prose(rng, WORDS, 20))]
    edited = items[1][1].split()
    edited[0] = "changed"
    docs = [(1, f"{_prose(rng, WORDS, 50)} {items[0][1]} {_prose(rng, WORDS, 50)}"), (2, " ".join(edited)), (3, _prose(rng, WORDS, 200)), (4, None), (5, ""), (6, items[-1][1])]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert sorted(((r.doc_id, r.item_id, r.first_word, r.end_word) for r in found), key=str) == [(1, 0, 50, 80), (2, 1, 0, 30), (6, None, 0, 20)]
    assert sorted(r.doc_id for r in decontamination.without_passages(docs, items).collect()) == [3, 4, 5]


def test_texts_that_are_a_cut_off_item(spark):
    item = _prose(random.Random(4), WORDS, 59).split()
    docs = spark.createDataFrame([(n, " ".join(item[:n])) for n in (40, 47, 48, 50, 59)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in decontamination.find_passages(docs, items).collect()}
    assert found == pytest.approx({48: 44 / 55, 50: 46 / 55, 59: 1})
    assert sorted(r.doc_id for r in decontamination.without_passages(docs, items).collect()) == [40, 47]


def test_one_of_each_with_null_and_repeated_ids(spark):
    rng = random.Random(5)
    a, b, c, d, e = (_prose(rng, WORDS, 100) for _ in range(5))
    rows = [(1, a), (None, f" {a}"), (None, b), (None, f"{b} more"), (2, c), (3, f"{c} more"), (3, d), (3, e), (3, e)]
    kept = near_dedup.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5
    assert {(r.doc_id, r.text.removesuffix(" more")) for r in kept} == {(1, a), (None, b), (2, c), (3, d), (3, e)}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        rows.append((i, _prose(rng, WORDS, 60) + (" " + rng.choice(["zzblorp", "zzgrunk"]) if toxic else ""), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("toxic IS NOT NULL"), F.col("sample_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in toxicity.with_score(docs, model).collect()}
    held = [(scores[i] >= 0.7) == bool(t) for i, _, t in rows if i % 3 == 1]
    assert sum(held) / len(held) > 0.97
    assert scores[900] == scores[901] < 0.7


def test_weights_meet_the_targets(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng, WORDS[:70] if i % 4 else WORDS[90:], 40), "a" if i % 4 else "b") for i in range(200)] + [(900, None, None)]
    got = mixing.weigh_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang").collect()
    assert len(got) == len(rows) and min(r.rate for r in got) >= 0
    tokens = [sum(r.n_tokens * r.rate * r.shares[d] for r in got) for d in range(2)]
    assert tokens == pytest.approx([4000, 4000], rel=0.01)
    assert {r.gap < 1e-4 for r in got} == {True}


def test_weights_that_stop_at_zero_and_mixes_out_of_reach(spark):
    def members(rows):
        return spark.createDataFrame(rows, "n_tokens long, shares array<double>")

    # Without a limit, documents of the second domain would get a rate below zero.
    shares = [[1.0, 0.0], [0.9, 0.1], [0.1, 0.9]]
    steps, gap = mixing.fit_rates(members([(100, s) for s in shares * 5]), np.array([1600.0, 60.0]))
    assert gap <= 1e-4 and len(steps) > 1
    rates = mixing._rates(np.array(shares), steps)
    assert rates.min() == 0 and 500 * rates @ np.array(shares) == pytest.approx([1600, 60], abs=1)
    # No document lies in the second domain alone, so it cannot have all tokens.
    _, gap = mixing.fit_rates(members([(100, [0.5, 0.5])] * 5), np.array([0.0, 600.0]))
    assert gap > 0.3


def test_revisits(spark):
    def at(hour):
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)

    rows = [
        (1, "http://www.Site.example/a/", at(0), 200, {"ETag": '"x"', "Content-Type": "text/html"}, "old"),
        (2, "https://site.example/a#top", at(30), 200, {"ETag": '"y"'}, "new"),
        (3, "https://site.example/a", at(20), 304, {"etag": 'W/"x"', "Content-Type": "no", "Server": "s"}, None),
        (4, "https://site.example/a", at(40), 304, {"etag": '"x"'}, None),
        (5, "https://site.example/b", at(40), 304, None, None),
        (6, None, at(40), 304, {}, None),
        (7, "https://site.example/c", at(1), 200, {}, "c"),
        (7, "https://site.example/c", at(1), 200, {}, "c"),
        (8, "https://site.example/c", at(2), 304, {"x": "8"}, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, content string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.source_id, r.outcome, r.content) for k, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (None, "no_source", None), 6: (None, "no_source", None), 8: (7, "resolved", "c")
    }
    assert got[3].headers == {"etag": 'W/"x"', "content-type": "text/html", "server": "s"}


def test_revisits_without_id_and_repeated_captures(spark):
    t = dt.datetime(2025, 1, 1)
    page = "https://site.example/a"
    rows = [(1, page, t, 200, {}, "text")] * 3 + [(None, page, t, 200, {}, "unnamed")]
    rows += [(None, page, t + dt.timedelta(days=2), 304, {"x": v}, None) for v in "ab"] + [(5, page, t + dt.timedelta(days=3), 304, None, None)] * 2
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, content string")
    got = sorted((str(r.record_id), r.source_id, r.content, r.headers.get("x", "")) for r in revisits.resolve_revisits(captures).collect())
    assert got == [("5", 1, "text", ""), ("5", 1, "text", ""), ("None", 1, "text", "a"), ("None", 1, "text", "b")]
    assert revisits.resolve_revisits(captures.limit(0)).collect() == []
