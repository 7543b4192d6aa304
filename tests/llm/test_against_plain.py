"""Every operator with an exact result, against the same result worked out plainly."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rolebook.llm import exact_dedup, jobs, katz, line_dedup, near_dedup, repeated_passages, token_counts
from tests.llm import plain


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _digest(df):
    return df.withColumn("text", F.sha2("text", 256)).collect()


@pytest.fixture(scope="session")
def small_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    return docs, [tuple(r) for r in docs.collect()]


@pytest.fixture(params=["made", "stored"])
def corpus(request, documents, texts):
    return (documents, texts) if request.param == "made" else request.getfixturevalue("small_table")


def test_exact_copies(spark, corpus):
    docs, rows = corpus
    index = exact_dedup.new_index(spark)
    got = exact_dedup.mark_copies(docs, index).collect()
    index.close()
    assert _sorted(got) == _sorted(plain.exact_copies(rows))


def test_repeated_lines(corpus):
    docs, rows = corpus
    assert _sorted(_digest(line_dedup.drop_repeated_lines(docs))) == _sorted(plain.repeated_lines(rows))


@pytest.mark.parametrize("size", [50, 7])
def test_repeated_passages(corpus, size):
    docs, rows = corpus
    assert _sorted(_digest(repeated_passages.remove_repeated_passages(docs, size))) == _sorted(plain.repeated_passages(rows, size))


def test_near_duplicate_classes(corpus):
    docs, rows = corpus
    assert _sorted(near_dedup.near_duplicates(docs).collect()) == _sorted(plain.near_duplicate_classes(rows))


def test_token_counts(corpus):
    from tokenizers import Tokenizer

    docs, rows = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)

    def count(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    text = dict(rows)
    got = token_counts.count_tokens(docs, path, 40).collect()
    assert len(got) == len(rows)
    for r in got:
        t = text[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(t.encode()), count(t), count(t) > 40)
        assert count(t[: r.fit_chars]) <= 40
        assert all(count(t[:i]) > 40 for i in range(r.fit_chars + 1, min(len(t), r.fit_chars + 30) + 1))


def test_token_counts_of_a_long_text_without_spaces(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(6)
    text = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(100_000))  # made up, not real prose

    def count(chars):
        return len(tokenizer.encode(text[:chars], add_special_tokens=False).ids)

    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = token_counts.count_tokens(docs, path, 512).first()
    assert (got.n_bytes, got.n_tokens, got.over_limit) == (300_000, count(100_000), True)
    assert got.fit_chars == max(i for i in range(600) if count(i) <= 512)
    stored = token_counts.prefix_counts(docs, path).first().prefix_tokens
    assert len(stored) == 100_001
    assert all(stored[i] == count(i) for i in [*range(300), 5_000, 99_999, 100_000])


def test_token_counts_of_every_prefix():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    rng = random.Random(8)
    parts = ["'re", "'ll", "'", "s", "a", "the", "ing", " ", "  ", "\n", "\u3000", "é", "漢", "\u088f", "<|endoftext|>", "<|", "end", "12", "--", "😀"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.at_prefixes(text).tolist() == want
        ((_, counts),) = counter.at_words([text])
        assert counts[-1] == want[-1]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_katz_scores(corpus, order):
    docs, rows = corpus
    model = plain.Katz([t for i, t in rows if not plain.held_out(i, 5)], katz.discounts, katz.TRUSTED, order)
    text = dict(rows)
    got = katz.score_documents(docs, jobs.held_out("doc_id", 5), order=order).collect()
    assert len(got) == len(rows)
    for r in got:
        want = model.score(text[r.doc_id])
        assert r.held_out == plain.held_out(r.doc_id, 5)
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[:3]
        assert r.base_score == pytest.approx(want[3]) and r.score == pytest.approx(want[4])


def test_katz_probabilities_sum_to_one(texts):
    model = plain.Katz([t for _, t in texts[:40]], katz.discounts, katz.TRUSTED)
    pairs = [h for h in model.after if len(h) == 2]
    for history in [("<begin>", "<begin>"), *pairs[:20], (pairs[5][1], "never seen"), ("never seen", pairs[5][1])]:
        total = sum(model.probability(history, w) for w in [*model.single, "never seen"])
        assert total == pytest.approx(1)


def test_katz_on_an_empty_table_and_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    empty = spark.createDataFrame([], schema)
    assert katz.score_documents(empty, jobs.held_out("doc_id", 5)).count() == 0
    odd = spark.createDataFrame([(None, "a b", "x"), (None, "a b", "x"), (3, None, None), (3, "", None)], schema)
    got = katz.score_documents(odd, jobs.held_out("doc_id", 5)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 3), (0, 3), (3, 1), (3, 1)]
    assert all(r.score < 0 for r in got)
