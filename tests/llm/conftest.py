from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: prose, copies, edited copies, shared lines and passages, and odd texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("aeiourstlnm", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ".", "\n"]) for _ in range(n))

    passage, line = prose(80), "This  line stands in MANY documents"
    out = []
    for i in range(60):
        t = prose(rng.choice([3, 30, 120, 300]))
        if i % 4 == 0:
            t = f"{t} {passage} {prose(20)}"
        if i % 5 == 0:
            t = f"{t}\n  {line.lower() if i % 2 else line}\t\n{prose(5)}"
        out.append(t)
    for i in range(0, 30, 3):
        out.append(out[i].replace(" ", "  \t"))
        w = out[i + 1].split(" ")
        w[len(w) // 2] = "changed"
        out.append(" ".join(w))
    out += [None, "", " \n ", "x", "one two", "É É ß　漢字", "\n".join([line] * 3), "a " * 300, "a " * 310, passage, "word" * 5000, prose(4000)]
    ids = rng.sample(range(10_000), len(out))
    return list(zip(ids, out))


@pytest.fixture(scope="session")
def documents(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(5).cache()
