"""The operators' results worked out one document at a time, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WHITE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return [w for w in WHITE.split(text or "") if w]


def held_out(doc_id, parts: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == 1


def exact_copies(docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[WHITE.sub(" ", t or "")].append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, sha(text)) for i in ids]
    return out


def repeated_lines(docs, min_docs=3, min_chars=20):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    held = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            if len(key(line)) >= min_chars:
                held[key(line)].add(i)
    last = {k: max(ids) for k, ids in held.items() if len(ids) >= min_docs}
    out = []
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if last.get(key(x), i) == i]
        out.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def repeated_passages(docs, size=50):
    first = {}
    for i, t in docs:
        w = words(t)
        for p in range(len(w) - size + 1):
            k = tuple(w[p : p + size])
            first[k] = min(first.get(k, i), i)
    out = []
    for i, t in docs:
        w = words(t)
        gone = set()
        for p in range(len(w) - size + 1):
            if first[tuple(w[p : p + size])] < i:
                gone.update(range(p, p + size))
        out.append((i, len(w), len(gone), sha(" ".join(x for p, x in enumerate(w) if p not in gone))))
    return out


def shingles(text, size=5) -> Counter:
    w = words(text)
    size = min(size, max(1, len(w)))
    return Counter(tuple(w[p : p + size]) for p in range(len(w) - size + 1))


def similarity(x: Counter, y: Counter) -> float:
    return sum((x & y).values()) / sum((x | y).values())


def near_duplicate_classes(docs, threshold=0.8):
    known = [(i, shingles(t)) for i, t in docs]
    parent = list(range(len(known)))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a in range(len(known)):
        for b in range(a):
            x, y = known[a][1], known[b][1]
            if x == y or x and y and similarity(x, y) >= threshold:
                parent[root(a)] = root(b)
    names = {}
    for a, (i, _) in enumerate(known):
        names[root(a)] = min(names.get(root(a), i), i)
    return [(i, names[root(a)]) for a, (i, _) in enumerate(known)]


class Katz:
    """A model of ``order`` words from dictionaries, with the library's discounts given."""

    def __init__(self, texts, discounts, trusted, order=3):
        self.count, self.after, self.order, self.trusted = Counter(), defaultdict(set), order, trusted
        self.single = Counter()
        for t in texts:
            w = self.tokens(t)
            self.single.update(w)
            for h, x in self.places(w):
                for k in range(1, order):
                    self.count[h[-k:], x] += 1
                    self.after[h[-k:]].add(x)
        self.n, self.v = sum(self.single.values()), len(self.single)
        self.factor = {}
        for k in range(1, order):
            counts = Counter(c for (h, _), c in self.count.items() if len(h) == k)
            self.factor[k] = discounts([counts[r] for r in range(1, trusted + 2)])

    @staticmethod
    def tokens(text):
        return [*words((text or "").translate(LOWER)), "<end>"]

    def places(self, w):
        """Every token with the words before it."""
        padded = ["<begin>"] * (self.order - 1) + w
        return [(tuple(padded[i : i + self.order - 1]), x) for i, x in enumerate(w)]

    def alone(self, w):
        return (self.single[w] + 0.5) / (self.n + 0.5 * (self.v + 1))

    def probability(self, h, w):
        if not h:
            return self.alone(w)
        seen = {x: self.count[h, x] for x in self.after.get(h, ())}
        if not seen:
            return self.probability(h[1:], w)
        kept = {x: c * self.factor[len(h)][min(c, self.trusted + 1)] for x, c in seen.items()}
        total = sum(seen.values())
        total += total - sum(kept.values()) <= 1e-9 * total
        if w in seen:
            return kept[w] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(self.probability(h[1:], x) for x in seen)) * self.probability(h[1:], w)

    def score(self, text):
        w = self.tokens(text)
        return len(w), sum(self.single[x] > 0 for x in w), self.n, sum(math.log10(self.alone(x)) for x in w), sum(math.log10(self.probability(h, x)) for h, x in self.places(w))
