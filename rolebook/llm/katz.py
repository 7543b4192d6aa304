"""Log probabilities of texts under a Katz backoff model of word triples, or longer.

A word seen after its two predecessors in training has its Good-Turing discounted
relative frequency.  Any other word falls back to its probability after one predecessor,
times a backoff weight that hands out exactly what the discounts left over, and from there
to its single-word probability.  So the probabilities after any words sum to one.

The model never travels whole.  Documents are packed into blocks of about
``BLOCK_TOKENS`` tokens.  Each block sends its distinct words and pairs, with its own
training counts, to the partition of the table that they belong to.  There the counts of
all blocks are added, stored, and returned to every block that asked.  Longer n-grams
follow, one length at a time.  An n-gram can only occur in other blocks if both n-grams
inside it do, so the block knows the counts of most long ones by itself and asks for the
rest.  Backoff weights are made in the same way, by exchanges keyed by the preceding words.
An n-gram that occurs everywhere costs one entry per block, and no step needs more memory
for more text.  A message from a block to a partition holds at least one n-gram, so there
are never more messages than n-grams in the blocks.

Letters A to Z are lower-cased, words are runs of characters other than space, tab to
carriage return, and every text ends with an end token; a null text is its end token
alone.  Words never seen in training share the probability of one extra word.  Rows
that repeat are scored, and learned from, as often as they occur.  An empty table gives
an empty result.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolebook.llm.arrays import LOWER, U64, mix, texts, word_hashes
from rolebook.llm.steps import stored, tables_for_now

BLOCK_TOKENS = 1_500_000
#: Counts above this are taken as they are, without a discount.
TRUSTED = 5
END, BEGIN = U64(0xE4D), U64(0xBE61)
_BLOCK = "block long, doc_ids array<long>, trains binary, lengths binary, tokens binary, words binary, n_tokens long"


def _packed(x: np.ndarray) -> bytes:
    """The length and the compressed values, all first bytes before all second bytes and so on."""
    planes = np.ascontiguousarray(x).view(np.uint8).reshape(len(x), -1).T
    return len(x).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind, width: int = 1) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize * width
    if not n:
        return np.zeros((0, width) if width > 1 else 0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(size, n).T).view(kind)
    return values if width > 1 else values[:, 0]


def _packed_sorted(x: np.ndarray) -> bytes:
    return _packed(np.diff(x, prepend=U64(0)))


def _unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, U64), dtype=U64)


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of tokens, numbered within the block."""
    number = TaskContext.get().partitionId() << 32
    ids, trains, parts, held = [], [], [], 0

    def block() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        lengths = np.array([len(p) for p in parts], np.int32)
        row = [number, ids, _packed(np.array(trains, bool)), _packed(lengths), _packed(tokens.astype(np.int32)), _packed_sorted(words), held]
        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], ["block", "doc_ids", "trains", "lengths", "tokens", "words", "n_tokens"])

    for batch in batches:
        for doc_id, train, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts(batch.column(2))):
            ids.append(doc_id)
            trains.append(train)
            parts.append(np.append(word_hashes(LOWER[text]), END))
            held += len(parts[-1])
            if held >= BLOCK_TOKENS:
                yield block()
                ids, trains, parts, held = [], [], [], 0
                number += 1
    if parts:
        yield block()


def _numbered(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number among the distinct ones, and a place where each distinct one stands."""
    bits = len(values).bit_length()
    if bound.bit_length() + bits < 64:  # value and place sort much faster as one number
        both = np.sort(values << bits | np.arange(len(values)))
        ordered, place = both >> bits, both & ((1 << bits) - 1)
    else:
        place = np.argsort(values, kind="stable")
        ordered = values[place]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    number = np.empty(len(values), np.int32)
    number[place] = np.cumsum(new) - 1
    return number, place[new]


@dataclass
class Grams:
    """The distinct n-grams of one length in a block."""

    hashes: np.ndarray
    #: The n-gram that ends at each token.
    of: np.ndarray
    #: The words before the last one, as a shorter n-gram; the number of those at the start of a text.
    history: np.ndarray | None = None
    #: The n-gram without its first word, as a shorter n-gram.
    lower: np.ndarray | None = None

    def histories(self) -> np.ndarray:
        """What the n-grams that are one word longer can follow."""
        return np.append(self.hashes, BEGIN)


class Block:
    """The tokens of some documents with their distinct n-grams of up to ``order`` words."""

    def __init__(self, trains: np.ndarray, lengths: np.ndarray, tokens: np.ndarray, words: np.ndarray, order: int):
        self.trains, self.lengths, self.tokens = trains, lengths, tokens
        self.starts = np.cumsum(lengths) - lengths
        self.grams = [Grams(words, tokens)]
        for _ in range(1, order):
            short = self.grams[-1]
            before = np.empty(len(tokens), np.int32)
            before[1:] = short.of[:-1]
            before[self.starts] = len(short.hashes)
            of, place = _numbered(before.astype(np.int64) * len(words) + tokens, (len(short.hashes) + 1) * len(words))
            hashes = mix(short.histories()[before[place]] * U64(0x9E3779B97F4A7C15) + words[tokens[place]])
            self.grams.append(Grams(hashes, of, before[place], short.of[place]))

    @classmethod
    def read(cls, row: dict, order: int) -> Block:
        return cls(_unpacked(row["trains"], bool), _unpacked(row["lengths"], np.int32), _unpacked(row["tokens"], np.int32), _unpacked_sorted(row["words"]), order)

    def counts(self) -> list[np.ndarray]:
        """Occurrences of each n-gram in the block's training texts, by length."""
        learned = np.repeat(self.trains, self.lengths).astype(float)
        return [np.bincount(g.of, learned, len(g.hashes)).astype(np.int64) for g in self.grams]


_ASKED = "part int, block long, keys binary, values binary"
_ANSWERED = "block long, part int, totals binary, stats array<double>"


def _ask(block: int, keys: np.ndarray, values: np.ndarray, bits: int, stats: np.ndarray | None = None) -> pa.RecordBatch:
    """A row per part of the table: the block's keys in it, in order, and their values.

    ``stats`` go to any part, in a row without keys, and are added to its own.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=U64) << U64(64 - bits)) if bits else []
    parts = [(i, _packed_sorted(k), _packed(v)) for i, (k, v) in enumerate(zip(np.split(keys, cuts), np.split(values, cuts))) if len(k)]
    if stats is not None:
        parts.append((block % (1 << bits), None, _packed(stats)))
    part, keys, values = zip(*parts) if parts else ([], [], [])
    columns = [pa.array(part, pa.int32()), pa.array([block] * len(parts), pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["part", "block", "keys", "values"])


def _answer(block, part, totals, stats) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((block, part, totals, stats), kinds)], ["block", "part", "totals", "stats"])


def _exchange(asked: DataFrame, bits: int, width: int, kind: type, finish: Callable) -> DataFrame:
    """Add up the ``width`` values of each key, sent as ``kind``, over all blocks and answer every block.

    The table is cut into ``2^bits`` parts by the keys' first bits.  ``finish`` takes the
    distinct keys, their sums, and for all entries in key order the number of their key and
    their own values.  An answer holds, for one block and part, what ``finish`` returns for
    each key asked for, in key order.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held += zip(*(batch.column(i).to_pylist() for i in range(4)))
        for message in held:
            if message[2] is None:
                yield _answer(None, None, None, _unpacked(message[3], np.float64))
        held = [message for message in held if message[2] is not None]
        if not held:
            return
        held.sort(key=lambda message: message[:2])
        names = [message[:2] for message in held]
        keys = [_unpacked_sorted(message[2]) for message in held]
        ends = np.cumsum([len(k) for k in keys])
        key, values = np.concatenate(keys), np.concatenate([_unpacked(message[3], kind, width).reshape(-1, width) for message in held])
        held.clear()
        order = np.argsort(key, kind="stable")  # merges the messages, which are in order already
        key, values = key[order], values[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        found, stats = finish(key[new], np.add.reduceat(values, np.flatnonzero(new), 0, np.float64), np.cumsum(new) - 1, values)
        totals = np.empty_like(found)
        totals[order] = found
        for (part, block), mine in zip(names, np.split(totals, ends[:-1])):
            yield _answer(block, part, _packed(mine), None)
        if stats is not None:
            yield _answer(None, None, None, stats)

    return asked.repartitionById(1 << bits, F.col("part")).mapInArrow(add, _ANSWERED)


def _of_count(counts: np.ndarray) -> np.ndarray:
    """How many n-grams were seen once, twice and so on, as far as the discounts need it."""
    return np.bincount(np.minimum(counts, TRUSTED + 2), minlength=TRUSTED + 3)[1 : TRUSTED + 2].astype(float)


def _count(key: np.ndarray, sums: np.ndarray, at: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Twice the totals, plus one if several blocks have the n-gram, negative for the first of them.

    Also training tokens, distinct words, and how many longer n-grams have each count.
    """
    count, word = sums[:, 0].astype(np.int64), (key & U64(1)) == 0
    first = np.diff(at, prepend=-1) > 0
    stats = np.append([count[word].sum(), (count[word] > 0).sum()], _of_count(count[~word]))
    answers = (2 * count + (np.bincount(at) > 1))[at]
    return np.where(first, -answers, answers), stats


def discounts(of_count: list[float]) -> np.ndarray:
    """Factor for n-grams seen ``r`` times, at index ``r``; ``of_count[r - 1]`` n-grams were.

    Where a small corpus gives no usable Good-Turing estimate, half an occurrence is taken off.
    """
    factors = np.ones(TRUSTED + 2)
    n = [0.0, *of_count]
    tail = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        estimate = ((r + 1) * n[r + 1] / (n[r] * r) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        factors[r] = estimate if 0 < estimate < 1 else (r - 0.5) / r
    return factors


def _weights(sums: np.ndarray) -> np.ndarray:
    """Per history, its backoff weight and what its counts are divided by."""
    seen, freed, lower = sums.T[:3]
    # A history whose n-grams all go without discount lends one occurrence to unseen words.
    lends = freed <= 1e-9 * seen
    total = seen + lends
    return np.stack([np.where(seen > 0, (freed + lends) / total / np.maximum(1 - lower, 1e-12), 1.0), total], 1)


def _weigh(_: np.ndarray, sums: np.ndarray, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, None]:
    """The weights of each history, without the backoff weight for blocks that don't need it."""
    weights = _weights(sums)[at]
    weights[values[:, 3] == 0, 0] = 1
    return weights.astype(np.float32), None


def _with_answers(blocks: DataFrame, answers: dict[str, DataFrame]) -> DataFrame:
    """Each block with the answers it got, one column per exchange."""
    for name, rows in answers.items():
        per_block = rows.where("block IS NOT NULL").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias(name))
        blocks = blocks.join(per_block, "block", "left")
    return blocks


def _read(answers: list[dict] | None, keys: np.ndarray, kind, width: int = 1) -> np.ndarray:
    """A block's answers, in the order of its own keys."""
    out = np.empty((len(keys), width), kind)
    if answers:
        out[np.argsort(keys)] = np.concatenate([_unpacked(a["totals"], kind, width).reshape(-1, width) for a in answers])
    return out


@dataclass
class Model:
    """What all tasks need to know: training tokens, distinct words, and discounts by n-gram length."""

    tokens: float
    types: float
    factors: list[np.ndarray]

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[length - 1][np.minimum(counts, TRUSTED + 1)]

    def single(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


class Counted:
    """A block with the counts of its n-grams in all training texts, as far as ``row`` has them.

    Lengths are numbered from 0 for single words.  ``first`` marks the n-grams that this
    block stands for when n-grams are summed up, ``shared`` those that other blocks have too.
    """

    def __init__(self, row: dict, order: int):
        self.row, self.block = row, Block.read(row, order)
        self.own, self.totals, self.first, self.shared = self.block.counts(), [], [], []
        if "counts1" in row:
            answers = _read(row["counts1"], self.first_keys(), np.int64)[:, 0]
            for found in np.split(answers, [len(self.own[0])]):
                self._add(found)
            for length in range(2, order):
                if f"counts{length}" in row:
                    asked, found = self.unknown(length), -2 * self.own[length]
                    found[asked] = _read(row[f"counts{length}"], self.keys(length)[asked], np.int64)[:, 0]
                    self._add(found)

    def _add(self, answers: np.ndarray) -> None:
        self.totals.append(np.abs(answers) >> 1)
        self.first.append(answers < 0)
        self.shared.append(np.append(answers & 1 == 1, True))  # the last one stands for the start of a text

    def keys(self, length: int) -> np.ndarray:
        return self.block.grams[length].hashes | U64(1)

    def first_keys(self) -> np.ndarray:
        """Words have even keys, longer n-grams odd ones."""
        return np.concatenate([self.block.grams[0].hashes & ~U64(1), self.keys(1)])

    def unknown(self, length: int) -> np.ndarray:
        """The n-grams that may occur in other blocks, as both n-grams inside them do."""
        grams, shared = self.block.grams[length], self.shared[length - 1]
        return shared[grams.history] & shared[grams.lower]

    def sums(self, model: Model, length: int, shorter: np.ndarray) -> np.ndarray:
        """Per history: occurrences, what discounts free of them, probability without the first word, unseen n-grams."""
        grams, totals = self.block.grams[length], self.totals[length]
        own = totals * self.first[length]
        parts = (own, own - model.discounted(length, own), 10 ** shorter[grams.lower] * (own > 0), totals == 0)
        return np.stack([np.bincount(grams.history, p, len(self.own[length - 1]) + 1) for p in parts], 1)

    def log_probabilities(self, model: Model, length: int) -> np.ndarray:
        """Of the last word of each n-gram of one length after the words before it."""
        if length == 0:
            return model.single(self.totals[0])
        shorter = self.log_probabilities(model, length - 1)
        grams, count, asked = self.block.grams[length], self.totals[length], self.shared[length - 1]
        weights = _weights(self.sums(model, length, shorter))
        weights[asked] = _read(self.row[f"weights{length}"], self.block.grams[length - 1].histories()[asked], np.float32, 2)
        backoff, total = weights[grams.history].T
        seen = model.discounted(length, np.maximum(count, 1)) / total
        return np.where(count > 0, np.log10(seen), np.log10(backoff) + shorter[grams.lower])


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Per row ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns n-grams of up to ``order`` words (2 or more) from the rows for which
    ``held_out`` is false.  ``n_known`` counts tokens seen in training; ``base_score`` is the
    text's log10 probability from single-word counts, each raised by one half.
    """
    base = docs.select(F.col(id_column).cast("long"), (~held_out).alias("train"), F.col(text))
    with tables_for_now(docs.sparkSession) as store:
        blocks = store(base.mapInArrow(_pack_documents, _BLOCK), "token-blocks")
        bits = ((blocks.agg(F.sum("n_tokens")).first()[0] or 0) // BLOCK_TOKENS).bit_length()
        model, counts, weights = Model(0, 0, []), {}, {}
        for length in range(1, order):
            asked = _with_answers(blocks, counts).mapInArrow(_ask_counts(length, bits), _ASKED)
            counted = counts[f"counts{length}"] = store(_exchange(asked, bits, 1, np.float64, _count), "gram-counts")
            stats = counted.where("stats IS NOT NULL").select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect()
            tokens, types, *of_count = [v for _, v in sorted(map(tuple, stats))] or [0.0] * (TRUSTED + 3)
            model = Model(model.tokens + tokens, model.types + types, [*model.factors, discounts(of_count)])
        for length in range(1, order):
            needed = {name: counts[name] for name in list(counts)[:length]}
            asked = _with_answers(blocks, needed | weights).mapInArrow(_ask_weights(model, length, bits), _ASKED)
            weights[f"weights{length}"] = store(_exchange(asked, bits, 4, np.float32, _weigh), "backoff-weights")
        return stored(_with_answers(blocks, counts | weights).mapInArrow(_score(model, order), _SCORED), "text-scores")


def _ask_counts(length: int, bits: int) -> Callable:
    """Ask for words and pairs at first, then for n-grams of one length."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Counted(row, length + 1)
            if length == 1:
                yield _ask(row["block"], block.first_keys(), np.concatenate(block.own)[:, None].astype(float), bits)
            else:
                asked, own = block.unknown(length), block.own[length]
                yield _ask(row["block"], block.keys(length)[asked], own[asked, None].astype(float), bits, np.append([0.0, 0.0], _of_count(own[~asked])))

    return ask


def _ask_weights(model: Model, length: int, bits: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Counted(row, length + 1)
            asked = block.shared[length - 1]
            sums = block.sums(model, length, block.log_probabilities(model, length - 1))
            yield _ask(row["block"], block.block.grams[length - 1].histories()[asked], sums[asked].astype(np.float32), bits)

    return ask


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(model: Model, order: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counted = Counted(row, order)
            block, totals = counted.block, counted.totals[0]
            after = counted.log_probabilities(model, order - 1)[block.grams[-1].of]
            alone, seen = model.single(totals)[block.tokens], (totals > 0)[block.tokens].astype(np.int64)
            known, base, full = (np.add.reduceat(x, block.starts) for x in (seen, alone, after))
            columns = [row["doc_ids"], ~block.trains, block.lengths, known, np.full(len(known), int(model.tokens)), base, full]
            kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names)

    return score


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: a row is a whole block."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()
