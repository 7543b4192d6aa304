"""Token counts of every prefix of a text, exactly as a tokenizer gives them.

A byte-level BPE tokenizer never merges across the point where a word ends and
white space begins.  So the count of a prefix is the count up to the last such
point plus the count of the short rest, and one pass over a text yields the
count at every prefix from the counts of its words.  Stored counts then answer
where to cut a text, or how many texts fit a budget, without encoding anything again.

Inside a word, the count of a prefix is one more than the count before its last
token.  Exactly one token that the prefix ends with can be the last: the one that
stays apart from the token before it when the two are encoded together.  So time and
memory grow with the length of a word, not with its square, and texts without white
space need no special care.  Tokenizer files of another kind are asked for every
prefix of a word by itself, which takes time with the square of its length.

A null text counts as empty.  Special strings inside a text count as the
tokenizer file defines them.  Rows that repeat stay repeated.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = regex.compile(r"\s*\S+|\s+")
_SPACE = regex.compile(r"\s*")
#: How byte-level tokenizers cut a text before merging.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that every Unicode version sorts alike into letters, digits and others.
_SETTLED = regex.compile(r"[\0-\u052f]*")
#: Distinct words whose counts a worker remembers before it starts afresh, and their greatest length.
REMEMBERED, REMEMBERED_CHARS = 400_000, 100
#: Characters of text whose new words are counted together.
TOGETHER = 8_000_000


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printed]
    return {b: 256 + i for i, b in enumerate(others)}


def _bytes_of(text: str) -> str:
    """The UTF-8 bytes of a text, each as one character."""
    return text.encode().decode("latin-1")


class Recurrence:
    """Token counts at all prefixes of pieces that a byte-level BPE model encodes as a whole."""

    def __init__(self, model):
        self.model, self.letters = model, _byte_letters()

    @classmethod
    def of(cls, tokenizer) -> Recurrence | None:
        """None if the tokenizer is not plainly byte-level."""
        spec = json.loads(tokenizer.to_str())
        model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = (
            model["type"] == "BPE"
            and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
            and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) == ("ByteLevel", False, True)
            and not (spec["normalizer"] or spec["truncation"] or spec["padding"])
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
            and not any(t is not u and t["content"] in u["content"] for t in added for u in added)
        )
        if not plain:
            return None
        made = cls(tokenizer.model)
        back = {letter: byte for byte, letter in made.letters.items()}
        made.tokens = {t.translate(back) for t in model["vocab"] if len(made.model.tokenize(t)) == 1}
        if not made.tokens.issuperset(map(chr, range(256))):
            return None
        made.longest = max(map(len, made.tokens))
        made.apart: dict[tuple[str, str], bool] = {}
        return made

    def _apart(self, pair: tuple[str, str]) -> bool:
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        got = [t.value for t in self.model.tokenize("".join(pair).translate(self.letters))]
        self.apart[pair] = answer = got == [t.translate(self.letters) for t in pair]
        return answer

    def extend(self, piece: str, counts: array, starts: array) -> None:
        """Continue the counts, and the starts of the last tokens, to the end of the piece's bytes."""
        tokens, apart = self.tokens, self.apart
        for end in range(len(counts), len(piece) + 1):
            # Most often the last token grows by a byte; else the shortest are tried first.
            grown = starts[end - 1]
            for start in (grown, *range(end - 1, max(-1, end - 1 - self.longest), -1)) if end > 1 else (0,):
                token = piece[start:end]
                if token in tokens:
                    if not start:
                        break
                    pair = piece[starts[start] : start], token
                    if apart[pair] if pair in apart else self._apart(pair):
                        break
            counts.append(counts[start] + 1)
            starts.append(start)

    def prefixes(self, piece: str) -> array:
        """``result[i]`` is the token count of the first ``i`` bytes."""
        counts, starts = array("i", [0]), array("i", [0])
        self.extend(piece, counts, starts)
        return counts

    def totals(self, pieces: Iterable[str]) -> dict[str, int]:
        """Token counts of whole pieces.  In order, each shares its first counts with the one before."""
        out, last, counts, starts = {}, "", array("i", [0]), array("i", [0])
        for text in sorted(pieces):
            piece, same = _bytes_of(text), 0
            for a, b in zip(piece, last):
                if a != b:
                    break
                same += 1
            del counts[same + 1 :], starts[same + 1 :]
            self.extend(piece, counts, starts)
            out[text], last = counts[-1], piece
        return out


class PrefixCounter:
    """Counts tokens at prefixes with one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        if any(regex.search(r"\s", t) for t in special):
            raise ValueError("special strings with white space inside are not supported")
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.recurrence = Recurrence.of(self.tokenizer)
        self.known: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or _SETTLED.fullmatch(text):
            return _PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _totals(self, words: list[str]) -> list[int]:
        """Token counts of whole words."""
        if not self.recurrence:
            return [len(e.ids) for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        cut = [None if self.special.search(word) else tuple(self._pieces(word)) for word in words]
        of = self.recurrence.totals(set(chain.from_iterable(filter(None, cut))))
        return [int(self.in_word(word)[-1]) if pieces is None else sum(map(of.__getitem__, pieces)) for word, pieces in zip(words, cut)]

    def learn(self, words: set[str]) -> None:
        """Remember the counts of words."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        self.known.update(zip(new, self._totals(new)))

    def forget_long(self, words: set[str]) -> None:
        for word in words:
            if len(word) > REMEMBERED_CHARS:
                self.known.pop(word, None)

    def at_words(self, texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Each text cut where words end, and the token count up to each cut, from 0."""
        start = 0
        while start < len(texts):
            held, cut, words = 0, [], set()
            while start < len(texts) and (not cut or held + len(texts[start]) <= TOGETHER):
                cut.append(_UNITS.findall(texts[start]))
                words.update(cut[-1])
                held += len(texts[start])
                start += 1
            self.learn(words)
            for units in cut:
                counts = np.zeros(len(units) + 1, np.int64)
                np.cumsum(np.fromiter(map(self.known.__getitem__, units), np.int64, len(units)), out=counts[1:])
                yield units, counts
            self.forget_long(words)

    def _in_plain(self, text: str) -> list[int]:
        """Token count of each prefix of a word without special strings."""
        counts, before = [0], 0
        for piece in self._pieces(text):
            inside = self.recurrence.prefixes(_bytes_of(piece))
            counts += [before + inside[i] for i in accumulate(len(c.encode()) for c in piece)]
            if piece in ("'re", "'ve", "'ll"):
                counts[-2] = before + 2  # cut short, it is no ending but a quote and a letter
            before += inside[-1]
        # White space at the end of a text is one piece, before a word it is not.
        space = _SPACE.match(text).group()
        inside = self.recurrence.prefixes(_bytes_of(space))
        counts[1 : len(space) + 1] = [inside[i] for i in accumulate(len(c.encode()) for c in space)]
        return counts

    def in_word(self, word: str) -> np.ndarray:
        """``result[i]`` is the token count of ``word[:i]``."""
        if not self.recurrence:
            return np.array([len(self.tokenizer.encode(word[:i], add_special_tokens=False).ids) for i in range(len(word) + 1)], np.int64)
        out, before, start = [0], 0, 0
        for found in self.special.finditer(word):
            # Until it is complete, a special string is text like any other.
            counts = self._in_plain(word[start : found.end()])
            out += [before + n for n in counts[1:-1]]
            before += counts[found.start() - start] + 1
            out.append(before)
            start = found.end()
        return np.array(out + [before + n for n in self._in_plain(word[start:])[1:]], np.int64)

    def at_prefixes(self, text: str) -> np.ndarray:
        """``result[i]`` is the token count of ``text[:i]``."""
        out, before = [np.zeros(1, np.int64)], 0
        for unit in _UNITS.findall(text):
            out.append(before + self.in_word(unit)[1:])
            before = out[-1][-1]
        return np.concatenate(out)

    def longest_fit(self, units: list[str], counts: np.ndarray, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens."""
        whole = int(np.searchsorted(counts, budget, "right")) - 1
        length = sum(map(len, units[:whole]))
        if whole < len(units):
            length += int(np.flatnonzero(counts[whole] + self.in_word(units[whole]) <= budget)[-1])
        return length


_counters: dict[str, PrefixCounter] = {}


def _counter(name: str) -> PrefixCounter:
    """One counter per worker and tokenizer file, kept between tasks."""
    if name not in _counters:
        _counters[name] = PrefixCounter(SparkFiles.get(name))
    return _counters[name]


def _shipped(docs: DataFrame, tokenizer: str) -> str:
    """Send the tokenizer file to every executor; its name there."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return os.path.basename(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds ``budget`` tokens, and where to cut it.

    ``fit_chars`` is the length of the longest prefix of at most ``budget`` tokens.
    """
    name = _shipped(docs, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            rows = []
            values = [value or "" for value in batch.column(1).to_pylist()]
            for value, (units, counts) in zip(values, counter.at_words(values)):
                over = counts[-1] > budget
                rows.append((len(value.encode()), counts[-1], over, counter.longest_fit(units, counts, budget) if over else len(value)))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64())))],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"],
            )

    return docs.select(F.col(id_column).cast("long"), text).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    )


def prefix_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the token count of every prefix, for storing: ``prefix_tokens[i]`` for ``text[:i]``."""
    name = _shipped(docs, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            for i in range(len(batch)):  # a row at a time: the counts take more room than the text
                counts = counter.at_prefixes(batch.column(1)[i].as_py() or "")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1).cast(pa.int64()), pa.array([counts.astype(np.int32)], pa.list_(pa.int32()))],
                    ["doc_id", "prefix_tokens"],
                )

    return docs.select(F.col(id_column).cast("long"), text).mapInArrow(count, "doc_id long, prefix_tokens array<int>")


def tokens_at(prefix_tokens: str, chars: Column | int) -> Column:
    """Tokens of the first ``chars`` characters; null past the end of the text."""
    return F.get(F.col(prefix_tokens), F.lit(chars) if isinstance(chars, int) else chars)


def fitting_chars(prefix_tokens: str, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens."""
    fits = F.transform(F.col(prefix_tokens), lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
