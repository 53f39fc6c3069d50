"""Byte-level BPE through pre-tokens: each distinct piece of text is encoded once per worker.

A byte-level BPE vocabulary encodes the pieces that its pattern cuts from a text one by one, so a
text's ids are its pieces' ids in a row. Pieces repeat far more than texts do. They are cut, hashed and
looked up as numpy arrays over many texts at once; only a piece that is new to the worker becomes a
string and goes to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from apportion.llm.words import CHUNK_BYTES, mix, span_hash

# The vocabulary's pattern, in the notation of its own files:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, NUMBER, OTHER, UNUSUAL = range(5)
TABLE_BITS = 22
JOINED_PIECES = 20_000


@cache
def char_classes() -> np.ndarray:
    """Class of each code point below U+3000; UNUSUAL where Unicode versions may disagree."""
    kinds = np.full(0x3000, UNUSUAL, np.uint8)
    plain = [*range(0x378), *range(0x400, 0x530), *range(0x2010, 0x2028), *range(0x2030, 0x205F), *range(0x20A0, 0x20BA)]
    for c in plain:
        char = chr(c)
        kinds[c] = (SPACE if regex.match(r"\p{White_Space}", char) else LETTER if regex.match(r"\p{L}", char)
                    else NUMBER if regex.match(r"\p{N}", char) else OTHER)
    return kinds


@cache
def _char_values() -> np.ndarray:
    return mix(np.arange(1, 0x3001, dtype=np.uint64))


def piece_starts(chars: np.ndarray, kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the pattern starts a piece, for texts laid end to end; `rows`: where each text begins."""
    n = len(chars)
    first = np.zeros(n + 1, bool)
    first[rows] = True
    space = kinds == SPACE
    after_space = np.zeros(n, bool)
    after_space[1:] = space[:-1] & ~first[1:n]
    before_solid = np.zeros(n, bool)
    before_solid[:-1] = ~space[1:] & ~first[1:n]
    changed = np.ones(n, bool)
    changed[1:] = kinds[1:] != kinds[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = chars[:-1] == 32
    # A run of white space ends before its last character if more text follows; a final blank joins that text.
    starts = np.where(space, ~after_space | before_solid, np.where(after_space, ~blank_before, changed))
    starts |= first[:n]
    for at in np.flatnonzero((chars == 39) & starts):
        for tail in CONTRACTIONS:
            end = at + 1 + len(tail)
            if end <= n and not first[at + 1 : end].any() and all(chars[at + 1 + i] == ord(c) for i, c in enumerate(tail)):
                starts[at + 1 : end] = False
                if end < n:
                    starts[end] |= kinds[end] == LETTER
                break
    return np.flatnonzero(starts)


class PieceTable:
    """Hash table from a piece to its ids, in flat arrays of a fixed size; it starts anew when half full."""

    def __init__(self, tokenizer_json: str, frequent: list[str] = ()):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.blank_first = np.array([(name or "").startswith("\u0120") for name in names])  # how a blank is written
        self.frequent = list(frequent)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.entry = np.zeros(1 << TABLE_BITS, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        if self.frequent:
            texts = "".join(self.frequent)
            ends = np.cumsum([len(p) for p in self.frequent])
            values = _char_values()[np.frombuffer(texts.encode("utf-32-le"), np.uint32)]
            keys = span_hash(values, np.append(0, ends[:-1]), ends) | np.uint64(1)
            keys, at = np.unique(keys, return_index=True)
            self._add(keys, [self.frequent[i] for i in at])

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        left, slot = np.arange(len(keys)), (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        while len(left):
            there = self.keys[slot]
            hit = there == keys[left]
            found[left[hit]] = self.entry[slot[hit]]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + 1) & ((1 << TABLE_BITS) - 1)
        return found

    def _add(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encode new distinct pieces and store their ids."""
        # Pieces that start with a blank stay apart when joined, and only their first id holds one.
        led = np.array([len(t) > 1 and t[0] == " " and not t[1].isspace() for t in texts], bool)
        order = np.concatenate([np.flatnonzero(led), np.flatnonzero(~led)])
        texts = [texts[i] for i in order]
        n = int(led.sum())
        joined = ["".join(texts[i : min(i + JOINED_PIECES, n)]) for i in range(0, n, JOINED_PIECES)]
        coded = self.tokenizer.encode_batch_fast(joined + texts[n:], add_special_tokens=False)
        flat = [np.array(e.ids, np.uint32) for e in coded]
        blanks = np.flatnonzero(self.blank_first[np.concatenate([*flat[: len(joined)], np.zeros(0, np.uint32)])])
        first = np.append(blanks, sum(map(len, flat[: len(joined)])))
        sizes = np.append(np.diff(first), [len(i) for i in flat[len(joined) :]]).astype(np.int64)
        assert len(sizes) == len(texts), "the tokenizer does not encode pieces one by one"
        keys = keys[order]
        entries = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(keys), dtype=np.int32)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.ids = np.concatenate([self.ids, *flat])
        left, slot = np.arange(len(keys)), (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            won = free & (self.keys[slot] == keys[left])
            self.entry[slot[won]] = entries[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & ((1 << TABLE_BITS) - 1)

    def entries(self, text: str, chars: np.ndarray, kinds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Table entries of all pieces of some texts, and where each piece starts."""
        starts = piece_starts(chars, kinds, rows)
        ends = np.append(starts[1:], len(chars))
        keys = span_hash(_char_values()[chars], starts, ends) | np.uint64(1)
        found = self._find(keys)
        new, at = np.unique(keys[found < 0], return_index=True)
        if len(new):
            if len(self.starts) + len(new) > 1 << (TABLE_BITS - 1):
                self._clear()
                new, at = np.unique(keys, return_index=True)
                fresh = self._find(new) < 0
                new, at, missing = new[fresh], at[fresh], np.arange(len(keys))
            else:
                missing = np.flatnonzero(found < 0)
            a, b = starts[missing[at]].tolist(), ends[missing[at]].tolist()
            self._add(new, [text[i:j] for i, j in zip(a, b)])
            found = self._find(keys)
        return found, starts

    def encode(self, texts: pa.Array) -> Iterator[Encoded]:
        """The ids of all texts, in runs of consecutive texts.

        A null text counts as empty. Texts that hold a special string or an unusual character go to the
        tokenizer whole; all others are put together from their pieces.
        """
        for part in text_runs(texts):
            joined = "".join(part)
            chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            ends = np.cumsum([len(t) for t in part])
            kinds = char_classes()[np.minimum(chars, 0x2FFF)]
            odd = np.unique(np.searchsorted(ends, np.flatnonzero(kinds == UNUSUAL), "right"))
            if any(s in joined for s in self.special):
                odd = np.union1d(odd, [i for i, t in enumerate(part) if any(s in t for s in self.special)])
            odd = odd.astype(int).tolist()
            whole = {i: np.array(e.ids, np.uint32) for i, e in zip(odd, self.tokenizer.encode_batch_fast(
                [part[i] for i in odd], add_special_tokens=False))}
            if odd:
                part = ["" if i in whole else t for i, t in enumerate(part)]
                joined = "".join(part)
                chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
                kinds = char_classes()[chars]
                ends = np.cumsum([len(t) for t in part])
            yield self._assemble(joined, chars, kinds, ends, whole)

    def _assemble(self, text: str, chars: np.ndarray, kinds: np.ndarray, ends: np.ndarray, whole: dict) -> Encoded:
        begins = np.append(0, ends[:-1])
        found, starts = self.entries(text, chars, kinds, begins[begins < len(chars)]) if len(chars) else (np.zeros(0, int),) * 2
        sizes = (self.starts[1:] - self.starts[:-1])[found]
        upto = np.append(0, np.cumsum(sizes))
        counts = np.diff(upto[np.searchsorted(starts, np.append(0, ends))])
        return Encoded(self, found, sizes, upto, counts, whole)


class Encoded:
    """Ids of a run of texts; `counts` says how many each text has."""

    def __init__(self, table, found, sizes, upto, counts, whole):
        self.table, self.found, self.sizes, self.upto, self.whole = table, found, sizes, upto, whole
        self.own, self.counts = counts, counts.copy()
        for i, ids in whole.items():
            self.counts[i] = len(ids)

    def ids(self) -> list[np.ndarray]:
        """The ids of each text."""
        shift = np.repeat(self.table.starts[self.found] - self.upto[:-1], self.sizes)
        flat = self.table.ids[shift + np.arange(self.upto[-1])] if len(self.found) else np.zeros(0, np.uint32)
        parts = np.split(flat, np.cumsum(self.own)[:-1])
        return [self.whole.get(i, part) for i, part in enumerate(parts)]


def text_runs(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts in lists of about CHUNK_BYTES characters; a null becomes an empty text."""
    run, size = [], 0
    for t in texts.to_pylist():
        run.append(t or "")
        size += len(run[-1])
        if size >= CHUNK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def default_tokenizer() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file's text to the executors, which need not see the path. Its size is fixed."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


_tables: dict[int, PieceTable] = {}


def piece_table(shared: Broadcast, frequent: Broadcast | None = None) -> PieceTable:
    """This worker's table for a tokenizer. It outlives the task, so later tasks start warm."""
    text = shared.value
    if hash(text) not in _tables:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _tables[hash(text)] = PieceTable(text, frequent.value if frequent else ())
    return _tables[hash(text)]
