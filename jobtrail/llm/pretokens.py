"""Splits texts into the pre-tokens of byte-level BPE vocabularies, and encodes each once.

The split is the usual pattern for such vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is found from character classes with array operations, for a megabyte of texts at once.
Tokens never cross pre-tokens, so each distinct pre-token is encoded once per worker and its
ids are copied to all its places.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex

from jobtrail.llm.textscan import Texts, span_hashes

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
#: What may follow an apostrophe at the start of a pre-token.
CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, _OTHER, dtype=np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(map(chr, points))
    for pattern, code in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _SPACE)):
        for match in regex.finditer(pattern, text):
            table[points[match.start()] : points[match.end() - 1] + 1] = code
    table[0xD800:0xE000] = _OTHER
    return table


class _Table:
    classes: np.ndarray | None = None


def _char_classes(data: np.ndarray) -> np.ndarray:
    """Each byte's character class; bytes of one character all have its class."""
    if _Table.classes is None:
        _Table.classes = _classes()
    found = _Table.classes[data]  # right for ASCII; others follow
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
        for k in range(1, 4):
            more = size > k
            point[more] = point[more] << 6 | (data[lead[more] + k] & 0x3F)
        codes = _Table.classes[point]
        for k in range(4):
            more = size > k
            found[lead[more] + k] = codes[more]
    return found


def split(texts: Texts) -> np.ndarray:
    """Byte positions where pre-tokens begin, in order; each ends where the next begins."""
    data, size = texts.data, len(texts.data)
    if not size:
        return np.zeros(0, dtype=np.int64)
    kind = _char_classes(data)
    starts = np.zeros(size + 1, dtype=bool)
    starts[1:-1] = kind[1:] != kind[:-1]
    starts[texts.offsets] = True
    rows = np.zeros(size + 1, dtype=bool)
    rows[texts.offsets] = True
    runs = np.flatnonzero(starts)
    begin, end = runs[:-1], runs[1:]

    # White space before a word: its last character stands alone, and a blank joins the word.
    gap = (kind[begin] == _SPACE) & ~rows[end]
    last = end[gap] - 1
    while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[inner] -= 1
    blank = data[last] == 0x20
    starts[last] = True
    starts[end[gap][blank]] = False

    # An apostrophe that begins a pre-token takes a following contraction with it.
    mark = begin[(data[begin] == 0x27) & (end - begin == 1) & starts[begin] & ~rows[end]]
    mark = mark[kind[mark + 1] == _LETTER]
    if len(mark):
        limit = texts.offsets[np.searchsorted(texts.offsets, mark, side="right")]
        for ending in CONTRACTIONS:
            fits = mark + len(ending) < limit
            for k, byte in enumerate(ending):
                fits &= data[np.minimum(mark + 1 + k, size - 1)] == byte
            starts[mark[fits] + 1] = False
            starts[mark[fits] + 1 + len(ending)] = True
    return np.flatnonzero(starts[:-1])


class Encoder:
    """Turns texts into token ids, remembering the ids of pre-tokens seen before.

    ``encode`` takes a list of distinct pre-tokens, as bytes, and returns all their ids one after
    another and the number of ids of each. The memory is bounded: once ``capacity`` pre-tokens
    are known it starts anew.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], capacity: int = 1 << 21) -> None:
        self.encode, self.capacity = encode, capacity
        self._forget()

    def _forget(self) -> None:
        self.size = 1 << 16
        self.keys = np.zeros(self.size, dtype=np.uint64)
        self.entry = np.zeros(self.size, dtype=np.int32)
        self.count, self.used = 0, 0
        self.begin = np.zeros(1 << 15, dtype=np.int64)
        self.length = np.zeros(1 << 15, dtype=np.int32)
        self.pool = np.zeros(1 << 17, dtype=np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        mask = np.uint64(self.size - 1)
        slot = (hashes & mask).astype(np.int64)
        found = np.where(self.keys[slot] == hashes, self.entry[slot], -1)
        open_ = np.flatnonzero((found < 0) & (self.keys[slot] != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & int(mask)
            keys = self.keys[slot[open_]]
            hit = keys == hashes[open_]
            found[open_[hit]] = self.entry[slot[open_[hit]]]
            open_ = open_[~hit & (keys != 0)]
        return found

    def _place(self, hashes: np.ndarray, entries: np.ndarray) -> None:
        mask = self.size - 1
        slot = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = np.flatnonzero(self.keys[slot] == 0)
            _, first = np.unique(slot[free], return_index=True)
            taken = free[first]
            self.keys[slot[taken]], self.entry[slot[taken]] = hashes[taken], entries[taken]
            rest = np.ones(len(hashes), dtype=bool)
            rest[taken] = False
            hashes, entries, slot = hashes[rest], entries[rest], (slot[rest] + 1) & mask

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        if 2 * (self.count + len(hashes)) > self.size:
            known = self.keys != 0
            keys, entries = self.keys[known], self.entry[known]
            while 2 * (self.count + len(hashes)) > self.size:
                self.size *= 4
            self.keys, self.entry = np.zeros(self.size, dtype=np.uint64), np.zeros(self.size, dtype=np.int32)
            self._place(keys, entries)
        total = len(ids)
        while self.count + len(hashes) > len(self.begin):
            self.begin, self.length = np.concatenate([self.begin, self.begin]), np.concatenate([self.length, self.length])
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, self.pool])
        self.pool[self.used : self.used + total] = ids
        new = slice(self.count, self.count + len(hashes))
        self.length[new] = lengths
        self.begin[new] = self.used + np.cumsum(lengths) - lengths
        self._place(hashes, np.arange(self.count, self.count + len(hashes), dtype=np.int32))
        self.count += len(hashes)
        self.used += total

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of some texts, and where each text's ids begin (with the total at the end)."""
        starts = split(texts)
        ends = np.append(starts[1:], len(texts.data))
        hashes = span_hashes(texts.data, starts, ends) | np.uint64(1)
        if self.count > self.capacity:
            self._forget()
        entry = self._find(hashes)
        new = np.flatnonzero(entry < 0)
        if len(new):
            distinct, first = np.unique(hashes[new], return_index=True)
            raw = texts.data.tobytes()
            where = new[first]
            self._learn(distinct, *self.encode([raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())]))
            entry[new] = self._find(hashes[new])
        lengths = self.length[entry]
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        ids = self.pool[ragged(self.begin[entry], lengths, offsets)]
        return ids, offsets[np.searchsorted(starts, texts.offsets)]


def ragged(begin: np.ndarray, lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Indices of many runs one after another, each ``lengths`` long from ``begin`` on."""
    return np.repeat(begin - offsets[:-1], lengths) + np.arange(offsets[-1])
