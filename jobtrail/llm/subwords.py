"""Hashed character n-grams of words, and bounded training samples, for the text models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.textscan import ALPHANUMERIC, LOWER, Texts, Words, words

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**62, 256).astype(np.uint64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Subwords:
    """The n-grams of some texts' words, borders included.

    ``buckets`` has one array for each n-gram size and one value for each byte of the padded
    words; ``valid`` is false where an n-gram would leave its word. Word k's values are those
    from ``starts[k]`` to ``starts[k + 1]``.
    """

    words: Words
    buckets: list[np.ndarray]
    valid: list[np.ndarray]
    starts: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each word's sum of its n-grams' weights."""
        if not len(self.starts):
            return np.zeros(0)
        total = np.zeros(len(self.buckets[0]), dtype=weights.dtype)
        for bucket, valid in zip(self.buckets, self.valid):
            total[: len(bucket)] += weights[bucket] * valid
        return np.add.reduceat(total, self.starts)

    def counts(self) -> np.ndarray:
        """How many n-grams each word has."""
        if not len(self.starts):
            return np.zeros(0)
        total = np.zeros(len(self.buckets[0]))
        for valid in self.valid:
            total[: len(valid)] += valid
        return np.add.reduceat(total, self.starts)

    def listed(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, bucket) of every n-gram, for training."""
        owner = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.buckets[0]) if self.buckets else 0)))
        pairs = [(owner[: len(b)][v], b[v]) for b, v in zip(self.buckets, self.valid)]
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def subwords(texts: Texts, sizes: tuple[int, ...], bits: int, hashed: bool = False) -> Subwords:
    """N-grams of all words in bytes, hashed to ``2**bits`` buckets; words include their borders."""
    found = words(texts, ALPHANUMERIC, hashed)
    count = len(found.starts)
    if not count:
        return Subwords(found, [np.zeros(0, np.int64)], [np.zeros(0, bool)], np.zeros(0, np.int64))
    lengths = found.ends - found.starts
    starts = np.cumsum(lengths + 1) - lengths - 1  # each word follows one border
    padded = np.zeros(int(lengths.sum()) + count + 1, dtype=np.uint8)
    index = np.arange(int(lengths.sum()))
    shift = np.cumsum(lengths) - lengths
    padded[index + np.repeat(np.arange(1, count + 1), lengths)] = LOWER[texts.data[index + np.repeat(found.starts - shift, lengths)]]
    borders = np.cumsum(padded == 0, dtype=np.int32)
    values = _BYTE_VALUES[padded]
    buckets, valid, hashes = [], [], np.zeros(len(padded), dtype=np.uint64)
    for size in range(1, max(sizes) + 1):
        room = len(padded) - size + 1
        hashes = hashes[: max(room, 0)] * np.uint64(0x100000001B3) + values[size - 1 :]
        if size in sizes and room > 0:
            buckets.append((hashes * _SPREAD >> np.uint64(64 - bits)).astype(np.int64))
            valid.append(borders[size - 2 : size - 2 + room] == borders[:room])
    if not buckets:
        buckets, valid = [np.zeros(len(padded), np.int64)], [np.zeros(len(padded), bool)]
    if len(buckets[0]) < len(padded):
        fill = len(padded) - len(buckets[0])
        buckets[0], valid[0] = np.append(buckets[0], np.zeros(fill, np.int64)), np.append(valid[0], np.zeros(fill, bool))
    return Subwords(found, buckets, valid, starts)


def word_values(texts: Texts, value: Callable[[Subwords], np.ndarray], sizes: tuple[int, ...], bits: int) -> tuple[Words, np.ndarray]:
    """The texts' words, and for each what ``value`` gives for it; each distinct word is worked out once."""
    found = words(texts, ALPHANUMERIC)
    _, where, back = np.unique(found.hashes, return_index=True, return_inverse=True)
    lengths = found.ends[where] - found.starts[where]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = texts.data[np.repeat(found.starts[where] - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return found, value(subwords(Texts(0, data, offsets), sizes, bits, hashed=True))[back]


class Adam:
    """Gradient ascent with a step size for each parameter."""

    def __init__(self, rate: float) -> None:
        self.rate, self.steps, self.state = rate, 0, {}

    def step(self, name: str, values: np.ndarray, gradient: np.ndarray) -> None:
        mean, square = self.state.setdefault(name, (np.zeros_like(values), np.zeros_like(values)))
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        steps = self.steps + 1
        values += self.rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-8)


def remainder(key: Column, divisor: int) -> Column:
    """The crc32 of an id written as text, modulo ``divisor``; it deals rows into folds."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def balanced_sample(rows: DataFrame, by: str, key: str, count: int) -> DataFrame:
    """About ``count`` rows of each value of ``by`` (all, if there are fewer), chosen by hashed key."""
    sizes = rows.groupBy(by).count().where(F.col(by).isNotNull()).collect()
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for value, size in sizes:
        wanted = wanted | ((F.col(by) == F.lit(value)) & (share < min(1.0, count / size)))
    return rows.where(wanted)
