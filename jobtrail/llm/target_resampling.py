"""Draws documents like those of a target corpus, by importance weights over hashed n-grams.

Every run of one to three words is a feature and falls into one of ``BUCKETS`` buckets by its
crc32. A bucket weighs more the commoner it is in the target than in the documents. Each
document's weights are summed, Gumbel noise is added, and the highest scores are drawn, which
samples without replacement in proportion to the weights.

Features are never written out as text. The distinct words of a piece of text, each between
two blanks, form an Aho-Corasick automaton. One scan of the text emits every word's payload,
its crc32 and length, and payloads of neighbours compose to the crc32 of their n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.scratch import written
from jobtrail.llm.textscan import ALPHANUMERIC, LOWER, Texts, chunks

#: Buckets for features.
BUCKETS = 10_000
#: Words in a feature, at most.
LONGEST = 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Share of the other documents to draw, in percent.
PERCENT = 5
#: Scores in a block. Documents are ranked within scores, scores within blocks, and blocks as a whole.
BLOCK = 1024

_BLANK = 0x20
#: Longer words are hashed by themselves, so the automaton stays small.
_LONG = 255
_PLAIN = np.where(ALPHANUMERIC[LOWER], LOWER, _BLANK).astype(np.uint8)


def _shifts() -> np.ndarray:
    """What any byte of a crc32 turns into after 0 to ``_LONG`` further zero bytes."""
    step = np.array([crc32(bytes([k ^ 0xFF])) ^ 0xFF000000 for k in range(256)], dtype=np.uint32)
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    table = np.empty((_LONG + 1, 4, 256), dtype=np.uint32)
    for length in range(_LONG + 1):
        table[length] = values
        values = step[values & 0xFF] ^ (values >> 8)
    return table


_SHIFT = _shifts()
_BLANK_CRC = np.uint32(crc32(b" "))


def _moved(crcs: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    parts = (_SHIFT[lengths, k, (crcs >> np.uint32(8 * k)) & np.uint32(0xFF)] for k in range(4))
    return next(parts) ^ next(parts) ^ next(parts) ^ next(parts)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature's bucket and row, and each row's number of words."""
    data = np.append(np.insert(_PLAIN[texts.data], texts.offsets[:-1], _BLANK), np.uint8(_BLANK))
    inside = data != _BLANK
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    lengths = ends - starts
    words = np.diff(np.searchsorted(starts, texts.offsets + np.arange(len(texts.offsets))))
    raw = data.tobytes()
    text = raw.decode("latin-1")  # one character for each byte

    automaton = ahocorasick.Automaton()
    for word in set(text.split(" ")):
        if 0 < len(word) <= _LONG:
            automaton.add_word(f" {word} ", crc32(word.encode("latin-1")) << 8 | len(word))
    long = np.flatnonzero(lengths > _LONG).tolist()
    payloads = np.zeros(len(starts), dtype=np.uint64)
    if len(automaton):
        automaton.make_automaton()
        payloads[lengths <= _LONG] = np.fromiter(
            map(itemgetter(1), automaton.iter(text)), dtype=np.uint64, count=len(starts) - len(long)
        )
    own = (payloads >> np.uint64(8)).astype(np.uint32)
    sizes = (payloads & np.uint64(0xFF)).astype(np.int64)
    for k in long:
        own[k] = crc32(raw[starts[k] : ends[k]])

    rows = np.repeat(np.arange(len(texts)), words)
    found, places, before = [own], [rows], own
    for size in range(2, LONGEST + 1):
        first, last = before[: len(own) - size + 1], slice(size - 1, None)
        first = _moved(first, 1) ^ _BLANK_CRC
        before = _moved(first, sizes[last]) ^ own[last]
        for k in long:
            if k >= size - 1:
                before[k - size + 1] = crc32(raw[starts[k] : ends[k]], int(first[k - size + 1]))
        whole = rows[: len(before)] == rows[last]
        found.append(before[whole])
        places.append(rows[: len(before)][whole])
    return np.concatenate(found) % np.uint32(BUCKETS), np.concatenate(places), words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for texts in chunks(batch.column(0)):
            counts += np.bincount(_features(texts)[0], minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["bucket", "n"])


def bucket_counts(rows: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; null counts as empty."""
    counts = rows.select(text).mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(BUCKETS, dtype=np.int64)
    result[counts["bucket"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and documents, rounded down."""
    total, wanted = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array(
        [math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(documents.tolist(), target.tolist())]
    )


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column(1)):
            buckets, rows, words = _features(texts)
            weights = np.bincount(rows, gains[buckets], minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first_row, len(texts)),
                    pa.array(words),
                    pa.array(np.bincount(rows, minlength=len(texts))),
                    pa.array(weights.astype(np.int64)),
                ],
                ["key", "n_words", "n_features", "weight"],
            )


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value that depends on seed and key alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _ranked(rows: DataFrame) -> DataFrame:
    """Number rows by falling score, then rising key, without bringing all rows to one task."""
    scores = rows.groupBy("score").agg(F.count("*").alias("n")).withColumn("block", F.floor(F.col("score") / BLOCK))
    above = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = scores.groupBy("block").agg(F.sum("n").alias("n")).select("block", above(Window.orderBy(F.desc("block"))).alias("higher"))
    firsts = scores.join(blocks, "block").select(
        "score", (F.col("higher") + above(Window.partitionBy("block").orderBy(F.desc("score")))).alias("higher")
    )
    within = F.row_number().over(Window.partitionBy("score").orderBy("key"))
    return rows.join(firsts, "score").withColumn("rank", (F.col("higher") + within).cast("long")).drop("higher")


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """Weigh every document by its likeness to the target's texts, and draw the best scores.

    Returns (key, n_features, weight, score, rank), one row per document. Of the documents with
    at least ``LEAST_WORDS`` words, ``percent`` percent (rounded down) get ranks 1, 2, 3...; ties
    go to the lower key. The others have a null rank. A-Z are lower-cased; words are runs of
    letters, digits and non-ASCII characters. Null and empty texts have no features and weight 0.
    A document without a key has no score and is never drawn.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = documents.select(F.col(key).alias("key"), "text")
    schema = weighed.select("key").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    scored = written(
        weighed.mapInArrow(partial(_weigh, gains=gains), schema)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)),
        "scores",
    )
    able = (F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    ranked = _ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
