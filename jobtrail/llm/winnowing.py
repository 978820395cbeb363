"""Finds benchmark passages in documents by winnowed fingerprints.

Of every window of consecutive word-gram hashes the smallest is kept. A span of ``span``
words that a document shares with a benchmark item has the same smallest hash on both
sides, so an equi-join of fingerprints finds every such span. Each match is then extended
word by word, and only spans of full length count.

An item shorter than the span is one window of its own length; documents are searched for
it through the hash of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm import bit_filter
from jobtrail.llm.textscan import ALPHANUMERIC, Words, chunks, gram_hashes, words

#: Shared words that make a hit.
SPAN = 13
#: Words in a fingerprinted gram.
GRAM = 5

_FOUND = "array<struct<hash long, need int, start int, before int, words array<long>>>"


def _winnowed(grams: np.ndarray, width: int) -> np.ndarray:
    """True for hashes that are the smallest of some ``width`` consecutive ones; ties all stay."""
    if len(grams) < width:
        return np.zeros(len(grams), dtype=bool)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    return np.lib.stride_tricks.sliding_window_view(padded, width).max(axis=1) == grams


def _fits(found: Words, position: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions from which ``size`` words lie within one row, and their rows."""
    row = np.searchsorted(found.first, position, side="right") - 1
    inside = position + size <= found.first[row + 1]
    return position[inside], row[inside]


def _fingerprints(found: Words, span: int, gram: int, short: list[int], keep: np.ndarray | None, items: bool):
    """(row, hash, need, position, first context word, end of context) of all fingerprints.

    For documents, ``short`` lists the lengths of short items and ``keep`` is the filter of
    item fingerprints. An item's own short form is its whole text.
    """
    parts = []
    grams = gram_hashes(found.hashes, gram)
    if len(grams):
        position, row = _fits(found, np.flatnonzero(_winnowed(grams, span - gram + 1)), gram)
        parts.append((row, grams[position], np.full(len(row), span), position,
                      np.maximum(found.first[row], position - (span - gram)),
                      np.minimum(found.first[row + 1], position + span)))
    counts = np.diff(found.first)
    for size in sorted(set(counts[(counts > 0) & (counts < span)].tolist())) if items else short:
        grams = gram_hashes(found.hashes, size)
        position = found.first[:-1][counts == size] if items else np.arange(len(grams))
        if keep is not None:
            position = position[bit_filter.may_hold(keep, grams)]
        position, row = _fits(found, position, size)
        parts.append((row, grams[position], np.full(len(row), size), position, position, position + size))
    if not parts:
        return [np.zeros(0, dtype=np.int64)] * 6
    row, hashes, need, position, low, high = (np.concatenate(x) for x in zip(*parts))
    if keep is not None:
        kept = bit_filter.may_hold(keep, hashes)
        row, hashes, need, position, low, high = (x[kept] for x in (row, hashes, need, position, low, high))
    order = np.argsort(row, kind="stable")
    return [x[order] for x in (row, hashes, need, position, low, high)]


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after another, and where each range begins."""
    sizes = high - low
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], sizes), offsets


def _scan(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunks(batch.column("text")):
            found = words(texts, ALPHANUMERIC)
            row, hashes, need, position, low, high = _fingerprints(found, **options)
            inside, offsets = _ranges(low, high)
            prints = pa.StructArray.from_arrays(
                [
                    pa.array(hashes.astype(np.uint64).view(np.int64)),
                    pa.array(need.astype(np.int32)),
                    pa.array((position - found.first[row]).astype(np.int32)),
                    pa.array((position - low).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.hashes[inside].view(np.int64))),
                ],
                ["hash", "need", "start", "before", "words"],
            )
            rows = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(k).slice(texts.first_row, len(texts)) for k in range(batch.num_columns - 1)),
                    pa.array(np.diff(found.first)),
                    pa.ListArray.from_arrays(pa.array(rows), prints),
                ],
                ["row", "id", "n_words", "found"],
            )


def _fingerprinted(table: DataFrame, key: str, **options) -> DataFrame:
    rows = table.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_scan, **options), f"row long, id {kind}, n_words long, found {_FOUND}")


def _matching(direction: int) -> Column:
    """Equal words in a row from the fingerprint's first word to the right, or before it to the left."""
    if direction > 0:
        room = F.least(F.size("words") - F.col("before"), F.size("item_words") - F.col("item_before"))
        first = 0
    else:
        room = F.least("before", "item_before")
        first = 1
    at = lambda words, before, n: F.get(words, F.col(before) + direction * (n - 1 + first))
    return F.aggregate(
        F.sequence(F.lit(0), room), F.lit(0),
        lambda run, n: F.when((run == n - 1) & (at("words", "before", n) == at("item_words", "item_before", n)), n).otherwise(run),
    )


def contamination(
    documents: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM,
    document_key: str = "doc_id", item_key: str = "item_id",
) -> DataFrame:
    """Words of each document that lie in a window of some benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A window is
    ``span`` consecutive words of an item, or a shorter item whole. Returns one row per input
    row: (document_key, n_words, n_hit, items); ``items`` holds the sorted ids, as strings, of
    the items with a window in the document. Null and empty texts have no words, so no hits.
    Items without words or without an id are never found.
    """
    items = _fingerprinted(benchmark, item_key, span=span, gram=gram, short=[], keep=None, items=True)
    items = (
        items.where("id is not null").select(F.col("id").cast("string").alias("id"), F.inline("found"))
        .groupBy("hash", "need", F.col("before").alias("item_before"), F.col("words").alias("item_words"))
        .agg(F.collect_set("id").alias("ids"))
    )
    short = [x[0] for x in items.where(F.col("need") < span).select("need").distinct().collect()]
    keep = bit_filter.build(items, "hash")
    found = _fingerprinted(documents, document_key, span=span, gram=gram, short=sorted(short), keep=keep, items=False)
    found = found.select("row", "id", "n_words", F.inline_outer("found"))
    # Rows without a fingerprint get a key of their own, which spreads them.
    found = found.withColumn("hash", F.coalesce("hash", F.xxhash64("row")))
    joined = found.join(items, ["hash", "need"], "left").select(
        "row", "id", "n_words", "start", "need", "ids",
        F.when(F.col("ids").isNotNull(), _matching(-1)).alias("left"),
        F.when(F.col("ids").isNotNull(), _matching(1)).alias("right"),
    )
    hit = F.col("left") + F.col("right") >= F.col("need")
    spans = F.struct((F.col("start") - F.col("left")).alias("low"), (F.col("start") + F.col("right")).alias("high"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto")),
        lambda seen, x: F.struct(
            (seen["total"] + F.greatest(x["high"] - F.greatest(x["low"], seen["upto"]), F.lit(0))).alias("total"),
            F.greatest(x["high"], seen["upto"]).alias("upto"),
        ),
        lambda seen: seen["total"].cast("long"),
    )
    return (
        joined.groupBy("row", "id", "n_words")
        .agg(F.collect_set(F.when(hit, spans)).alias("spans"), F.collect_set(F.when(hit, F.col("ids"))).alias("ids"))
        .select(F.col("id").alias(document_key), "n_words", covered.alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten("ids"))).alias("items"))
    )


def is_contaminated() -> Column:
    """A document is contaminated if at least one word in twenty is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
