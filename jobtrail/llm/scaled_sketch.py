"""Threshold-scaled document fingerprints, in built-in Spark functions only.

A fingerprint keeps every shingle hash in the lowest ``1/SCALE`` of the hash range. Its
size follows the document's, so how much of a short text lies within a very long one can
be estimated, and the fingerprints of two texts merge by union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.neighbours import with_next_lower

#: Words in a shingle.
SHINGLE_WORDS = 5
#: One shingle hash in so many is kept.
SCALE = 4

_LOWEST = -(2**63)


def once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column as a generator's output, so that its uses don't compute it again.

    A plain column may be copied into the expressions that use it, also into a function that
    runs for each element of an array.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_sketch(
    rows: DataFrame, text: str, name: str, words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add the sorted distinct hashes of the text's shingles that lie below the threshold.

    Words are lower-cased and split at white space; a text of fewer than ``words`` words is
    one shingle. Null counts as an empty text, whose one shingle is empty. A text without a
    hash below the threshold keeps its lowest one, so no fingerprint is empty.
    """
    rows = once(rows, "_words", F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (words - 1), F.lit(1)))
    rows = once(rows, "_hashes", F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, words))))
    kept = F.filter("_hashes", lambda h: h < _LOWEST + 2**64 // scale)
    rows = once(rows, "_kept", F.array_sort(F.array_distinct(kept)))
    found = F.when(F.size("_kept") > 0, F.col("_kept")).otherwise(F.array(F.array_min("_hashes")))
    return rows.withColumn(name, found).drop("_words", "_hashes", "_kept")


def resemblance(one: Column, other: Column) -> Column:
    """Estimated share of all shingles of two texts that both have."""
    shared = F.size(F.array_intersect(one, other))
    return shared / (F.size(one) + F.size(other) - shared)


def containment(part: Column, whole: Column, scale: int = SCALE) -> Column:
    """Estimated share of one text's shingles that the other text has, whatever its length.

    Null if none of the first text's hashes lies below the threshold: its lowest one, kept in their
    place, says nothing about a longer text, which need not have kept it.
    """
    return F.when(F.array_max(part) < _LOWEST + 2**64 // scale, F.size(F.array_intersect(part, whole)) / F.size(part))


def merged(one: Column, other: Column, scale: int = SCALE) -> Column:
    """The fingerprint of all shingles that either of two texts has."""
    every = F.array_sort(F.array_union(one, other))
    kept = F.filter(every, lambda h: h < _LOWEST + 2**64 // scale)
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(every, 1, 1))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(fingerprint.cast("array<string>"), ",")


def half_edited(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of the text with its second half replaced.

    The replacement is the beginning of the next text, as long as what it replaces or whole if
    shorter; texts follow one another by descending id, and the first follows the last.
    Returns (key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, kept_in_edited); the last is the containment of the text in its edited form, null
    where it can't be told.
    """
    rows = rows.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = with_next_lower(rows, key, ["body", "sketch"], lambda placed: with_sketch(placed, "body", "sketch"))
    length = F.length("body")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("body", F.lit(1), length - half), F.substring("next_body", F.lit(1), half))
    rows = once(rows.select(key, length.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited_text")),
                "edited", F.col("edited_text"))
    rows = with_sketch(rows, "edited", "edited_sketch")
    return rows.select(
        key, "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_in_edited"),
    )
