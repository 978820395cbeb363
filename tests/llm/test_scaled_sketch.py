"""Fingerprints against hashes computed one by one, and containment of short texts."""

import random

import xxhash
from pyspark.sql import functions as F

from jobtrail.llm import scaled_sketch


def _hashes(text):
    words = (text or "").lower().split() or [""]
    found = set()
    for k in range(max(1, len(words) - 4)):
        value = 42
        for word in words[k : k + 5]:
            value = xxhash.xxh64(word.encode(), seed=value).intdigest()
        found.add(value - 2**64 if value >= 2**63 else value)
    return found


def test_sketches_containment_and_merging(spark):
    chance, limit = random.Random(4), -(2**63) + 2**64 // 4
    words = [f"w{chance.randrange(10**6)}" for _ in range(3000)]
    texts = [None, "", "One two", *(" ".join(words[k : k + n]) for k, n in ((10, 5), (40, 7), (100, 60), (500, 400))), " ".join(words)]
    kept = [sorted(h for h in _hashes(text) if h < limit) for text in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = scaled_sketch.with_sketch(rows, "text", "sketch")
    whole = rows.where(F.col("id") == len(texts) - 1).select(F.col("sketch").alias("all"))
    found = rows.crossJoin(whole).select(
        "id", "sketch", scaled_sketch.containment(F.col("sketch"), F.col("all")).alias("inside"), scaled_sketch.merged(F.col("sketch"), F.col("all")).alias("both")
    ).orderBy("id").collect()
    for row, text, few in zip(found, texts, kept):
        assert row.sketch == (few or [min(_hashes(text))])
        assert row.inside == (None if not few else 1.0 if row.id > 2 else 0.0)
        assert row.both == sorted({*few, *kept[-1]})
