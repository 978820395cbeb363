"""Resampling against a version that writes out every feature."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from jobtrail.llm import target_resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _buckets(text):
    words = _words(text)
    return [crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def _expected(documents, target, percent):
    source, wanted = Counter(), Counter()
    for _, text in documents:
        source.update(_buckets(text))
    for text in target:
        wanted.update(_buckets(text))
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for key, text in documents:
        found = _buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        share = (int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    able = sorted((-rows[key][2], key) for key, text in documents if len(_words(text)) >= 20)
    for rank, (_, key) in enumerate(able[: percent * len(able) // 100], 1):
        rows[key][3] = rank
    return rows


def test_scores_and_ranks_equal_written_out_features(spark):
    odd = [None, "", "...", "One", "Ünïcode ÉCOLE naïve x 数据 mining", "x" * 300 + " y " + "é" * 200 + " z", "a b\x00c D9"]
    prose = [" ".join(f"w{(i * j) % (7 + i)}" for j in range(5 + i)) for i in range(150)]
    documents = list(enumerate(odd + prose + prose[40:60]))
    target = [*prose[100:110], None, "one y"]
    found = target_resampling.resample(
        spark.createDataFrame([(k, t, "clash", 1) for k, t in documents], "doc_id long, text string, weight string, rank int"),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30,
    )
    assert {row[0]: list(row[1:]) for row in found.collect()} == _expected(documents, target, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(none, none).collect() == []
