"""Corpus operators on small tables against brute force, with odd rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobtrail.llm import (
    bpe_queue,
    grammar,
    length_histogram,
    ngram_join,
    scaled_sketch,
    secret_layers,
    url_rules,
    winnowing,
)
from jobtrail.llm.queries import URL_RULES, vocabulary
from jobtrail.llm.scratch import new_path, written

DOCUMENTS = "doc_id long, text string, hash string, row int"


def _near_copy(words: list[str], chance: random.Random, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"x{chance.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, near copies on both sides of the threshold, shared passages and odd rows."""
    chance = random.Random(3)
    fresh = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    passage, texts = fresh(60), [None, None, "", " \n", "one", "One", "two words", "a b c d e"]
    for size in (30, 150, 1500):
        base = fresh(size)
        texts += [" ".join(base)] * 3 + [_near_copy(base, chance, size * k // 60) for k in range(5)] * 2
    texts += [" ".join(fresh(20) + passage + fresh(20)) for _ in range(30)]
    chance.shuffle(texts)
    return [(3 * k + 1, text, "clash", k) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


def _shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(documents, rows):
    sets = {row[0]: _shingles(row[1]) for row in rows}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(documents).collect()}
    assert found == {key: (len(sets[key]), find(key)) for key in sets}


def test_benchmark_windows_equal_brute_force(spark, documents, rows):
    long = next(row[1].split() for row in rows if len((row[1] or "").split()) == 150)
    items = [(1, " ".join(long[5:40])), (1, "one"), (2, "ONE!"), (3, " ".join(long[100:112])), (4, ""), (5, None), (None, "two words")]
    windows = defaultdict(set)
    for item, text in items:
        words = (text or "").lower().replace("!", "").split()
        for k in range(max(1, len(words) - 12)) if words and item else ():
            windows[tuple(words[k : k + 13])].add(str(item))
    found = winnowing.contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    texts = {row[0]: (row[1] or "").lower().split() for row in rows}
    for row in found:
        words, hit, names = texts[row.doc_id], set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= ids
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_half_edited_texts_follow_descending_ids(documents, rows):
    found = {row.doc_id: row for row in scaled_sketch.half_edited(documents).collect()}
    texts = {row[0]: row[1] or "" for row in rows}
    order = sorted(texts, reverse=True)
    from hashlib import sha256

    for k, key in enumerate(order):
        text, after = texts[key], texts[order[(k + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if edited == text:
            assert row.near_edited == 1 and row.fingerprint == row.edited_fingerprint


def test_token_table_reads_back(spark, documents, rows):
    source, path = vocabulary("byte_bpe_50k.json"), new_path(spark, "token-test")
    grammar.write_table(documents, path, source)
    found = {row.doc_id: tuple(row)[1:] for row in grammar.read_digests(spark.read.parquet(path)).collect()}
    tokenizer, start = Tokenizer.from_str(source), 0
    lengths = defaultdict(int)
    for key, text, *_ in sorted(rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[key] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
        lengths[len(ids) - 1] += 1
    totals = length_histogram.context_totals(length_histogram.encoded_lengths(documents, source)).collect()
    assert {row.length: row.n_documents for row in totals} == lengths
    for row in totals:
        assert row.n_longer == sum(n for length, n in lengths.items() if length > row.length)
        assert row.tokens_truncated == sum(n * min(length, row.length) for length, n in lengths.items())


def test_url_rules(spark):
    cases = {
        "http://www.Example.com/en/1": ("www.example.com/en/", "allow"),
        "https://a.example.com/en/?q=/x": ("example.com/en/", "block"),
        "http://example.com/english": ("com/", "allow"),
        "http://example.net/es/a/b#://": ("net/es/", "block"),
        "http://example.com": (None, "allow"),
        "example.com/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(7, url) for url in cases for _ in range(2)], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = sorted(str((row.rule, row.verdict)) for row in url_rules.judge_urls(pages, rules).collect())
    assert found == sorted(str(case) for case in cases.values() for _ in range(2))
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(found)


def test_empty_tables(spark, documents):
    none = written(documents.limit(0), "none")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.similar_groups(none).count() == 0
    assert winnowing.contamination(none, benchmark).count() == 0
    assert winnowing.contamination(documents, benchmark).where("n_hit > 0").count() == 0
    assert scaled_sketch.half_edited(none).count() == 0
    assert secret_layers.scan(none).count() == 0
    assert bpe_queue.round_trip(none, vocabulary("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_pipeline_keeps_clean_documents_and_clashing_columns(spark, tmp_path):
    chance = random.Random(9)
    plain = ["".join(chance.choices(["ta", "ro", "mi", "sel", "dun"], k=4)) for _ in range(400)]
    text = lambda *more: " ".join(chance.choices(plain, k=60) + list(more))
    # Invented texts: "grumblefax" plays the insult, and the password is made up.
    rows = [(k, text("grumblefax") if k % 4 == 0 else text()) for k in range(600)]
    copy, passage = text(), text()
    rows += [(700, copy), (701, copy), (702, passage), (703, text("password=hunter2hunter2")), (704, None), (705, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(1)).withColumn("row", F.lit("r"))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k % 4 == 0)) for k in range(500)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = frame
    for name, stage in corpus_pipeline.STAGES:
        documents = written(stage(spark, documents, str(tmp_path)), "stage")
        if name == "secrets":
            assert documents.columns == frame.columns
            assert documents.where("text like '%hunter2%'").count() == 0
    kept = {row.doc_id for row in documents.collect()}
    clean = {k for k in range(600) if k % 4}
    assert len(kept & clean) >= 0.97 * len(clean) and len(kept - clean - {700, 703, 704, 705}) <= 5
    assert {700, 703, 704, 705} <= kept and not kept & {701, 702}
