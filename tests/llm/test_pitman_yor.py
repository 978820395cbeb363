"""The language model against exact seating distributions, closed forms and plain counts."""

import math
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from jobtrail.llm import pitman_yor

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _held_out(key):
    return crc32(str(key).encode()) % 10 == 0


def _keys(held_out):
    return (k for k in range(10**6) if _held_out(k) == held_out)


@pytest.mark.parametrize("customers, first, growth", [(2, 0.3, 0.1), (7, 0.02, 0.4), (12, 3.0, 0.2)])
def test_seating_follows_the_restaurant(customers, first, growth):
    ways = {1: first}  # weight of all ways to seat some customers at so many tables
    for seated in range(1, customers):
        more = Counter()
        for tables, weight in ways.items():
            more[tables] += weight * (seated - 0.8 * tables)
            more[tables + 1] += weight * (first + growth * tables)
        ways = more
    random, count = np.random.default_rng(3), 40_000
    args = np.full(count, customers), np.full(count, first), np.full(count, growth), 0.8, random
    tables, weight = pitman_yor.seat(*args)
    for _ in range(60):
        found, now = pitman_yor.seat(*args)
        taken = np.log(random.random(count)) < now - weight
        tables, weight = np.where(taken, found, tables), np.where(taken, now, weight)
    shares = np.bincount(tables.astype(int), minlength=customers + 1) / count
    for number, weight in ways.items():
        assert abs(shares[number] - weight / sum(ways.values())) < 0.01


def test_many_customers_take_few_steps():
    tables, _ = pitman_yor.seat(np.array([10**12, 10**6, 1]), np.ones(3), np.full(3, 0.5), 0.5, np.random.default_rng(1))
    assert tables[0] > tables[1] > tables[2] == 1


def test_scores_equal_closed_form_where_seating_is_certain(spark):
    learnt, fresh = next(_keys(False)), next(_keys(True))
    rows = spark.createDataFrame([(learnt, "a B c"), (fresh, "a x b")], "doc_id long, text string")
    found = {row.doc_id: row for row in pitman_yor.score_documents(rows).collect()}
    # Four tokens, each seen once: one table each, and so four customers and tables in the parent.
    known, unknown = (0.5 + 3 / 5) / 5, 3 / 5 / 5
    seen, unseen = (0.2 + 1.8 * known) / 2, 1.8 * known / 2
    assert math.isclose(found[learnt].score, 4 * math.log10(seen), rel_tol=1e-6)
    # An unknown word is also a context that nothing followed.
    assert math.isclose(found[fresh].score, math.log10(seen) + math.log10(1.8 * unknown / 2) + math.log10(known) + math.log10(unseen), rel_tol=1e-6)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(4)
    odd = [None, "", " \n", "One", "ÉCOLE école", "a\x00b c", "word " * 3000]
    follow = random.integers(0, 60, (60, 3))
    prose = []
    for _ in range(400):
        word, line = 0, []
        for _ in range(random.integers(1, 80)):
            word = follow[word, random.integers(3)] if random.random() < 0.9 else random.integers(60)
            line.append(f"W{word}")
        prose.append(" ".join(line))
    return list(enumerate(odd + prose + prose[:20]))


def test_counts_and_word_scores_equal_plain_counts(spark, texts, monkeypatch):
    rows = spark.createDataFrame([(k, text, 0.0) for k, text in texts], "doc_id long, text string, score double")
    one = {row.doc_id: row for row in pitman_yor.score_documents(rows).collect()}
    monkeypatch.setattr(pitman_yor, "BUCKET_TOKENS", 2000)
    spread = {row.doc_id: row for row in pitman_yor.score_documents(rows.repartition(5)).collect()}

    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None] for k, text in texts}
    counts = Counter(token for k, found in tokens.items() if not _held_out(k) for token in found)
    total, distinct = sum(counts.values()), len(counts)
    for k, found in tokens.items():
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in found)
        for row in (one[k], spread[k]):
            assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (_held_out(k), len(found), sum(x in counts for x in found), total)
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
            assert row.score < 0
    held = [k for k in one if _held_out(k)]
    mean = lambda rows, name: sum(rows[k][name] for k in held) / sum(rows[k].n_tokens for k in held)
    assert mean(one, "score") > mean(one, "base_score") + 0.3  # pairs tell more than words alone
    # Buckets of so few tokens know the parent only roughly while they sample.
    assert abs(mean(one, "score") - mean(spread, "score")) < 0.1


def test_empty_table(spark):
    assert pitman_yor.score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_memory_of_a_bucket_is_a_few_bytes_a_pair_sent():
    contexts, following = (part.ravel().astype(np.uint64) for part in np.meshgrid(np.arange(200), np.arange(100), indexing="ij"))
    chunks, counts = 50, np.arange(len(contexts)) % 2
    sent = [pitman_yor._message("pairs", chunk, 0, contexts, following, counts) for chunk in range(chunks)]
    table = pa.Table.from_pylist(sent, pitman_yor._ARROW)
    tracemalloc.start()
    found = pitman_yor._seat_pairs((pa.scalar(0),), table, pitman_yor.Deal(1, {}))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    answers = [row for row in found.to_pylist() if row["kind"] == "pairs"]
    assert [row["chunk"] for row in answers] == [*range(chunks)]
    # Each context was seen 50 times for each chunk.
    assert all((values == 50 * chunks).all() for values in pitman_yor._unpacked(found.filter(pa.compute.equal(found["kind"], "pairs"))["two"], "f4"))
    assert peak < 32 * chunks * len(contexts)
