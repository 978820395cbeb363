"""Totals of every context limit equal sums over the single lengths."""

from __future__ import annotations

from jobtrail.llm.length_histogram import context_totals


def test_totals_equal_brute_force(spark):
    lengths = [0, 0, 3, 3, 3, 1023, 1024, 5000, 70000]
    rows = [(n, lengths.count(n)) for n in set(lengths)]
    found = {row.length: row for row in context_totals(spark.createDataFrame(rows, "length long, n_documents long")).collect()}
    assert sorted(found) == sorted(set(lengths))
    for limit, row in found.items():
        longer = [n for n in lengths if n > limit]
        assert (row.n_documents, row.n_longer, row.tokens_longer) == (lengths.count(limit), len(longer), sum(longer))
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert abs(row.share_fitting - (1 - len(longer) / len(lengths))) < 1e-12


def test_no_documents_give_no_rows(spark):
    assert context_totals(spark.createDataFrame([], "length long, n_documents long")).count() == 0
