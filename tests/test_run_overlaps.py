"""Overlapping runs against all pairs, also when one work order holds most runs and chunks are small."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from jobtrail.operators.overlaps import overlapping_runs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
at = lambda minutes: None if minutes is None else START + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("chunk_rows", [7, 1_000_000])
def test_equals_all_pairs(spark, chunk_rows):
    chance = random.Random(6)
    runs = []
    for run_id in range(300):
        key = "hot" if chance.random() < 0.7 else f"WO{chance.randrange(20)}"
        launched = chance.randrange(200)  # many ties
        length = chance.choice([None] * (run_id % 50 == 0) + [-5, 0, 1, 3, 10, 60])
        runs.append((run_id, key, launched, None if length is None else launched + length, chance.random() < 0.1))
    schema = "run_id long, work_order_code string, launched_at timestamp, final_at timestamp, launch_error boolean"
    frame = spark.createDataFrame([(r, k, at(a), at(b), error) for r, k, a, b, error in runs], schema)
    expected = set()
    for r, key, a, _, error in runs:
        open_ = sorted(
            (a2, q) for q, key2, a2, b2, error2 in runs
            if key2 == key and not error2 and (a2, q) < (a, r) and (b2 is None or b2 > a)
        )
        if open_ and not error:
            expected.add((r, key, len(open_), open_[0][1]))
    found = overlapping_runs(frame, chunk_rows=chunk_rows).drop("launched_at").collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 100
