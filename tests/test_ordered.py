"""Chunked ordered scans agree with a direct computation, also when chunks
split a hot key into many pieces."""

from __future__ import annotations

import datetime as dt
import random

from compare import _norm
from jobtrail.operators.ledger import superseded_late_writes, work_order_history
from jobtrail.operators.states import late_state_changes, state_timeline, state_transition_counts

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
STATES = ["SUBMITTED", "RUNNING", "RUNNING", "RUNNING", "FINISHED", None, "Running"]


def events(seed=7, n=600):
    """Callbacks where run 1 holds about a third of the rows, with copies and late landings."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        run = 1 if rnd.random() < 0.35 else rnd.randint(2, 40)
        changed = T0 + dt.timedelta(seconds=seq)
        received = changed + dt.timedelta(seconds=rnd.choice([1, 1, 1, 500]))
        rows.append((run, seq * 1000, rnd.choice(STATES), changed, received))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "run_id long, seq long, state string, changed_at timestamp, received_at timestamp"
    )


def expected_steps(rows):
    by_run = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[1])):
        by_run.setdefault(r[0], []).append(r)
    steps = []
    for run, rs in by_run.items():
        for r in rs:
            if steps and steps[-1]["run_id"] == run and steps[-1]["state"] == r[2]:
                steps[-1]["repeats"] += 1
            else:
                n = 1 if not steps or steps[-1]["run_id"] != run else steps[-1]["step"] + 1
                steps.append({"run_id": run, "step": n, "state": r[2], "first_seq": r[1],
                              "first_at": r[3], "repeats": 1})
    return steps


def test_state_timeline_chunked(spark):
    rows = events()
    got = sorted(
        tuple(_norm(v) for v in r)
        for r in state_timeline(frame(spark, rows), chunk_rows=5).collect()
    )
    want = sorted(tuple(_norm(v) for v in s.values()) for s in expected_steps(rows))
    assert got == want


def test_transitions_chunked(spark):
    rows = events(seed=3)
    steps = expected_steps(rows)
    pairs = {}
    for a, b in zip(steps, steps[1:]):
        if a["run_id"] == b["run_id"]:
            pairs.setdefault((a["state"], b["state"]), []).append(a["run_id"])
    want = sorted(((k[0], k[1], len(v), len(set(v))) for k, v in pairs.items()), key=repr)
    got = state_transition_counts(frame(spark, rows), chunk_rows=4).collect()
    assert sorted(((r[0], r[1], r[2], r[3]) for r in got), key=repr) == want


def test_late_changes_chunked(spark):
    rows = events(seed=11)
    distinct = sorted(set(rows))
    want = sorted(
        r[1] for r in distinct
        if any(o[0] == r[0] and o[1] > r[1] and o[4] < r[4] for o in distinct)
    )
    got = sorted(r.seq for r in late_state_changes(frame(spark, rows), chunk_rows=6).collect())
    assert got == want


def writes(seed=5, n=400):
    rnd = random.Random(seed)
    rows = []
    for run in range(1, n + 1):
        key = "HOT" if rnd.random() < 0.4 else f"K{rnd.randint(1, 15)}"
        for phase in (0, 1):
            at = T0 + dt.timedelta(minutes=run * 3 + phase - rnd.choice([0, 0, 0, 700]))
            rows.append((run * 10, phase, key, "log", 3 + phase, None, at))
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    return rows


def writes_frame(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_id long, phase int, work_order_code string, log_content string, job_status int, "
        "application_id string, written_at timestamp",
    )


def test_history_and_superseded_chunked(spark):
    rows = writes()
    distinct = sorted(set(rows), key=lambda r: (r[2], r[0], r[1]))
    version, want_history = {}, []
    for r in distinct:
        version[r[2]] = version.get(r[2], 0) + 1
        want_history.append((r[2], version[r[2]], r[0], r[1]))
    got = work_order_history(writes_frame(spark, rows), chunk_rows=7).collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in got) == sorted(want_history)
    want_late = sorted(
        (w[0], w[1]) for w in distinct
        if any(o[2] == w[2] and (o[0], o[1]) > (w[0], w[1]) and o[6] < w[6] for o in distinct)
    )
    got = superseded_late_writes(writes_frame(spark, rows), chunk_rows=7).collect()
    assert sorted((r.run_id, r.phase) for r in got) == want_late
