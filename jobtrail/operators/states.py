"""Operators over state callbacks (run_id, seq, state, changed_at, received_at).

Callbacks can land late and twice; ``seq`` gives the true event order and
rows equal in seq are copies. Per-run results are aggregates with map-side
combining, so a long-running run that reports thousands of callbacks adds one
row per map task to the shuffle, not all of its rows. Ordered results
(timelines, late landings) use the range-chunked scans of
``jobtrail.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.status import STATE_NAMES, is_final_state, state_code, state_name
from jobtrail.functions.time import seconds_between
from jobtrail.operators.ordered import DEFAULT_CHUNK_ROWS, scan_by_key, state_steps


def encode_status(state_changes: DataFrame) -> DataFrame:
    """Each distinct state value (null included) with its code, finality and row count."""
    counts = state_changes.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "state",
        state_code(F.col("state")).alias("job_status"),
        is_final_state(F.col("state")).alias("is_final"),
        "rows",
    )


def terminal_states(state_changes: DataFrame) -> DataFrame:
    """Each run's first final state by seq; later final states are ignored.

    Columns: run_id, state (null without a final row), final_seq, final_at,
    events (distinct callbacks of the run). The state travels through the
    aggregate as its integer code, so every buffer is fixed-width and the
    aggregate stays hash-based.
    """
    final_seq = F.when(is_final_state(F.col("state")), F.col("seq"))
    agg = state_changes.groupBy("run_id").agg(
        F.min(final_seq).alias("final_seq"),
        F.min_by(state_code(F.col("state")), final_seq).alias("_code"),
        F.min_by(F.col("changed_at"), final_seq).alias("final_at"),
        F.count_distinct("seq").alias("events"),
    )
    return agg.select(
        "run_id",
        state_name(F.col("_code")).alias("state"),
        "final_seq",
        "final_at",
        "events",
    )


def conflicting_final_states(state_changes: DataFrame) -> DataFrame:
    """Runs whose final callbacks name at least two different states."""
    finals = state_changes.where(is_final_state(F.col("state")))
    code = state_code(F.col("state"))
    agg = finals.groupBy("run_id").agg(
        F.min_by(code, F.col("seq")).alias("_first"),
        F.max_by(code, F.col("seq")).alias("_last"),
        F.count_distinct("seq").alias("finals"),
        F.min(code).alias("_lo"),
        F.max(code).alias("_hi"),
    )
    return agg.where(F.col("_lo") != F.col("_hi")).select(
        "run_id",
        state_name(F.col("_first")).alias("first_state"),
        state_name(F.col("_last")).alias("last_state"),
        "finals",
    )


def stuck_runs(launches: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Launched runs (no launch error) that never reached a final state."""
    per_run = state_changes.groupBy("run_id").agg(
        F.max(F.when(is_final_state(F.col("state")), True)).alias("_final"),
        F.max_by(F.struct("state", "changed_at"), F.col("seq")).alias("_last"),
    )
    runs = launches.where(~F.col("launch_error")).join(per_run, "run_id", "left")
    return runs.where(F.col("_final").isNull()).select(
        "run_id",
        "application_id",
        "launched_at",
        F.col("_last.state").alias("last_state"),
        F.col("_last.changed_at").alias("last_changed_at"),
    )


def run_durations(launches: DataFrame, terminal: DataFrame) -> DataFrame:
    """Seconds from launch to the first final state, for runs that have one."""
    done = terminal.where(F.col("state").isNotNull()).select("run_id", "state", "final_at")
    return launches.join(done, "run_id", "inner").select(
        "run_id",
        "state",
        "launched_at",
        "final_at",
        seconds_between(F.col("launched_at"), F.col("final_at")).alias("seconds"),
    )


def late_state_changes(state_changes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Callbacks that landed after a later event of the same run had landed.

    A row is late when some row of its run with a larger seq has a strictly
    smaller received_at, i.e. when its received_at exceeds the minimum
    received_at over the run's later rows.
    """
    scanned = scan_by_key(
        state_changes,
        keys=["run_id"],
        order=["seq"],
        later_min=["received_at"],
        chunk_rows=chunk_rows,
        dedupe=True,
    )
    late = scanned.where(F.col("received_at") > F.col("later_min_received_at"))
    return late.select(
        "seq",
        "run_id",
        "state",
        "changed_at",
        "received_at",
        seconds_between(F.col("changed_at"), F.col("received_at")).alias("lag_seconds"),
    )


def state_timeline(state_changes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each run's state history with repeated consecutive states collapsed.

    One row per run and step: step (from 1), state, first_seq and first_at of
    the step's first callback, and repeats (callbacks in the step).
    """
    steps = state_steps(state_changes, chunk_rows=chunk_rows)
    agg = steps.groupBy("run_id", "step").agg(
        F.min_by(F.struct("seq", "state", "changed_at"), F.col("seq")).alias("_first"),
        F.count(F.lit(1)).alias("repeats"),
    )
    return agg.select(
        "run_id",
        "step",
        F.col("_first.state").alias("state"),
        F.col("_first.seq").alias("first_seq"),
        F.col("_first.changed_at").alias("first_at"),
        "repeats",
    )


def state_transition_counts(state_changes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How often runs move from one state to the next, and in how many runs."""
    steps = state_steps(state_changes, chunk_rows=chunk_rows)
    moves = steps.where(F.col("is_start") & F.col("has_prev")).select(
        F.col("prev_state").alias("from_state"), F.col("state").alias("to_state"), "run_id"
    )
    return moves.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("run_id").alias("runs"),
    )


__all__ = [
    "STATE_NAMES",
    "encode_status",
    "terminal_states",
    "conflicting_final_states",
    "stuck_runs",
    "run_durations",
    "late_state_changes",
    "state_timeline",
    "state_transition_counts",
]
