"""Ledger operators: merge queued writes into the stored ledger, and reports on
the write queue.

The ledger holds one row per work order (``work_order_code``, compared
exactly). A write carries the whole row; the write with the largest
``(run_id, phase)`` wins and replaces all values, nulls included. A stored
row ranks by its own ``(run_id, phase)``; a legacy stored row without them
ranks below every write, and a write beats a stored row of equal rank. Since
the winner is a maximum, the merge is order-free, idempotent and associative:
reordering, replaying or batching writes gives the same ledger.

The merge is one aggregate keyed by work order. Its partial (map-side) step
keeps one candidate per key per task, so a work order that is re-run
everywhere shrinks to a row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.status import RUNNING
from jobtrail.functions.text import strip_blank
from jobtrail.functions.time import utc_date
from jobtrail.operators.ordered import DEFAULT_CHUNK_ROWS, scan_by_key

KEY = "work_order_code"
VALUES = ["log_content", "job_status", "application_id", "run_id", "phase"]
LEDGER_COLUMNS = [KEY, *VALUES]
WRITE_COLUMNS = ["run_id", "phase", KEY, "log_content", "job_status", "application_id"]

_SRC = "_src"  # 0 stored row, 1 queued write


def without_log_text(rows: DataFrame) -> DataFrame:
    """Ledger rows or writes with log_content set to null.

    Reports that only count statuses or look at ids merge these instead: the
    merge's buffer is a struct, which Spark does not prune, so without this
    every log text would be read and shuffled only to be dropped.
    """
    return rows.withColumn("log_content", F.lit(None).cast("string"))


def _candidates(writes: DataFrame, stored: DataFrame | None, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [KEY, *VALUES, *extra]
    cand = writes.select(*cols, F.lit(1).alias(_SRC))
    if stored is not None:
        st = stored.select(
            KEY,
            *VALUES,
            *[F.lit(None).cast(writes.schema[c].dataType).alias(c) for c in extra],
            F.lit(0).alias(_SRC),
        )
        cand = cand.unionByName(st)
    return cand


def _rank() -> Column:
    """Precedence of a candidate: rows with a run first, then (run_id, phase),
    then a write before a stored row."""
    return F.struct(
        F.col("run_id").isNotNull().alias("has_run"),
        F.col("run_id"),
        F.col("phase"),
        F.col(_SRC),
    )


def _winner() -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in VALUES]), _rank())


def upsert_ledger(writes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge writes into the stored ledger; one row per key of either."""
    merged = _candidates(writes, stored).groupBy(KEY).agg(_winner().alias("w"))
    return merged.select(KEY, *[F.col(f"w.{c}").alias(c) for c in VALUES])


def ledger_as_of(
    stored: DataFrame, writes: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """The ledger from the stored rows and the writes queued at or before ``as_of``."""
    return upsert_ledger(writes.where(F.col("written_at") <= F.lit(as_of).cast("timestamp")), stored)


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Keys per status, and how many of them have no application id."""
    return ledger.groupBy("job_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("application_id").isNull(), True)).alias("null_app_ids"),
    )


def ledger_diff(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """What merging the writes changes, per key that has a write.

    change is 'insert' for a key new to the stored ledger, 'update' when the
    merged row differs in log_content, job_status or application_id (null
    equal to null), else 'same'. One aggregate computes the winner and keeps
    the stored row beside it.
    """
    old_row = F.struct(*[F.col(c) for c in ["log_content", "job_status", "application_id"]])
    agg = _candidates(writes, stored).groupBy(KEY).agg(
        _winner().alias("w"),
        F.max(F.when(F.col(_SRC) == 0, old_row)).alias("old"),
        F.max(_SRC).alias("_has_write"),
    )
    same = (
        F.col("w.log_content").eqNullSafe(F.col("old.log_content"))
        & F.col("w.job_status").eqNullSafe(F.col("old.job_status"))
        & F.col("w.application_id").eqNullSafe(F.col("old.application_id"))
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("insert"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return agg.where(F.col("_has_write") == 1).select(
        KEY,
        change.alias("change"),
        F.col("old.job_status").alias("old_status"),
        F.col("w.job_status").alias("new_status"),
        F.col("old.application_id").alias("old_application_id"),
        F.col("w.application_id").alias("new_application_id"),
    )


def stale_running_keys(
    stored: DataFrame, writes: DataFrame, cutoff: dt.datetime | str
) -> DataFrame:
    """Keys whose merged row is RUNNING and that got no write since ``cutoff``."""
    cut = F.lit(cutoff).cast("timestamp")
    writes, stored = without_log_text(writes), without_log_text(stored)
    agg = _candidates(writes, stored, extra=("written_at",)).groupBy(KEY).agg(
        _winner().alias("w"),
        F.max("written_at").alias("last_written_at"),
    )
    recent = F.coalesce(F.col("last_written_at") >= cut, F.lit(False))
    return agg.where((F.col("w.job_status") == RUNNING) & ~recent).select(
        KEY,
        F.col("w.run_id").alias("run_id"),
        F.col("w.application_id").alias("application_id"),
        "last_written_at",
    )


def work_order_history(writes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every distinct write of each key, numbered 1, 2, ... by (run_id, phase)."""
    scanned = scan_by_key(
        writes.select(KEY, "run_id", "phase", "job_status", "application_id", "written_at"),
        keys=[KEY],
        order=["run_id", "phase"],
        position=True,
        chunk_rows=chunk_rows,
        dedupe=True,
    )
    return scanned.select(
        KEY,
        F.col("position").cast("int").alias("version"),
        "run_id",
        "phase",
        "job_status",
        "application_id",
        "written_at",
    )


def superseded_late_writes(writes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Writes queued after a write of the same key with larger (run_id, phase)."""
    scanned = scan_by_key(
        writes.select(KEY, "run_id", "phase", "written_at"),
        keys=[KEY],
        order=["run_id", "phase"],
        later_min=["written_at"],
        chunk_rows=chunk_rows,
        dedupe=True,
    )
    return scanned.where(F.col("written_at") > F.col("later_min_written_at")).select(
        "run_id", "phase", KEY, "written_at"
    )


def write_latency(writes: DataFrame) -> DataFrame:
    """Per run with both writes: time from the start write to the final write."""
    start = F.when(F.col("phase") == 0, F.col("written_at"))
    final = F.col("phase") == 1
    agg = writes.groupBy("run_id").agg(
        F.max(start).alias("started_at"),
        F.max(F.when(final, F.col("written_at"))).alias("finished_at"),
        F.max_by(F.col(KEY), F.when(final, F.lit(1))).alias(KEY),
        F.max_by(F.col("job_status"), F.when(final, F.lit(1))).alias("job_status"),
    )
    done = agg.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    return done.select(
        "run_id",
        KEY,
        "started_at",
        "finished_at",
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)).alias(
            "seconds"
        ),
        "job_status",
    )


def heavy_work_orders(writes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all queued writes, with their share.

    Counts are exact: the per-key count is an aggregate with map-side
    combining, and the total is a scalar subquery evaluated once.
    """
    total = writes.select(F.count(F.lit(1))).scalar()
    counts = writes.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        KEY, (F.col("_n") / total).cast("double").alias("share")
    )


def approx_keys_per_day(writes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Writes per UTC day, and an estimate of the distinct keys written that day.

    The estimate is a DataSketches HLL sketch merged across tasks, so each
    task ships one fixed-size sketch per day. The sketch keeps exact values
    while a day has few keys and switches to the HLL estimate as it grows;
    with ``lg_config_k`` = 14 its relative standard error is about 0.8%.
    """
    return writes.groupBy(utc_date(F.col("written_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(KEY, lg_config_k)).cast("double").alias("keys"),
    )


def key_case_collisions(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Keys that differ only by letter case or surrounding whitespace."""
    keys = stored.select(KEY).unionByName(writes.select(KEY)).distinct()
    # Under this collation, lower-casing does not depend on the JVM's locale.
    norm = F.collate(F.lower(F.collate(strip_blank(F.col(KEY)), "UNICODE")), "UTF8_BINARY")
    grouped = keys.groupBy(norm.alias("norm")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list(KEY)).alias("keys"),
    )
    return grouped.where(F.col("variants") >= 2)


def application_id_conflicts(
    launches: DataFrame, stored: DataFrame, writes: DataFrame
) -> DataFrame:
    """Application ids claimed by two or more runs, and the keys that carry them."""
    pairs = (
        launches.select("application_id", "run_id", F.lit(None).cast("string").alias(KEY))
        .unionByName(stored.select("application_id", "run_id", KEY))
        .unionByName(writes.select("application_id", "run_id", KEY))
        .where(F.col("application_id").isNotNull())
    )
    agg = pairs.groupBy("application_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(KEY).alias("keys"),
    )
    return agg.where(F.col("runs") >= 2)


def ledger_daily_history(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """The ledger as a history of daily versions.

    Days are the UTC dates of written_at. For each key, one row per version:
    valid_from (the day it took effect; null for a stored row that was in
    effect before the first day), valid_to (the day it was replaced, or null
    while current) and the ledger values. The ledger of day d is the set of
    rows with valid_from <= d (or null) and valid_to > d (or null).

    Each key has at most one candidate per day (an aggregate), and the
    per-key window then runs over days, so a key's work is bounded by the
    number of days, however many writes it gets.
    """
    day_best = (
        _candidates(writes.withColumn("day", utc_date(F.col("written_at"))), None, ("day",))
        .groupBy(KEY, "day")
        .agg(_winner().alias("w"), F.max(_rank()).alias("r"))
    )
    base = stored.select(
        KEY,
        F.lit(None).cast("date").alias("day"),
        F.struct(*[F.col(c) for c in VALUES]).alias("w"),
        F.struct(
            F.col("run_id").isNotNull().alias("has_run"),
            F.col("run_id"),
            F.col("phase"),
            F.lit(0).alias(_SRC),
        ).alias("r"),
    )
    per_day = day_best.unionByName(base)
    w = Window.partitionBy(KEY).orderBy(F.col("day").asc_nulls_first())
    best_so_far = F.max(F.struct("r", "w")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    current = per_day.select(KEY, "day", best_so_far.alias("cur"))
    changed = current.withColumn("_prev", F.lag("cur").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev.r") != F.col("cur.r"))
    )
    versions = changed.select(
        KEY,
        F.col("day").alias("valid_from"),
        F.lead("day").over(w).alias("valid_to"),
        *[F.col(f"cur.w.{c}").alias(c) for c in VALUES],
    )
    return versions


def ledger_daily_replay(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Status mix of the ledger after each day of writes, replayed in day order.

    Each version adds one key to its status on valid_from and removes it on
    valid_to; a running sum of these deltas per status over the days gives
    the counts. That sum runs over at most (days x statuses) rows.
    """
    history = ledger_daily_history(without_log_text(stored), without_log_text(writes))
    deltas = history.select(
        F.col("valid_from").alias("day"), "job_status", F.lit(1).alias("delta")
    ).unionByName(
        history.where(F.col("valid_to").isNotNull()).select(
            F.col("valid_to").alias("day"), "job_status", F.lit(-1).alias("delta")
        )
    )
    per_day = deltas.groupBy("day", "job_status").agg(F.sum("delta").alias("delta"))
    statuses = history.select(F.collect_set("job_status")).scalar()
    days = writes.select(utc_date(F.col("written_at")).alias("day")).distinct()
    grid = days.select("day", F.explode(statuses).alias("job_status")).unionByName(
        per_day.where(F.col("day").isNull()).select("day", "job_status")
    )
    # The stored baseline has a null day, so the days are matched null-safely.
    known = per_day.select(
        F.col("day").alias("_day"), F.col("job_status").alias("_status"), "delta"
    )
    on = F.col("day").eqNullSafe(F.col("_day")) & (F.col("job_status") == F.col("_status"))
    filled = grid.join(known, on, "left").select(
        "day", "job_status", F.coalesce(F.col("delta"), F.lit(0)).alias("delta")
    )
    w = Window.partitionBy("job_status").orderBy(F.col("day").asc_nulls_first())
    counts = filled.withColumn(
        "rows", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return counts.where(F.col("day").isNotNull() & (F.col("rows") > 0)).select(
        "day", "job_status", F.col("rows").cast("long").alias("rows")
    )
