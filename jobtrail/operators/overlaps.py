"""Runs of one work order that were launched while another was still running.

Reruns of a work order write the same log file and the same ledger row, so runs that overlap
spoil each other's results. A sweep over each work order's launches and ends, in order of time,
counts the runs that are open. It is cut into chunks that carry the count and the oldest open run
across their borders, so a work order that is run very often is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.operators.ledger import KEY
from jobtrail.operators.ordered import DEFAULT_CHUNK_ROWS, scan_by_key


def overlapping_runs(runs: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each run during whose launch earlier runs of its work order were open.

    A run is open from ``launched_at`` until, but not including, ``final_at``, and for ever
    without one. Runs with a launch error are left out. Earlier means a smaller (launched_at,
    run_id). Columns: run_id, work_order_code, launched_at, running (earlier runs still open) and
    oldest_run_id (the earliest of them).
    """
    launched, ended = F.unix_micros("launched_at"), F.unix_micros("final_at")
    runs = runs.where(~F.col("launch_error")).select(
        KEY, "run_id", launched.alias("at"), F.when(ended > launched, ended).alias("end"), ended.isNull().alias("endless")
    )
    # Only a run that outlasts all earlier ones can ever be the oldest open one.
    runs = scan_by_key(runs, [KEY], ["at", "run_id"], earlier_max=["end"], chunk_rows=chunk_rows)
    outlasts = F.coalesce(F.col("end") > F.col("earlier_max_end"), F.lit(True))
    myself = F.struct("at", "run_id")
    nobody = F.lit(None).cast("struct<at:bigint,run_id:bigint>")
    opens = F.struct(
        F.col("at"), F.lit(1).alias("opens"), F.when(F.col("end").isNotNull() | F.col("endless"), 1).otherwise(0).alias("change"),
        F.when(F.col("endless"), myself).otherwise(nobody).alias("endless"), nobody.alias("closing"),
    )
    closes = F.struct(
        F.col("end").alias("at"), F.lit(0).alias("opens"), F.lit(-1).alias("change"),
        nobody.alias("endless"), F.when(outlasts, myself).otherwise(nobody).alias("closing"),
    )
    # Ends come before launches of the same moment.
    events = runs.select(KEY, "run_id", F.inline(F.when(F.col("end").isNotNull(), F.array(opens, closes)).otherwise(F.array(opens))))
    swept = scan_by_key(
        events, [KEY], ["at", "opens", "run_id"], later_min=["closing"], earlier_sum=["change"], earlier_min=["endless"], chunk_rows=chunk_rows
    )
    return swept.where((F.col("opens") == 1) & (F.col("earlier_sum_change") > 0)).select(
        "run_id", KEY, F.timestamp_micros("at").alias("launched_at"), F.col("earlier_sum_change").alias("running"),
        F.least("later_min_closing", "earlier_min_endless")["run_id"].alias("oldest_run_id"),
    )
