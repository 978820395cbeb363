"""How recent the newest ledger write was at the end of each day, told from what had landed by then.

A run's newest write can become older again: an undecodable log withdraws its final write, and
a final callback with a smaller seq that lands later replaces the final time. So a run has one
write time for each span of days between two landings, and a day's newest write is the maximum
over the spans that cover it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.status import is_final_state
from jobtrail.functions.time import utc_date
from jobtrail.sources.logs import decode_logs
from jobtrail.sources.requests import classify_request_records

#: When the rows of each input land.
LANDING_TIME = {
    "request_records": "received_at",
    "launches": "launched_at",
    "state_changes": "received_at",
    "log_files": "modification_time",
}

#: What is known of a run, and how rows about it combine.
_COMBINED = {
    "requested": F.max,
    "launched_at": F.max,
    "launch_error": F.max,
    "readable": F.max,
    "final": F.min,  # the smallest seq, with its time
}


def landing_days(inputs: dict[str, DataFrame]) -> DataFrame:
    """(day, landed_at): each UTC day on which rows of any input landed, and the latest time among them."""
    times = [inputs[name].select(F.col(column).alias("landed_at")) for name, column in LANDING_TIME.items()]
    return reduce(DataFrame.unionByName, times).groupBy(utc_date(F.col("landed_at")).alias("day")).agg(
        F.max("landed_at").alias("landed_at")
    )


def run_days(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row for each run and day on which something landed that its write times depend on.

    Columns: run_id, day, requested, launched_at, launch_error, readable (its log can be decoded),
    final (seq and time of the first final callback). What did not land that day is null.
    """
    day = {name: utc_date(F.col(column)).alias("day") for name, column in LANDING_TIME.items()}
    requests = classify_request_records(inputs["request_records"]).where(F.col("reason").isNull())
    finals = inputs["state_changes"].where(is_final_state(F.col("state")))
    rows = [
        requests.select("run_id", day["request_records"], F.lit(True).alias("requested")),
        inputs["launches"].select("run_id", day["launches"], "launched_at", "launch_error"),
        decode_logs(inputs["log_files"]).select("run_id", day["log_files"], F.col("decode_ok").alias("readable")),
        finals.select("run_id", day["state_changes"], F.struct("seq", F.col("changed_at").alias("at")).alias("final")),
    ]
    return merge_run_days(reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), rows))


def merge_run_days(rows: DataFrame) -> DataFrame:
    """Rows of ``run_days`` from several batches, one for each run and day again."""
    return rows.groupBy("run_id", "day").agg(*[how(name).alias(name) for name, how in _COMBINED.items()])


def _newest_write() -> Column:
    """The later of a run's start and final write, from what is known of it; null if it has neither."""
    start = F.when(~F.col("launch_error"), F.col("launched_at"))
    completed = F.col("launch_error") | F.col("final").isNotNull()
    final = F.when(completed & F.coalesce("readable", F.lit(True)), F.coalesce("final.at", "launched_at"))
    return F.when(F.col("requested") & F.col("launched_at").isNotNull(), F.greatest(start, final))


def newest_writes(rows: DataFrame, days: DataFrame) -> DataFrame:
    """(day, newest_write_at) for each of the ``days``, over the runs of some ``run_days`` rows.

    ``days`` must hold every day of the rows. Runs are reduced to one row for each pair of days
    that bound a span, so what follows depends on the number of days, not of runs.
    """
    by_day = Window.partitionBy("run_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    known = merge_run_days(rows).select(
        "day", F.lead("day").over(by_day).alias("until"), *[how(name).over(so_far).alias(name) for name, how in _COMBINED.items()]
    )
    spans = known.select("day", "until", _newest_write().alias("at")).groupBy("day", "until").agg(F.max("at").alias("at"))
    ended = spans.where("until is not null and at is not null").select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), F.col("at").alias("ended")
    )
    lasting = spans.where("until is null").select("day", F.col("at").alias("lasting"))
    listed = days.select("day", F.lit(True).alias("listed"))
    per_day = (
        listed.unionByName(ended, allowMissingColumns=True).unionByName(lasting, allowMissingColumns=True)
        .groupBy("day").agg(F.max("listed").alias("listed"), F.max("ended").alias("ended"), F.max("lasting").alias("lasting"))
    )
    # One row a day, so a single task holds them all.
    lasting_so_far = F.max("lasting").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select("day", "listed", F.greatest("ended", lasting_so_far).alias("newest_write_at")).where("listed").drop("listed")


def update_newest(days: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Carry each day's newest write on to a state in which some runs have changed.

    ``days`` has day and ``held``: null for a new day, else a struct of the newest write so far.
    ``before`` and ``after`` are the ``run_days`` rows of the changed runs. Returns (day,
    newest_write_at, fallen). Where ``fallen``, a changed run held the maximum and has lost it, so
    the other runs have to be asked as well.
    """
    # Between two known days nothing had changed, so a new day starts with what held before it.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    held = days.select("day", F.last("held", ignorenulls=True).over(earlier)["newest_write_at"].alias("held"))
    was = newest_writes(before, days).withColumnRenamed("newest_write_at", "was")
    now = newest_writes(after, days).withColumnRenamed("newest_write_at", "now")
    lower = F.col("held").isNotNull() & (F.col("now").isNull() | (F.col("now") < F.col("held")))
    return held.join(was, "day").join(now, "day").select(
        "day", F.greatest("held", "now").alias("newest_write_at"), (lower & F.col("was").eqNullSafe(F.col("held"))).alias("fallen")
    )
