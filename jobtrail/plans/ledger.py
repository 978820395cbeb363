"""Queries over the ledger and the write queue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import ledger as ledger_ops
from jobtrail.plans.inputs import RunInputs

# Default points in time of the as-of and staleness reports (UTC).
DEFAULT_AS_OF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime) -> str:
    """An instant as an ISO text with offset, read the same in any session zone."""
    return value.isoformat()


def upsert_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger with every queued write merged in."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.upsert_ledger(inputs.ledger_writes, inputs.ledger_stored)


def job_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The job ledger built from the raw run inputs alone."""
    return ledger_ops.upsert_ledger(RunInputs(spark, folder).built_writes)


def job_ledger_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger brought up to date with the runs in the raw inputs."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.upsert_ledger(inputs.built_writes, inputs.ledger_stored)


def ledger_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The ledger as it stood at ``as_of``."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.ledger_as_of(inputs.ledger_stored, inputs.ledger_writes, _ts(as_of))


def ledger_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per status after merging the queued writes."""
    inputs = RunInputs(spark, folder)
    merged = ledger_ops.upsert_ledger(
        ledger_ops.without_log_text(inputs.ledger_writes),
        ledger_ops.without_log_text(inputs.ledger_stored),
    )
    return ledger_ops.ledger_status_summary(merged)


def ledger_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the queued writes changes, key by key."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.ledger_diff(inputs.ledger_stored, inputs.ledger_writes)


def stale_running_keys(
    spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Keys still RUNNING with no write since ``cutoff``."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.stale_running_keys(inputs.ledger_stored, inputs.ledger_writes, _ts(cutoff))


def work_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct queued write of each key, in precedence order."""
    return ledger_ops.work_order_history(RunInputs(spark, folder).ledger_writes)


def superseded_late_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes that arrived after a newer write of their key and had no effect."""
    return ledger_ops.superseded_late_writes(RunInputs(spark, folder).ledger_writes)


def write_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time between each run's start write and final write."""
    return ledger_ops.write_latency(RunInputs(spark, folder).ledger_writes)


def heavy_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least one percent of all queued writes."""
    return ledger_ops.heavy_work_orders(RunInputs(spark, folder).ledger_writes)


def approx_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Writes and estimated distinct keys per day."""
    return ledger_ops.approx_keys_per_day(RunInputs(spark, folder).ledger_writes)


def key_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only by case or surrounding whitespace."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.key_case_collisions(inputs.ledger_stored, inputs.ledger_writes)


def application_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Application ids claimed by more than one run."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.application_id_conflicts(
        inputs.launches, inputs.ledger_stored, inputs.ledger_writes
    )


def ledger_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Status mix of the ledger after each day of queued writes."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.ledger_daily_replay(inputs.ledger_stored, inputs.ledger_writes)


def ledger_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's daily versions: each key's rows with the days they held."""
    inputs = RunInputs(spark, folder)
    return ledger_ops.ledger_daily_history(inputs.ledger_stored, inputs.ledger_writes)
