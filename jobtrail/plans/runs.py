"""Queries over runs: the runs table, the ledger writes they imply, outcomes
and run-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions.lines import split_lines
from jobtrail.functions.masking import mask_line
from jobtrail.functions.paths import run_id_from_path
from jobtrail.functions.time import utc_date
from jobtrail.operators import overlaps
from jobtrail.operators import runs as run_ops
from jobtrail.operators.exports import export_list, exported_rows, requested_exports, table_access
from jobtrail.operators.ledger import WRITE_COLUMNS
from jobtrail.operators.logs import SQL_ERROR_MARKER
from jobtrail.plans.inputs import RunInputs
from jobtrail.sources.requests import parse_requests


def runs_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per requested and launched run, with key, launch result and final state."""
    return RunInputs(spark, folder).runs.select(*run_ops.RUNS_TABLE_COLUMNS)


def start_records(spark: SparkSession, folder: str) -> DataFrame:
    """The RUNNING ledger write of every successfully launched run."""
    return RunInputs(spark, folder).start_writes.select(*WRITE_COLUMNS)


def final_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored status of every finalised run, after log and launch errors."""
    return RunInputs(spark, folder).final.select(*run_ops.FINAL_STATUS_COLUMNS)


def assemble_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log text of each final write, and the number of log lines used."""
    return RunInputs(spark, folder).final.select("run_id", "log_content", "lines")


def ledger_writes_build(spark: SparkSession, folder: str) -> DataFrame:
    """The start and final ledger writes that the raw inputs imply."""
    return RunInputs(spark, folder).built_writes.select(*WRITE_COLUMNS)


def job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What each finalised run returns to its caller."""
    return run_ops.job_outcomes(RunInputs(spark, folder).final)


def hidden_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Runs reported FINISHED whose log shows a SQL exception, with the first such line."""
    inputs = RunInputs(spark, folder)
    runs = inputs.runs.where(~F.col("launch_error") & (F.col("state") == "FINISHED"))
    logs = inputs.decoded_logs.where(
        F.col("decode_ok") & F.col("log_text").contains(SQL_ERROR_MARKER)
    ).select(
        "run_id",
        F.try_element_at(
            F.filter(split_lines(F.col("log_text")), lambda l: l.contains(SQL_ERROR_MARKER)),
            F.lit(1),
        ).alias("_first"),
    )
    return runs.join(logs, "run_id", "inner").select(
        "run_id", "work_order_code", "application_id", mask_line(F.col("_first")).alias("first_error")
    )


def orphan_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs missing from at least one raw input, with where each appears."""
    inputs = RunInputs(spark, folder)
    sources = {
        "in_requests": inputs.requests.select("run_id"),
        "in_launches": inputs.launches.select("run_id"),
        "in_states": inputs.state_changes.select("run_id"),
        "in_logs": inputs.log_files.select(run_id_from_path(F.col("path")).alias("run_id")).where(
            F.col("run_id").isNotNull()
        ),
    }
    tagged = None
    for i, (name, frame) in enumerate(sources.items()):
        part = frame.select("run_id", F.lit(1 << i).alias("_bit"))
        tagged = part if tagged is None else tagged.unionByName(part)
    members = tagged.groupBy("run_id").agg(F.bit_or("_bit").alias("_bits"))
    full = (1 << len(sources)) - 1
    return members.where(F.col("_bits") != full).select(
        "run_id",
        *[
            ((F.col("_bits").bitwiseAND(F.lit(1 << i))) != 0).alias(name)
            for i, name in enumerate(sources)
        ],
    )


def daily_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per launch day and final ledger status (null when not finalised)."""
    inputs = RunInputs(spark, folder)
    status = inputs.final.select("run_id", "job_status")
    runs = inputs.runs.select("run_id", "launched_at").join(status, "run_id", "left")
    return runs.groupBy(utc_date(F.col("launched_at")).alias("day"), "job_status").agg(
        F.count(F.lit(1)).alias("runs")
    )


def app_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per export application: finalised runs, finished, failed and failure rate."""
    final = RunInputs(spark, folder).final
    agg = final.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("job_status") == 4, True)).alias("finished"),
        F.count(F.when(F.col("job_status") == 5, True)).alias("failed"),
    )
    return agg.withColumn("failure_rate", (F.col("failed") / F.col("runs")).cast("double"))


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs launched while earlier runs of the same work order were still running."""
    return overlaps.overlapping_runs(RunInputs(spark, folder).runs)


def database_export(spark: SparkSession, folder: str) -> DataFrame:
    """The source rows that the launched runs' requests export, each export once."""
    inputs = RunInputs(spark, folder)
    asked = requested_exports(inputs.requests, inputs.launches)
    return exported_rows(export_list(asked), inputs.source_rows)


def table_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which operators exported which source tables, how often and with what success."""
    inputs = RunInputs(spark, folder)
    requests = run_ops.resolve_job_key(parse_requests(inputs.request_records, keep_sent_name=True, keep_operator=True))
    runs = run_ops.run_facts(requests, inputs.launches, inputs.terminal)
    return table_access(requests, runs, run_ops.final_facts(runs, inputs.digest))
