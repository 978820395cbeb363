"""Batch jobs that write their results as tables.

``run_job_ledger`` is the end-to-end job: it reads the raw inputs of one
folder and writes every intermediate table a data team inspects (requests,
quarantine, decoded logs, undecodable logs, runs, final status, ledger
writes, outcomes) and the ledger. Each table is read back before the next
step uses it, so a later step never recomputes an earlier one. A failed run is
repeated with a new output folder.

Run from the command line::

    python -m jobtrail.plans.jobs job-ledger --input IN --output OUT [--stored PATH]
    python -m jobtrail.plans.jobs read-requests --input FILES --output OUT
    python -m jobtrail.plans.jobs upsert --input IN --output OUT
    python -m jobtrail.plans.jobs daily-versions --input IN --output OUT
    python -m jobtrail.plans.jobs masked-logs --input IN --output OUT
    python -m jobtrail.plans.jobs ledger-diff --input IN --output OUT
    python -m jobtrail.plans.jobs database-export --input IN --output OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators import exports as export_ops
from jobtrail.operators import ledger as ledger_ops
from jobtrail.operators import logs as log_ops
from jobtrail.operators import runs as run_ops
from jobtrail.operators.states import terminal_states
from jobtrail.plans.inputs import RunInputs
from jobtrail.sinks.tables import write_new_table
from jobtrail.sources.logs import decode_logs
from jobtrail.sources.requests import parse_requests, read_request_files, request_quarantine
from jobtrail.sources.tables import load_table


def _save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_new_table(df, path)
    return spark.read.parquet(path)


def run_job_ledger(
    spark: SparkSession, input_folder: str, output_folder: str, stored: str | None = None
) -> dict[str, str]:
    """Build the job ledger from the raw inputs and write it with its intermediate tables.

    With ``stored`` (a ledger table's path) the new ledger is that ledger
    brought up to date, written as a new table beside it; running the job
    again on the same inputs gives the same table. Returns the written paths.
    """
    out = {
        name: f"{output_folder.rstrip('/')}/{name}"
        for name in (
            "requests", "request_quarantine", "logs", "undecodable_logs", "runs",
            "final_status", "ledger_writes", "outcomes", "ledger",
        )
    }
    records = load_table(spark, input_folder, "request_records")
    keyed = run_ops.resolve_job_key(parse_requests(records, keep_sent_name=True))
    requests = _save(spark, keyed, out["requests"])
    _save(spark, request_quarantine(records), out["request_quarantine"])

    decoded = decode_logs(load_table(spark, input_folder, "log_files"), require_run_id=False)
    logs = _save(spark, decoded, out["logs"])
    _save(spark, log_ops.undecodable_logs(logs), out["undecodable_logs"])

    terminal = terminal_states(load_table(spark, input_folder, "state_changes"))
    launches = load_table(spark, input_folder, "launches")
    runs = _save(spark, run_ops.run_facts(requests, launches, terminal), out["runs"])

    digest = run_ops.log_digest(logs.where(F.col("run_id").isNotNull()))
    final = _save(spark, run_ops.final_facts(runs, digest), out["final_status"])
    writes = run_ops.start_records(runs).unionByName(run_ops.final_records(final))
    writes = _save(spark, writes, out["ledger_writes"])
    _save(spark, run_ops.job_outcomes(final), out["outcomes"])

    base = spark.read.parquet(stored) if stored else None
    write_new_table(ledger_ops.upsert_ledger(writes, base), out["ledger"])
    return out


def run_read_requests(spark: SparkSession, files: str, output_folder: str) -> DataFrame:
    """Read request records landed as JSON files; write and return one typed request per run.

    Writes ``requests``, ``quarantine`` (records whose body is no valid request) and
    ``unreadable`` (lines that are no record, with their file's path).
    """
    root = output_folder.rstrip("/")
    records, unreadable = read_request_files(spark, files)
    write_new_table(unreadable, f"{root}/unreadable")
    write_new_table(request_quarantine(records), f"{root}/quarantine")
    return _save(spark, parse_requests(records), f"{root}/requests")


def run_upsert(spark: SparkSession, input_folder: str, output: str) -> None:
    """Merge the queued writes into the stored ledger; write the result as a new table."""
    inputs = RunInputs(spark, input_folder)
    write_new_table(ledger_ops.upsert_ledger(inputs.ledger_writes, inputs.ledger_stored), output)


def run_daily_versions(spark: SparkSession, input_folder: str, output: str) -> None:
    """Write the ledger's daily versions, partitioned by the day each row took effect.

    The ledger of day d is ``read_daily_version(spark, output, d)``.
    """
    inputs = RunInputs(spark, input_folder)
    history = ledger_ops.ledger_daily_history(inputs.ledger_stored, inputs.ledger_writes)
    write_new_table(history, output, partition_by=["valid_from"])


def read_daily_version(spark: SparkSession, versions: str, day: str) -> DataFrame:
    """The ledger as it stood after the writes of ``day`` (YYYY-MM-DD)."""
    d = F.lit(day).cast("date")
    rows = spark.read.parquet(versions)
    live = (F.col("valid_from").isNull() | (F.col("valid_from") <= d)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > d)
    )
    return rows.where(live).select(*ledger_ops.LEDGER_COLUMNS)


def run_masked_logs(spark: SparkSession, input_folder: str, output: str) -> None:
    """Write every decodable log masked, one text per run."""
    write_new_table(log_ops.masked_logs(RunInputs(spark, input_folder).decoded_logs), output)


def run_ledger_diff(spark: SparkSession, input_folder: str, output: str) -> None:
    """Write the change feed that merging the queued writes makes."""
    inputs = RunInputs(spark, input_folder)
    write_new_table(ledger_ops.ledger_diff(inputs.ledger_stored, inputs.ledger_writes), output)


def run_database_export(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Run the exports that launched runs ask for.

    Writes what each run asks for (``requested``), each run's exports (``exports``), the request
    texts that state none (``refused``) and the exported rows (``rows``).
    """
    inputs = RunInputs(spark, input_folder)
    root = output_folder.rstrip("/")
    asked = export_ops.requested_exports(inputs.requests, inputs.launches)
    asked = _save(spark, asked, f"{root}/requested")
    exports = _save(spark, export_ops.export_list(asked), f"{root}/exports")
    write_new_table(export_ops.refused_requests(asked), f"{root}/refused")
    write_new_table(export_ops.exported_rows(exports, inputs.source_rows), f"{root}/rows")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobtrail.plans.jobs")
    parser.add_argument(
        "command",
        choices=["job-ledger", "read-requests", "upsert", "daily-versions", "masked-logs", "ledger-diff", "database-export"],
    )
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="folder or table to write")
    parser.add_argument("--stored", help="stored ledger table to bring up to date")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"jobtrail {args.command}").getOrCreate()
    if args.command == "job-ledger":
        run_job_ledger(spark, args.input, args.output, args.stored)
    elif args.command == "read-requests":
        run_read_requests(spark, args.input, args.output)
    elif args.command == "upsert":
        run_upsert(spark, args.input, args.output)
    elif args.command == "daily-versions":
        run_daily_versions(spark, args.input, args.output)
    elif args.command == "masked-logs":
        run_masked_logs(spark, args.input, args.output)
    elif args.command == "database-export":
        run_database_export(spark, args.input, args.output)
    else:
        run_ledger_diff(spark, args.input, args.output)


if __name__ == "__main__":
    main()
