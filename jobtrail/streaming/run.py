"""Command-line entry point of the streaming jobs.

Each input is a folder where Parquet files in the layout of its raw table
land over time (``<landing>/<table>/``); launcher logs may instead land as
plain files (``--log-dir``). With ``--once`` the job processes what has landed
and stops; otherwise it runs until stopped.

    python -m jobtrail.streaming.run ledger --landing L --stored S --sink OUT
    python -m jobtrail.streaming.run ledger-status --landing L --stored S --sink OUT
    python -m jobtrail.streaming.run terminal-states --landing L --sink OUT
    python -m jobtrail.streaming.run requests --landing L --sink OUT
    python -m jobtrail.streaming.run logs --landing L --sink OUT [--log-dir D]
    python -m jobtrail.streaming.run job-ledger --landing L --stored S --sink OUT [--log-dir D]
    python -m jobtrail.streaming.run ledger-lag --landing L --sink OUT [--log-dir D]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.logs import read_log_stream
from jobtrail.sources.tables import RAW_TABLES
from jobtrail.streaming import jobs


def landing_stream(spark: SparkSession, landing: str, table: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(RAW_TABLES[table])
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(f"{landing.rstrip('/')}/{table}")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobtrail.streaming.run")
    parser.add_argument(
        "job",
        choices=["ledger", "ledger-status", "terminal-states", "requests", "logs", "job-ledger", "ledger-lag"],
    )
    parser.add_argument("--landing", required=True, help="folder with one landing folder per table")
    parser.add_argument("--sink", required=True)
    parser.add_argument("--stored", help="stored ledger table (Parquet)")
    parser.add_argument("--checkpoint", help="defaults to a folder under spark.checkpoint.dir")
    parser.add_argument("--log-dir", help="folder where launcher log files land as plain files")
    parser.add_argument("--max-files", type=int, default=100, help="files per micro-batch")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument(
        "--compact-every", type=int, help="write a compacted copy of the sink every N batches"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"jobtrail stream {args.job}").getOrCreate()
    trigger = {"availableNow": True} if args.once else None

    def stream(table: str) -> DataFrame:
        if table == "log_files" and args.log_dir:
            return read_log_stream(spark, args.log_dir, max_files=args.max_files)
        return landing_stream(spark, args.landing, table, args.max_files)

    stored = spark.read.schema(RAW_TABLES["ledger_stored"]).parquet(args.stored) if args.stored else None
    if args.job in ("ledger-status", "job-ledger") and stored is None:
        parser.error(f"{args.job} needs --stored")
    if args.job == "ledger":
        query = jobs.stream_ledger(
            stream("ledger_writes"), args.sink, args.checkpoint, trigger, stored=stored,
            compact_every=args.compact_every,
        )
    elif args.job == "ledger-status":
        query = jobs.ledger_status_stream(
            stream("ledger_writes"), stored, args.sink, args.checkpoint, trigger,
            compact_every=args.compact_every,
        )
    elif args.job == "terminal-states":
        query = jobs.terminal_states_stream(
            stream("state_changes"), args.sink, args.checkpoint, trigger,
            compact_every=args.compact_every,
        )
    elif args.job == "requests":
        query = jobs.request_intake_stream(
            stream("request_records"), args.sink, args.checkpoint, trigger,
            compact_every=args.compact_every,
        )
    elif args.job == "logs":
        query = jobs.log_intake_stream(
            stream("log_files"), args.sink, args.checkpoint, trigger,
            compact_every=args.compact_every,
        )
    else:
        raw = {t: stream(t) for t in ["request_records", "launches", "state_changes", "log_files"]}
        options = {"compact_every": args.compact_every}
        if args.job == "job-ledger":
            query = jobs.job_ledger_stream(raw, stored, args.sink, args.checkpoint, trigger, **options)
        else:
            query = jobs.ledger_lag_stream(raw, args.sink, args.checkpoint, trigger, **options)
    query.awaitTermination()


if __name__ == "__main__":
    main()
