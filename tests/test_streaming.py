"""Streaming jobs end equal to their batch queries, across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_folder
from jobtrail.plans import intake, ledger, logs
from jobtrail.plans.inputs import RunInputs
from jobtrail.schemas import LEDGER
from jobtrail.sources.tables import RAW_TABLES, load_table
from jobtrail.streaming import jobs

ORDER = {
    "request_records": "record_id",
    "launches": "launched_at",
    "state_changes": "received_at",
    "log_files": "modification_time",
    "ledger_writes": "written_at",
}
PARTS = 4


def land(spark, folder, table, landing, parts):
    """Write pieces of a table in arrival order, one Parquet file per piece."""
    df = load_table(spark, folder, table)
    order = F.col(ORDER[table]).cast("long") if table == "request_records" else F.unix_micros(ORDER[table])
    lo, hi = df.select(F.min(order), F.max(order)).first()
    piece = F.floor((order - F.lit(lo)) * PARTS / F.lit(hi - lo + 1))
    for i in parts:
        df.where(piece == i).coalesce(1).write.parquet(f"{landing}/{table}/part={i}")


def run_with_restart(spark, folder, base, tables, start):
    for stage in (range(0, 2), range(2, PARTS)):
        for t in tables:
            land(spark, folder, t, f"{base}/landing", stage)
        streams = {
            t: spark.readStream.schema(RAW_TABLES[t]).option("maxFilesPerTrigger", 1)
            .parquet(f"{base}/landing/{t}/part=*")
            for t in tables
        }
        query = start(streams, f"{base}/sink", f"{base}/checkpoint")
        query.processAllAvailable()
        query.stop()
    return f"{base}/sink"


@pytest.mark.parametrize("scale", ["odd"])
def test_stream_ledger(spark, scratch_dir, scale):
    folder = data_folder(scale)
    stored = RunInputs(spark, folder).ledger_stored
    sink = run_with_restart(
        spark, folder, scratch_dir, ["ledger_writes"],
        lambda s, sink, ck: jobs.stream_ledger(s["ledger_writes"], sink, ck, stored=stored),
    )
    got = jobs.read_stream_ledger(spark, sink)
    assert spark_rows(got) == spark_rows(ledger.upsert_ledger(spark, folder))


def test_ledger_status_stream(spark, scratch_dir):
    folder = data_folder("odd")
    stored = RunInputs(spark, folder).ledger_stored
    sink = run_with_restart(
        spark, folder, scratch_dir, ["ledger_writes"],
        lambda s, sink, ck: jobs.ledger_status_stream(s["ledger_writes"], stored, sink, ck),
    )
    want = ledger.ledger_status_summary(spark, folder).select("job_status", "rows")
    assert spark_rows(jobs.read_status_counts(spark, sink)) == spark_rows(want)


def test_request_and_log_intake(spark, scratch_dir):
    folder = data_folder("odd")
    sink = run_with_restart(
        spark, folder, f"{scratch_dir}/req", ["request_records"],
        lambda s, sink, ck: jobs.request_intake_stream(s["request_records"], sink, ck),
    )
    requests, quarantine = jobs.read_intake(spark, sink)
    assert spark_rows(requests) == spark_rows(intake.parse_requests(spark, folder))
    assert spark_rows(quarantine) == spark_rows(intake.request_quarantine(spark, folder))
    sink = run_with_restart(
        spark, folder, f"{scratch_dir}/logs", ["log_files"],
        lambda s, sink, ck: jobs.log_intake_stream(s["log_files"], sink, ck),
    )
    assert spark_rows(jobs.read_decoded_logs(spark, sink)) == spark_rows(
        logs.read_job_logs(spark, folder)
    )


def test_job_ledger_stream(spark, scratch_dir):
    folder = data_folder("sf0.001")
    stored = RunInputs(spark, folder).ledger_stored
    tables = ["request_records", "launches", "state_changes", "log_files"]
    sink = run_with_restart(
        spark, folder, scratch_dir, tables,
        lambda s, sink, ck: jobs.job_ledger_stream(s, stored, sink, ck),
    )
    got = jobs.read_job_ledger(spark, sink)
    assert spark_rows(got) == spark_rows(ledger.job_ledger_incremental(spark, folder))


def test_command_line_ledger_once(spark, scratch_dir):
    from jobtrail.streaming import run

    folder = data_folder("sf0.001")
    land(spark, folder, "ledger_writes", f"{scratch_dir}/landing", range(PARTS))
    run.main(["ledger", "--landing", f"{scratch_dir}/landing", "--sink", f"{scratch_dir}/sink",
              "--stored", f"{folder}/ledger_stored.parquet",
              "--checkpoint", f"{scratch_dir}/ck", "--once", "--max-files", "1"])
    got = jobs.read_stream_ledger(spark, f"{scratch_dir}/sink")
    assert spark_rows(got) == spark_rows(ledger.upsert_ledger(spark, folder))


def test_log_files_landing_as_files(spark, scratch_dir):
    import os

    from jobtrail.sources.logs import read_log_stream

    folder = data_folder("sf0.001")
    files = load_table(spark, folder, "log_files").collect()
    for f in files:
        target = os.path.join(scratch_dir, "logs", f.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(bytes(f.content))
    query = jobs.log_intake_stream(
        read_log_stream(spark, f"{scratch_dir}/logs"), f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    )
    query.processAllAvailable()
    query.stop()
    got = jobs.read_decoded_logs(spark, f"{scratch_dir}/sink")
    nonempty = [f for f in files if f.length > 0]
    assert got.count() == len(nonempty)
    want = {f.path: None for f in nonempty}
    for r in got.collect():
        suffix = r.path.split("/logs/", 1)[1]
        assert suffix in want
    decoded = {r.path: r for r in logs.read_job_logs(spark, folder).collect()}
    for r in got.collect():
        base = decoded[r.path.split("/logs/", 1)[1]]
        assert (r.run_id, r.charset, r.log_text) == (base.run_id, base.charset, base.log_text)


def test_ledger_streams_with_compaction(spark, scratch_dir):
    import os

    folder = data_folder("odd")
    stored = RunInputs(spark, folder).ledger_stored
    sink = run_with_restart(
        spark, folder, f"{scratch_dir}/a", ["ledger_writes"],
        lambda s, sink, ck: jobs.stream_ledger(
            s["ledger_writes"], sink, ck, stored=stored, compact_every=1
        ),
    )
    assert os.listdir(f"{sink}/compacted/base")
    got = jobs.read_stream_ledger(spark, sink)
    assert spark_rows(got) == spark_rows(ledger.upsert_ledger(spark, folder))

    sink = run_with_restart(
        spark, folder, f"{scratch_dir}/b", ["ledger_writes"],
        lambda s, sink, ck: jobs.ledger_status_stream(
            s["ledger_writes"], stored, sink, ck, compact_every=2
        ),
    )
    want = ledger.ledger_status_summary(spark, folder).select("job_status", "rows")
    assert spark_rows(jobs.read_status_counts(spark, sink)) == spark_rows(want)


def test_job_ledger_stream_with_compaction(spark, scratch_dir):
    import os

    folder = data_folder("odd")
    stored = RunInputs(spark, folder).ledger_stored
    tables = ["request_records", "launches", "state_changes", "log_files"]
    sink = run_with_restart(
        spark, folder, scratch_dir, tables,
        lambda s, sink, ck: jobs.job_ledger_stream(s, stored, sink, ck, compact_every=1),
    )
    assert os.listdir(f"{sink}/digests/compacted/base")
    got = jobs.read_job_ledger(spark, sink)
    assert spark_rows(got) == spark_rows(ledger.job_ledger_incremental(spark, folder))
