"""Sinks survive replayed and interrupted batches, and withdraw rows that no longer hold."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import spark_rows
from conftest import data_folder
from jobtrail import schemas
from jobtrail.operators.ledger import upsert_ledger
from jobtrail.plans import ledger
from jobtrail.plans.inputs import RunInputs
from jobtrail.sources.tables import RAW_TABLES
from jobtrail.streaming import jobs
from jobtrail.streaming.sinks import BatchParts, bases, write_initial


def test_a_compacting_batch_can_be_replayed(spark, scratch_dir):
    rows = spark.range(6)
    parts = BatchParts(spark, scratch_dir, rows.schema)
    parts.write(rows.where("id < 3"), 0)
    parts.compact(0)
    os.makedirs(f"{scratch_dir}/compacted/base/upto=1/cut-off/_temporary")
    for _ in range(2):
        parts.write(rows.where("id >= 3"), 1)
        parts.compact(1)
        assert sorted(row.id for row in parts.read().collect()) == list(range(6))


def test_compacting_a_ledger_changes_nothing_that_is_read(spark, scratch_dir):
    inputs = RunInputs(spark, data_folder("odd"))
    write_initial(inputs.ledger_stored, scratch_dir)
    parts = BatchParts(spark, scratch_dir, schemas.LEDGER)
    pieces = [inputs.ledger_writes.where(f"pmod(run_id, 3) = {k}") for k in range(3)]
    for batch_id in (0, 1):
        parts.write(upsert_ledger(pieces[batch_id]), batch_id)
    before = spark_rows(jobs.read_stream_ledger(spark, scratch_dir))
    os.makedirs(f"{scratch_dir}/base/upto=1/cut-off/_temporary")
    for _ in range(2):
        assert spark_rows(jobs.compact_ledger(spark, scratch_dir)) == before
        assert spark_rows(jobs.read_stream_ledger(spark, scratch_dir)) == before
    parts.write(upsert_ledger(pieces[1]), 1)
    parts.write(upsert_ledger(pieces[2]), 2)
    want = spark_rows(ledger.upsert_ledger(spark, data_folder("odd")))
    assert spark_rows(jobs.read_stream_ledger(spark, scratch_dir)) == want
    assert spark_rows(jobs.compact_ledger(spark, scratch_dir)) == want


@pytest.mark.parametrize("log_first, compact_every", [(False, None), (True, None), (False, 1)])
def test_a_withdrawn_write_leaves_no_row(spark, scratch_dir, log_first, compact_every):
    # A failed launch and undecodable logs, made up for the test.
    now = dt.datetime(2026, 5, 1)
    launch = {
        "request_records": [(1, now, '{"run_id": 1, "jobBizId": "WO1"}')],
        "launches": [(1, None, True, now)],
    }
    logs = {"log_files": [(path, now, 2, b"\xff\xff") for path in ("logs/run_id=1/a.log", "logs/no-run.log")]}
    tables = ["request_records", "launches", "state_changes", "log_files"]
    stored = spark.createDataFrame([("WO2", "log", 4, None, None, None)], schemas.LEDGER)
    for k, landed in enumerate([logs, launch] if log_first else [launch, logs]):
        for table in tables:
            rows = spark.createDataFrame(landed.get(table, []), RAW_TABLES[table])
            rows.write.parquet(f"{scratch_dir}/landing/{table}/part={k}")
        streams = {t: spark.readStream.schema(RAW_TABLES[t]).parquet(f"{scratch_dir}/landing/{t}/part=*") for t in tables}
        query = jobs.job_ledger_stream(
            streams, stored, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", compact_every=compact_every
        )
        query.processAllAvailable()
        query.stop()
    assert [row.work_order_code for row in jobs.read_job_ledger(spark, f"{scratch_dir}/sink").collect()] == ["WO2"]
    listed = spark.read.parquet(f"{scratch_dir}/sink/undecodable").select("path").collect()
    assert sorted(row.path for row in listed) == ["logs/no-run.log", "logs/run_id=1/a.log"]


def test_rows_are_copied_once_a_level(spark, scratch_dir):
    rows = spark.range(1)
    parts = BatchParts(spark, scratch_dir, rows.schema)
    for batch_id in range(9):
        parts.write(spark.range(batch_id, batch_id + 1), batch_id)
        parts.compact(batch_id, every=2)
    # Every second batch ends a copy, of two, four, two and eight parts.
    assert sorted((first, last) for first, last, _ in bases(spark, f"{scratch_dir}/compacted")) == [(0, 1), (0, 3), (0, 7), (4, 5)]
    for before in (None, 3, 6, 8):
        found = parts.read(before=before)
        assert sorted(row.id for row in found.collect()) == list(range(9 if before is None else before))
    assert sorted(row.id for row in parts.read(since=5).collect()) == [5, 6, 7, 8]


def test_a_late_batch_of_the_job_ledger_reads_as_little_as_an_early_one(spark, scratch_dir):
    statistics = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    read = lambda: sum(one.getBytesRead() for one in statistics.getAllStatistics())
    now, runs, tables = dt.datetime(2026, 5, 1), 40, ["request_records", "launches", "state_changes", "log_files"]
    base = f"{scratch_dir}/landing"

    def land(batch: int) -> None:
        ids = range(batch * runs, (batch + 1) * runs)
        landed = {
            "request_records": [(k, now, f'{{"run_id": {k}, "jobBizId": "{"hot" if k % 2 else k}"}}') for k in ids],
            "launches": [(k, f"application_{k}", False, now) for k in ids],
            "state_changes": [(k, k, "FINISHED", now, now) for k in ids],
            "log_files": [(f"run_id={k}/a.log", now, 40_000, os.urandom(20_000).hex().encode()) for k in ids],
        }
        for table, rows in landed.items():
            spark.createDataFrame(rows, RAW_TABLES[table]).coalesce(1).write.parquet(f"{base}/{table}/part={batch:02d}")

    land(0)
    streams = {t: spark.readStream.schema(RAW_TABLES[t]).parquet(f"{base}/{t}") for t in tables}
    stored = spark.createDataFrame([], schemas.LEDGER)
    query = jobs.job_ledger_stream(streams, stored, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint", compact_every=4)
    query.processAllAvailable()
    used = []
    for batch in range(1, 7):
        land(batch)
        before = read()
        query.processAllAvailable()
        used.append(read() - before)
    query.stop()
    assert used[5] < 1.5 * used[1], used  # neither of these batches compacts
    ledger_rows = {row.work_order_code: row.run_id for row in jobs.read_job_ledger(spark, f"{scratch_dir}/sink").collect()}
    assert len(ledger_rows) == 7 * runs // 2 + 1 and ledger_rows["hot"] == 7 * runs - 1
