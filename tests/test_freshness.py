"""The daily ledger lag equals a recomputation for every day, however rows are dealt to batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from jobtrail.functions.status import FINAL_STATES
from jobtrail.operators.freshness import LANDING_TIME
from jobtrail.plans.inputs import RunInputs
from jobtrail.sources.tables import RAW_TABLES
from jobtrail.streaming import jobs


def recomputed(spark, folder):
    """{day: (latest landing time, newest write)} from whole tables, day by day in plain Python."""
    inputs = RunInputs(spark, folder)
    landed = [row[0] for name, time in LANDING_TIME.items() for row in inputs.table(name).select(time).collect()]
    requests = inputs.classified_records.where("run_id is not null").select("received_at", "run_id").collect()
    launches = inputs.launches.select("launched_at", "run_id", "launch_error").collect()
    finals = inputs.state_changes.where(F.col("state").isin(*FINAL_STATES)).select("received_at", "run_id", "seq", "changed_at").collect()
    logs = inputs.decoded_logs.select("modification_time", "run_id", "decode_ok").collect()
    found = {}
    for day in sorted({time.date() for time in landed}):
        upto = lambda rows: [row for row in rows if row[0].date() <= day]
        requested = {row.run_id for row in upto(requests)}
        unreadable = {row.run_id for row in upto(logs) if not row.decode_ok}
        first = {}
        for row in upto(finals):
            first[row.run_id] = min(first.get(row.run_id, (row.seq, row.changed_at)), (row.seq, row.changed_at))
        writes = []
        for row in upto(launches):
            if row.run_id in requested:
                if not row.launch_error:
                    writes.append(row.launched_at)
                if (row.launch_error or row.run_id in first) and row.run_id not in unreadable:
                    writes.append(first[row.run_id][1] if row.run_id in first else row.launched_at)
        found[day] = (max(time for time in landed if time.date() == day), max(writes, default=None))
    return found


def streamed(spark, folder, base, batches, compact_every=None):
    """Run the stream over batches, each a function that picks rows by landing time, with a restart before each."""
    for number, picked in enumerate(batches):
        for table, time in LANDING_TIME.items():
            RunInputs(spark, folder).table(table).where(picked(table, F.col(time))).write.parquet(f"{base}/landing/{table}/part={number}")
        streams = {t: spark.readStream.schema(RAW_TABLES[t]).parquet(f"{base}/landing/{t}/part=*") for t in LANDING_TIME}
        query = jobs.ledger_lag_stream(streams, f"{base}/sink", f"{base}/checkpoint", compact_every=compact_every)
        query.processAllAvailable()
        query.stop()
    rows = jobs.read_ledger_lag(spark, f"{base}/sink").collect()
    for row in rows:
        lag = row.newest_write_at and (row.landed_at - row.newest_write_at).total_seconds()
        assert row.lag_seconds == (lag if lag is None else pytest.approx(lag))
    found = {row.day: (row.landed_at, row.newest_write_at) for row in rows}
    assert len(found) == len(rows)
    return found


def test_lag_does_not_depend_on_how_rows_are_dealt(spark, scratch_dir):
    folder = data_folder("odd")
    want = recomputed(spark, folder)
    middle = F.lit(dt.datetime(2026, 4, 20, 12))
    in_order = [lambda table, time: time < middle, lambda table, time: time >= middle]
    # Launches and callbacks of all days first, then what they belong to.
    by_table = [lambda table, time, ours=ours: F.lit(table in ours) for ours in (("launches", "state_changes"), ("log_files",), ("request_records",))]
    assert streamed(spark, folder, f"{scratch_dir}/in-order", in_order) == want
    assert streamed(spark, folder, f"{scratch_dir}/by-table", by_table, compact_every=2) == want


def test_a_withdrawn_newest_write_lets_the_lag_grow_again(spark, scratch_dir):
    # Two runs, an undecodable log and a late callback, made up for the test.
    day = lambda number, hour=0: dt.datetime(2026, 5, number, hour)
    landed = {
        "request_records": [(k, day(1), f'{{"run_id": {k}, "jobBizId": "WO{k}"}}') for k in (1, 2)],
        "launches": [(1, "a", False, day(1, 1)), (2, "b", False, day(1, 2))],
        "state_changes": [(1, 9, "FINISHED", day(2, 9), day(2, 9)), (1, 3, "FAILED", day(2, 3), day(3, 1)), (2, 5, "KILLED", day(2, 5), day(2, 6))],
        "log_files": [("logs/run_id=2/a.log", day(4), 2, b"\xff\xff")],
    }
    for table, rows in landed.items():
        spark.createDataFrame(rows, RAW_TABLES[table]).write.parquet(f"{scratch_dir}/tables/{table}.parquet")
    batches = [lambda table, time, k=k: F.to_date(time) == F.lit(day(k).date()) for k in range(1, 5)]
    found = streamed(spark, f"{scratch_dir}/tables", scratch_dir, batches)
    newest = {key.day: value[1] for key, value in found.items()}
    assert newest == {1: day(1, 2), 2: day(2, 9), 3: day(2, 5), 4: day(2, 3)}
    assert found == recomputed(spark, f"{scratch_dir}/tables")
