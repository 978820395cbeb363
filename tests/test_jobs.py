"""The table-writing jobs write what the queries return, and never over their input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_folder
from jobtrail.operators.ledger import LEDGER_COLUMNS, ledger_as_of, upsert_ledger
from jobtrail.plans import jobs, ledger, logs
from jobtrail.plans.inputs import RunInputs
from jobtrail.sinks.tables import write_new_table


def test_job_ledger_writes_tables(spark, scratch_dir):
    folder = data_folder("sf0.001")
    out = jobs.run_job_ledger(spark, folder, f"{scratch_dir}/first")
    written = spark.read.parquet(out["ledger"]).select(*LEDGER_COLUMNS)
    assert spark_rows(written) == spark_rows(ledger.job_ledger(spark, folder))
    for name in ("requests", "request_quarantine", "logs", "undecodable_logs", "runs",
                 "final_status", "ledger_writes", "outcomes"):
        spark.read.parquet(out[name]).count()
    writes = spark.read.parquet(out["ledger_writes"])
    assert set(RunInputs(spark, folder).ledger_writes.columns) <= set(writes.columns)


def test_incremental_is_idempotent(spark, scratch_dir):
    folder = data_folder("sf0.001")
    stored = f"{folder}/ledger_stored.parquet"
    first = jobs.run_job_ledger(spark, folder, f"{scratch_dir}/v1", stored=stored)
    again = jobs.run_job_ledger(spark, folder, f"{scratch_dir}/v2", stored=first["ledger"])
    a = spark.read.parquet(first["ledger"]).select(*LEDGER_COLUMNS)
    b = spark.read.parquet(again["ledger"]).select(*LEDGER_COLUMNS)
    assert spark_rows(a) == spark_rows(b)
    assert spark_rows(a) == spark_rows(ledger.job_ledger_incremental(spark, folder))


def test_never_writes_over_input(spark, scratch_dir):
    path = f"{scratch_dir}/ledger"
    spark.range(3).withColumnRenamed("id", "x").write.parquet(path)
    df = spark.read.parquet(path).withColumn("y", F.lit(1))
    with pytest.raises(Exception):
        write_new_table(df, path)


def test_daily_versions_match_as_of(spark, scratch_dir):
    folder = data_folder("odd")
    out = f"{scratch_dir}/versions"
    jobs.run_daily_versions(spark, folder, out)
    inputs = RunInputs(spark, folder)
    for day in ("2026-03-15", "2026-05-01", "2026-07-15"):
        cutoff = f"{day}T23:59:59.999999+00:00"
        want = ledger_as_of(inputs.ledger_stored, inputs.ledger_writes, cutoff)
        got = jobs.read_daily_version(spark, out, day)
        assert spark_rows(got) == spark_rows(want.select(*LEDGER_COLUMNS))


def test_masked_logs_and_diff_written(spark, scratch_dir):
    folder = data_folder("sf0.001")
    jobs.run_masked_logs(spark, folder, f"{scratch_dir}/masked")
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/masked")) == spark_rows(
        logs.masked_logs(spark, folder)
    )
    jobs.run_ledger_diff(spark, folder, f"{scratch_dir}/diff")
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/diff")) == spark_rows(
        ledger.ledger_diff(spark, folder)
    )


def test_upsert_laws(spark):
    folder = data_folder("odd")
    inputs = RunInputs(spark, folder)
    writes, stored = inputs.ledger_writes, inputs.ledger_stored
    once = spark_rows(upsert_ledger(writes, stored))
    doubled = writes.unionByName(writes).orderBy(F.rand(seed=1))
    assert spark_rows(upsert_ledger(doubled, stored)) == once
    early = writes.where(F.col("written_at") < "2026-05-01T00:00:00+00:00")
    late = writes.where(F.col("written_at") >= "2026-05-01T00:00:00+00:00")
    batched = upsert_ledger(late, upsert_ledger(early, stored))
    assert spark_rows(batched) == once


def test_upsert_examples(spark):
    schema = (
        "work_order_code string, log_content string, job_status int, application_id string, "
        "run_id long, phase int"
    )
    cases = [
        ([("k", "", 3, None, 1, 0), ("k", "", 4, "a", 1, 1)], (4, "a")),
        ([("k", "", 3, "a", 1, 0), ("k", "", 5, None, 1, 1)], (5, None)),
        ([("k", "", 4, "a", 1, 1), ("k", "", 3, None, 2, 0)], (3, None)),
        ([("k", "", 4, "a", 1, 1), ("k", "", 3, None, 1, 0)], (4, "a")),
    ]
    for rows, want in cases:
        got = upsert_ledger(spark.createDataFrame(rows, schema)).collect()[0]
        assert (got.job_status, got.application_id) == want
    stored = spark.createDataFrame([("k", "old", 4, "s", None, None)], schema)
    first = spark.createDataFrame([("k", "new", 3, None, 1, 0)], schema)
    assert upsert_ledger(first, stored).collect()[0].log_content == "new"
    tie = spark.createDataFrame([("k", "stored", 4, "s", 5, 1)], schema)
    write = spark.createDataFrame([("k", "write", 5, None, 5, 1)], schema)
    assert upsert_ledger(write, tie).collect()[0].log_content == "write"


def test_key_case_collisions_examples(spark):
    from jobtrail.operators.ledger import key_case_collisions

    schema = (
        "work_order_code string, log_content string, job_status int, application_id string, "
        "run_id long, phase int"
    )
    # Keys made up for the test: blanks at either end, case, and a no-break space.
    stored = spark.createDataFrame(
        [("WO1", "", 4, None, 1, 1), ("\u3000wo1 ", "", 4, None, 2, 1), ("Ärger", "", 4, None, 3, 1),
         ("\xa0WO1", "", 4, None, 4, 1)],
        schema,
    )
    writes = spark.createDataFrame(
        [(5, 0, "wo1", "", 3, None, None), (6, 0, "ärger", "", 3, None, None)],
        "run_id long, phase int, work_order_code string, log_content string, job_status int, "
        "application_id string, written_at timestamp",
    )
    got = {r.norm: (r.variants, list(r.keys)) for r in key_case_collisions(stored, writes).collect()}
    assert got == {
        "wo1": (3, sorted(["WO1", "\u3000wo1 ", "wo1"])),
        "ärger": (2, sorted(["Ärger", "ärger"])),
    }


def test_heavy_work_orders_threshold(spark):
    from jobtrail.operators.ledger import heavy_work_orders

    rows = [("HOT", i) for i in range(10)] + [(f"K{i}", i) for i in range(990)]
    writes = spark.createDataFrame(rows, "work_order_code string, run_id long")
    got = {r.work_order_code: r.share for r in heavy_work_orders(writes).collect()}
    assert got == {"HOT": 0.01}
