"""Late callbacks, interrupted writes, malformed bodies and unusual keys."""

from __future__ import annotations

import datetime as dt
import os

from jobtrail import schemas
from jobtrail.operators.ledger import key_case_collisions
from jobtrail.sources.requests import classify_request_records
from jobtrail.streaming import jobs
from jobtrail.streaming.sinks import read_initial, write_initial


def test_only_one_whole_object_is_a_body(spark):
    # Deliberately broken bodies, made up for the test.
    cases = {
        '{"run_id": 1}': None,
        ' \n{"run_id": 1, "appName": "a]}"}\t': None,
        '{"run_id": 1} {"run_id": 2}': "not_json",
        '{"run_id": 1} junk }': "not_json",
        '{"run_id": 1}, {"run_id": 2}': "not_json",
        '{"run_id": 1}] junk': "not_json",
        '{"run_id": 1}} junk': "not_json",
        '[{"run_id": 1}]': "not_json",
        "": "not_json",
        "null": "not_json",
    }
    now = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame([(k, now, body) for k, body in enumerate(cases)], "record_id long, received_at timestamp, body string")
    found = {row.body: row.reason for row in classify_request_records(rows).collect()}
    assert found == cases


def test_a_final_state_ten_days_late_is_kept(spark, scratch_dir):
    day = lambda n: dt.datetime(2026, 3, n)
    batches = [
        [(1, 10, "RUNNING", day(1), day(1)), (2, 11, "FINISHED", day(11), day(11))],
        [(2, 12, "RUNNING", day(12), day(12))],
        [(1, 13, "FINISHED", day(1), day(2)), (1, 13, "FINISHED", day(1), day(2))],
    ]
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.STATE_CHANGES).coalesce(1).write.parquet(f"{scratch_dir}/landing/part={k}")
        stream = spark.readStream.schema(schemas.STATE_CHANGES).parquet(f"{scratch_dir}/landing/part=*")
        query = jobs.terminal_states_stream(stream, f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint")
        query.processAllAvailable()
        query.stop()
    found = {row.run_id: (row.state, row.events) for row in jobs.read_terminal_states(spark, f"{scratch_dir}/sink").collect()}
    assert found == {1: ("FINISHED", 2), 2: ("FINISHED", 2)}


def test_interrupted_initial_content_is_written_anew(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/initial/_temporary/0")
    rows = spark.range(5)
    write_initial(rows, scratch_dir)
    write_initial(spark.range(9), scratch_dir)
    assert read_initial(spark, scratch_dir, rows.schema).count() == 5


def test_colliding_keys_do_not_depend_on_the_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    keys = spark.createDataFrame([("WO-IÄ",), (" wo-iä",), ("other",)], "work_order_code string")
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        found = key_case_collisions(keys, keys).collect()
    finally:
        locale.setDefault(before)
    assert [(row.norm, row.variants) for row in found] == [("wo-iä", 2)]
