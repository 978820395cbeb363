"""Reading launcher logs from a folder of files gives the same decoded logs."""

from __future__ import annotations

import os

from conftest import data_folder
from jobtrail.plans import logs
from jobtrail.sources.logs import decode_logs, read_log_directory
from jobtrail.sources.tables import load_table


def test_log_directory_matches_table(spark, scratch_dir):
    folder = data_folder("sf0.001")
    files = load_table(spark, folder, "log_files").collect()
    for f in files:
        target = os.path.join(scratch_dir, f.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(bytes(f.content))
    got = decode_logs(read_log_directory(spark, scratch_dir)).collect()
    base = {r.path: r for r in logs.read_job_logs(spark, folder).collect()}
    # binaryFile skips zero-byte files; every other file decodes as in the table.
    assert len(got) == sum(1 for f in files if f.length > 0)
    for r in got:
        relative = r.path.split(scratch_dir.rstrip("/") + "/", 1)[1]
        want = base[relative]
        assert (r.run_id, r.charset, r.log_text, r.length) == (
            want.run_id, want.charset, want.log_text, want.length
        )


def test_path_readers(spark):
    from compare import spark_rows
    from jobtrail.plans import intake
    from jobtrail.sources import read_job_logs, read_job_requests

    folder = data_folder("odd")
    got = read_job_requests(spark, f"{folder}/request_records.parquet")
    assert spark_rows(got) == spark_rows(intake.parse_requests(spark, folder))
    decoded = read_job_logs(spark, f"{folder}/log_files.parquet").drop("modification_time")
    assert spark_rows(decoded) == spark_rows(logs.read_job_logs(spark, folder))


def test_requests_from_json_files_however_lines_are_dealt(spark, scratch_dir):
    import json
    import random

    from compare import spark_rows
    from jobtrail.plans import intake, jobs

    folder = data_folder("odd")
    lines = [
        json.dumps({"received_at": row.received_at.isoformat() + "Z", "body": row.body, "record_id": row.record_id, "more": 1}, ensure_ascii=row.record_id % 2 == 0)
        for row in load_table(spark, folder, "request_records").selectExpr("record_id", "body", "to_timestamp_ntz(cast(received_at as string)) as received_at").collect()
    ]
    broken = [
        "{", "[1]", "null", lines[0] + lines[1], '{"record_id": "1", "received_at": "2026-03-01T00:00:00Z", "body": ""}',
        '{"record_id": 1, "received_at": "soon", "body": ""}', '{"record_id": 1, "received_at": "2026-03-01T00:00:00Z"}', " ",
    ]
    for number, files in enumerate((1, 7)):
        mixed = [*lines, *broken, ""]
        random.Random(number).shuffle(mixed)
        os.makedirs(f"{scratch_dir}/{number}/in/later")
        for k in range(files):
            with open(f"{scratch_dir}/{number}/in/{'later/' if k % 2 else ''}{k}.json", "w", encoding="utf-8") as out:
                out.write("\n".join(mixed[k::files]))
        requests = jobs.run_read_requests(spark, f"{scratch_dir}/{number}/in", f"{scratch_dir}/{number}/out")
        assert spark_rows(requests) == spark_rows(intake.parse_requests(spark, folder))
        quarantine = spark.read.parquet(f"{scratch_dir}/{number}/out/quarantine")
        assert spark_rows(quarantine) == spark_rows(intake.request_quarantine(spark, folder))
        unreadable = spark.read.parquet(f"{scratch_dir}/{number}/out/unreadable").collect()
        assert sorted(row.line for row in unreadable) == sorted(broken)
        assert all(row.path.endswith(".json") for row in unreadable)
