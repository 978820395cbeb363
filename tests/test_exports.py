"""Exports follow the launched runs' requests. All requests and rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from conftest import data_folder
from jobtrail import schemas
from jobtrail.operators.exports import export_list, exported_rows, refused_requests, requested_exports
from jobtrail.plans import intake, jobs, runs
from jobtrail.sources.tables import load_table

DAY = dt.date(2026, 5, 1)


def _text(tables: str, where: str = "dt>='2026-05-01'", end: str = "}") -> str:
    return f"ExtractRequest{{jobBizId=a, dbType=mysql, tables=[{tables}], where={where}, batchSize=10{end}"


def test_only_plain_names_and_valid_dates_are_exported(spark):
    texts = {
        1: _text("a,b,a"), 2: _text("a"), 3: None, 4: _text("a,,b"), 5: _text("(select 1) x"),
        6: _text("a", "dt>='2026-02-30'"), 7: _text("a", "1=1"), 8: _text("a", end="} and more"), 9: _text("a"), 10: _text("a"),
    }
    requests = spark.createDataFrame(list(texts.items()), "run_id long, request_text string")
    now = dt.datetime(2026, 5, 2)
    launches = spark.createDataFrame([(run, None, run == 9, now) for run in texts if run != 10], schemas.LAUNCHES)
    asked = requested_exports(requests, launches)
    assert sorted(map(tuple, export_list(asked).collect())) == [(1, "a", DAY), (1, "b", DAY), (2, "a", DAY)]
    assert sorted(row.run_id for row in refused_requests(asked).collect()) == [3, 4, 5, 6, 7, 8]

    source = [
        (1, "a", DAY, None, None, "line\nbreak"), (2, "a", dt.date(2026, 4, 30), "i", None, None),
        (3, "a", None, "i", None, None), (4, "a ", DAY, "i", None, None), (5, None, DAY, "i", None, None),
        (6, "b", dt.date(2026, 6, 1), "i", None, None),
    ]
    rows = exported_rows(export_list(asked), spark.createDataFrame(source, schemas.SOURCE_ROWS))
    assert sorted((row.table_name, row.since, row.runs, row.row_id, row.remark) for row in rows.collect()) == [
        ("a", DAY, 2, 1, "line\nbreak"), ("b", DAY, 1, 6, None)
    ]


def test_export_job_writes_rows_lists_and_refusals(spark, scratch_dir):
    folder = data_folder("sf0.001")
    jobs.run_database_export(spark, folder, f"{scratch_dir}/out")
    read = lambda name: spark.read.parquet(f"{scratch_dir}/out/{name}")
    assert read("rows").count() == runs.database_export(spark, folder).count() > 0
    exporting = read("exports").select("run_id").distinct().count()
    assert exporting + read("refused").count() == read("requested").count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_access_equals_a_plain_count(spark, scale):
    folder = data_folder(scale)
    bodies = {row.record_id: json.loads(row.body) for row in load_table(spark, folder, "request_records").collect() if row.body.startswith('{"') and row.body.endswith("}")}
    status = {row.run_id: row.job_status for row in runs.final_status(spark, folder).collect()}
    launched = {row.run_id: row.launched_at for row in load_table(spark, folder, "launches").collect()}
    expected = {}
    for request in intake.parse_requests(spark, folder).collect():
        if request.run_id not in launched:
            continue
        operator = bodies[request.record_id].get("operator")
        found = re.search(r", tables=\[([A-Za-z0-9_,]+)\], where=dt>='(\d{4}-\d\d-\d\d)', batchSize=\d+\}\Z", request.request_text or "")
        names = set(found[1].split(",")) if found else {None}
        for name in {None} if "" in names else names:
            entry = expected.setdefault((operator if isinstance(operator, str) else None, name), [0, 0, []])
            entry[0] += 1
            entry[1] += status.get(request.run_id) == 4
            entry[2].append(launched[request.run_id])
    rows = runs.table_access_audit(spark, folder).collect()
    assert {tuple(row) for row in rows} == {(*key, n, done, min(at), max(at)) for key, (n, done, at) in expected.items()}
    assert len(rows) == len(expected) > 1
