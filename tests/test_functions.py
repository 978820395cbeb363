"""Edge cases of the column functions and of the two readers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtrail.functions import is_blank, mask_line, mask_rule, split_lines, state_code, state_name
from jobtrail.functions.status import is_final_state
from jobtrail.operators.runs import resolve_job_key
from jobtrail.sources.logs import decode_logs
from jobtrail.sources.requests import classify_request_records, parse_requests


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_blank(spark):
    values = [None, "", " ", "\t\n", "\u3000", "\u2007", "\xa0", " a ", "\u205f\u2000", "\u200b"]
    got = [r[0] for r in one_column(spark, values).select(is_blank(F.col("x"))).collect()]
    assert got == [True, True, True, True, True, False, False, False, True, False]


def test_job_key(spark):
    rows = [
        (1, " a ", "app", "app"),
        (2, None, "app", "app"),
        (3, "", "app", "app"),
        (4, "\t\n", "app", "app"),
        (5, "\u3000", "app", "app"),
        (6, "\xa0", "app", "app"),
        (7, None, "bd-spark-dap-job", None),
        (8, None, "bd-spark-dap-job", ""),
        (9, None, " ", " "),
    ]
    df = spark.createDataFrame(rows, "run_id long, job_biz_id string, app_name string, app_name_sent string")
    got = {r.run_id: (r.work_order_code, r.key_source) for r in resolve_job_key(df).collect()}
    assert got[1] == (" a ", "biz_id")
    assert got[2] == ("app", "app_name") and got[4] == ("app", "app_name") and got[5] == ("app", "app_name")
    assert got[6] == ("\xa0", "biz_id")
    assert got[7] == ("bd-spark-dap-job", "default") and got[8] == ("bd-spark-dap-job", "default")
    assert got[9] == (" ", "app_name")


@pytest.mark.parametrize(
    "text, lines",
    [
        ("导出\nok\n", ["导出", "ok"]),
        ("导出\r\nok", ["导出", "ok"]),
        ("", []),
        ("\n", [""]),
        ("a\rb\r\n\nc\n\n", ["a", "b", "", "c", ""]),
        ("a\n\r", ["a", ""]),
        ("\ufeffeyJ\n", ["\ufeffeyJ"]),
        ("x\u2028y", ["x\u2028y"]),
    ],
)
def test_split_lines(spark, text, lines):
    assert one_column(spark, [text]).select(split_lines(F.col("x"))).collect()[0][0] == lines


def test_masking(spark):
    values = ["args [eyJ]", "eyJ [eyJ]", "eyJ", "eye test", " eyJ", "EYJ", "token=eyJ", "", "\ufeffeyJ"]
    out = one_column(spark, values).select(mask_rule(F.col("x")), mask_line(F.col("x"))).collect()
    bracket, prefix = "    ********<mask>**********", "********<mask>**********"
    assert [r[0] for r in out] == [1, 1, 2, 2, 0, 0, 0, 0, 0]
    assert [r[1] for r in out] == [bracket, bracket, prefix, prefix, " eyJ", "EYJ", "token=eyJ", "", "\ufeffeyJ"]
    again = spark.createDataFrame([(r[1],) for r in out], "x string").select(mask_line(F.col("x")))
    assert [r[0] for r in again.collect()] == [r[1] for r in out]


def test_state_codes(spark):
    values = ["UNKNOWN", "RUNNING", "FINISHED", "LOST", "Running", "LOST ", "SUSPENDED", None]
    out = one_column(spark, values).select(state_code(F.col("x")), is_final_state(F.col("x"))).collect()
    assert [r[0] for r in out] == [0, 3, 4, 7, None, None, None, None]
    assert [r[1] for r in out] == [False, False, True, True, False, False, False, False]
    names = spark.createDataFrame([(i,) for i in [-1, 0, 7, 8]], "c int").select(state_name(F.col("c")))
    assert [r[0] for r in names.collect()] == [None, "UNKNOWN", "LOST", None]


def test_decoding(spark):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    files = [
        ("run_id=1/a.log", "导出\nok\n".encode("utf-8")),
        ("run_id=2/a.log", "导出\r\nok".encode("gbk")),
        ("run_id=3/a.log", "导出\n".encode("utf-8") + "导出\n".encode("gbk")),
        ("run_id=4/a.log", "一".encode("gbk")),
        ("run_id=5/a.log", bytes([0xA2, 0xE3])),
        ("run_id=6/a.log", bytes([0x61, 0xFF, 0xFF, 0x0A])),
        ("run_id=7/a.log", b"\xef\xbb\xbfeyJ\n"),
        ("run_id=8/a.log", b""),
        ("no-run/a.log", b"x"),
    ]
    df = spark.createDataFrame(
        [(p, ts, len(c), bytearray(c)) for p, c in files],
        "path string, modification_time timestamp, length long, content binary",
    )
    got = {r.path: (r.run_id, r.charset, r.log_text, r.decode_ok) for r in decode_logs(df).collect()}
    assert got["run_id=1/a.log"] == (1, "UTF-8", "导出\nok\n", True)
    assert got["run_id=2/a.log"] == (2, "GBK", "导出\r\nok", True)
    assert got["run_id=3/a.log"][1:3] == ("GBK", "瀵煎嚭\n导出\n")
    assert got["run_id=4/a.log"][1:3] == ("UTF-8", "һ")
    assert got["run_id=5/a.log"][1:3] == ("GBK", "€")
    assert got["run_id=6/a.log"] == (6, None, None, False)
    assert got["run_id=7/a.log"][1:3] == ("UTF-8", "\ufeffeyJ\n")
    assert got["run_id=8/a.log"] == (8, "UTF-8", "", True)
    assert "no-run/a.log" not in got
    every = decode_logs(df, require_run_id=False).where("path = 'no-run/a.log'").collect()
    assert every[0].run_id is None and every[0].charset == "UTF-8"


# Request bodies below are made up for the test.
BODIES = [
    (1, '{"run_id": 10, "jobBizId": "WO1", "appName": "a", "async": true, "requestText": "t"}', None),
    (2, '{"run_id": "10"}', "no_run_id"),
    (3, '{"run_id": 1.0}', "no_run_id"),
    (4, '{"run_id": 1e2}', "no_run_id"),
    (5, '{"run_id": 12345678901234567890}', "no_run_id"),
    (6, "null", "not_json"),
    (7, "[]", "not_json"),
    (8, "{}", "no_run_id"),
    (9, "", "not_json"),
    (10, '{"run_id": 1', "not_json"),
    (11, '{"run_id": 11} trailing', "not_json"),
    (12, '{"run_id": 12, "appName": 5}', "bad_field"),
    (13, '{"run_id": 13, "async": "true"}', "bad_field"),
    (14, '{"run_id": 14, "jobBizId": null, "requestText": 7, "async": null}', None),
    (15, ' {"run_id": 15, "requestText": "\\u5bfc\\u51fa"} ', None),
    (16, '{"run_id": 10, "jobBizId": "later copy"}', None),
    (17, '{"run_id": -9223372036854775808, "appName": ""}', None),
    (18, '{"run_id": null}', "no_run_id"),
]


def test_request_validation(spark):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(rid, ts, body) for rid, body, _ in BODIES], "record_id long, received_at timestamp, body string"
    )
    reasons = {r.record_id: r.reason for r in classify_request_records(records).collect()}
    assert reasons == {rid: reason for rid, _, reason in BODIES}
    parsed = {r.run_id: r for r in parse_requests(records).collect()}
    assert parsed[10].record_id == 1 and parsed[10].job_biz_id == "WO1" and parsed[10].is_async
    assert parsed[14].request_text is None and parsed[14].is_async is False
    assert parsed[14].app_name == "bd-spark-dap-job"
    assert parsed[15].request_text == "导出"
    assert parsed[-9223372036854775808].app_name == "bd-spark-dap-job"
    forms = {r.record_id: r.requestText_form for r in classify_request_records(records).collect()}
    assert forms[14] == "filled" and forms[1] == "filled" and forms[16] == "absent"
    assert {r.record_id: r.jobBizId_form for r in classify_request_records(records).collect()}[14] == "null"
