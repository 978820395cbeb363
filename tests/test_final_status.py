"""Final status, stored log text and outcome on hand-made runs and logs."""

from __future__ import annotations

import datetime as dt

from jobtrail.operators.runs import SUCCESS_BANNER, final_facts, job_outcomes, log_digest
from jobtrail.sources.logs import decode_logs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MASK = "    ********<mask>**********"

# Runs and log lines made up for the test: (run_id, state, launch_error, log lines or None).
CASES = [
    (1, "FINISHED", False, ["a", "b"], 4, SUCCESS_BANNER + "\na\nb", True),
    (2, "FINISHED", False, [], 4, SUCCESS_BANNER, True),
    (3, "KILLED", False, [], 6, "", False),
    (4, "FINISHED", False, ["java.sql.SQLException: x"], 5, "java.sql.SQLException: x", False),
    (5, "KILLED", False, ["java.sql.SQLException: x"], 5, "java.sql.SQLException: x", False),
    (6, "FINISHED", False, ["[eyJ] java.sql.SQLException: x"], 5, MASK, False),
    (7, "FINISHED", False, ["java.sql.SQLException"], 4,
     SUCCESS_BANNER + "\njava.sql.SQLException", True),
    (8, None, True, [], 5, "", False),
    (9, "FINISHED", False, None, 4, SUCCESS_BANNER, True),
]


def test_final_status_examples(spark):
    runs = spark.createDataFrame(
        [(rid, f"WO{rid}", "app", False, "t", f"application_{rid}", err, T0, state, T0, True)
         for rid, state, err, *_ in CASES],
        "run_id long, work_order_code string, app_name string, is_async boolean, "
        "request_text string, application_id string, launch_error boolean, "
        "launched_at timestamp, state string, final_at timestamp, completed boolean",
    )
    files = spark.createDataFrame(
        [(f"run_id={rid}/x.log", T0, 0, bytearray("\n".join(lines).encode("utf-8")))
         for rid, _, _, lines, *_ in CASES if lines is not None],
        "path string, modification_time timestamp, length long, content binary",
    )
    final = final_facts(runs, log_digest(decode_logs(files)))
    got = {r.run_id: (r.job_status, r.log_content) for r in final.collect()}
    assert got == {rid: (status, content) for rid, _, _, _, status, content, _ in CASES}
    outcomes = {r.run_id: (r.application_id, r.succeeded) for r in job_outcomes(final).collect()}
    for rid, _, err, _, _, _, ok in CASES:
        assert outcomes[rid] == (None, ok)
    app_ids = {r.run_id: r.application_id for r in final.collect()}
    assert app_ids[8] is None and app_ids[1] == "application_1"
