"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from conftest import data_folder
from jobtrail.plans import intake, ledger, logs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_combines_map_side(spark):
    text = plan_text(ledger.upsert_ledger(spark, data_folder("sf0.001")))
    partial = text.index("partial_max_by")
    exchange = text.index("Exchange hashpartitioning(work_order_code")
    assert exchange < partial, "the partial merge must run below (before) the shuffle"


def test_line_split_decodes_once(spark):
    text = plan_text(logs.split_log_lines(spark, data_folder("sf0.001")))
    filters = [line for line in text.splitlines() if line.strip().startswith(("Filter", "+- Filter", ":- Filter"))]
    assert not any("split(" in f or "StringDecode" in f for f in filters)
    assert text.count("StringDecode.decode") <= 2


def test_request_bodies_parsed_once(spark):
    from jobtrail.plans import runs

    for df in (intake.parse_requests(spark, data_folder("sf0.001")),
               runs.runs_table(spark, data_folder("sf0.001"))):
        assert plan_text(df).count("parseJson") == 2  # in brackets and in braces


def test_logs_decoded_once(spark):
    from jobtrail.plans import ledger

    for df in (logs.masked_logs(spark, data_folder("sf0.001")),
               ledger.job_ledger(spark, data_folder("sf0.001"))):
        lines = [l for l in plan_text(df).splitlines() if "StringDecode" in l]
        assert len(lines) == 1 and "Generate" in lines[0]
        checks = [l for l in plan_text(df).splitlines() if "isValid()" in l]
        assert len(checks) == 1 and "Generate" in checks[0]


def test_status_reports_skip_log_text(spark):
    from jobtrail.plans import ledger as ledger_plans

    for df in (ledger_plans.ledger_status_summary(spark, data_folder("sf0.001")),
               ledger_plans.stale_running_keys(spark, data_folder("sf0.001")),
               ledger_plans.ledger_daily_replay(spark, data_folder("sf0.001"))):
        schemas = re.findall(r"ReadSchema: (struct<[^>\n]*)", plan_text(df))
        assert schemas and all("log_content" not in s for s in schemas)
