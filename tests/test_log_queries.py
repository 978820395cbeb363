"""Log-dependent queries checked against the plain-Python model of the pipeline."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

import brute_force as bf
from compare import _norm
from conftest import data_folder
from jobtrail.operators import logs as log_ops
from jobtrail.plans import ledger, logs, runs

SCALES = ["sf0.001", "odd"]


def rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def norm_rows(items, columns):
    return sorted((tuple(_norm(it[c]) for c in columns) for it in items), key=repr)


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    folder = data_folder(request.param)
    return folder, bf.pipeline(folder), bf.logs(folder)


def test_read_job_logs(spark, case):
    folder, _, decoded = case
    df = logs.read_job_logs(spark, folder)
    expected = [d for d in decoded if d["run_id"] is not None]
    assert rows(df) == norm_rows(expected, df.columns)


def test_split_and_mask_lines(spark, case):
    folder, _, decoded = case
    lines = [
        {"run_id": d["run_id"], "line_no": i, "line": line}
        for d in decoded if d["run_id"] is not None and d["decode_ok"]
        for i, line in enumerate(bf.split_lines(d["log_text"]))
    ]
    assert rows(logs.split_log_lines(spark, folder)) == norm_rows(lines, ["run_id", "line_no", "line"])
    masked = [dict(r, rule=bf.rule(r["line"]), masked=bf.mask(r["line"])) for r in lines]
    df = logs.mask_log_lines(spark, folder)
    assert rows(df) == norm_rows(masked, df.columns)


def test_flag_and_counts(spark, case):
    folder, _, decoded = case
    good = [d for d in decoded if d["run_id"] is not None and d["decode_ok"]]
    flags = [
        {"run_id": d["run_id"], "has_error": bf.MARKER in d["log_text"],
         "error_lines": sum(bf.MARKER in l for l in bf.split_lines(d["log_text"]))}
        for d in good
    ]
    df = logs.flag_failed_logs(spark, folder)
    assert rows(df) == norm_rows(flags, df.columns)
    counts = []
    for d in good:
        ls = bf.split_lines(d["log_text"])
        counts.append({"run_id": d["run_id"], "lines": len(ls),
                       "bracket_masked": sum(bf.rule(l) == 1 for l in ls),
                       "prefix_masked": sum(bf.rule(l) == 2 for l in ls)})
    df = logs.masked_line_counts(spark, folder)
    assert rows(df) == norm_rows(counts, df.columns)
    texts = [{"run_id": d["run_id"],
              "masked_text": "\n".join(bf.mask(l) for l in bf.split_lines(d["log_text"]))}
             for d in good]
    df = logs.masked_logs(spark, folder)
    assert rows(df) == norm_rows(texts, df.columns)


def test_line_searches(spark, case):
    folder, _, decoded = case
    good = [d for d in decoded if d["run_id"] is not None and d["decode_ok"]]
    misses, grep, messages = [], [], defaultdict(set)
    for d in good:
        for i, l in enumerate(bf.split_lines(d["log_text"])):
            if bf.rule(l) == 0 and "eyJ" in l:
                misses.append({"run_id": d["run_id"], "line_no": i, "line": l})
            if "Communications link failure" in l:
                grep.append({"run_id": d["run_id"], "line_no": i, "line": bf.mask(l)})
            if bf.MARKER in l:
                msg = l[l.index(bf.MARKER) + len(bf.MARKER):].strip(" \t")
                messages[msg].add(d["run_id"])
    assert rows(logs.mask_misses(spark, folder)) == norm_rows(misses, ["run_id", "line_no", "line"])
    assert rows(logs.log_grep(spark, folder)) == norm_rows(grep, ["run_id", "line_no", "line"])
    ranked = sorted(((-len(r), m) for m, r in messages.items()))[:10]
    top = [{"rank": i + 1, "message": m, "runs": -n} for i, (n, m) in enumerate(ranked)]
    assert rows(logs.top_sql_errors(spark, folder)) == norm_rows(top, ["rank", "message", "runs"])


def test_charsets_and_undecodable(spark, case):
    folder, _, decoded = case
    agg = defaultdict(lambda: [0, 0, 0])
    for d in decoded:
        a = agg[d["charset"] or "undecodable"]
        a[0] += 1
        a[1] += d["length"]
        a[2] += bool(d["log_text"] and d["log_text"].startswith("\ufeff"))
    expected = [{"charset": k, "files": v[0], "bytes": v[1], "with_bom": v[2]} for k, v in agg.items()]
    df = logs.charset_breakdown(spark, folder)
    assert rows(df) == norm_rows(expected, df.columns)
    bad = [d for d in decoded if not d["decode_ok"]]
    df = logs.undecodable_logs(spark, folder)
    assert rows(df) == norm_rows(bad, df.columns)


def test_log_length_quantiles_rank_error(spark, case):
    folder, _, decoded = case
    lengths = sorted(d["length"] for d in decoded)
    n = len(lengths)
    row = logs.log_length_quantiles(spark, folder).collect()[0]
    assert row["files"] == n
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        shorter = sum(x < v for x in lengths)
        not_longer = sum(x <= v for x in lengths)
        assert shorter <= q * n + 0.01 * n and not_longer >= q * n - 0.01 * n


def test_final_status_and_writes(spark, case):
    folder, model, _ = case
    finals = list(model["finals"].values())
    df = runs.final_status(spark, folder)
    assert rows(df) == norm_rows(finals, df.columns)
    df = runs.assemble_logs(spark, folder)
    assert rows(df) == norm_rows(finals, df.columns)
    df = runs.ledger_writes_build(spark, folder)
    assert rows(df) == norm_rows(model["writes"], df.columns)
    outcomes = [
        {"run_id": f["run_id"], "is_async": f["is_async"],
         "application_id": f["application_id"] if f["is_async"] else None,
         "succeeded": None if f["is_async"] else f["job_status"] == 4}
        for f in finals
    ]
    df = runs.job_outcomes(spark, folder)
    assert rows(df) == norm_rows(outcomes, df.columns)


def test_job_ledgers(spark, case):
    folder, model, _ = case
    df = ledger.job_ledger(spark, folder)
    expected = list(bf.upsert(model["writes"]).values())
    assert rows(df) == norm_rows(expected, df.columns)
    stored = bf.load(folder, "ledger_stored")
    df = ledger.job_ledger_incremental(spark, folder)
    expected = list(bf.upsert(model["writes"], stored).values())
    assert rows(df) == norm_rows(expected, df.columns)


def test_run_reports(spark, case):
    folder, model, _ = case
    hidden = []
    for rid, run in model["runs"].items():
        log = model["logs"].get(rid)
        if run["launch_error"] or run["state"] != "FINISHED" or log is None or not log["decode_ok"]:
            continue
        lines = [l for l in bf.split_lines(log["log_text"]) if bf.MARKER in l]
        if lines:
            hidden.append({"run_id": rid, "work_order_code": run["work_order_code"],
                           "application_id": run["application_id"], "first_error": bf.mask(lines[0])})
    df = runs.hidden_failures(spark, folder)
    assert rows(df) == norm_rows(hidden, df.columns)

    per_app = defaultdict(Counter)
    for f in model["finals"].values():
        per_app[f["app_name"]]["runs"] += 1
        per_app[f["app_name"]]["finished"] += f["job_status"] == 4
        per_app[f["app_name"]]["failed"] += f["job_status"] == 5
    apps = [{"app_name": a, "runs": c["runs"], "finished": c["finished"], "failed": c["failed"],
             "failure_rate": c["failed"] / c["runs"]} for a, c in per_app.items()]
    df = runs.app_failure_rates(spark, folder)
    assert rows(df) == norm_rows(apps, df.columns)

    daily = Counter()
    for rid, run in model["runs"].items():
        day = model["launches"][rid]["launched_at"].date().isoformat()
        status = model["finals"][rid]["job_status"] if rid in model["finals"] else None
        daily[(day, status)] += 1
    expected = [{"day": d, "job_status": s, "runs": n} for (d, s), n in daily.items()]
    df = runs.daily_run_summary(spark, folder)
    assert rows(df) == norm_rows(expected, df.columns)


def test_run_log_digest(spark, case):
    folder, _, decoded = case
    expected = []
    for d in decoded:
        if d["run_id"] is None:
            continue
        if not d["decode_ok"]:
            expected.append({"run_id": d["run_id"], "charset": None, "bytes": d["length"],
                             "lines": None, "masked_lines": None, "error_lines": None,
                             "has_error": None})
            continue
        ls = bf.split_lines(d["log_text"])
        errors = sum(bf.MARKER in l for l in ls)
        expected.append({"run_id": d["run_id"], "charset": d["charset"], "bytes": d["length"],
                         "lines": len(ls), "masked_lines": sum(bf.rule(l) > 0 for l in ls),
                         "error_lines": errors, "has_error": errors > 0})
    df = logs.run_log_digest(spark, folder)
    assert rows(df) == norm_rows(expected, df.columns)


def test_masked_text_is_stable(spark, case):
    folder, _, _ = case
    for r in logs.masked_logs(spark, folder).collect():
        lines = bf.split_lines(r.masked_text)
        assert "\n".join(bf.mask(l) for l in lines) == "\n".join(lines)


def test_stage_profile(spark, case):
    folder, _, decoded = case
    report = re.compile(r"Finished task [0-9]{1,9}\.[0-9]{1,9} in stage ([0-9]{1,9})\.[0-9]{1,9} \(TID [0-9]{1,9}\) in ([0-9]{1,9}) ms on ([^ ]+) \(executor")
    stages = defaultdict(list)
    for d in decoded:
        if d["run_id"] is not None and d["decode_ok"]:
            for line_no, line in enumerate(bf.split_lines(d["log_text"])):
                if match := report.search(line):
                    stages[d["run_id"], int(match[1])].append((int(match[2]), -line_no, match[3]))
    expected = []
    for (run_id, stage), tasks in stages.items():
        total, (longest, _, host) = sum(task[0] for task in tasks), max(tasks)
        expected.append({
            "run_id": run_id, "stage": stage, "tasks": len(tasks), "total_ms": total, "max_ms": longest,
            "slowest_host": host, "skew": longest / (total / len(tasks)) if total else None,
        })
    df = logs.stage_profile(spark, folder)
    assert rows(df) == norm_rows(expected, df.columns)


def test_stage_profile_of_odd_reports(spark):
    line = "Finished task {}.0 in stage 3.{} (TID 9) in {} ms on {} (executor 1)"
    text = "\n".join([
        line.format(1, 0, 0, "host-a"), line.format(1, 1, 0, "host-b"),  # a retry; no time at all
        "no task", line.format(1, 0, 1234567890, "host-c"), "finished task 1.0 in stage 3.0 (TID 9) in 5 ms on x (executor",
    ])
    decoded = spark.createDataFrame([(1, text, True), (2, None, False)], "run_id long, log_text string, decode_ok boolean")
    assert [tuple(row) for row in log_ops.stage_profile(decoded).collect()] == [(1, 3, 2, 0, 0, "host-a", None)]
