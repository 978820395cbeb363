"""A plain-Python model of the job ledger, row by row, used to check the Spark plans.

It follows the same rules written out directly: decode each file as UTF-8 or
else GBK, split lines, mask, detect the SQL error marker, derive the job key,
take the first final state, build start and final writes and keep the write
with the largest (run_id, phase) per key. Python's GBK codec matches the JVM
decoder on the test tables (a separate test covers where they differ).
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

# Whitespace of the JVM's Character.isWhitespace.
BLANK = (
    set("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \u1680\u2028\u2029\u205f\u3000")
    | {chr(c) for c in range(0x2000, 0x2007)}
    | {chr(c) for c in range(0x2008, 0x200B)}
)
STATES = ["UNKNOWN", "CONNECTED", "SUBMITTED", "RUNNING", "FINISHED", "FAILED", "KILLED", "LOST"]
FINAL = {"FINISHED", "FAILED", "KILLED", "LOST"}
MARKER = "java.sql.SQLException:"
BANNER = "作业导出成功，详情如下：\n"
MASK = "********<mask>**********"


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def is_blank(s):
    return s is None or all(c in BLANK for c in s)


def mask(line: str) -> str:
    if "[ey" in line:
        return "    " + MASK
    if line.startswith("ey"):
        return MASK
    return line


def rule(line: str) -> int:
    return 1 if "[ey" in line else 2 if line.startswith("ey") else 0


def split_lines(text: str) -> list[str]:
    if text == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))


def run_id_of(path: str):
    m = re.search(r"(?:^|/)run_id=([0-9]+)(?:/|$)", path)
    return int(m.group(1)) if m else None


def decode(content: bytes):
    try:
        return "UTF-8", content.decode("utf-8")
    except UnicodeDecodeError:
        pass
    try:
        return "GBK", content.decode("gbk")
    except UnicodeDecodeError:
        return None, None


def logs(folder: str) -> list[dict]:
    out = []
    for f in load(folder, "log_files"):
        charset, text = decode(f["content"])
        out.append({"path": f["path"], "run_id": run_id_of(f["path"]), "charset": charset,
                    "log_text": text, "decode_ok": charset is not None, "length": f["length"],
                    "modification_time": f["modification_time"]})
    return out


def _reject(_):
    raise ValueError("not JSON")


def classify(body: str):
    try:
        obj = json.loads(body, parse_constant=_reject)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    rid = obj.get("run_id")
    if not (isinstance(rid, int) and not isinstance(rid, bool) and -2**63 <= rid < 2**63):
        return "no_run_id", obj
    for k in ("jobBizId", "appName"):
        if k in obj and not (obj[k] is None or isinstance(obj[k], str)):
            return "bad_field", obj
    if "async" in obj and not (obj["async"] is None or isinstance(obj["async"], bool)):
        return "bad_field", obj
    return None, obj


def requests(folder: str) -> dict[int, dict]:
    best = {}
    for r in sorted(load(folder, "request_records"), key=lambda r: r["record_id"]):
        reason, obj = classify(r["body"])
        if reason is not None or obj["run_id"] in best:
            continue
        app_sent = obj.get("appName")
        app = "bd-spark-dap-job" if app_sent in (None, "") else app_sent
        biz = obj.get("jobBizId")
        text = obj.get("requestText") if isinstance(obj.get("requestText"), str) else None
        key = biz if not is_blank(biz) else app
        best[obj["run_id"]] = {"run_id": obj["run_id"], "job_biz_id": biz, "app_name": app,
                               "is_async": bool(obj.get("async") or False),
                               "request_text": text, "record_id": r["record_id"],
                               "work_order_code": key}
    return best


def terminal(folder: str) -> dict[int, dict]:
    rows = {(r["run_id"], r["seq"]): r for r in load(folder, "state_changes")}
    out = {}
    for (rid, seq), r in sorted(rows.items()):
        t = out.setdefault(rid, {"state": None, "final_at": None, "events": 0})
        t["events"] += 1
        if t["state"] is None and r["state"] in FINAL:
            t["state"], t["final_at"] = r["state"], r["changed_at"]
    return out


def pipeline(folder: str) -> dict:
    """Runs, final writes and both ledgers of one input folder."""
    reqs = requests(folder)
    term = terminal(folder)
    launches = {r["run_id"]: r for r in load(folder, "launches")}
    by_run = {l["run_id"]: l for l in logs(folder) if l["run_id"] is not None}
    runs, finals, writes = {}, {}, []
    for rid, q in reqs.items():
        if rid not in launches:
            continue
        la = launches[rid]
        state = term.get(rid, {}).get("state")
        run = dict(q, application_id=la["application_id"], launch_error=la["launch_error"],
                   state=state, completed=la["launch_error"] or state is not None)
        runs[rid] = run
        if not la["launch_error"]:
            e1 = "入参：" + (q["request_text"] if q["request_text"] is not None else "null")
            e2 = ("appId=" + (la["application_id"] if la["application_id"] is not None else "null")
                  + ",The task is executing, please wait ....")
            writes.append({"run_id": rid, "phase": 0, "work_order_code": q["work_order_code"],
                           "log_content": mask(e1) + "\n" + mask(e2), "job_status": 3,
                           "application_id": la["application_id"]})
        log = by_run.get(rid)
        if not run["completed"] or (log is not None and not log["decode_ok"]):
            continue
        text = log["log_text"] if log is not None else ""
        lines = split_lines(text)
        has_error = any(MARKER in line for line in lines)
        if has_error or la["launch_error"]:
            status = 5
        else:
            status = STATES.index(state)
        elements = ([BANNER] if status == 4 else []) + [mask(line) for line in lines]
        app_id = None if la["launch_error"] else la["application_id"]
        finals[rid] = {"run_id": rid, "work_order_code": q["work_order_code"],
                       "is_async": q["is_async"], "job_status": status, "application_id": app_id,
                       "has_error": has_error, "log_content": "\n".join(elements),
                       "lines": len(lines), "app_name": q["app_name"]}
        writes.append({"run_id": rid, "phase": 1, "work_order_code": q["work_order_code"],
                       "log_content": "\n".join(elements), "job_status": status,
                       "application_id": app_id})
    return {"runs": runs, "finals": finals, "writes": writes, "logs": by_run,
            "launches": launches}


def upsert(writes: list[dict], stored: list[dict] | None = None) -> dict[str, dict]:
    """The winning row per key: largest (run_id, phase), writes before stored rows."""
    best = {}
    cands = [(w, 1) for w in writes] + [(s, 0) for s in (stored or [])]
    for row, src in cands:
        rank = (row["run_id"] is not None, row["run_id"] or 0, row["phase"] or 0, src)
        key = row["work_order_code"]
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    cols = ["work_order_code", "log_content", "job_status", "application_id", "run_id", "phase"]
    return {k: {c: r[c] for c in cols} for k, (_, r) in best.items()}
