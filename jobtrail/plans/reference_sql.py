"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant computes one query's result from the raw tables, registered as
views under their own names. They are independent statements of the
semantics: the test suite runs them in DuckDB and compares with the Spark
plans. Queries that need GBK decoding of log files have no entry, since
DuckDB has no GBK decoder.

Timestamps are compared in UTC; days are UTC dates.
"""

from __future__ import annotations

# Landed records with their typed fields and why they are invalid.
_CLASSIFIED = r"""
parsed AS (
  SELECT record_id, received_at, body,
         CASE WHEN json_valid(body) THEN body END AS jb
  FROM request_records
),
typed AS (
  SELECT *,
         coalesce(json_type(jb) = 'OBJECT', false) AS is_obj,
         json_type(jb, '$.run_id') AS t_run,
         json_type(jb, '$.jobBizId') AS t_biz,
         json_type(jb, '$.appName') AS t_app,
         json_type(jb, '$.async') AS t_async,
         json_type(jb, '$.requestText') AS t_text
  FROM parsed
),
classified AS (
  SELECT record_id, received_at, body,
    CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN NOT (coalesce(t_run IN ('BIGINT', 'UBIGINT'), false)
                AND json_extract_string(jb, '$.run_id')::HUGEINT <= 9223372036854775807)
        THEN 'no_run_id'
      WHEN NOT ((t_biz IS NULL OR t_biz IN ('NULL', 'VARCHAR'))
            AND (t_app IS NULL OR t_app IN ('NULL', 'VARCHAR'))
            AND (t_async IS NULL OR t_async IN ('NULL', 'BOOLEAN')))
        THEN 'bad_field'
    END AS reason,
    t_biz, t_app, t_async, t_text,
    CASE WHEN is_obj AND t_run IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jb, '$.run_id') AS BIGINT) END AS run_id,
    CASE WHEN t_biz = 'VARCHAR' THEN json_extract_string(jb, '$.jobBizId') END AS job_biz_id,
    CASE WHEN t_app = 'VARCHAR' THEN json_extract_string(jb, '$.appName') END AS app_name_sent,
    coalesce(CASE WHEN t_async = 'BOOLEAN' THEN json_extract(jb, '$.async')::BOOLEAN END, false)
      AS is_async,
    CASE WHEN t_text = 'VARCHAR' THEN json_extract_string(jb, '$.requestText') END
      AS request_text
  FROM typed
)"""

# Whitespace of the blank test (JVM Character.isWhitespace), as an RE2 class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"

# First valid record per run, with the job key.
_REQUESTS = _CLASSIFIED + rf""",
valid AS (SELECT * FROM classified WHERE reason IS NULL),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY record_id) AS rn FROM valid
),
requests AS (
  SELECT run_id, job_biz_id,
         CASE WHEN coalesce(app_name_sent, '') = '' THEN 'bd-spark-dap-job'
              ELSE app_name_sent END AS app_name,
         is_async, request_text, record_id,
         (job_biz_id IS NOT NULL AND NOT regexp_full_match(job_biz_id, '{_WS}*')) AS use_biz,
         coalesce(app_name_sent, '') = '' AS defaulted
  FROM firsts WHERE rn = 1
),
keyed AS (
  SELECT *,
         CASE WHEN use_biz THEN job_biz_id ELSE app_name END AS work_order_code,
         CASE WHEN use_biz THEN 'biz_id' WHEN defaulted THEN 'default' ELSE 'app_name' END
           AS key_source
  FROM requests
)"""

_FINAL_STATES = "('FINISHED', 'FAILED', 'KILLED', 'LOST')"

_TERMINAL = f"""
dedup AS (SELECT DISTINCT * FROM state_changes),
finals AS (
  SELECT run_id, seq, state, changed_at,
         row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn
  FROM dedup WHERE state IN {_FINAL_STATES}
),
terminal AS (
  SELECT e.run_id, f.state, f.seq AS final_seq, f.changed_at AS final_at, e.events
  FROM (SELECT run_id, count(*) AS events FROM dedup GROUP BY run_id) e
  LEFT JOIN finals f ON f.run_id = e.run_id AND f.rn = 1
)"""

_RUNS = (
    _REQUESTS
    + ","
    + _TERMINAL
    + """,
runs AS (
  SELECT k.run_id, k.work_order_code, k.app_name, k.is_async, k.request_text,
         l.application_id, l.launch_error, l.launched_at, t.state,
         (l.launch_error OR t.state IS NOT NULL) AS completed
  FROM keyed k JOIN launches l USING (run_id) LEFT JOIN terminal t USING (run_id)
)"""
)

_MERGED = """
cand AS (
  SELECT work_order_code, log_content, job_status, application_id, run_id, phase,
         written_at, 1 AS src
  FROM ledger_writes
  UNION ALL
  SELECT work_order_code, log_content, job_status, application_id, run_id, phase,
         NULL, 0
  FROM ledger_stored
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY work_order_code
      ORDER BY (run_id IS NOT NULL) DESC, run_id DESC, phase DESC, src DESC) AS rn
  FROM cand
),
merged AS (
  SELECT work_order_code, log_content, job_status, application_id, run_id, phase
  FROM ranked WHERE rn = 1
)"""

_LEDGER_COLUMNS = "work_order_code, log_content, job_status, application_id, run_id, phase"

PARSE_REQUESTS_SQL = f"""WITH {_REQUESTS}
SELECT run_id, job_biz_id, app_name, is_async, request_text, record_id FROM keyed"""

REQUEST_QUARANTINE_SQL = f"""WITH {_CLASSIFIED}
SELECT record_id, received_at, body, reason FROM classified WHERE reason IS NOT NULL"""

RESOLVE_JOB_KEY_SQL = f"""WITH {_REQUESTS}
SELECT run_id, work_order_code, key_source FROM keyed"""

DUPLICATE_REQUESTS_SQL = f"""WITH {_CLASSIFIED}
SELECT run_id, count(*) AS records, min(record_id) AS first_record_id,
       count(DISTINCT body) = 1 AS same_body
FROM classified WHERE reason IS NULL
GROUP BY run_id HAVING count(*) >= 2"""

REQUEST_FIELD_PROFILE_SQL = f"""WITH {_CLASSIFIED},
v AS (SELECT * FROM classified WHERE reason IS NULL),
t AS (
  SELECT 'jobBizId' AS field, t_biz AS t, job_biz_id AS s FROM v
  UNION ALL SELECT 'appName', t_app, app_name_sent FROM v
  UNION ALL SELECT 'async', t_async, NULL FROM v
  UNION ALL SELECT 'requestText', t_text, request_text FROM v
),
f AS (
  SELECT field,
    CASE WHEN t IS NULL THEN 'absent'
         WHEN t = 'NULL' THEN 'null'
         WHEN field = 'async' THEN 'filled'
         WHEN s = '' THEN 'empty'
         WHEN regexp_full_match(s, '{_WS}*') THEN 'blank'
         ELSE 'filled' END AS form
  FROM t
)
SELECT field, form, count(*) AS records FROM f GROUP BY field, form"""

SHARED_JOB_KEYS_SQL = f"""WITH {_REQUESTS}
SELECT work_order_code, count(DISTINCT run_id) AS runs, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, count(*) FILTER (WHERE key_source <> 'biz_id') AS fallback_runs
FROM keyed GROUP BY work_order_code HAVING count(DISTINCT run_id) >= 2"""

ENCODE_STATUS_SQL = """
SELECT state,
  CASE state WHEN 'UNKNOWN' THEN 0 WHEN 'CONNECTED' THEN 1 WHEN 'SUBMITTED' THEN 2
             WHEN 'RUNNING' THEN 3 WHEN 'FINISHED' THEN 4 WHEN 'FAILED' THEN 5
             WHEN 'KILLED' THEN 6 WHEN 'LOST' THEN 7 END::INTEGER AS job_status,
  coalesce(state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST'), false) AS is_final,
  count(*) AS rows
FROM state_changes GROUP BY state"""

TERMINAL_STATES_SQL = f"""WITH {_TERMINAL}
SELECT run_id, state, final_seq, final_at, events FROM terminal"""

CONFLICTING_FINAL_STATES_SQL = f"""WITH dedup AS (SELECT DISTINCT * FROM state_changes),
f AS (SELECT * FROM dedup WHERE state IN {_FINAL_STATES})
SELECT run_id, arg_min(state, seq) AS first_state, arg_max(state, seq) AS last_state,
       count(*) AS finals
FROM f GROUP BY run_id HAVING count(DISTINCT state) >= 2"""

STUCK_RUNS_SQL = f"""WITH {_TERMINAL},
last AS (
  SELECT run_id, state, changed_at,
         row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn
  FROM dedup
)
SELECT l.run_id, l.application_id, l.launched_at, s.state AS last_state,
       s.changed_at AS last_changed_at
FROM launches l
LEFT JOIN terminal t USING (run_id)
LEFT JOIN last s ON s.run_id = l.run_id AND s.rn = 1
WHERE NOT l.launch_error AND t.state IS NULL"""

RUN_DURATIONS_SQL = f"""WITH {_TERMINAL}
SELECT l.run_id, t.state, l.launched_at, t.final_at,
       (epoch_us(t.final_at) - epoch_us(l.launched_at)) / 1e6 AS seconds
FROM launches l JOIN terminal t USING (run_id) WHERE t.state IS NOT NULL"""

LATE_STATE_CHANGES_SQL = """WITH d AS (SELECT DISTINCT * FROM state_changes)
SELECT r.seq, r.run_id, r.state, r.changed_at, r.received_at,
       (epoch_us(r.received_at) - epoch_us(r.changed_at)) / 1e6 AS lag_seconds
FROM d r
WHERE EXISTS (SELECT 1 FROM d o WHERE o.run_id = r.run_id AND o.seq > r.seq
              AND o.received_at < r.received_at)"""

_STEPS = """
d AS (SELECT DISTINCT * FROM state_changes),
marked AS (
  SELECT *,
    lag(state) OVER w AS prev_state,
    row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY run_id ORDER BY seq)
),
starts AS (
  SELECT *, (rn = 1 OR prev_state IS DISTINCT FROM state) AS is_start FROM marked
),
numbered AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY seq) AS step
  FROM starts
)"""

STATE_TIMELINE_SQL = f"""WITH {_STEPS}
SELECT run_id, step::INTEGER AS step, arg_min(state, seq) AS state, min(seq) AS first_seq,
       arg_min(changed_at, seq) AS first_at, count(*) AS repeats
FROM numbered GROUP BY run_id, step"""

STATE_TRANSITION_COUNTS_SQL = f"""WITH {_STEPS}
SELECT prev_state AS from_state, state AS to_state, count(*) AS transitions,
       count(DISTINCT run_id) AS runs
FROM numbered WHERE is_start AND rn > 1
GROUP BY prev_state, state"""

RUNS_TABLE_SQL = f"""WITH {_RUNS}
SELECT run_id, work_order_code, app_name, is_async, application_id, launch_error, state,
       completed
FROM runs"""

OVERLAPPING_RUNS_SQL = f"""WITH {_RUNS},
launched AS (SELECT r.*, t.final_at FROM runs r LEFT JOIN terminal t USING (run_id) WHERE NOT launch_error)
SELECT r.run_id, r.work_order_code, r.launched_at, count(*) AS running,
       arg_min(q.run_id, (q.launched_at, q.run_id)) AS oldest_run_id
FROM launched r JOIN launched q ON q.work_order_code = r.work_order_code
 AND (q.launched_at, q.run_id) < (r.launched_at, r.run_id)
 AND (q.final_at IS NULL OR q.final_at > r.launched_at)
GROUP BY r.run_id, r.work_order_code, r.launched_at"""

_MASK = """CASE WHEN contains({x}, '[ey') THEN '    ********<mask>**********'
     WHEN starts_with({x}, 'ey') THEN '********<mask>**********' ELSE {x} END"""

START_RECORDS_SQL = f"""WITH {_RUNS},
el AS (
  SELECT *, '入参：' || coalesce(request_text, 'null') AS e1,
         'appId=' || coalesce(application_id, 'null')
           || ',The task is executing, please wait ....' AS e2
  FROM runs WHERE NOT launch_error
)
SELECT run_id, 0 AS phase, work_order_code,
       ({_MASK.format(x="e1")}) || chr(10) || ({_MASK.format(x="e2")}) AS log_content,
       3 AS job_status, application_id
FROM el"""

UPSERT_LEDGER_SQL = f"""WITH {_MERGED}
SELECT {_LEDGER_COLUMNS} FROM merged"""

LEDGER_AS_OF_SQL = f"""WITH {_MERGED.replace(
    "FROM ledger_writes",
    "FROM ledger_writes WHERE written_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'",
)}
SELECT {_LEDGER_COLUMNS} FROM merged"""

LEDGER_STATUS_SUMMARY_SQL = f"""WITH {_MERGED}
SELECT job_status, count(*) AS rows, count(*) FILTER (WHERE application_id IS NULL)
       AS null_app_ids
FROM merged GROUP BY job_status"""

LEDGER_DIFF_SQL = f"""WITH {_MERGED}
SELECT m.work_order_code,
  CASE WHEN s.work_order_code IS NULL THEN 'insert'
       WHEN m.log_content IS NOT DISTINCT FROM s.log_content
        AND m.job_status IS NOT DISTINCT FROM s.job_status
        AND m.application_id IS NOT DISTINCT FROM s.application_id THEN 'same'
       ELSE 'update' END AS change,
  s.job_status AS old_status, m.job_status AS new_status,
  s.application_id AS old_application_id, m.application_id AS new_application_id
FROM merged m LEFT JOIN ledger_stored s USING (work_order_code)
WHERE m.work_order_code IN (SELECT work_order_code FROM ledger_writes)"""

STALE_RUNNING_KEYS_SQL = f"""WITH {_MERGED},
lw AS (SELECT work_order_code, max(written_at) AS last_written_at FROM ledger_writes
       GROUP BY work_order_code)
SELECT m.work_order_code, m.run_id, m.application_id, lw.last_written_at
FROM merged m LEFT JOIN lw USING (work_order_code)
WHERE m.job_status = 3
  AND NOT EXISTS (SELECT 1 FROM ledger_writes w WHERE w.work_order_code = m.work_order_code
                  AND w.written_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00')"""

WORK_ORDER_HISTORY_SQL = """WITH d AS (SELECT DISTINCT * FROM ledger_writes)
SELECT work_order_code,
       row_number() OVER (PARTITION BY work_order_code ORDER BY run_id, phase)::INTEGER
         AS version,
       run_id, phase, job_status, application_id, written_at
FROM d"""

SUPERSEDED_LATE_WRITES_SQL = """WITH d AS (SELECT DISTINCT * FROM ledger_writes)
SELECT w.run_id, w.phase, w.work_order_code, w.written_at
FROM d w
WHERE EXISTS (SELECT 1 FROM d o WHERE o.work_order_code = w.work_order_code
              AND (o.run_id > w.run_id OR (o.run_id = w.run_id AND o.phase > w.phase))
              AND o.written_at < w.written_at)"""

WRITE_LATENCY_SQL = """WITH d AS (SELECT DISTINCT * FROM ledger_writes),
s AS (SELECT * FROM d WHERE phase = 0), f AS (SELECT * FROM d WHERE phase = 1)
SELECT f.run_id, f.work_order_code, s.written_at AS started_at, f.written_at AS finished_at,
       (epoch_us(f.written_at) - epoch_us(s.written_at)) / 1e6 AS seconds, f.job_status
FROM s JOIN f USING (run_id)"""

HEAVY_WORK_ORDERS_SQL = """WITH n AS (SELECT count(*) AS n FROM ledger_writes)
SELECT work_order_code, count(*) / any_value(n.n) AS share
FROM ledger_writes, n GROUP BY work_order_code
HAVING count(*) >= 0.01 * any_value(n.n)"""

APPROX_KEYS_PER_DAY_SQL = """
SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS writes,
       count(DISTINCT work_order_code)::DOUBLE AS keys
FROM ledger_writes GROUP BY 1"""

KEY_CASE_COLLISIONS_SQL = f"""WITH k AS (
  SELECT work_order_code AS k FROM ledger_stored
  UNION SELECT work_order_code FROM ledger_writes
),
n AS (
  SELECT k, lower(regexp_replace(regexp_replace(k, '^{_WS}+', ''), '{_WS}+$', '')) AS norm
  FROM k
)
SELECT norm, count(*) AS variants, list_sort(list(k)) AS keys
FROM n GROUP BY norm HAVING count(*) >= 2"""

APPLICATION_ID_CONFLICTS_SQL = """WITH pairs AS (
  SELECT application_id, run_id FROM launches
  UNION ALL SELECT application_id, run_id FROM ledger_stored WHERE run_id IS NOT NULL
  UNION ALL SELECT application_id, run_id FROM ledger_writes
),
keys AS (
  SELECT application_id, work_order_code FROM ledger_stored
  UNION ALL SELECT application_id, work_order_code FROM ledger_writes
),
r AS (SELECT application_id, count(DISTINCT run_id) AS runs FROM pairs
      WHERE application_id IS NOT NULL GROUP BY application_id
      HAVING count(DISTINCT run_id) >= 2)
SELECT r.application_id, r.runs,
       (SELECT count(DISTINCT k.work_order_code) FROM keys k
        WHERE k.application_id = r.application_id) AS keys
FROM r"""

ORPHAN_RUNS_SQL = f"""WITH {_REQUESTS},
s AS (
  SELECT run_id, 1 AS b FROM keyed
  UNION ALL SELECT run_id, 2 FROM launches
  UNION ALL SELECT DISTINCT run_id, 4 FROM state_changes
  UNION ALL SELECT TRY_CAST(regexp_extract(path, '(^|/)run_id=([0-9]+)(/|$)', 2) AS BIGINT), 8
  FROM log_files WHERE regexp_matches(path, '(^|/)run_id=[0-9]+(/|$)')
),
m AS (SELECT run_id, bit_or(b) AS bits FROM s GROUP BY run_id)
SELECT run_id, (bits & 1) <> 0 AS in_requests, (bits & 2) <> 0 AS in_launches,
       (bits & 4) <> 0 AS in_states, (bits & 8) <> 0 AS in_logs
FROM m WHERE bits <> 15"""

LEDGER_DAILY_REPLAY_SQL = """WITH days AS (
  SELECT DISTINCT (written_at AT TIME ZONE 'UTC')::DATE AS day FROM ledger_writes
),
cand AS (
  SELECT work_order_code, job_status, run_id, phase, 1 AS src,
         (written_at AT TIME ZONE 'UTC')::DATE AS day
  FROM ledger_writes
  UNION ALL
  SELECT work_order_code, job_status, run_id, phase, 0, NULL FROM ledger_stored
),
per_day AS (
  SELECT d.day AS as_of, c.*,
         row_number() OVER (
           PARTITION BY d.day, c.work_order_code
           ORDER BY (c.run_id IS NOT NULL) DESC, c.run_id DESC, c.phase DESC, c.src DESC) AS rn
  FROM days d JOIN cand c ON c.day IS NULL OR c.day <= d.day
)
SELECT as_of AS day, job_status, count(*) AS rows FROM per_day WHERE rn = 1
GROUP BY as_of, job_status"""

# Query name -> reference SQL.
_EXPORT = r"', tables=\[([A-Za-z0-9_,]+)\], where=dt>=''([0-9]{4}-[0-9]{2}-[0-9]{2})'', batchSize=[0-9]+\}\z'"

DATABASE_EXPORT_SQL = f"""WITH {_REQUESTS},
asked AS (
  SELECT run_id, string_split(regexp_extract(request_text, {_EXPORT}, 1), ',') AS names,
         TRY_CAST(regexp_extract(request_text, {_EXPORT}, 2) AS DATE) AS since
  FROM requests WHERE run_id IN (SELECT run_id FROM launches WHERE NOT launch_error)
),
named AS (
  SELECT run_id, since, unnest(names) AS table_name
  FROM asked WHERE since IS NOT NULL AND NOT list_contains(names, '')
),
exports AS (
  SELECT table_name, since, count(DISTINCT run_id) AS runs FROM named GROUP BY table_name, since
)
SELECT e.table_name, since, runs, row_id, dt, item_code, amount, remark
FROM exports e JOIN source_rows s ON s.table_name = e.table_name AND s.dt >= e.since"""

REFERENCE_SQL = {
    "parse_requests": PARSE_REQUESTS_SQL,
    "request_quarantine": REQUEST_QUARANTINE_SQL,
    "resolve_job_key": RESOLVE_JOB_KEY_SQL,
    "duplicate_requests": DUPLICATE_REQUESTS_SQL,
    "request_field_profile": REQUEST_FIELD_PROFILE_SQL,
    "shared_job_keys": SHARED_JOB_KEYS_SQL,
    "runs_table": RUNS_TABLE_SQL,
    "overlapping_runs": OVERLAPPING_RUNS_SQL,
    "start_records": START_RECORDS_SQL,
    "upsert_ledger": UPSERT_LEDGER_SQL,
    "ledger_as_of": LEDGER_AS_OF_SQL,
    "ledger_status_summary": LEDGER_STATUS_SUMMARY_SQL,
    "ledger_diff": LEDGER_DIFF_SQL,
    "stale_running_keys": STALE_RUNNING_KEYS_SQL,
    "work_order_history": WORK_ORDER_HISTORY_SQL,
    "superseded_late_writes": SUPERSEDED_LATE_WRITES_SQL,
    "write_latency": WRITE_LATENCY_SQL,
    "heavy_work_orders": HEAVY_WORK_ORDERS_SQL,
    "approx_keys_per_day": APPROX_KEYS_PER_DAY_SQL,
    "key_case_collisions": KEY_CASE_COLLISIONS_SQL,
    "application_id_conflicts": APPLICATION_ID_CONFLICTS_SQL,
    "orphan_runs": ORPHAN_RUNS_SQL,
    "ledger_daily_replay": LEDGER_DAILY_REPLAY_SQL,
    "database_export": DATABASE_EXPORT_SQL,
}
