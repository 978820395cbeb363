"""Run-level operators: the job key, the runs table, and the two ledger writes
each run makes (a RUNNING start write and a final write).

Every frame here has one row per run and is hash-partitioned by run_id after
its aggregate, so the joins between requests, launches, terminal states and
log digests line up on the same partitioning. The log side is reduced to a
digest (error flag, line count, masked text) inside the scan's stage, so raw
log bytes stay where they were read; the masked text is what joins its run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.lines import split_lines
from jobtrail.functions.masking import mask_line, mask_lines
from jobtrail.functions.status import FAILED, FINISHED, RUNNING, state_code
from jobtrail.functions.text import is_blank
from jobtrail.operators.logs import SQL_ERROR_MARKER

# Text the launcher writes into the ledger. The start write holds the request
# ("入参：" means "input parameters") and the application id line; a final
# write of a finished run is led by a success banner ("export succeeded,
# details follow") that carries its own line break.
START_REQUEST_PREFIX = "入参："
START_APP_PREFIX = "appId="
START_APP_SUFFIX = ",The task is executing, please wait ...."
SUCCESS_BANNER = "作业导出成功，详情如下：\n"
NULL_TEXT = "null"


def resolve_job_key(requests: DataFrame) -> DataFrame:
    """Add work_order_code and key_source to parsed requests.

    The key is the business id as sent (not trimmed) unless it is null or
    blank; then it is the app name, which is already the default name when
    none was sent. key_source is 'biz_id', 'app_name' or 'default'. Requests
    need ``app_name_sent`` (see ``parse_requests(keep_sent_name=True)``).
    """
    use_biz = ~is_blank(F.col("job_biz_id"))
    defaulted = F.coalesce(F.col("app_name_sent"), F.lit("")) == ""
    return requests.withColumn(
        "work_order_code", F.when(use_biz, F.col("job_biz_id")).otherwise(F.col("app_name"))
    ).withColumn(
        "key_source",
        F.when(use_biz, F.lit("biz_id"))
        .when(defaulted, F.lit("default"))
        .otherwise(F.lit("app_name")),
    )


def run_facts(keyed_requests: DataFrame, launches: DataFrame, terminal: DataFrame) -> DataFrame:
    """One row per run that was both requested and launched.

    Columns: run_id, work_order_code, app_name, is_async, request_text,
    application_id, launch_error, launched_at, state (first final state or
    null), final_at, completed (launch error or final state).
    """
    req = keyed_requests.select(
        "run_id", "work_order_code", "app_name", "is_async", "request_text"
    )
    launch = launches.select("run_id", "application_id", "launch_error", "launched_at")
    term = terminal.select("run_id", "state", "final_at")
    runs = req.join(launch, "run_id", "inner").join(term, "run_id", "left")
    return runs.withColumn(
        "completed", F.col("launch_error") | F.col("state").isNotNull()
    )


RUNS_TABLE_COLUMNS = [
    "run_id",
    "work_order_code",
    "app_name",
    "is_async",
    "application_id",
    "launch_error",
    "state",
    "completed",
]


def _text_or_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(NULL_TEXT))


def _start_content() -> Column:
    request_el = F.concat(F.lit(START_REQUEST_PREFIX), _text_or_null(F.col("request_text")))
    app_el = F.concat(
        F.lit(START_APP_PREFIX), _text_or_null(F.col("application_id")), F.lit(START_APP_SUFFIX)
    )
    return F.concat_ws("\n", mask_line(request_el), mask_line(app_el))


def start_records(runs: DataFrame) -> DataFrame:
    """The RUNNING write of every run that launched without an error.

    log_content is two elements joined by LF, each masked whole: the request
    text and the application id line (``null`` printed for missing values).
    written_at is the launch time.
    """
    return runs.where(~F.col("launch_error")).select(
        "run_id",
        F.lit(0).alias("phase"),
        "work_order_code",
        _start_content().alias("log_content"),
        F.lit(RUNNING).alias("job_status"),
        "application_id",
        F.col("launched_at").alias("written_at"),
    )


def log_digest(decoded: DataFrame, marker: str = SQL_ERROR_MARKER) -> DataFrame:
    """Per log file: run_id, decode_ok, has_error (raw text), lines, masked_body.

    Errors are detected on the raw text before masking, so a masked line can
    still fail the run. masked_body is the masked lines joined with LF.
    """
    lines = split_lines(F.col("log_text"))
    return decoded.select(
        "run_id",
        "decode_ok",
        F.coalesce(F.col("log_text").contains(marker), F.lit(False)).alias("has_error"),
        lines.alias("_lines"),
    ).select(
        "run_id",
        "decode_ok",
        "has_error",
        F.size("_lines").alias("lines"),
        F.array_join(mask_lines(F.col("_lines")), "\n").alias("masked_body"),
    )


def _final_status(has_error: Column) -> Column:
    return (
        F.when(has_error, F.lit(FAILED))
        .when(F.col("launch_error"), F.lit(FAILED))
        .otherwise(state_code(F.col("state")))
    )


def _final_content(status: Column, n_lines: Column, body: Column) -> Column:
    return F.when(
        status == FINISHED,
        F.when(n_lines > 0, F.concat(F.lit(SUCCESS_BANNER + "\n"), body)).otherwise(
            F.lit(SUCCESS_BANNER)
        ),
    ).otherwise(body)


def _finalisable() -> Column:
    """Completed, with a decodable or missing log."""
    return F.col("completed") & (F.col("decode_ok").isNull() | F.col("decode_ok"))


def final_facts(runs: DataFrame, digest: DataFrame) -> DataFrame:
    """Completed runs whose log is decodable or missing, with their final write.

    A missing log file is an empty log. Status, first rule that applies: 5 when
    the log holds the SQL error marker; 5 on a launch error; else the code of
    the terminal state. The application id is dropped on a launch error.
    log_content: when the status is FINISHED the success banner leads, then
    the masked lines, all joined with LF.
    """
    joined = runs.where(F.col("completed")).join(digest, "run_id", "left").where(_finalisable())
    has_error = F.coalesce(F.col("has_error"), F.lit(False))
    n_lines = F.coalesce(F.col("lines"), F.lit(0))
    body = F.coalesce(F.col("masked_body"), F.lit(""))
    out = joined.select(
        "run_id",
        "work_order_code",
        "app_name",
        "is_async",
        _final_status(has_error).alias("job_status"),
        F.when(~F.col("launch_error"), F.col("application_id")).alias("application_id"),
        has_error.alias("has_error"),
        n_lines.alias("lines"),
        "launched_at",
        "final_at",
        body.alias("_body"),
    )
    content = _final_content(F.col("job_status"), F.col("lines"), F.col("_body"))
    return out.withColumn("log_content", content).drop("_body")


def run_writes(runs: DataFrame, digest: DataFrame) -> DataFrame:
    """Both ledger writes of every run from one pass over runs joined with logs.

    Each run row yields its start write (unless the launch failed) and its
    final write (once completed with a decodable or missing log), so the runs
    and the log digest are joined once for both kinds of write.
    """
    joined = runs.join(digest, "run_id", "left")
    has_error = F.coalesce(F.col("has_error"), F.lit(False))
    status = _final_status(has_error)
    content = _final_content(
        status, F.coalesce(F.col("lines"), F.lit(0)), F.coalesce(F.col("masked_body"), F.lit(""))
    )
    start = F.when(
        ~F.col("launch_error"),
        F.struct(
            F.lit(0).alias("phase"),
            _start_content().alias("log_content"),
            F.lit(RUNNING).alias("job_status"),
            F.col("application_id").alias("application_id"),
            F.col("launched_at").alias("written_at"),
        ),
    )
    final = F.when(
        _finalisable(),
        F.struct(
            F.lit(1).alias("phase"),
            content.alias("log_content"),
            status.alias("job_status"),
            F.when(~F.col("launch_error"), F.col("application_id")).alias("application_id"),
            F.coalesce(F.col("final_at"), F.col("launched_at")).alias("written_at"),
        ),
    )
    # An outer generator keeps Spark from inferring a filter that would be
    # pushed below the join and compute the writes twice.
    both = joined.select(
        "run_id", "work_order_code", F.explode_outer(F.array(start, final)).alias("w")
    ).where(F.col("w").isNotNull())
    return both.select(
        "run_id",
        F.col("w.phase").alias("phase"),
        "work_order_code",
        F.col("w.log_content").alias("log_content"),
        F.col("w.job_status").alias("job_status"),
        F.col("w.application_id").alias("application_id"),
        F.col("w.written_at").alias("written_at"),
    )


FINAL_STATUS_COLUMNS = [
    "run_id",
    "work_order_code",
    "is_async",
    "job_status",
    "application_id",
    "has_error",
]


def final_records(final: DataFrame) -> DataFrame:
    """The final ledger write of each finalised run, in the write-queue layout."""
    return final.select(
        "run_id",
        F.lit(1).alias("phase"),
        "work_order_code",
        "log_content",
        "job_status",
        "application_id",
        F.coalesce(F.col("final_at"), F.col("launched_at")).alias("written_at"),
    )


def job_outcomes(final: DataFrame) -> DataFrame:
    """What each finalised run returns: its application id when async, else success."""
    return final.select(
        "run_id",
        "is_async",
        F.when(F.col("is_async"), F.col("application_id")).alias("application_id"),
        F.when(~F.col("is_async"), F.col("job_status") == FINISHED).alias("succeeded"),
    )
