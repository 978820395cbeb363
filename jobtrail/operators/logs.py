"""Operators over decoded launcher logs.

Logs stay one row per run with their lines as an array. Masking, error
detection and line counts are array expressions on that row, so they run in
the scan's stage with no shuffle; only the queries that report single lines
explode them, after a cheap filter on the whole text has dropped the logs
that cannot match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.lines import split_lines
from jobtrail.functions.masking import (
    BRACKET_MARK,
    PREFIX_MARK,
    mask_line,
    mask_lines,
    mask_rule,
)

BYTE_ORDER_MARK = "\ufeff"

# Text whose presence in any raw line marks the export as failed, whatever
# state the run reported. The colon is part of it, so
# 'java.sql.SQLSyntaxErrorException:' does not count.
SQL_ERROR_MARKER = "java.sql.SQLException:"


def with_lines(decoded: DataFrame) -> DataFrame:
    """Decodable logs with their ``lines`` array added."""
    return decoded.where(F.col("decode_ok")).withColumn("lines", split_lines(F.col("log_text")))


def _explode_lines(decoded: DataFrame, lines) -> DataFrame:
    """Line rows (run_id, line_no, line) of an array column; null arrays give none.

    The outer generator is used on purpose: for an inner one Spark infers a
    ``size(lines) > 0`` filter and pushes it below the projections, which
    inlines the decode and split into the filter and runs them again.
    Dropping the empty rows after the generator keeps one decode per file.
    """
    exploded = decoded.select("run_id", F.posexplode_outer(lines).alias("line_no", "line"))
    return exploded.where(F.col("line_no").isNotNull()).select(
        "run_id", F.col("line_no").cast("int"), "line"
    )


def split_log_lines(decoded: DataFrame) -> DataFrame:
    """One row per line of every decodable log: run_id, line_no (from 0), line."""
    return _explode_lines(decoded, split_lines(F.col("log_text")))


def mask_log_lines(line_rows: DataFrame) -> DataFrame:
    """Mask each line row: run_id, line_no, rule (0, 1 or 2), masked."""
    return line_rows.select(
        "run_id",
        "line_no",
        mask_rule(F.col("line")).alias("rule"),
        mask_line(F.col("line")).alias("masked"),
    )


def flag_failed_logs(decoded: DataFrame, marker: str = SQL_ERROR_MARKER) -> DataFrame:
    """Whether each decodable log holds the SQL exception marker, before masking.

    Columns: run_id, has_error, error_lines (lines that contain the marker).
    """
    logs = with_lines(decoded)
    return logs.select(
        "run_id",
        F.col("log_text").contains(marker).alias("has_error"),
        F.size(F.filter("lines", lambda line: line.contains(marker))).alias("error_lines"),
    )


def masked_logs(decoded: DataFrame) -> DataFrame:
    """Every decodable log masked line by line and joined with LF; '' when empty."""
    return with_lines(decoded).select(
        "run_id", F.array_join(mask_lines(F.col("lines")), "\n").alias("masked_text")
    )


def masked_line_counts(decoded: DataFrame) -> DataFrame:
    """Per decodable log: all lines, lines masked by rule 1 and by rule 2."""
    lines = F.col("lines")
    bracket = F.filter(lines, lambda line: line.contains(BRACKET_MARK))
    prefix = F.filter(
        lines, lambda line: ~line.contains(BRACKET_MARK) & line.startswith(PREFIX_MARK)
    )
    return with_lines(decoded).select(
        "run_id",
        F.size(lines).cast("long").alias("lines"),
        F.size(bracket).cast("long").alias("bracket_masked"),
        F.size(prefix).cast("long").alias("prefix_masked"),
    )


def run_log_digest(decoded: DataFrame, marker: str = SQL_ERROR_MARKER) -> DataFrame:
    """One audit row per log file with a run id, without exploding its lines.

    Columns: run_id, charset (null when undecodable), bytes, lines, masked_lines
    (lines either masking rule replaces), error_lines (lines with the SQL error
    marker) and has_error. Undecodable files have null counts.
    """
    lines = split_lines(F.col("log_text"))
    masked = F.filter("_lines", lambda l: l.contains(BRACKET_MARK) | l.startswith(PREFIX_MARK))
    errors = F.filter("_lines", lambda l: l.contains(marker))
    rows = decoded.select("run_id", "charset", F.col("length").alias("bytes"), lines.alias("_lines"))
    return rows.select(
        "run_id",
        "charset",
        "bytes",
        F.size("_lines").cast("long").alias("lines"),
        F.when(F.col("_lines").isNotNull(), F.size(masked)).cast("long").alias("masked_lines"),
        F.when(F.col("_lines").isNotNull(), F.size(errors)).cast("long").alias("error_lines"),
        F.when(F.col("_lines").isNotNull(), F.size(errors) > 0).alias("has_error"),
    ).withColumn("lines", F.when(F.col("charset").isNotNull(), F.col("lines")))


def _matching_lines(decoded: DataFrame, needle: str) -> DataFrame:
    """Line rows of the logs whose text contains ``needle``; other logs are not split."""
    text = F.col("log_text")
    return _explode_lines(decoded, F.when(text.contains(needle), split_lines(text)))


def mask_misses(decoded: DataFrame, payload_mark: str = "eyJ") -> DataFrame:
    """Raw lines that hold ``eyJ`` (Base64 JSON) but that no masking rule catches."""
    rows = _matching_lines(decoded, payload_mark)
    return rows.where(
        F.col("line").contains(payload_mark) & (mask_rule(F.col("line")) == 0)
    ).select("run_id", "line_no", "line")


def log_grep(decoded: DataFrame, needle: str = "Communications link failure") -> DataFrame:
    """Lines that contain ``needle`` literally (case-sensitive), shown masked."""
    rows = _matching_lines(decoded, needle)
    return rows.where(F.col("line").contains(needle)).select(
        "run_id", "line_no", mask_line(F.col("line")).alias("line")
    )


def sql_error_messages(decoded: DataFrame, marker: str = SQL_ERROR_MARKER) -> DataFrame:
    """Distinct (run_id, message) pairs: the text after the marker on each line,
    with spaces and tabs trimmed from both ends."""
    rows = _matching_lines(decoded, marker).where(F.col("line").contains(marker))
    line = F.col("line")
    tail = F.substr(line, F.instr(line, marker) + F.lit(len(marker)))
    message = F.regexp_replace(tail, r"\A[ \t]+|[ \t]+\z", "")
    return rows.select("run_id", message.alias("message")).distinct()


def top_sql_errors(decoded: DataFrame, top: int = 10, marker: str = SQL_ERROR_MARKER) -> DataFrame:
    """The ``top`` SQL exception messages by the number of runs whose log has them.

    Ties go to the message that sorts first by code point. The ranking is a
    distributed top-k (each task keeps its best ``top`` rows), so only
    ``top`` rows per task reach the final merge.
    """
    counts = sql_error_messages(decoded, marker).groupBy("message").agg(
        F.count(F.lit(1)).alias("runs")
    )
    best = counts.orderBy(F.col("runs").desc(), F.col("message").asc()).limit(top)
    ranking = Window.orderBy(F.col("runs").desc(), F.col("message").asc())
    return best.select(
        F.row_number().over(ranking).cast("int").alias("rank"), "message", "runs"
    )


#: What a launcher log says about a finished task.
TASK_MARK = "Finished task "
TASK_REPORT = (
    TASK_MARK + r"[0-9]{1,9}\.[0-9]{1,9} in stage [0-9]{1,9}\.[0-9]{1,9} \(TID [0-9]{1,9}\) in [0-9]{1,9} ms on [^ ]+ \(executor"
)


def stage_profile(decoded: DataFrame) -> DataFrame:
    """Each run's stages by the task reports in its log, all attempts and retries together.

    Columns: run_id, stage, tasks, total_ms, max_ms, slowest_host (of the longest task, the first
    in the log on ties) and skew (the longest task's time over the mean; null if no task took
    any). Tasks are added up where their log is read, so one row per run and stage is shuffled.
    """
    lines = _matching_lines(decoded, TASK_MARK).where(F.col("line").contains(TASK_MARK))
    # The outer generator keeps the pattern from being matched again by the filter on its result.
    words = F.explode_outer(F.array(F.split(F.regexp_substr("line", F.lit(TASK_REPORT)), " ")))
    tasks = lines.select("run_id", "line_no", words.alias("w")).where(F.col("w").isNotNull()).select(
        "run_id", F.substring_index(F.col("w")[5], ".", 1).cast("int").alias("stage"),
        F.col("w")[9].cast("long").alias("ms"), F.col("w")[12].alias("host"), "line_no",
    )
    longest_first = F.struct(F.col("ms"), -F.col("line_no"))
    stages = tasks.groupBy("run_id", "stage").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("ms").alias("total_ms"), F.max("ms").alias("max_ms"),
        F.max_by("host", longest_first).alias("slowest_host"),
    )
    return stages.withColumn("skew", F.when(F.col("total_ms") > 0, F.col("max_ms") / (F.col("total_ms") / F.col("tasks"))))


def charset_breakdown(decoded_all: DataFrame) -> DataFrame:
    """Files and bytes per decoding charset, 'undecodable' for neither."""
    return decoded_all.groupBy(
        F.coalesce(F.col("charset"), F.lit("undecodable")).alias("charset")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count(F.when(F.col("log_text").startswith(BYTE_ORDER_MARK), True)).alias("with_bom"),
    )


def undecodable_logs(decoded_all: DataFrame) -> DataFrame:
    """Files valid in neither charset, whatever their path."""
    return decoded_all.where(~F.col("decode_ok")).select(
        "path", "run_id", "length", "modification_time"
    )


def log_length_quantiles(log_files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """File count and approximate 50th, 90th and 99th percentile of file length.

    ``percentile_approx`` merges fixed-size sketches, so the estimate costs one
    small row per task whatever the number of files; its rank error is about
    1/accuracy of the count.
    """
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return log_files.agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "files",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
