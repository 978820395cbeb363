"""Queries over landed launcher log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import logs as log_ops
from jobtrail.plans.inputs import RunInputs

READ_JOB_LOGS_COLUMNS = ["path", "run_id", "charset", "log_text", "decode_ok", "length"]


def read_job_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every log file with a run id in its path, decoded as UTF-8 or else GBK."""
    return RunInputs(spark, folder).decoded_logs.select(*READ_JOB_LOGS_COLUMNS)


def split_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every decodable log."""
    return log_ops.split_log_lines(RunInputs(spark, folder).decoded_logs)


def mask_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line with its masking rule and masked text."""
    return log_ops.mask_log_lines(split_log_lines(spark, folder))


def flag_failed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each decodable log holds the SQL exception marker."""
    return log_ops.flag_failed_logs(RunInputs(spark, folder).decoded_logs)


def masked_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable log, masked and safe to share."""
    return log_ops.masked_logs(RunInputs(spark, folder).decoded_logs)


def masked_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per log and how many each masking rule replaced."""
    return log_ops.masked_line_counts(RunInputs(spark, folder).decoded_logs)


def mask_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that hold Base64 JSON but escape masking."""
    return log_ops.mask_misses(RunInputs(spark, folder).decoded_logs)


def log_grep(
    spark: SparkSession, folder: str, needle: str = "Communications link failure"
) -> DataFrame:
    """Log lines that contain ``needle`` literally, masked."""
    return log_ops.log_grep(RunInputs(spark, folder).decoded_logs, needle)


def top_sql_errors(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The SQL exception messages found in the most run logs."""
    return log_ops.top_sql_errors(RunInputs(spark, folder).decoded_logs, top)


def charset_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes by the charset that decoded them."""
    return log_ops.charset_breakdown(RunInputs(spark, folder).decoded_all_logs)


def undecodable_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log files valid in neither UTF-8 nor GBK."""
    return log_ops.undecodable_logs(RunInputs(spark, folder).decoded_all_logs)


def log_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """File count and estimated median, 90th and 99th percentile of log size."""
    return log_ops.log_length_quantiles(RunInputs(spark, folder).log_files)


def run_log_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per run's log: charset, bytes, lines, masked and error lines."""
    return log_ops.run_log_digest(RunInputs(spark, folder).decoded_logs)


def stage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage of every run: its tasks, their times, the slowest host and the skew."""
    return log_ops.stage_profile(RunInputs(spark, folder).decoded_logs)
