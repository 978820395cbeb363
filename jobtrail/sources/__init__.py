"""Readers for the raw inputs: landed request bodies, launch reports, state
callbacks, launcher log files and ledger tables."""

from jobtrail.sources.tables import load_table, RAW_TABLES
from jobtrail.sources.requests import (
    DEFAULT_APP_NAME,
    classify_request_records,
    parse_requests,
    read_job_requests,
    read_request_files,
    request_quarantine,
)
from jobtrail.sources.logs import (
    decode_logs,
    read_job_logs,
    read_log_directory,
    read_log_stream,
)

__all__ = [
    "load_table",
    "RAW_TABLES",
    "DEFAULT_APP_NAME",
    "classify_request_records",
    "parse_requests",
    "read_job_requests",
    "read_request_files",
    "request_quarantine",
    "decode_logs",
    "read_job_logs",
    "read_log_directory",
    "read_log_stream",
]
