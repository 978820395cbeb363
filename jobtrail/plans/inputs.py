"""The derived frames every ledger query starts from, built once per plan.

``RunInputs`` reads the raw tables of one input folder and exposes the
intermediate frames (parsed requests, decoded logs, terminal states, runs,
finalised runs, ledger writes) as lazy DataFrames. Queries compose them, so
Catalyst sees and optimizes each query as one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import runs as run_ops
from jobtrail.operators.states import terminal_states
from jobtrail.sources.logs import decode_logs
from jobtrail.sources.requests import classify_request_records, parse_requests
from jobtrail.sources.tables import load_table


class RunInputs:
    """Lazy access to the raw tables of ``folder`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    @cached_property
    def request_records(self) -> DataFrame:
        return self.table("request_records")

    @cached_property
    def launches(self) -> DataFrame:
        return self.table("launches")

    @cached_property
    def state_changes(self) -> DataFrame:
        return self.table("state_changes")

    @cached_property
    def log_files(self) -> DataFrame:
        return self.table("log_files")

    @cached_property
    def ledger_stored(self) -> DataFrame:
        return self.table("ledger_stored")

    @cached_property
    def ledger_writes(self) -> DataFrame:
        return self.table("ledger_writes")

    @cached_property
    def source_rows(self) -> DataFrame:
        return self.table("source_rows")

    @cached_property
    def classified_records(self) -> DataFrame:
        return classify_request_records(self.request_records)

    @cached_property
    def requests(self) -> DataFrame:
        """Parsed requests with the key columns (work_order_code, key_source)."""
        parsed = parse_requests(self.request_records, keep_sent_name=True)
        return run_ops.resolve_job_key(parsed)

    @cached_property
    def decoded_logs(self) -> DataFrame:
        """Decoded log files whose path carries a run id."""
        return decode_logs(self.log_files)

    @cached_property
    def decoded_all_logs(self) -> DataFrame:
        """Every log file decoded, with or without a run id in its path."""
        return decode_logs(self.log_files, require_run_id=False)

    @cached_property
    def terminal(self) -> DataFrame:
        return terminal_states(self.state_changes)

    @cached_property
    def runs(self) -> DataFrame:
        return run_ops.run_facts(self.requests, self.launches, self.terminal)

    @cached_property
    def digest(self) -> DataFrame:
        return run_ops.log_digest(self.decoded_logs)

    @cached_property
    def final(self) -> DataFrame:
        return run_ops.final_facts(self.runs, self.digest)

    @cached_property
    def start_writes(self) -> DataFrame:
        return run_ops.start_records(self.runs)

    @cached_property
    def built_writes(self) -> DataFrame:
        """Start and final writes implied by the raw inputs, in the queue layout."""
        return run_ops.run_writes(self.runs, self.digest)
