"""Structured Streaming versions of the ledger jobs.

Every job reads its inputs with ``readStream``, processes each micro-batch in
``foreachBatch`` and writes the batch's result to a sink folder as one part
per batch id (``<sink>/batch_id=<n>``). A batch that is replayed after a
failure overwrites its own part, so restarts from the checkpoint neither lose
nor repeat effects. Readers of a sink combine its parts (see ``sinks``).
"""

from jobtrail.streaming.sinks import BatchParts
from jobtrail.streaming.jobs import (
    job_ledger_stream,
    ledger_lag_stream,
    ledger_status_stream,
    log_intake_stream,
    request_intake_stream,
    stream_ledger,
    terminal_states_stream,
)

__all__ = [
    "BatchParts",
    "job_ledger_stream",
    "ledger_lag_stream",
    "ledger_status_stream",
    "log_intake_stream",
    "request_intake_stream",
    "stream_ledger",
    "terminal_states_stream",
]
