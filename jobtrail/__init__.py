"""jobtrail: a PySpark library that keeps a job ledger for batch export runs.

Export jobs are requested over HTTP, launched on a cluster, report state changes,
leave a launcher log and upsert one ledger row per work order. jobtrail turns the
landed raw inputs of many such runs (request bodies, launch reports, state
callbacks, launcher log files) into that ledger with Spark: it parses and
quarantines requests, decodes UTF-8 and GBK logs, detects failures that the
exit state hides, masks lines that echo Base64 job arguments, and merges ledger
writes in batch or with Structured Streaming.

Modules:
    functions  column expressions (blank test, line split, masking, state codes)
    sources    readers for the raw tables, request bodies and log files
    operators  DataFrame-to-DataFrame building blocks of the ledger
    plans      whole queries and jobs over a directory of input tables
    streaming  Structured Streaming versions of the ledger jobs
    sinks      writers: versioned tables and the JDBC upsert
"""

from jobtrail.session import checkpoint_root, cluster_settings, configure_session

__all__ = ["checkpoint_root", "cluster_settings", "configure_session"]
