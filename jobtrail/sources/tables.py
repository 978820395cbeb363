"""Input layout: a folder holding one Parquet dataset per table, ``<name>.parquet``.

Schemas are declared, never inferred, so a scan reads only the columns a
query uses and a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail import schemas

RAW_TABLES = {
    "request_records": schemas.REQUEST_RECORDS,
    "launches": schemas.LAUNCHES,
    "state_changes": schemas.STATE_CHANGES,
    "log_files": schemas.LOG_FILES,
    "ledger_stored": schemas.LEDGER_STORED,
    "ledger_writes": schemas.LEDGER_WRITES,
    "source_rows": schemas.SOURCE_ROWS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(folder, name))
