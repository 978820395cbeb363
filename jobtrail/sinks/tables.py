"""Writing results as new Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _same_or_inside(path: str, other: str) -> bool:
    a = path.rstrip("/").removeprefix("file:")
    b = other.rstrip("/").removeprefix("file:")
    return b == a or b.startswith(a + "/")


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, which must not exist yet.

    A ledger merge reads the stored ledger; writing the result over it would
    delete the input while it is still being read. The write therefore never
    overwrites, and refuses a path that holds one of the frame's own inputs.
    """
    for source in df.inputFiles():
        if _same_or_inside(path, source):
            raise ValueError(f"refusing to write {path}: the result is computed from it")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
