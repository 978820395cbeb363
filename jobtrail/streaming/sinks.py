"""Sink folders written one part per micro-batch."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_ID = "batch_id"
COPY = "compacted"


class BatchParts:
    """A Parquet folder with one part per micro-batch: ``<root>/batch_id=<n>``.

    ``write`` overwrites only the part of its batch, so a replayed batch
    replaces what an earlier attempt of the same batch wrote. ``read`` returns
    every part (or those before a batch) with the ``batch_id`` column.

    With ``sort_by``, files are sorted by that column, so a read that is
    filtered by ranges of it (``near``) opens only the row groups that may match.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, sort_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.sort_by = sort_by

    def part_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_ID}={batch_id}"

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        rows = df.select(*self.schema.fieldNames())
        if self.sort_by:
            rows = rows.sortWithinPartitions(self.sort_by)
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.part_path(batch_id))

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Every row so far (or of batches before ``before``, or from ``since`` on), with ``batch_id``.

        Compacted copies stand for the parts they cover, which are not opened.
        """
        schema = StructType([*self.schema.fields, StructField(BATCH_ID, LongType())])
        copies, parts = self._cover(before, since)
        rows = None
        if copies:
            rows = self.spark.read.schema(schema).parquet(*copies)
        if parts or not copies:
            found = (
                self.spark.read.schema(schema).option("basePath", self.root).parquet(*parts)
                if parts else self.spark.createDataFrame([], schema)
            )
            rows = found if rows is None else rows.unionByName(found)
        return rows

    def _cover(self, before: int | None, since: int) -> tuple[list[str], list[str]]:
        """Paths of compacted copies and parts that together hold the wanted batches once."""
        parts = {int(path.rpartition("=")[2]): path for path in finished_folders(self.spark, f"{self.root}/{BATCH_ID}=*")}
        copies: dict[int, tuple[int, str]] = {}
        for first, last, path in bases(self.spark, f"{self.root}/{COPY}"):
            if before is None or last < before:
                copies[first] = max(copies.get(first, (-1, "")), (last, path))
        chosen: tuple[list[str], list[str]] = ([], [])
        done = since - 1
        for batch_id in sorted(parts):
            if batch_id <= done or (before is not None and batch_id >= before):
                continue
            done, path = copies.get(batch_id, (batch_id, ""))
            chosen[0 if path else 1].append(path or parts[batch_id])
        return chosen

    def compact(self, upto: int, every: int | None = None, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Copy the rows of the latest batches up to ``upto`` into one compacted copy.

        With ``every``, copies form levels: that many parts make a copy of the first level, that
        many of these one of the second, and so on. So a row is copied once for each level, and
        the levels grow with the logarithm of the number of batches; nothing is written at other
        batches. Without it all batches are copied. ``fold`` may drop rows that later ones replace;
        rows keep their batch id. Parts are never deleted.
        """
        first = 0
        if every:
            size, every = 1, max(every, 2)
            while (upto + 1) % (size * every) == 0:
                size *= every
            if size == 1:
                return
            first = upto + 1 - size
        rows = self.read(before=upto + 1, since=first)
        rows = fold(rows) if fold else rows
        if self.sort_by:
            rows = rows.repartitionByRange(self.sort_by).sortWithinPartitions(self.sort_by)
        write_base(rows, f"{self.root}/{COPY}", upto, first)

    def last_batch(self, before: int | None = None) -> int | None:
        """The newest batch (optionally below batch ``before``) whose part is finished."""
        found = finished_folders(self.spark, f"{self.root}/{BATCH_ID}=*")
        batches = (int(path.rpartition("=")[2]) for path in found)
        return max((batch for batch in batches if before is None or batch < before), default=None)

    def latest(self, before: int | None = None) -> DataFrame:
        """The part with the largest batch id (for sinks that hold whole versions)."""
        last = self.last_batch(before)
        return self.read(before=before, since=last or 0).drop(BATCH_ID)


#: Ranges that a lookup of ids is reduced to, at most.
LOOKUP_RANGES = 16


def near(ids: DataFrame, column: str) -> Column:
    """A filter that holds for all ids of a frame and few others.

    It is made of at most ``LOOKUP_RANGES`` ranges, which Parquet compares with the least and
    largest value of each row group before reading it.
    """
    low, high = ids.agg(F.min(column), F.max(column)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // LOOKUP_RANGES + 1
    groups = ids.groupBy(F.floor((F.col(column) - low) / width)).agg(F.min(column), F.max(column)).collect()
    ranges: list[list[int]] = []
    for _, first, last in sorted(groups):
        if ranges and first - ranges[-1][1] <= width:
            ranges[-1][1] = last
        else:
            ranges.append([first, last])
    return reduce(or_, (F.col(column).between(first, last) for first, last in ranges))


INITIAL = "initial"


def write_initial(df: DataFrame, root: str) -> None:
    """Write a sink's initial content once; a later call leaves it as it is.

    A folder that an interrupted write left behind lacks the success marker and
    is written anew.
    """
    path = f"{root.rstrip('/')}/{INITIAL}"
    context = df.sparkSession.sparkContext
    marker = context._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(context._jsc.hadoopConfiguration()).exists(marker):
        df.write.mode("overwrite").parquet(path)


def read_initial(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """A sink's initial content, or None when it has none."""
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{INITIAL}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


BASE = "base"
UPTO = "upto"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a path pattern whose write finished, told by the success marker."""
    context = spark.sparkContext
    marker = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marker)
    return [status.getPath().getParent().toString() for status in found or []]


def write_base(df: DataFrame, root: str, upto: int, first: int = 0) -> None:
    """Write the compacted base holding batches ``first`` to ``upto``, once.

    Each attempt writes a folder of its own, and readers take finished ones only. So an attempt
    that is cut off leaves nothing they see, and a replayed batch never overwrites what it reads.
    """
    folder = f"{root.rstrip('/')}/{BASE}/{UPTO}={upto}"
    if not finished_folders(df.sparkSession, f"{folder}/{first}_*"):
        df.write.parquet(f"{folder}/{first}_{uuid.uuid4().hex}")


def bases(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """Every finished base with its first and last batch, from the file listing alone."""
    folders = finished_folders(spark, f"{root.rstrip('/')}/{BASE}/{UPTO}=*/*_*")
    found = [(re.search(rf"/{UPTO}=(\d+)/(\d+)_", path), path) for path in folders]
    return [(int(match[2]), int(match[1]), path) for match, path in found]


def latest_base(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> tuple[DataFrame | None, int]:
    """The newest finished base of all batches (optionally below batch ``before``) and its last batch.

    Returns (rows, upto), or (None, -1) when there is no such base. A reader
    takes the base and only the parts after ``upto``.
    """
    usable = [(last, path) for first, last, path in bases(spark, root) if first == 0 and (before is None or last < before)]
    if not usable:
        return None, -1
    upto, path = max(usable)
    return spark.read.schema(schema).parquet(path), upto
