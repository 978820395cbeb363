"""Gives every row values of the row with the next lower id, moving each row once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Id quantiles that the driver reads to place chunks; a bound, whatever the table's size.
QUANTILES = 64
#: Chunks for each shuffle partition of the session.
CHUNKS_PER_PARTITION = 4


def id_chunk(rows: DataFrame, key: str) -> Column:
    """A chunk number that never falls as the id grows; chunks hold about equally many rows.

    Intervals between id quantiles are cut into equal widths, so one far-off id widens only
    the chunks of its own interval.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = rows.agg(F.percentile_approx(key, shares, 10 * QUANTILES)).first()[0]
    edges = sorted(set(found or [0]))
    chunks = CHUNKS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-chunks // QUANTILES)
    number = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.col(key)))
    if parts == 1:
        return number.cast("long")
    lows = F.array(*[F.lit(float(x)) for x in [edges[0], *edges]])
    widths = [1.0, *[float(b - a) for a, b in zip(edges, edges[1:])], 1.0]
    inside = (F.col(key) - F.get(lows, number)) / F.get(F.array(*map(F.lit, widths)), number)
    return number.cast("long") * parts + F.least(F.greatest(F.floor(inside * parts), F.lit(0)), F.lit(parts - 1))


def with_next_lower(
    rows: DataFrame, key: str, columns: list[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Add ``next_<column>`` from the row with the next lower id; the lowest id gets the highest's.

    Ids must be unique and not null. Each chunk of neighbouring ids is sorted by itself. The top
    row of the chunk below joins it as a guest, so that its last row finds its neighbour too.
    The table of top rows has at most as many rows as there are chunks, a number that the
    session's settings bound, so it is broadcast.

    ``derive`` adds columns that cost much to compute. It is applied when all rows are in place, so
    that finding the places doesn't compute them as well.
    """
    rows = rows.withColumn("_chunk", id_chunk(rows, key))
    tops = rows.groupBy("_chunk").agg(F.max(key).alias("_top"))
    upward = Window.orderBy("_chunk")
    after = F.coalesce(F.lead("_chunk").over(upward), F.min("_chunk").over(Window.partitionBy()))
    tops = tops.select(F.col("_top"), after.alias("_host"))
    guests = rows.join(F.broadcast(tops), F.col(key) == F.col("_top")).drop("_chunk", "_top")
    everyone = rows.withColumn("_guest", F.lit(False)).unionByName(
        guests.withColumnRenamed("_host", "_chunk").withColumn("_guest", F.lit(True))
    )
    everyone = derive(everyone)
    downward = Window.partitionBy("_chunk").orderBy("_guest", F.col(key).desc())
    for name in columns:
        everyone = everyone.withColumn(f"next_{name}", F.lead(name).over(downward))
    return everyone.where(~F.col("_guest")).drop("_guest", "_chunk")
