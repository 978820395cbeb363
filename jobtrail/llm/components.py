"""Connected components of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.scratch import written


def _star(edges: DataFrame, keep_lower: bool) -> DataFrame:
    """Link each node's neighbours to the lowest id around it.

    Lowest ids are found by an aggregate that combines within tasks, so a node with very many
    links costs one row per task.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
    joined = edges.join(lowest, "u")
    moved = joined.where("v < u" if keep_lower else "v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if keep_lower:
        moved = moved.unionByName(lowest.select("u", F.col("low").alias("v")))
    return moved.where("u > v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component): the lowest id reachable from each id that has a link.

    ``links`` has two id columns, in any order and with repeats. Links of an id to itself
    are ignored, so an id with no other link is not in the result.
    """
    u, v = links.columns
    edges = written(
        links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct(), "links"
    )
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = written(_star(_star(both, keep_lower=False), keep_lower=True), "links")
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
