"""Groups documents whose sets of word n-grams have a Jaccard similarity above a threshold.

All n-grams stand in one global order, frequent ones last. Two sets can only be similar if
they share an n-gram among their first few (their prefixes), which gives candidate pairs.
The order is also cut into fragments. A pair's overlap is counted in each fragment by
itself, and the partial counts are summed per pair, so no task holds whole sets of a pair.

Documents are wanted in groups, not in pairs, and a group of near copies can be very large.
So first each prefix n-gram links its documents with only two of them, the lowest and the
highest id. Only documents that this leaves outside their neighbours' groups are then
compared with the others. Every similar pair ends in one group, and no step makes all pairs
of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm import bit_filter
from jobtrail.llm.components import components
from jobtrail.llm.scratch import written
from jobtrail.llm.textscan import NOT_SPACE, Words, chunks, gram_hashes, mix, words

#: Words in an n-gram.
SHINGLE_WORDS = 5
#: Least similarity, in percent.
PERCENT = 80
#: Parts of the global order whose overlaps are counted separately.
FRAGMENTS = 8

#: N-grams are counted in this many cells to find the frequent ones.
_CELL_BITS = 20
#: Longs in a set's parity bitmap.
_BITMAP = 16
#: Longs in a second bitmap that sets of more than so many n-grams have.
_WIDE, _LARGE = 256, 1024
#: Documents of one n-gram above which bitmaps are compared during the join, not after it.
_CROWD = 64


def _sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct n-gram hashes, ascending; fewer words than ``size`` are one n-gram."""
    grams = gram_hashes(found.hashes, size)
    for low, high in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if high - low >= size:
            yield np.unique(grams[low : high - size + 1])
        else:
            yield gram_hashes(found.hashes[low:high], high - low) if high > low else grams[:0]


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _frequent_cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cells that hold clearly more n-grams of this task than others do, with their counts."""
    counts = np.zeros(1 << _CELL_BITS, dtype=np.int64)
    for batch in batches:
        for texts in chunks(batch.column("text")):
            np.add.at(counts, _cells(gram_hashes(words(texts, NOT_SPACE).hashes, size)), 1)
    mean = counts.mean()
    cells = np.flatnonzero(counts > mean + 6 * np.sqrt(mean) + 6)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "n"])


def frequency_levels(documents: DataFrame, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A level for each cell of n-grams: 0 if ordinary, else higher the more it holds.

    Levels only shape the global order; any levels give right results. The driver reads at most
    one row per cell, whatever the size of the table.
    """
    rows = (
        documents.select("text").mapInArrow(partial(_frequent_cells, size=size), "cell int, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    )
    levels = np.zeros(1 << _CELL_BITS, dtype=np.uint8)
    levels[rows["cell"].to_numpy(dtype=np.int64)] = 1 + np.log2(rows["n"].to_numpy(dtype=float)).astype(np.uint8)
    return levels


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """A column of arrays of longs."""
    ends = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).view(np.int64)))


def _parities(grams: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap in which each n-gram flips one bit."""
    bits = np.bincount((grams & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], levels: np.ndarray, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's set size, digest, parity bitmap and prefix."""
    for batch in batches:
        for texts in chunks(batch.column("text")):
            sizes, digests, bitmaps, wide, prefixes = [], [], [], [], []
            for grams in _sets(words(texts, NOT_SPACE), size):
                level = levels[_cells(grams)]
                if level.any():
                    grams = grams[np.argsort(level, kind="stable")]
                count = len(grams)
                sizes.append(count)
                digests.append((int(mix(grams).sum()), int(mix(grams ^ np.uint64(0x5DEECE66D)).sum())))
                bitmaps.append(_parities(grams, _BITMAP))
                wide.append(_parities(grams, _WIDE) if count > _LARGE else np.zeros(0, dtype=np.int64))
                prefixes.append(grams[: count + 1 + (-count * percent) // 100] if count else grams)
            one, two = np.array(digests, dtype=np.uint64).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(texts.first_row, len(texts)),
                    pa.array(np.array(sizes, dtype=np.int64)),
                    pa.array(one),
                    pa.array(two),
                    _lists(bitmaps),
                    _lists(wide),
                    _lists(prefixes),
                ],
                ["id", "size", "digest", "digest2", "bits", "wide", "prefix"],
            )


def _fragments(
    batches: Iterator[pa.RecordBatch], levels: np.ndarray, wanted: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """The wanted texts' sets, cut at fixed places of the global order."""
    for batch in batches:
        batch = batch.filter(pa.array(bit_filter.may_hold(wanted, mix(batch.column("id").to_numpy().view(np.uint64)))))
        for texts in chunks(batch.column("text")):
            ids, numbers, parts = [], [], []
            for k, grams in enumerate(_sets(words(texts, NOT_SPACE), size)):
                # The last fragment has all frequent n-grams; the others share the ordinary ones by hash.
                place = (grams >> np.uint64(32)) * np.uint64(FRAGMENTS - 1) >> np.uint64(32)
                place = np.where(levels[_cells(grams)] > 0, FRAGMENTS - 1, place.astype(np.int64))
                for number in range(FRAGMENTS):
                    part = grams[place == number]
                    if len(part):
                        ids.append(k)
                        numbers.append(number)
                        parts.append(part)
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(texts.first_row, len(texts)).take(pa.array(ids)),
                        pa.array(np.array(numbers, dtype=np.int32)),
                        _lists(parts),
                    ],
                    ["id", "fragment", "grams"],
                )


def _sizes_fit(one: Column, other: Column, percent: int) -> Column:
    return (100 * one >= percent * other) & (100 * other >= percent * one)


def _bitmaps_fit(one: str, other: str, total: Column, percent: int) -> Column:
    """False only where two sets differ in too many n-grams to be similar.

    Each differing bit of the parity bitmaps needs at least one n-gram that one set lacks.
    """
    bits = sum((F.bit_count(F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))) for k in range(_BITMAP)), F.lit(0))
    return (100 + percent) * bits <= (100 - percent) * total


def _differing_bits(one: str, other: str) -> Column:
    """Bits in which two bitmaps of any length differ; 0 if one is missing."""
    bits = F.transform(F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b)), F.bit_count)
    return F.aggregate(bits, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))


def _similar(pairs: DataFrame, nodes: DataFrame, described: DataFrame, documents: DataFrame, levels: np.ndarray, size: int, percent: int) -> DataFrame:
    """Those of the (one, other) pairs whose sets are similar, from their summed partial overlaps."""
    side = lambda name: nodes.select(F.col("id").alias(name), F.col("size").alias(f"{name}_size"), F.col("bits").alias(f"{name}_bits"))
    total = F.col("one_size") + F.col("other_size")
    pairs = (
        pairs.join(side("one"), "one").join(side("other"), "other")
        .where(_sizes_fit(F.col("one_size"), F.col("other_size"), percent))
        .where(_bitmaps_fit("one_bits", "other_bits", total, percent))
        .select("one", "other", total.alias("total"))
    )
    # Large sets fill the small bitmap, so they are compared by a larger one as well.
    large = described.where(F.size("wide") > 0)
    pairs = written(
        pairs.join(large.select(F.col("id").alias("one"), F.col("wide").alias("one_wide")), "one", "left")
        .join(large.select(F.col("id").alias("other"), F.col("wide").alias("other_wide")), "other", "left")
        .where(F.col("one_wide").isNull() | F.col("other_wide").isNull()
               | ((100 + percent) * _differing_bits("one_wide", "other_wide") <= (100 - percent) * F.col("total")))
        .select("one", "other", "total"),
        "candidate-pairs",
    )
    ids = pairs.select(F.explode(F.array("one", "other")).alias("id")).distinct()
    hashed = ids.mapInArrow(_mixed_ids, "hash long")
    wanted = bit_filter.build(hashed, "hash")
    parts = written(
        documents.mapInArrow(partial(_fragments, levels=levels, wanted=wanted, size=size), "id long, fragment int, grams array<long>"),
        "fragments",
    )
    ones = parts.select(F.col("id").alias("one"), "fragment", F.col("grams").alias("one_grams"))
    others = parts.select(F.col("id").alias("other"), "fragment", F.col("grams").alias("other_grams"))
    return (
        pairs.join(ones, "one").join(others, ["other", "fragment"])
        .select("one", "other", "total", F.size(F.array_intersect("one_grams", "other_grams")).alias("shared"))
        .groupBy("one", "other", "total").agg(F.sum("shared").alias("shared"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("one", "other")
    )


def _mixed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(mix(ids).view(np.int64))], ["hash"])


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).where("one < other").distinct()


def similar_groups(documents: DataFrame, key: str = "doc_id", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Give every document the lowest id that similar documents lead to.

    Words are split at ASCII white space, A-Z lower-cased. Two documents link when their sets of
    ``size``-word n-grams share at least ``percent`` percent of their union. Returns (key,
    n_shingles, component_id), one row per input row. Null and empty texts have no n-grams and
    link with nothing. Ids are whole numbers and should be unique; rows with a null id are kept
    with a null component.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), "text")
    levels = frequency_levels(documents, size)
    described = written(
        documents.mapInArrow(
            partial(_describe, levels=levels, size=size, percent=percent),
            "id long, size long, digest long, digest2 long, bits array<long>, wide array<long>, prefix array<long>",
        ),
        "sets",
    )
    identity = ["digest", "digest2", "size"]
    # Documents with equal sets are one node, named after the lowest id.
    nodes = written(
        described.where("id is not null and size > 0")
        .groupBy(identity).agg(F.min(F.struct("id", "bits")).alias("node"))
        .select(*identity, "node.id", "node.bits"),
        "nodes",
    )
    prefixes = (
        described.join(nodes.select("id", *identity), ["id", *identity], "left_semi")
        .select("id", "size", F.explode("prefix").alias("gram"))
    )
    shared = prefixes.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    listed = written(prefixes.join(shared.where("low < high"), "gram"), "shared-grams")

    stars = listed.select("id", F.explode(F.array("low", "high")).alias("other")).withColumnRenamed("id", "one")
    links = written(_similar(_pairs(stars), nodes, described, documents, levels, size, percent), "star-links")
    groups = written(components(links), "groups")

    # N-grams whose documents are not all in the group of their lowest id, and who is outside.
    names = lambda name, alias: groups.select(F.col("id").alias(name), F.col("component").alias(alias))
    placed = (
        listed.join(names("id", "group"), "id", "left").join(names("low", "main"), "low", "left")
        .select("gram", "id", "size", "n", F.coalesce("group", "id").alias("group"), F.coalesce("main", "low").alias("main"))
    )
    split = placed.groupBy("gram").agg(F.max(F.col("group") != F.col("main")).alias("open")).where("open").select("gram")
    placed = placed.join(split, "gram")
    crowded = placed.where(F.col("n") > _CROWD).join(nodes.select("id", "bits"), "id")
    placed = written(placed.where(F.col("n") <= _CROWD).withColumn("bits", F.lit(None).cast("array<long>")).unionByName(crowded), "open-grams")
    outside = placed.where(F.col("group") != F.col("main")).select(
        "gram", F.col("id").alias("one"), F.col("size").alias("one_size"), F.col("group").alias("one_group"), F.col("bits").alias("one_bits")
    )
    inside = placed.select("gram", F.col("id").alias("other"), F.col("size").alias("other_size"), "group", F.col("bits").alias("other_bits"))
    total = F.col("one_size") + F.col("other_size")
    near = (
        (outside["gram"] == inside["gram"]) & (F.col("one_group") != F.col("group"))
        & _sizes_fit(F.col("one_size"), F.col("other_size"), percent)
        & (F.col("one_bits").isNull() | _bitmaps_fit("one_bits", "other_bits", total, percent))
    )
    rest = _similar(_pairs(outside.join(inside, near)), nodes, described, documents, levels, size, percent)
    groups = components(links.unionByName(rest))

    named = nodes.join(groups, "id", "left").select(*identity, F.coalesce("component", "id").alias("component_id"))
    return described.drop("bits", "wide", "prefix").join(named, identity, "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
