"""Token-id tables compressed by repeated pair replacement, with access to any document.

Each shard holds the ids of neighbouring documents. The compressor counts adjacent symbol
pairs, replaces the frequent ones by new symbols, and repeats until little is gained. No pair
reaches across a document's end, so a document can be decoded by itself; the stored expansion
length of every rule says how many ids a symbol stands for, so a place within a document is
found without decoding what lies before it.

A table has one row per shard, with these columns:

- ``part``, ``shard``: order of the shards; ``start``: ids of the part before this shard;
- ``keys``: ids of the documents; ``ends``: where each document's symbols end in ``symbols``;
- ``symbols``: little-endian unsigned integers of ``width`` bytes; below ``terminals`` they are
  token ids, and symbol ``terminals + k`` is rule ``k``;
- ``rules``: two little-endian unsigned 32-bit symbols for each rule;
- ``lengths``: the number of ids for each rule, as unsigned 32-bit integers; ``n_ids``: all ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtrail.llm.pretokens import Encoder, ragged
from jobtrail.llm.textscan import chunks

#: Ids in a shard, more if one document has more.
SHARD_IDS = 1 << 20
#: A pair must occur so often in a shard to become a rule.
LEAST_COUNT = 32
#: Replacement ends when a pass shortens the shard by less than this share.
LEAST_GAIN = 0.02

_CELL_BITS = 18

TABLE = (
    "part int, shard int, start long, keys array<long>, ends array<int>, width int, terminals int, "
    "symbols binary, rules binary, lengths binary, n_ids long"
)


@dataclass
class Grammar:
    """Compressed symbols, where each document's symbols end, and the rules with their lengths."""

    symbols: np.ndarray
    ends: np.ndarray
    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        symbols = symbols.astype(np.int64)
        while len(places := np.flatnonzero(symbols >= self.terminals)):
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[places] = 2
            begin = np.cumsum(sizes) - sizes
            longer = np.empty(len(symbols) + len(places), dtype=np.int64)
            longer[begin] = symbols
            pair = self.rules[symbols[places] - self.terminals]
            longer[begin[places]], longer[begin[places] + 1] = pair[:, 0], pair[:, 1]
            symbols = longer
        return symbols

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        sizes = np.ones(len(symbols), dtype=np.int64)
        ruled = symbols >= self.terminals
        sizes[ruled] = self.lengths[symbols[ruled].astype(np.int64) - self.terminals]
        return sizes

    def document(self, number: int, first: int = 0, count: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``first + count`` of one document, expanding only symbols that hold them."""
        symbols = self.symbols[self.ends[number - 1] if number else 0 : self.ends[number]]
        ends = np.cumsum(self.sizes(symbols))
        last = int(ends[-1]) if len(ends) else 0
        stop = last if count is None else min(first + count, last)
        if stop <= first:
            return np.zeros(0, dtype=np.int64)
        low, high = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, stop) + 1
        before = int(ends[low - 1]) if low else 0
        return self.expand(symbols[low:high])[first - before : stop - before]


def compress(ids: np.ndarray, ends: np.ndarray, terminals: int) -> Grammar:
    """Build the grammar of some documents' ids; ``ends`` says where each document's ids end."""
    symbols = ids.astype(np.int64)
    closes = np.zeros(len(symbols) + 1, dtype=bool)  # the last symbol of a document
    closes[ends[ends > 0] - 1] = True
    closes = closes[:-1]
    rules, lengths, made = [], [], terminals
    sizes = np.ones(terminals, dtype=np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        cells = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
        cells[closes[:-1]] = 1 << _CELL_BITS  # no pair begins at a document's end
        counts = np.bincount(cells, minlength=(1 << _CELL_BITS) + 1)
        counts[-1] = 0
        chosen = np.zeros(len(counts), dtype=np.int64)
        at = np.flatnonzero((counts >= LEAST_COUNT)[cells])
        chosen[cells[at]] = pairs[at]  # one pair speaks for each cell
        at = at[chosen[cells[at]] == pairs[at]]
        counts = np.bincount(cells[at], minlength=len(counts))
        at = at[counts[cells[at]] >= LEAST_COUNT]
        if len(at):
            # Of places in a row, every second one is replaced, from the left.
            fresh = np.concatenate([[True], np.diff(at) > 1])
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[run % 2 == 0]
        if len(at) < LEAST_GAIN * len(symbols) or not len(at):
            break
        used = np.flatnonzero(np.bincount(cells[at], minlength=len(chosen)))
        number = np.zeros(len(chosen), dtype=np.int64)
        number[used] = made + np.arange(len(used))
        pair = np.stack([chosen[used] >> 32, chosen[used] & 0xFFFFFFFF], axis=1)
        rules.append(pair)
        sizes = np.concatenate([sizes, sizes[pair[:, 0]] + sizes[pair[:, 1]]])
        made += len(used)
        symbols[at] = number[cells[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        closes[at] = closes[at + 1]
        symbols, closes = symbols[keep], closes[keep]
    places = np.flatnonzero(closes) + 1
    counts = np.diff(np.concatenate([[0], ends]))
    document = np.zeros(len(ends), dtype=np.int64)
    document[counts > 0] = places
    rules = np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.int64)
    return Grammar(symbols, np.maximum.accumulate(document) if len(document) else document, terminals, rules, sizes[terminals:])


class _Worker:
    """The tokenizer a worker process has loaded, kept for its next tasks."""

    source: str | None = None
    encoder: Encoder


def library_encoder(source: str) -> Encoder:
    """An encoder that asks the tokenizers library for each distinct pre-token; text is never special."""
    if _Worker.source != source:
        tokenizer = Tokenizer.from_str(source)
        tokenizer.encode_special_tokens = True

        def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids, lengths = [], []
            for k in range(0, len(pieces), 1000):
                some = [piece.decode() for piece in pieces[k : k + 1000]]
                found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
                ids.append(np.array(found.ids, dtype=np.uint32))
                lengths.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(some)))
            return np.concatenate(ids), np.concatenate(lengths)

        _Worker.encoder, _Worker.source = Encoder(encode), source
    return _Worker.encoder


def _shard(part: int, shard: int, start: int, keys: list, ids: list, counts: list, terminals: int) -> pa.RecordBatch:
    ends = np.cumsum(np.concatenate(counts))
    grammar = compress(np.concatenate(ids), ends, terminals)
    width = 2 if terminals + len(grammar.rules) <= 1 << 16 else 4
    row = {
        "part": part, "shard": shard, "start": start, "keys": pa.concat_arrays(keys).to_pylist(), "ends": grammar.ends.tolist(),
        "width": width, "terminals": terminals, "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
        "rules": grammar.rules.astype("<u4").tobytes(), "lengths": grammar.lengths.astype("<u4").tobytes(),
        "n_ids": int(ends[-1]),
    }
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.int32(),
             pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def _write(batches: Iterator[pa.RecordBatch], source, end_id: int, terminals: int) -> Iterator[pa.RecordBatch]:
    encoder, part = library_encoder(source.value), TaskContext.get().partitionId()
    shard = start = size = 0
    keys, ids, counts = [], [], []
    for batch in batches:
        for texts in chunks(batch.column("text")):
            found, offsets = encoder(texts)
            ids.append(np.insert(found, offsets[1:], end_id))
            counts.append(np.diff(offsets) + 1)
            keys.append(batch.column("key").slice(texts.first_row, len(texts)))
            size += len(ids[-1])
            if size >= SHARD_IDS:
                yield _shard(part, shard, start, keys, ids, counts, terminals)
                shard, start, size = shard + 1, start + size, 0
                keys, ids, counts = [], [], []
    if keys:
        yield _shard(part, shard, start, keys, ids, counts, terminals)


def write_table(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the compressed ids to ``path``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Documents are stored in
    ascending order of ``key``, a whole number. Null texts count as empty, so they hold the end
    id alone. ``path`` must not exist.
    """
    terminals = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    source = documents.sparkSession.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    rows.mapInArrow(partial(_write, source=source, end_id=end_id, terminals=terminals), TABLE).write.parquet(path)


def read_shard(row: dict) -> Grammar:
    """The grammar in one row of a table."""
    return Grammar(
        np.frombuffer(row["symbols"], dtype=f"<u{row['width']}"), np.array(row["ends"], dtype=np.int64), row["terminals"],
        np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2).astype(np.int64),
        np.frombuffer(row["lengths"], dtype="<u4").astype(np.int64),
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            grammar = read_shard(shard)
            ends = np.concatenate([[0], np.cumsum(grammar.sizes(grammar.symbols))])[grammar.ends]
            raw = memoryview(grammar.expand(grammar.symbols).astype("<u4").tobytes())
            counts = np.diff(np.concatenate([[0], ends]))
            checks = [crc32(raw[4 * (end - count) : 4 * end]) for end, count in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard["part"]] * len(ends), pa.int32()), pa.array(shard["keys"], pa.int64()),
                    pa.array(shard["start"] + ends - counts), pa.array(counts), pa.array(checks, pa.int64()),
                ],
                ["part", "key", "start", "n_tokens", "ids_crc32"],
            )


def read_digests(table: DataFrame, key: str = "doc_id") -> DataFrame:
    """Decode a table and describe each document: (key, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it. The checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    totals = table.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the writing job, so small enough to broadcast.
    parts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    rows = table.drop("n_ids").mapInArrow(_digest, "part int, key long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts), "part").select(
        F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
