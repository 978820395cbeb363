"""Byte-level BPE that keeps possible merges in a queue by rank.

Every merge rank has a bucket with the positions where it could apply. A two-level bitmap
says which buckets hold anything, so find-first-set gives the next rank in constant time.
Text is a linked list of parts. Positions whose pair has changed since they were queued are
stale and are skipped when they come up. A pre-token of a million bytes costs little more
per byte than a short one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from jobtrail.llm.pretokens import Encoder, ragged
from jobtrail.llm.textscan import chunks

_GROUP_BITS = 8


def load_ranks(content: str) -> dict[bytes, int]:
    """Ranks from the text of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines()) if token}


class RankQueue:
    """Positions waiting at merge ranks; the lowest rank comes first."""

    def __init__(self) -> None:
        self.top = 0
        self.groups: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        group = rank >> _GROUP_BITS
        self.groups[group] = self.groups.get(group, 0) | 1 << (rank & (1 << _GROUP_BITS) - 1)
        self.top |= 1 << group

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.open(rank, [position])
        else:
            bucket.append(position)

    def lowest(self) -> int:
        """The lowest rank with a bucket, or -1."""
        if not self.top:
            return -1
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        return group << _GROUP_BITS | (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> list[int]:
        """Remove a rank's bucket and return its positions in order."""
        group = rank >> _GROUP_BITS
        self.groups[group] ^= 1 << (rank & (1 << _GROUP_BITS) - 1)
        if not self.groups[group]:
            self.top ^= 1 << group
        return sorted(self.buckets.pop(rank))


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The ids of some pre-tokens: the pair of lowest rank merges first, the leftmost of equals.

    The pre-tokens share one queue and one linked list, but no pair reaches across their borders.
    """
    data = b"".join(pieces)
    size = len(data)
    edge = bytearray(size + 1)  # marks where a pre-token begins, and the end of the data
    edge[size] = 1
    start = 0
    for piece in pieces:
        edge[start] = 1
        start += len(piece)
    after = list(range(1, size + 2))  # where the part that begins here ends
    before = list(range(-1, size))  # where the part before this one begins
    waiting = [-1] * (size + 1)  # the rank at which a part may merge with the next one
    queue, find = RankQueue(), ranks.get
    for k in range(size - 1):
        if not edge[k + 1] and (rank := find(data[k : k + 2])) is not None:
            waiting[k] = rank
            queue.add(rank, k)
    while (rank := queue.lowest()) >= 0:
        positions = queue.take(rank)
        for n, k in enumerate(positions):
            if waiting[k] != rank:
                continue  # stale: this part has merged or its neighbour has grown
            middle = after[k]
            after[k] = end = after[middle]
            waiting[middle] = waiting[k] = -1
            least = rank
            if not edge[end]:
                before[end] = k
                found = find(data[k : after[end]])
                if found is not None:
                    waiting[k] = found
                    queue.add(found, k)
                    least = found
            elif end < size:
                before[end] = k
            if not edge[k]:
                left = before[k]
                found = find(data[left:end])
                if found is None:
                    waiting[left] = -1
                else:
                    waiting[left] = found
                    queue.add(found, left)
                    if found < least:
                        least = found
            if least < rank and n + 1 < len(positions):
                queue.open(rank, positions[n + 1 :])
                break
    result, start = [], 0
    for piece in pieces:
        end, ids = start + len(piece), []
        whole = find(piece)
        if whole is not None:
            ids.append(whole)  # a pre-token that is a token is that token, however it would merge
            start = end
        while start < end:
            ids.append(ranks[data[start : after[start]]])
            start = after[start]
        result.append(ids)
    return result


def encode_distinct(pieces: list[bytes], ranks: dict[bytes, int], together: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some pre-tokens and how many each has.

    Pre-tokens are encoded in groups of about ``together`` bytes; a longer one goes alone, whole.
    """
    result: list[list[int]] = []
    group, size = [], 0
    for piece in pieces:
        if group and size + len(piece) > together:
            result += encode_pieces(group, ranks)
            group, size = [], 0
        group.append(piece)
        size += len(piece)
    result += encode_pieces(group, ranks)
    return np.array([i for ids in result for i in ids], dtype=np.uint32), np.array([len(ids) for ids in result])


class Codec:
    """Encodes and decodes texts with one rank table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoder = Encoder(partial(encode_distinct, ranks=ranks))
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.begin = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each id's bytes begin (with the total at the end)."""
        lengths = self.lengths[ids]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return self.bytes[ragged(self.begin[ids], lengths, offsets)], offsets

    _loaded: dict[int, Codec] = {}

    @classmethod
    def of(cls, content: str) -> Codec:
        """The codec of a rank file's text; a worker builds it once for all its tasks."""
        key = hash(content)
        if key not in cls._loaded:
            cls._loaded.clear()
            cls._loaded[key] = cls(load_ranks(content))
        return cls._loaded[key]


def _rows(batch: pa.RecordBatch, first: int, count: int) -> list[pa.Array]:
    """Some rows of all columns but the last, which is the text."""
    return [batch.column(k).slice(first, count) for k in range(batch.num_columns - 1)]


def _encode(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    codec = Codec.of(ranks.value)
    for batch in batches:
        for texts in chunks(batch.column(batch.num_columns - 1)):
            ids, offsets = codec.encoder(texts)
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*_rows(batch, texts.first_row, len(texts)), tokens], [*batch.schema.names[:-1], "ids"])


def encode(rows: DataFrame, rank_text: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Replace the text column by ``ids``, an array of token ids; null counts as empty.

    ``keep`` names the other columns to return, all by default. ``rank_text`` is the content of
    a rank file; its size is the vocabulary's, and it is broadcast.
    """
    keep = [name for name in rows.columns if name != text] if keep is None else keep
    schema = rows.select(*keep).schema.add("ids", ArrayType(IntegerType()))
    ranks = rows.sparkSession.sparkContext.broadcast(rank_text)
    return rows.select(*keep, text).mapInArrow(partial(_encode, ranks=ranks), schema)


def _digest(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    codec = Codec.of(ranks.value)
    for batch in _encode(batches, ranks):
        column = batch.column(batch.num_columns - 1)
        ids, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        data, places = codec.decode(ids)
        raw, text = memoryview(ids.astype("<u4").tobytes()), memoryview(data.tobytes())
        ends = places[offsets].tolist()
        offsets = offsets.tolist()
        yield pa.RecordBatch.from_arrays(
            [
                *_rows(batch, 0, batch.num_rows),
                pa.array(np.diff(offsets)),
                pa.array([sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(offsets, offsets[1:])]),
                pa.array([sha256(text[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]),
            ],
            [*batch.schema.names[:-1], "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def round_trip(rows: DataFrame, rank_text: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and digest both.

    Returns (key, n_tokens, ids_sha256, decoded_sha256), one row per input row. Ids are hashed
    as little-endian unsigned 32-bit integers. Null counts as empty.
    """
    schema = rows.select(key).schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    ranks = rows.sparkSession.sparkContext.broadcast(rank_text)
    return rows.select(key, text).mapInArrow(partial(_digest, ranks=ranks), schema)
