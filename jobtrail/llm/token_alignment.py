"""Aligns the tokens of two tokenizers, and counts which tokens stand for one another.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are
linked, and such ends cut a text into groups. Most tokens match one to one, so the end arrays
are equal at some shift of index for long stretches. The aligner compares ever longer slices at
the current shift to jump over such a stretch, walks through the irregular group after it token
by token, and goes on with the shift found there.

Links are then counted over all documents, which tells how well each one is supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobtrail.llm.grammar import library_encoder
from jobtrail.llm.pretokens import Encoder, ragged
from jobtrail.llm.scratch import written
from jobtrail.llm.textscan import Texts, chunks, span_hashes

#: Bytes of text encoded at once, and bytes of text whose links travel in one row.
PIECE_BYTES, ROW_BYTES = 1 << 19, 1 << 23

_LINKS = (
    "chunk long, keys array<{key}>, n_a array<long>, n_b array<long>, n_links array<long>, groups_sha256 array<string>, "
    "pairs array<long>, counts array<long>, links binary"
)


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides, as indices, that end at the same places.

    Ends rise strictly, and both sides end together.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    raw_a, raw_b = ends_a.astype(np.int32).tobytes(), ends_b.astype(np.int32).tobytes()
    runs, i, j, total = [], 0, 0, len(a)
    while i < total:
        while a[i] != b[j]:  # an irregular group
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        size, probe = 1, 1
        while probe and i + size < total:  # ever longer slices while they are equal, then ever shorter ones
            x, y = 4 * (i + size), 4 * (j + size)
            if raw_a[x : x + 4 * probe] == raw_b[y : y + 4 * probe]:
                size += probe
                probe *= 2
            else:
                while probe := probe // 2:
                    x, y = 4 * (i + size), 4 * (j + size)
                    if raw_a[x : x + 4 * probe] == raw_b[y : y + 4 * probe]:
                        size += probe
        size = min(size, total - i)
        runs.append((i, j, size))
        i, j = i + size, j + size
    first_a, first_b, sizes = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return ragged(first_a, sizes, offsets), ragged(first_b, sizes, offsets)


class PieceEncoder(Encoder):
    """Encodes texts that begin with a blank by a sentencepiece model.

    No piece goes on from another character to a blank, so a text's blanks and the characters
    after them are encoded by themselves, each distinct stretch once.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__(self._stretches)
        self.model = SentencePieceProcessor(model_proto=model)
        self.lost = self.model.get_piece_size()  # marks a stretch that the model doesn't give back
        names = self.model.id_to_piece(list(range(self.lost)))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that go on across a blank")
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]
        #: Bytes of each piece, and none for ``lost``.
        self.lengths = np.array([*map(len, self.bytes), 0], dtype=np.int64)

    def _stretches(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some stretches, and how many each has; ``lost`` for one that it changes."""
        found, piece = self.model.encode([stretch[1:].decode() for stretch in stretches], num_threads=1), self.bytes.__getitem__
        for k, stretch in enumerate(stretches):
            if len(stretch) == 1:  # the model adds no blank before an empty text
                found[k] = [self.model.piece_to_id("▁")]
            elif b"".join(map(piece, found[k])) != stretch:
                found[k] = [self.lost]
        return np.array([*chain.from_iterable(found)], dtype=np.uint32), np.array([*map(len, found)])

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin (with the total at the end)."""
        blank = texts.data == 0x20
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[texts.offsets[:-1]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(texts.data))
        hashes = span_hashes(texts.data, starts, ends) | np.uint64(1)
        if self.count > self.capacity:
            self._forget()
        _, new = np.unique(hashes, return_index=True)
        new = new[self._find(hashes[new]) < 0]
        if len(new):
            raw = texts.data.tobytes()
            self._learn(hashes[new], *self._stretches([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]))
        entry = self._find(hashes)
        offsets = np.concatenate([[0], np.cumsum(self.length[entry], dtype=np.int64)])
        return self.pool[ragged(self.begin[entry], self.length[entry], offsets)], offsets[np.searchsorted(starts, texts.offsets)]


class Aligner:
    """Both tokenizers, with their tokens' lengths in bytes and the decimal forms of their ids."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        self.encoder, self.pieces = library_encoder(tokenizer), PieceEncoder(model)
        vocabulary = Tokenizer.from_str(tokenizer).get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, k in vocabulary.items():
            self.lengths[k] = len(token)  # one character stands for one byte
        forms = lambda count, last: np.array([f"{k}{end}" for k in range(count) for end in (",", last)], dtype=object)
        self.names_a, self.names_b = forms(len(self.lengths), "|"), forms(self.pieces.lost, ";")

    _loaded: dict[int, Aligner] = {}

    @classmethod
    def of(cls, tokenizer: str, model: bytes) -> Aligner:
        """The aligner of two tokenizers; a worker builds it once for all its tasks."""
        key = hash((tokenizer, model))
        if key not in cls._loaded:
            cls._loaded.clear()
            cls._loaded[key] = cls(tokenizer, model)
        return cls._loaded[key]

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
        """Each text's numbers of tokens and links, its written groups' digest, and all links as id pairs.

        Texts begin with an added blank. One that is otherwise empty, or that either tokenizer
        doesn't give back as it was, has no tokens.
        """
        ids_a, rows_a = self.encoder(texts)
        ids_b, rows_b = self.pieces(texts)
        ids_a, ids_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
        size = np.diff(texts.offsets)
        total = lambda lengths, rows: np.diff(np.concatenate([[0], np.cumsum(lengths)])[rows])
        kept = (size > 1) & (total(self.lengths[ids_a], rows_a) == size) & (total(self.pieces.lengths[ids_b], rows_b) == size)
        kept &= total(ids_b == self.pieces.lost, rows_b) == 0
        n_a, n_b = np.where(kept, np.diff(rows_a), 0), np.where(kept, np.diff(rows_b), 0)
        ids_a, ids_b = ids_a[np.repeat(kept, np.diff(rows_a))], ids_b[np.repeat(kept, np.diff(rows_b))]
        last_a, last_b = align(np.cumsum(self.lengths[ids_a]), np.cumsum(self.pieces.lengths[ids_b]))

        # Written form: each group's ids of A, then its ids of B.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        items = np.empty(len(ids_a) + len(ids_b), dtype=object)
        closes_a, closes_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        items[np.arange(len(ids_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = self.names_a[2 * ids_a + closes_a]
        items[np.arange(len(ids_b)) + np.repeat(last_a + 1, sizes_b)] = self.names_b[2 * ids_b + closes_b]
        items, borders = items.tolist(), np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [
            sha256("".join(items[a:b])[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(borders, borders[1:])
        ]
        n_links = np.diff(np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)])))
        return n_a, n_b, n_links, digests, ids_a[last_a] << 32 | ids_b[last_b]


def _list(values) -> pa.ListArray:
    """A column with one row, which holds all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _joined(pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """One list of id pairs with their counts for several pieces, and all links as packed places in it.

    Each piece has its own pairs, its links as places among them, and the pairs' counts. Only
    one piece's links are unpacked at a time, as texts have many more links than distinct pairs.
    """
    pairs, places = np.unique(np.concatenate([own for own, _, _ in pieces]).astype(np.int64), return_inverse=True)
    counts = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(counts, places, np.concatenate([counts for _, _, counts in pieces]))
    packer, packed, first = zstandard.ZstdCompressor(1).compressobj(size=4 * sum(len(links) for _, links, _ in pieces)), [], 0
    for own, links, _ in pieces:
        packed.append(packer.compress(places[first : first + len(own)].astype("<u4")[links].tobytes()))
        first += len(own)
    return pairs, counts, b"".join([*packed, packer.flush()])


def _align(batches: Iterator[pa.RecordBatch], sources) -> Iterator[pa.RecordBatch]:
    aligner, number = Aligner.of(*sources.value), TaskContext.get().partitionId() << 32
    for batch in (batch.slice(part.first_row, len(part)) for batch in batches for part in chunks(batch.column(1), ROW_BYTES)):
        found, pieces = [], []
        for texts in chunks(batch.column(1), PIECE_BYTES):
            *columns, links = aligner(texts)
            own, links, counts = np.unique(links, return_inverse=True, return_counts=True)
            found.append(columns)
            pieces.append((own, links.astype(np.uint32), counts))
        n_a, n_b, n_links, digests = (list(chain.from_iterable(part)) for part in zip(*found))
        pairs, counts, packed = _joined(pieces)
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), *map(_list, (batch.column(0), n_a, n_b, n_links, pa.array(digests, pa.string()), pairs, counts)), pa.array([packed])],
            ["chunk", "keys", "n_a", "n_b", "n_links", "groups_sha256", "pairs", "counts", "links"],
        )
        number += 1


def _support(key: tuple, aligned: pa.Table, counted: pa.Table, name: str) -> pa.Table:
    """A chunk's documents with the corpus-wide counts of their links."""
    place = counted["place"].to_numpy()
    totals, best = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
    totals[place], best[place] = counted["total"].to_numpy(), counted["best"].to_numpy()
    column = lambda name: aligned[name].combine_chunks().flatten()
    links = np.frombuffer(zstandard.decompress(aligned["links"][0].as_py()), dtype="<u4")
    rows = np.concatenate([[0], np.cumsum(column("n_links").to_numpy())])
    summed = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values[links])])[rows]))
    return pa.table({
        name: column("keys"), "n_a": column("n_a"), "n_b": column("n_b"), "n_groups": column("n_links"), "n_links": column("n_links"),
        "n_best": summed(best), "count_sum": summed(totals), "groups_sha256": column("groups_sha256"),
    })


def align_documents(documents: DataFrame, tokenizer: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text's tokens and say how well the corpus supports the links.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer (A), ``model`` a sentencepiece
    model (B). Both encode the text with a blank in front; special tokens' names are plain text.
    Returns, one row per document: key, n_a and n_b tokens, n_groups, n_links (one for each group:
    its last tokens), n_best (links that are the commonest of their B token), count_sum (how often
    each link's two ids are linked in all documents, summed) and groups_sha256, the digest of
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that a tokenizer doesn't give back
    unchanged, have zeros and an empty digest.
    """
    sources = documents.sparkSession.sparkContext.broadcast((tokenizer, model))
    rows = documents.select(F.col(key).alias("key"), F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit(""))))
    kind = rows.schema["key"].dataType.simpleString()
    aligned = written(rows.mapInArrow(partial(_align, sources=sources), _LINKS.format(key=kind)), "alignments")
    listed = aligned.select(F.col("chunk").alias("owner"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    totals = listed.groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.counts").alias("total"))
    # A B token has at most as many partners as A has tokens.
    partners = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    totals = totals.withColumn("best", (F.col("total") == F.max("total").over(partners)).cast("long"))
    counted = listed.select("owner", "place", F.col("pair.pairs").alias("pair")).join(totals, "pair").drop("pair")
    schema = f"{key} {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    support = lambda key_, one, other: _support(key_, one, other, key)
    return aligned.drop("pairs", "counts").groupBy("chunk").cogroup(counted.groupBy("owner")).applyInArrow(support, schema)
