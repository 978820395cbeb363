"""Language-model scores from a hierarchical Pitman-Yor model over word pairs.

Each word is a context with a restaurant of its own. What follows it are the customers, and all
who sit at a table have the same word. Every table sends one customer to the parent restaurant,
which all contexts share and which holds words without context; its tables draw from a uniform
distribution over the vocabulary and one unknown word. How customers sit is sampled by Gibbs
sweeps, and predictive terms are averaged over them.

The texts are read once into chunks, each with its own small vocabulary. A chunk sends its
distinct word pairs to buckets, where equal pairs of all chunks meet and are seated, and gets an
answer for each. Words travel the same way. So a pair that is everywhere costs one entry for
each chunk, and contexts that hold a large share of all pairs are spread over several buckets.

Within a sweep all word pairs of a bucket are seated side by side, given the others' tables of
the sweep before, and each bucket keeps its own copy of the parent while it samples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.scratch import written
from jobtrail.llm.subwords import remainder
from jobtrail.llm.textscan import NOT_SPACE, chunks, mix, words

#: Discount and strength of the contexts' restaurants, and of their parent.
DISCOUNT, STRENGTH = 0.8, 1.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.5, 1.0
#: Sweeps before and while predictions are gathered.
WARM_UP, SWEEPS = 2, 4
#: Tokens in a chunk and in a bucket, about.
CHUNK_TOKENS, BUCKET_TOKENS = 1 << 21, 1 << 22
#: A context with more than this share of a chunk's tokens may be spread over buckets.
FREQUENT = 1 / 8192

_END = np.uint64(0)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MESSAGE = "kind string, chunk long, bucket int, one binary, two binary, three binary"


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _each(column: pa.ChunkedArray | pa.Array, kind: str) -> Iterator[np.ndarray]:
    return (np.frombuffer(zstandard.decompress(value.as_buffer()), dtype=kind) for value in column)


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: str) -> list[np.ndarray]:
    return [*_each(column, kind)]


def _message(kind: str, chunk: int | None, bucket: int, *values: np.ndarray) -> dict:
    return {"kind": kind, "chunk": chunk, "bucket": bucket} | dict(zip(("one", "two", "three"), map(_packed, values)))


_ARROW = pa.schema([("kind", pa.string()), ("chunk", pa.int64()), ("bucket", pa.int32()), ("one", pa.binary()), ("two", pa.binary()), ("three", pa.binary())])


# --- chunks of texts ----------------------------------------------------------

def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words in a chunk's own vocabulary, each text closed by an end token."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        held, first = [], 0
        for texts in chunks(batch.column(2)):
            found = words(texts, NOT_SPACE)
            held.append((np.insert(found.hashes, found.first[1:], _END), np.diff(found.first) + 1))
            stop = texts.first_row + len(texts)
            if sum(len(tokens) for tokens, _ in held) < CHUNK_TOKENS and stop < len(batch):
                continue
            tokens, sizes = (np.concatenate(part) for part in zip(*held))
            learnt = batch.column(1).slice(first, stop - first).to_numpy(zero_copy_only=False).astype(bool)
            names, tokens = np.unique(tokens, return_inverse=True)
            counts = np.bincount(tokens)
            seen = np.bincount(tokens, np.repeat(learnt, sizes), minlength=len(names)).astype(np.int64)
            frequent = np.flatnonzero(counts > FREQUENT * len(tokens))
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([number]), "keys": _row(batch.column(0).slice(first, stop - first)), "learnt": _row(pa.array(learnt)),
                "sizes": _row(pa.array(sizes)), "n_tokens": pa.array([len(tokens)]), "names": [_packed(names)], "seen": [_packed(seen)],
                "tokens": [_packed(tokens.astype(np.uint32))],
                "frequent": _row(pa.array(names[frequent].view(np.int64))), "frequent_counts": _row(pa.array(counts[frequent])),
            })
            held, first, number = [], stop, number + 1


def _row(values: pa.Array) -> pa.ListArray:
    """A column with one row, which holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class Deal:
    """Which bucket a word pair or a word belongs to."""

    def __init__(self, buckets: int, shares: dict[int, float]) -> None:
        self.buckets = buckets
        parts = {name: int(np.ceil(share * buckets)) for name, share in shares.items()}
        spread = sorted(name for name, count in parts.items() if count > 1)
        #: Contexts that several buckets share, and how many parts each has.
        self.contexts = np.array(spread, dtype=np.uint64)
        self.parts = np.array([parts[name] for name in spread], dtype=np.uint64)

    def parts_of(self, contexts: np.ndarray) -> np.ndarray:
        result = np.ones(len(contexts), dtype=np.uint64)
        if len(self.contexts):
            place = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
            hit = self.contexts[place] == contexts
            result[hit] = self.parts[place[hit]]
        return result

    def of_pairs(self, contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
        part = mix(following) % self.parts_of(contexts)
        return (mix(contexts + part * _SPREAD) % np.uint64(self.buckets)).astype(np.int64)

    def of_words(self, names: np.ndarray) -> np.ndarray:
        return (mix(names) % np.uint64(self.buckets)).astype(np.int64)


def _slices(buckets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order by bucket, and where each bucket lies in it."""
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    return order, [(k, slice(a, b)) for k, a, b in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(order)])]


def _codes(tokens: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Each token's word pair in one number: the word before it times the vocabulary's size, plus its own word."""
    codes = np.empty(len(tokens), dtype=np.int64)
    codes[0], codes[1:] = np.searchsorted(names, _END), tokens[:-1]
    codes *= len(names)
    codes += tokens
    return codes


def _learnt_pairs(tokens: np.ndarray, names: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and followers of a chunk's distinct word pairs, and how often each is learnt from."""
    codes = _codes(tokens, names)
    codes *= 2  # the last bit says whether the token is learnt from
    codes += learnt
    codes.sort()
    marks = (codes & 1).astype(np.uint8)
    codes >>= 1
    first = _firsts(codes)
    return *np.divmod(codes[first], len(names)), np.add.reduceat(marks, first, dtype=np.int64)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of an ordered array comes first."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _distinct(parts: Iterable[np.ndarray]) -> np.ndarray:
    """The distinct values of several arrays, in order; only one array is held whole at a time."""
    found = []
    for part in parts:
        part = np.sort(part)
        found.append(part[_firsts(part)])
    values = np.concatenate(found)
    values.sort()
    return values[_firsts(values)]


def _places(known: np.ndarray, parts: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Where the values of each array stand in ``known``, which has them all in order."""
    return [np.searchsorted(known, part).astype(np.uint32) for part in parts]


def _ask(batches: Iterator[pa.RecordBatch], deal: Deal, kind: str) -> Iterator[pa.RecordBatch]:
    """What each chunk sends to the buckets: its word pairs or words, and how often they are learnt from."""
    for batch in batches:
        for row in batch.to_pylist():
            names = np.frombuffer(zstandard.decompress(row["names"]), dtype=np.uint64)
            if kind == "words":
                seen = np.frombuffer(zstandard.decompress(row["seen"]), dtype=np.int64)
                order, slices = _slices(deal.of_words(names))
                sent = [names[order], seen[order], np.zeros(len(names), dtype=np.int64)]
            else:
                tokens = np.frombuffer(zstandard.decompress(row["tokens"]), dtype=np.uint32)
                one, other, counts = _learnt_pairs(tokens, names, np.repeat(row["learnt"], row["sizes"]))
                order, slices = _slices(deal.of_pairs(names[one], names[other]))
                sent = [names[one][order], names[other][order], counts[order]]
            for bucket, where in slices:
                yield pa.RecordBatch.from_pylist([_message(kind, row["chunk"], bucket, *(part[where] for part in sent))], _ARROW)


# --- restaurants ----------------------------------------------------------------

def seat(customers: np.ndarray, first: np.ndarray, growth: np.ndarray, discount: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each dish's customers anew, one after another; ``customers`` falls and has no zero.

    The next customer opens a table with weight ``first`` plus ``growth`` for each table of the
    dish, or joins one with the weight of those seated less ``discount`` for each table. Returns
    the numbers of tables, and the log weight by which this way of seating differs from the
    restaurant's own distribution. Once many sit, customers come in groups of a thirty-second of
    them, so a dish takes time by the logarithm of its customers.
    """
    tables, weight, seated = np.ones(len(customers)), np.zeros(len(customers)), 1
    while alive := int(np.searchsorted(-customers, -seated)):
        group = np.minimum(max(1, seated // 32), customers[:alive] - seated)
        new = first[:alive] + growth[:alive] * tables[:alive]
        total = seated + (group - 1) / 2 - discount * tables[:alive] + new
        weight[:alive] += group * np.log(total)
        tables[:alive] += random.binomial(group, np.minimum(new / total, 1)) if seated >= 64 else random.random(alive) * total < new
        seated += max(1, seated // 32)
    return tables, weight


def sample_tables(
    customers: np.ndarray, context: np.ndarray, dish: np.ndarray, parts: np.ndarray, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Tables of each word pair: their mean over the kept sweeps, and those of the last one.

    A sweep draws a new seating for every pair, given the tables of all others, and takes it with
    the probability that keeps the restaurants' distribution. ``parts`` says over how many buckets
    a context is spread; this one stands for all of them.
    """
    tables = (customers > 0).astype(float)
    several = np.flatnonzero(customers > 1)  # a single customer has a table to itself
    several = several[np.argsort(-customers[several], kind="stable")]
    total, weight = np.zeros(len(customers)), np.full(len(several), -np.inf)
    many, mine, own_parts = customers[several], dish[several], parts[context[several]]
    dishes = dish.max(initial=-1) + 1
    for sweep in range(WARM_UP + SWEEPS):
        here, parent = np.bincount(context, tables), np.bincount(dish, tables)
        own = tables[several]
        others = parent[mine] - own
        fresh = (PARENT_STRENGTH + PARENT_DISCOUNT * dishes) / (dishes + 1)
        chance = (np.maximum(others - PARENT_DISCOUNT, 0) + fresh) / (PARENT_STRENGTH + parent.sum() - own)
        elsewhere = here[context[several]] * own_parts - own
        found, now = seat(many, (STRENGTH + DISCOUNT * elsewhere) * chance, DISCOUNT * chance, DISCOUNT, random)
        taken = np.log(random.random(len(several))) < now - weight
        tables[several] = np.where(taken, found, own)
        weight = np.where(taken, now, weight)
        if sweep >= WARM_UP:
            total += tables
    return total / SWEEPS, tables


def _seat_pairs(key: tuple, table: pa.Table, deal: Deal) -> pa.Table:
    """Seat a bucket's word pairs and answer the chunks; the tables go on to the parent."""
    # A bucket gets most pairs from many chunks, so what the chunks sent is unpacked one by one.
    names, dishes = (_distinct(_each(table[name], "u8")) for name in ("one", "two"))
    context, dish = (_places(known, _each(table[name], "u8")) for known, name in ((names, "one"), (dishes, "two")))
    coded = lambda: (one.astype(np.int64) * len(dishes) + other for one, other in zip(context, dish))
    codes = _distinct(coded())
    pairs = _places(codes, coded())
    customers = np.zeros(len(codes), dtype=np.int64)
    for pair, counts in zip(pairs, _each(table["three"], "i8")):
        np.add.at(customers, pair, counts)
    context, dish = np.divmod(codes, len(dishes))
    del codes
    parts = deal.parts_of(names)
    mean, last = sample_tables(customers, context, dish, parts, np.random.default_rng(key[0].as_py()))

    everyone, tables = np.bincount(context, customers), np.bincount(context, mean)
    answers = [values.astype(np.float32) for values in (customers - DISCOUNT * mean, everyone[context], tables[context])]
    rows = [
        _message("pairs", chunk, key[0].as_py(), *(values[pair] for values in answers))
        for chunk, pair in zip(table["chunk"].to_pylist(), pairs)
    ]
    sent = np.bincount(dish, last, minlength=len(dishes)).astype(np.int64)
    order, slices = _slices(deal.of_words(dishes))
    for bucket, where in slices:
        rows.append(_message("words", None, bucket, dishes[order][where], np.zeros(where.stop - where.start, dtype=np.int64), sent[order][where]))
    shared = np.flatnonzero(parts > 1)
    rows.append(_message("contexts", None, 0, names[shared], everyone[shared], tables[shared]))
    return pa.Table.from_pylist(rows, _ARROW)


def _seat_words(key: tuple, table: pa.Table) -> pa.Table:
    """Seat the parent's customers of a bucket's words, and answer the chunks."""
    names, seen, sent = (_unpacked(table[name], kind) for name, kind in (("one", "u8"), ("two", "i8"), ("three", "i8")))
    ends = np.cumsum([len(part) for part in names]).tolist()
    words, word = np.unique(np.concatenate(names), return_inverse=True)
    seen = np.bincount(word, np.concatenate(seen)).astype(np.int64)
    customers = np.bincount(word, np.concatenate(sent)).astype(np.int64)
    order = np.argsort(-customers, kind="stable")[: int((customers > 0).sum())]
    random, tables, mean = np.random.default_rng(key[0].as_py()), np.minimum(customers, 1).astype(float), np.zeros(len(words))
    weight, known = np.full(len(order), -np.inf), (seen > 0).sum() + 1
    for sweep in range(WARM_UP + SWEEPS):
        # Words are dealt by hash, so tables a word are alike in all buckets.
        new = np.full(len(order), (PARENT_STRENGTH / known + PARENT_DISCOUNT * tables.sum() / known))
        found, now = seat(customers[order], new, np.zeros(len(order)), PARENT_DISCOUNT, random)
        taken = np.log(random.random(len(order))) < now - weight
        tables[order] = np.where(taken, found, tables[order])
        weight = np.where(taken, now, weight)
        if sweep >= WARM_UP:
            mean += tables / SWEEPS
    own = customers - PARENT_DISCOUNT * mean
    rows = [
        _message("words", chunk, key[0].as_py(), own[word[a:b]], seen[word[a:b]], np.zeros(0))
        for chunk, a, b in zip(table["chunk"].to_pylist(), [0, *ends], ends) if chunk is not None
    ]
    totals = np.array([seen.sum(), (seen > 0).sum(), customers.sum(), mean.sum()], dtype=float)
    return pa.Table.from_pylist([*rows, _message("totals", None, 0, totals, totals[:0], totals[:0])], _ARROW)


# --- scores ---------------------------------------------------------------------

def _score(key: tuple, texts: pa.Table, answers: pa.Table, deal: Deal, totals: np.ndarray, shared: tuple, name: str) -> pa.Table:
    """Each text's log probability from the answers that its chunk got."""
    row = texts.to_pylist()[0]
    names, tokens = (np.frombuffer(zstandard.decompress(row[x]), dtype=kind) for x, kind in (("names", "u8"), ("tokens", "u4")))
    answers = answers.sort_by("bucket")

    def answered(kind: str, column: str, dtype: str, order: np.ndarray) -> np.ndarray:
        found = np.concatenate(_unpacked(answers.filter(pa.compute.equal(answers["kind"], kind))[column], dtype))
        result = np.empty_like(found)
        result[order] = found
        return result

    learnt, vocabulary, customers, tables = totals
    order = _slices(deal.of_words(names))[0]
    seen = answered("words", "two", "i8", order)
    fresh = (PARENT_STRENGTH + PARENT_DISCOUNT * tables) / (vocabulary + 1)
    parent = (answered("words", "one", "f8", order) + fresh) / (PARENT_STRENGTH + customers)

    codes = _codes(tokens, names)
    distinct = _distinct([codes])
    one, other = np.divmod(distinct, len(names))
    order = _slices(deal.of_pairs(names[one], names[other]))[0]
    own, everyone, around = (answered("pairs", column, "f4", order).astype(float) for column in ("one", "two", "three"))
    if len(shared[0]):
        place = np.minimum(np.searchsorted(shared[0], names[one]), len(shared[0]) - 1)
        hit = shared[0][place] == names[one]
        everyone[hit], around[hit] = shared[1][place[hit]], shared[2][place[hit]]
    chance = np.log10((own + (STRENGTH + DISCOUNT * around) * parent[other]) / (STRENGTH + everyone))
    base = np.log10((seen + 0.1) / (learnt + 0.1 * (vocabulary + 1)))
    starts = np.cumsum(row["sizes"]) - row["sizes"]
    summed = lambda values: pa.array(np.add.reduceat(values, starts))
    return pa.table({
        name: texts["keys"].combine_chunks().flatten(), "held_out": pa.array(~np.array(row["learnt"])),
        "n_tokens": pa.array(row["sizes"], pa.int64()), "n_known": summed((seen > 0).astype(np.int64)[tokens]),
        "train_tokens": pa.array(np.full(len(starts), int(learnt))), "base_score": summed(base[tokens]), "score": summed(chance[np.searchsorted(distinct, codes)]),
    })


def score_documents(documents: DataFrame, folds: int = 10, held_out: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model learnt from all texts outside the held-out fold.

    Tokens are words split at ASCII white space, A-Z lower-cased, and one end token. Returns, one
    row per document: key, held_out, n_tokens, n_known (tokens that occur in learnt texts),
    train_tokens, base_score (log10 probability by smoothed word counts alone) and score (by the
    model). A text's perplexity is ``10 ** (-score / n_tokens)``. Null and empty texts have the end
    token only. Texts without a key are learnt from. Counts cover all texts, and so grow with them.
    """
    learnt = F.coalesce(remainder(F.col(key), folds) != held_out, F.lit(True))
    rows = documents.select(F.col(key).alias("key"), learnt.alias("learnt"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    texts = written(
        rows.mapInArrow(_read, f"chunk long, keys array<{kind}>, learnt array<boolean>, sizes array<long>, n_tokens long, names binary, "
                               "seen binary, tokens binary, frequent array<long>, frequent_counts array<long>"),
        "texts",
    )
    total = texts.agg(F.sum("n_tokens")).first()[0] or 0
    frequent = texts.select(F.explode(F.arrays_zip("frequent", "frequent_counts")).alias("x")).groupBy("x.frequent").agg(F.sum("x.frequent_counts").alias("n"))
    # At most 1 / FREQUENT words can have so large a share.
    shares = {row[0] & 0xFFFFFFFFFFFFFFFF: row[1] / total for row in frequent.where(F.col("n") > FREQUENT * total).collect()}
    deal = Deal(-(-total // BUCKET_TOKENS) or 1, shares)
    seated = written(
        texts.mapInArrow(partial(_ask, deal=deal, kind="pairs"), _MESSAGE).groupBy("bucket")
        .applyInArrow(lambda key_, table: _seat_pairs(key_, table, deal), _MESSAGE),
        "seated-pairs",
    )
    asked = texts.mapInArrow(partial(_ask, deal=deal, kind="words"), _MESSAGE).unionByName(seated.where("kind = 'words'"))
    parents = written(asked.groupBy("bucket").applyInArrow(_seat_words, _MESSAGE), "seated-words")
    totals = np.zeros(4)
    for row in parents.where("kind = 'totals'").select("one").toLocalIterator():
        totals += np.frombuffer(zstandard.decompress(row[0]), dtype=float)
    shared = _shared_contexts(seated, deal)
    answers = seated.where("kind = 'pairs'").unionByName(parents.where("kind = 'words'")).withColumnRenamed("chunk", "owner")
    schema = f"{key} {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.drop("seen", "frequent", "frequent_counts").groupBy("chunk").cogroup(answers.groupBy("owner")).applyInArrow(
        lambda key_, one, other: _score(key_, one, other, deal, totals, shared, key), schema
    )


def _shared_contexts(seated: DataFrame, deal: Deal) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Customers and tables of the contexts that several buckets share; ``FREQUENT`` bounds their number."""
    everyone, tables = np.zeros(len(deal.contexts)), np.zeros(len(deal.contexts))
    for row in seated.where("kind = 'contexts'").select("one", "two", "three").toLocalIterator():
        names, some, more = (np.frombuffer(zstandard.decompress(x), dtype=kind) for x, kind in zip(row, ("u8", "f8", "f8")))
        place = np.searchsorted(deal.contexts, names)
        everyone[place] += some
        tables[place] += more
    return deal.contexts, everyone, tables
