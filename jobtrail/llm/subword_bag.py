"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every character n-gram has an embedding. The embeddings of a passage are averaged, and a
linear softmax turns the average into class probabilities. Embeddings and softmax are trained
together. A misspelt or inflected word that was never seen shares most n-grams with known
ones, so it gets a similar score.

A text is as toxic as its most toxic passage, so an insult is found in a text of any length.
Training therefore alternates: the model picks the most toxic passage of each labelled text,
and learns from those passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.subwords import Adam, Subwords, balanced_sample, remainder, subwords, word_values
from jobtrail.llm.textscan import chunks

#: Labelled texts of each class to learn from, and the longest text among them, in characters.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 16_000
#: Words in a passage, at most.
PASSAGE = 16

_SIZES, _BITS, _DIMENSIONS = (3, 4, 5), 17, 8
#: Text whose n-grams are listed at once in training; each byte takes about a hundred for a moment.
_TRAINING_BYTES = 1 << 18


@dataclass
class SubwordBag:
    """The trained model. ``weights`` holds each n-gram's embedding times the softmax direction."""

    weights: np.ndarray
    bias: float

    def passages(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of every passage, and each text's first passage (with the total at the end)."""
        def sums_and_counts(found: Subwords) -> np.ndarray:
            return np.stack([found.sums(self.weights), found.counts()], axis=1)

        found, values = word_values(texts, sums_and_counts, _SIZES, _BITS)
        begin, first = passage_starts(found.first)
        if not len(begin):
            return np.zeros(0), first
        total = np.add.reduceat(values, begin)
        return total[:, 0] / np.maximum(total[:, 1], 1) + self.bias, first

    def score(self, texts) -> np.ndarray:
        """The probability that a text is toxic: that of its most toxic passage."""
        odds, first = self.passages(texts)
        best = np.full(len(texts), self.bias)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            best[full] = np.maximum.reduceat(odds, first[:-1][full])
        return 1 / (1 + np.exp(-np.clip(best, -30, 30)))


def passage_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into even passages: their first words, and each text's first passage."""
    words = np.diff(first)
    counts = -(-words // PASSAGE)
    passages = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(passages[-1]) - np.repeat(passages[:-1], counts)
    return np.repeat(first[:-1], counts) + inside * np.repeat(words, counts) // np.repeat(counts, counts), passages


def _passage_sums(counts: np.ndarray, values: np.ndarray, bucket: np.ndarray, step: int = 4096) -> np.ndarray:
    """Each passage's sum of its n-grams' values, worked out for ``step`` passages at once to bound memory."""
    total, ends = np.zeros(len(counts)), np.concatenate([[0], np.cumsum(counts)])
    for low in range(0, len(counts), step):
        some = counts[low : low + step]
        mine = bucket[ends[low] : ends[low + len(some)]]
        total[low : low + len(some)] = np.bincount(np.repeat(np.arange(len(some)), some), values[mine], minlength=len(some))
    return total


def train(column: pa.Array, labels: np.ndarray, toxic_share: float = 0.5, rounds: int = 14, steps: int = 25) -> SubwordBag:
    """Fit the model to texts and their 0/1 labels; the result depends on nothing else.

    Both classes weigh the same in training; the probabilities are then shifted to a population
    with the given share of toxic texts.
    """
    counts, buckets, text_of, row = [], [], [], 0
    for texts in chunks(column, _TRAINING_BYTES):
        found = subwords(texts, _SIZES, _BITS)
        begin, first = passage_starts(found.words.first)
        word, bucket = found.listed() if len(begin) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        order = np.argsort(word, kind="stable")
        counts.append(np.bincount(np.searchsorted(begin, word, side="right") - 1, minlength=len(begin)))
        buckets.append(bucket[order].astype(np.int32))
        text_of.append(row + np.repeat(np.arange(len(texts)), np.diff(first)))
        row += len(texts)
    count, bucket, text = np.concatenate(counts), np.concatenate(buckets), np.concatenate(text_of)
    del buckets
    label = labels[text].astype(float)
    base, sizes = len(count), np.maximum(count, 1)
    random = np.random.default_rng(1)
    embeddings = random.normal(0, 0.1, (1 << _BITS, _DIMENSIONS)).astype(np.float32)
    softmax, bias = random.normal(0, 1, (_DIMENSIONS, 2)), np.zeros(2)
    adam = Adam(0.1)
    chosen = random.random(base) < 0.25  # at first, a passage has its text's label
    for number in range(rounds):
        some_owner, some_bucket = np.repeat(np.flatnonzero(chosen), count[chosen]), bucket[np.repeat(chosen, count)]
        share = chosen / np.where(label > 0, (chosen & (label > 0)).sum(), (chosen & (label == 0)).sum()).clip(1)
        for _ in range(steps):
            direction = softmax[:, 1] - softmax[:, 0]
            odds = np.bincount(some_owner, (embeddings @ direction)[some_bucket], minlength=base) / sizes + bias[1] - bias[0]
            error = (label - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))) * share
            pull = np.bincount(some_bucket, (error / sizes)[some_owner], minlength=1 << _BITS).astype(np.float32)
            lean = embeddings.T @ pull
            adam.step("embeddings", embeddings, np.outer(pull, direction.astype(np.float32)) - 1e-7 * embeddings)
            adam.step("softmax", softmax, np.stack([-lean, lean], axis=1) - 1e-4 * softmax)
            adam.step("bias", bias, np.array([-error.sum(), error.sum()]))
            adam.steps += 1
        model = SubwordBag(embeddings.astype(float) @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
        if number + 1 < rounds:
            odds = _passage_sums(count, model.weights, bucket) / sizes
            order = np.lexsort((-odds, text))
            best = order[np.concatenate([[True], np.diff(text[order]) > 0])] if len(order) else order
            chosen = random.random(base) < 0.1
            chosen[label > 0] = False
            chosen[best] = True
    model.bias += np.log(toxic_share / (1 - toxic_share))
    return model


def fit(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, key: str = "doc_id") -> SubwordBag:
    """Learn from at most about ``SAMPLE_ROWS`` labelled texts of each class outside the held-out fold.

    ``labels`` has the key and ``toxic``, 0 or 1; rows with a null are left out. The sample is
    chosen by hashed key from texts of up to ``SAMPLE_CHARS`` characters, which bounds what
    the driver reads.
    """
    labels = labels.select(key, F.col("toxic").cast("int").alias("_toxic")).dropna().where(F.col("_toxic").isin(0, 1))
    labels = labels.where(remainder(F.col(key), folds) != held_out)
    toxic_share = labels.agg(F.avg("_toxic")).first()[0]
    sample = balanced_sample(labels, "_toxic", key, SAMPLE_ROWS)
    rows = (
        documents.select(key, "text").where(F.length("text") <= SAMPLE_CHARS)
        .join(F.broadcast(sample), key).orderBy(key).select("text", "_toxic").toArrow()
    )
    if not rows.num_rows or toxic_share in (0, 1):
        return SubwordBag(np.zeros(1 << _BITS), 4.0 if toxic_share == 1 else -4.0)
    return train(rows["text"].combine_chunks(), rows["_toxic"].to_numpy(), toxic_share)


def _score(batches: Iterator[pa.RecordBatch], model, place: int, keep: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.value.score(texts) for texts in chunks(batch.column(place))]
        column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:keep], column], [*batch.schema.names[:keep], "score"])


def score(rows: DataFrame, model: SubwordBag, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (default: all but the text) and ``score``, from 0 to 1, for every row.

    Null and empty texts get the score of a passage without known n-grams, which is low. A column
    that is called ``score`` already is replaced.
    """
    keep = [name for name in (rows.columns if keep is None else keep) if name != "score" and (keep or name != text)]
    shared = rows.sparkSession.sparkContext.broadcast(SubwordBag(model.weights.astype(np.float32), model.bias))
    sent = keep if text in keep else [*keep, text]  # a kept text is sent once
    return rows.select(*sent).mapInArrow(
        partial(_score, model=shared, place=sent.index(text), keep=len(keep)), rows.select(*keep).schema.add("score", "double")
    )
