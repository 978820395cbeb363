"""Language identification of words by a linear-chain conditional random field.

Each word gets a score per language from its features: its first and last characters, all its
character n-grams, and the word itself (the lexicon). Learned transition scores say how
likely the language changes from one word to the next. Forward-backward turns both into the
probability of each language at each word, so texts that switch languages are followed word
by word. A text's language is the one with the most expected words.

Long texts are cut into blocks. Each block is first reduced to one small matrix, which carries
the exact messages across block borders; all blocks then run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.subwords import Adam, Subwords, balanced_sample, remainder, subwords, word_values
from jobtrail.llm.textscan import Texts, chunks

#: Texts of each language to learn from, and the longest among them, in characters.
SAMPLE_ROWS = 200
SAMPLE_CHARS = 16_000
#: What a text without any letter is called.
UNDETERMINED = "und"

_SIZES, _BITS = (2, 3), 16
#: Words of one text in a row in a training sequence, and all words of a sequence.
_SPAN, _SEQUENCE = 16, 64
_BLOCK = 32


def _lexicon(found: Subwords) -> np.ndarray:
    return (found.words.hashes >> np.uint64(64 - _BITS)).astype(np.int64)


def _affixes(found: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram at each word's start and at its end, borders included."""
    bucket = found.buckets[-1]
    ends = found.starts + (found.words.ends - found.words.starts) + 2 - _SIZES[-1]
    return bucket[found.starts], bucket[np.maximum(ends, found.starts)]


@dataclass
class LanguageCrf:
    """Feature weights by language for n-grams, affixes and words, and the transition scores."""

    languages: list[str]
    grams: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray

    def emissions(self, found: Subwords) -> np.ndarray:
        """Each word's score for each language."""
        start, end = _affixes(found)
        word = _lexicon(found)
        mean = 1 / np.maximum(found.counts(), 1)
        return np.stack(
            [found.sums(self.grams[k]) * mean + self.firsts[k][start] + self.lasts[k][end] + self.lexicon[k][word]
             for k in range(len(self.languages))], axis=1,
        )

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each text's expected share of words in each language, and whether it has words."""
        found, emissions = word_values(texts, self.emissions, _SIZES, _BITS)
        counts = np.diff(found.first)
        shares = np.full((len(texts), len(self.languages)), 1 / len(self.languages))
        full = np.flatnonzero(counts)
        if len(full):
            shares[full] = expected_words(emissions, counts[full], self.transitions) / counts[full, None]
        return shares, counts > 0


def _scaled(messages: np.ndarray) -> np.ndarray:
    """Each row's messages divided by their sum, which keeps long products in range."""
    flat = messages.reshape(len(messages), -1)
    return (flat / (flat @ np.ones((flat.shape[1], 1)))).reshape(messages.shape)


def expected_words(emissions: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each sequence's expected number of words by label, from forward-backward.

    ``emissions`` holds the sequences one after another; ``counts`` their lengths, none zero.
    """
    labels = emissions.shape[1]
    step = np.exp(transitions - transitions.max())
    blocks = -(-counts // _BLOCK)
    first = np.cumsum(blocks) - blocks
    # Words in a grid of (place in block, block, label); places past a text's end change nothing.
    word = np.arange(len(emissions)) - np.repeat(np.cumsum(counts) - counts, counts)
    place, block = word % _BLOCK, np.repeat(first, counts) + word // _BLOCK
    grid = np.ones((_BLOCK, int(blocks.sum()), labels))
    grid[place, block] = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-30
    real = np.zeros(grid.shape[:2], dtype=bool)
    real[place, block] = True

    # Only a text's last block can be short, so whole blocks are reduced and the others need not be.
    reduced = np.broadcast_to(np.eye(labels), (grid.shape[1], labels, labels)).copy()
    more = np.ones(grid.shape[1], dtype=bool)
    more[first + blocks - 1] = False
    for t in range(_BLOCK if more.any() else 0):
        reduced[more] = _scaled(reduced[more] @ step * grid[t, more][:, None, :])
    ahead = np.ones((grid.shape[1], labels)) / labels
    behind = np.ones((grid.shape[1], labels))
    for k in range(1, int(blocks.max())):
        at = first[blocks > k] + k
        ahead[at] = _scaled(np.einsum("bi,bij->bj", ahead[at - 1], reduced[at - 1]))
    last = first + blocks - 1
    for k in range(1, int(blocks.max()) + 1):
        at = last[blocks >= k] - (k - 1)
        message = behind[at]
        for t in range(_BLOCK) if k == 1 else ():
            now = _BLOCK - 1 - t
            message = np.where(real[now, at][:, None], _scaled((message * grid[now, at]) @ step.T), message)
        if k > 1:
            message = _scaled(np.einsum("bij,bj->bi", reduced[at], message))
        inner = at > first[blocks >= k]
        behind[at[inner] - 1] = message[inner]

    forward = np.empty_like(grid)
    for t in range(_BLOCK):
        ahead = _scaled(ahead @ step * grid[t])
        forward[t] = ahead
    total = np.zeros((grid.shape[1], labels))
    for t in range(_BLOCK - 1, -1, -1):
        both = forward[t] * behind
        total += np.where(real[t][:, None], both / both.sum(axis=1, keepdims=True), 0)
        behind = np.where(real[t][:, None], _scaled((behind * grid[t]) @ step.T), behind)
    return np.add.reduceat(total, first)


def _marginals(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities and expected transitions of equally long sequences (place, sequence, label)."""
    step, grid = np.exp(transitions), np.exp(emissions - emissions.max(axis=2, keepdims=True))
    length, count, labels = grid.shape
    ahead, behind = np.empty_like(grid), np.ones_like(grid)
    message = np.ones((count, labels)) / labels
    for t in range(length):
        message = ahead[t] = _scaled(message @ step * grid[t])
    for t in range(length - 1, 0, -1):
        behind[t - 1] = _scaled((behind[t] * grid[t]) @ step.T)
    both = ahead * behind
    moves = ahead[:-1, :, :, None] * step * (grid[1:] * behind[1:])[:, :, None, :]
    moves /= moves.sum(axis=(2, 3), keepdims=True)
    return both / both.sum(axis=2, keepdims=True), moves.sum(axis=(0, 1))


def train(column: pa.Array, languages: list[str], steps: int = 40) -> LanguageCrf:
    """Fit the model to texts in known languages.

    Training sequences join spans of words from different texts, so that they switch languages.
    """
    names = sorted(set(languages))
    label_of = np.array([names.index(x) for x in languages])
    features, labels = [], []
    row = base = 0
    for texts in chunks(column):
        found = subwords(texts, _SIZES, _BITS, hashed=True)
        if len(found.starts):
            word, bucket = found.listed()
            features.append((word + base, bucket, *_affixes(found), _lexicon(found), found.counts()))
            labels.append(np.repeat(label_of[row : row + len(texts)], np.diff(found.words.first)))
            base += len(found.starts)
        row += len(texts)
    model = LanguageCrf(names, *(np.zeros((len(names), 1 << _BITS)) for _ in range(4)), np.zeros((len(names),) * 2))
    if not features:  # no text has a word
        return model
    word, bucket, start, end, lexicon, grams = (np.concatenate(x) for x in zip(*features))
    label = np.concatenate(labels)
    # Deal whole spans into sequences at random; what is left over at the end is not used.
    random, spans = np.random.default_rng(1), len(label) // _SPAN
    spans -= spans % (_SEQUENCE // _SPAN)
    order = (random.permutation(spans)[:, None] * _SPAN + np.arange(_SPAN)).reshape(-1, _SEQUENCE).T
    count, size = len(names), 1 << _BITS
    truth = np.eye(count)[label]
    if not order.size:
        return model
    adam, mean = Adam(0.1), 1 / np.maximum(grams, 1)
    seen = np.zeros((count, count))
    np.add.at(seen, (label[order[:-1]].ravel(), label[order[1:]].ravel()), 1)
    for _ in range(steps):
        scores = np.stack([np.bincount(word, model.grams[k][bucket], minlength=len(label)) * mean + model.firsts[k][start]
                           + model.lasts[k][end] + model.lexicon[k][lexicon] for k in range(count)], axis=1)
        found, moves = _marginals(scores[order], model.transitions)
        error = np.zeros_like(truth)
        error[order] = (truth[order] - found) / order.size
        for name, index, weight in (("firsts", start, 1), ("lasts", end, 1), ("lexicon", lexicon, 1)):
            pull = np.stack([np.bincount(index, error[:, k], minlength=size) for k in range(count)])
            adam.step(name, getattr(model, name), pull - 1e-6 * getattr(model, name))
        pull = np.stack([np.bincount(bucket, (error[:, k] * mean)[word], minlength=size) for k in range(count)])
        adam.step("grams", model.grams, pull - 1e-6 * model.grams)
        adam.step("transitions", model.transitions, (seen - moves) / order.size - 1e-4 * model.transitions)
        adam.steps += 1
    return model


def fit(documents: DataFrame, folds: int = 3, held_out: int = 1, key: str = "doc_id") -> LanguageCrf:
    """Learn from about ``SAMPLE_ROWS`` texts of each language outside the held-out fold.

    The sample is chosen by hashed key among texts of up to ``SAMPLE_CHARS`` characters, which
    bounds what the driver reads. Rows without a language or text are left out.
    """
    known = documents.select(key, "lang", "text").dropna().where(remainder(F.col(key), folds) != held_out)
    known = known.where(F.length("text") <= SAMPLE_CHARS)
    rows = balanced_sample(known, "lang", key, SAMPLE_ROWS).orderBy(key).select("text", "lang").toArrow()
    if not rows.num_rows:
        return LanguageCrf([UNDETERMINED], *(np.zeros((1, 1 << _BITS)) for _ in range(4)), np.zeros((1, 1)))
    return train(rows["text"].combine_chunks(), rows["lang"].to_pylist())


_LETTER = regex.compile(r"\p{L}")


def _identify(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    crf = model.value
    names = np.array(crf.languages, dtype=object)
    for batch in batches:
        last = batch.num_columns - 1
        column = batch.column(last)
        shares = [crf.predict(texts)[0] for texts in chunks(column)]
        shares = np.concatenate(shares) if shares else np.zeros((0, len(names)))
        letters = np.array([bool(text and _LETTER.search(text)) for text in column.to_pylist()], dtype=bool)
        language = np.where(letters, names[shares.argmax(axis=1)], UNDETERMINED)
        score = np.where(letters, np.clip(shares.max(axis=1), 0, 1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:last], pa.array(language, pa.string()), pa.array(score, pa.float64())],
            [*batch.schema.names[:last], "lang_pred", "score"],
        )


def identify(rows: DataFrame, model: LanguageCrf, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (default: all but the text), ``lang_pred`` and ``score`` for every row.

    ``score`` is the expected share of words in the predicted language. A text that is null or
    has no letter is ``und`` with score 0.
    """
    keep = [name for name in rows.columns if name != text] if keep is None else keep
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return rows.select(*keep, F.col(text).alias("_read")).mapInArrow(
        partial(_identify, model=shared), rows.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    )
