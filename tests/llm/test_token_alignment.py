"""Token alignment against the libraries' whole-text encodings and a plain search for common ends."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobtrail.llm import token_alignment
from jobtrail.llm.queries import vocabulary


def _model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _byte_of() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [k for k in range(256) if k not in plain]
    return {chr(k): k for k in plain} | {chr(256 + n): k for n, k in enumerate(others)}


def test_aligner_finds_all_common_ends():
    chance = random.Random(5)
    for _ in range(300):
        size, share = chance.randrange(1, 400), chance.choice([0.02, 0.3, 0.9])
        ends = [sorted({k for k in range(1, size) if chance.random() > share / 2} | {size}) for _ in range(2)]
        if chance.random() < 0.5:
            ends[1] = sorted({k for k in ends[0] if chance.random() > 0.02} | {size})
        one, other = token_alignment.align(*map(np.array, ends))
        common = sorted(set(ends[0]) & set(ends[1]))
        assert [ends[0][k] for k in one] == common == [ends[1][k] for k in other]


def test_documents_equal_whole_text_encodings(spark):
    chance = random.Random(2)
    letters = ["a", "the", " ", "  ", "\n", "é", "▁", "日本", "\0", "😀", "<s>", "</s>", "<|endoftext|>", "<0x41>", "\xa0", "ﬁ", "Xyz", "1234", ",", "\t"]
    texts = [None, "", " ", "one", " two  words ", "x" * 5000, *("".join(chance.choices(letters, k=chance.randrange(1, 30))) for _ in range(400))]
    texts += ["The same sentence, again and again."] * 5
    a = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b, byte_of = SentencePieceProcessor(model_proto=_model()), _byte_of()
    bytes_a = {k: bytes(map(byte_of.get, token)) for token, k in a.get_vocab().items() if token != "<|endoftext|>"}
    aligned, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        parts_a = [bytes_a[k] for k in ids_a]
        parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k in ids_b for p in [b.id_to_piece(k)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            aligned.append(None)
            continue
        ends_a, ends_b = np.cumsum([*map(len, parts_a)]).tolist(), np.cumsum([*map(len, parts_b)]).tolist()
        cuts = [(ends_a.index(end) + 1, ends_b.index(end) + 1) for end in sorted(set(ends_a) & set(ends_b))]
        links = [(ids_a[x - 1], ids_b[y - 1]) for x, y in cuts]
        groups = ";".join(
            ",".join(map(str, ids_a[p:x])) + "|" + ",".join(map(str, ids_b[q:y])) for (p, q), (x, y) in zip([(0, 0), *cuts], cuts)
        )
        counts.update(links)
        aligned.append((len(ids_a), len(ids_b), links, hashlib.sha256(groups.encode()).hexdigest()))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    expected = {
        k: (0, 0, 0, 0, 0, 0, "") if row is None else
        (row[0], row[1], len(row[2]), len(row[2]), sum(counts[x] == best[x[1]] for x in row[2]), sum(counts[x] for x in row[2]), row[3])
        for k, row in enumerate(aligned)
    }
    assert 50 < sum(row is not None for row in aligned) < len(texts)
    rows = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, chunk string").repartition(3)
    found = token_alignment.align_documents(rows, vocabulary("byte_bpe_50k.json"), _model()).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(none, vocabulary("byte_bpe_50k.json"), _model()).collect() == []


def test_memory_of_a_batch_is_a_few_bytes_a_link(monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE_BYTES", 1 << 16)
    monkeypatch.setattr(token_alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    sources = SimpleNamespace(value=(vocabulary("byte_bpe_50k.json"), _model()))
    text = " " + " ".join(random.Random(2).choices("the old house by a river has seven blue doors and no roof".split(), k=10_000))
    batch = lambda count: pa.record_batch({"key": pa.array(range(count)), "text": pa.array([text] * count)})
    (one,) = token_alignment._align(iter([batch(1)]), sources)  # also loads the tokenizers
    tracemalloc.start()
    (many,) = token_alignment._align(iter([batch(100)]), sources)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert many["pairs"] == one["pairs"]
    assert many["counts"][0].as_py() == [100 * count for count in one["counts"][0].as_py()]
    links = sum(many["n_links"][0].as_py())
    assert links == sum(many["counts"][0].as_py()) > 900_000
    assert peak < 24 * links
