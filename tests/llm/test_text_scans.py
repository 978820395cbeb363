"""Vectorised scans against plain Python on small texts, odd ones included."""

from __future__ import annotations

import base64
import gzip
import random
import time
import urllib.parse
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from jobtrail.llm import bpe_queue, grammar, language_crf, subword_bag
from jobtrail.llm.pretokens import split
from jobtrail.llm.queries import vocabulary
from jobtrail.llm.secret_layers import find_secrets, hide
from jobtrail.llm.textscan import ALPHANUMERIC, NOT_SPACE, chunks, words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "　", " ", "\x85", "é", "日", "a", "B", "12", "²", "!", "?", "😀", "é"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chance = random.Random(5)
    mixed = ["".join(chance.choices(PARTS, k=chance.randint(0, 20))) for _ in range(2000)]
    return [None, "", " ", *mixed, "ab" * 5000, "a" * 3001, None]


def test_words_match_a_pattern(texts):
    for table, pattern in ((ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NOT_SPACE, r"[^\x20\x09-\x0D]+")):
        hashes: dict[bytes, int] = {}
        for some in chunks(pa.array(texts), 5000):
            found = words(some, table)
            for k in range(len(some)):
                text = "".join(c.lower() if c.isascii() else c for c in texts[some.first_row + k] or "")
                spans = range(found.first[k], found.first[k + 1])
                got = [bytes(some.data[found.starts[i] : found.ends[i]]).lower() for i in spans]
                assert got == [w.encode() for w in regex.findall(pattern, text)]
                for word, i in zip(got, spans):
                    assert hashes.setdefault(word, found.hashes[i]) == found.hashes[i]
        assert len(set(hashes.values())) == len(hashes)


def test_pretokens_and_ids_equal_the_library(texts):
    content = vocabulary("byte_bpe_multi_50k.tiktoken")
    codec = bpe_queue.Codec(bpe_queue.load_ranks(content))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe_queue.load_ranks(content), special_tokens={})
    for some in chunks(pa.array(texts), 4000):
        mine = texts[some.first_row : some.first_row + len(some)]
        starts = split(some)
        raw = some.data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts, [*starts[1:], len(raw)])]
        assert pieces == [piece for text in mine for piece in regex.findall(PATTERN, text or "")]
        ids, offsets = codec.encoder(some)
        for k, text in enumerate(mine):
            assert ids[offsets[k] : offsets[k + 1]].tolist() == library.encode_ordinary(text or "")
        data, _ = codec.decode(ids)
        assert data.tobytes() == raw


def test_grammar_restores_ids_and_any_part():
    chance = np.random.default_rng(2)
    ids = np.minimum(chance.geometric(0.3, 20_000), 40)
    ids[3000:6000] = 7  # one id repeated
    ends = np.array([0, 1, 1, 2999, 9000, 20_000, 20_000])
    packed = grammar.compress(ids, ends, 50)
    assert len(packed.symbols) < 0.6 * len(ids)
    assert (packed.expand(packed.symbols) == ids).all()
    for k, (low, high) in enumerate(zip([0, *ends], ends)):
        assert (packed.document(k) == ids[low:high]).all()
        assert (packed.document(k, 5, 70) == ids[low:high][5:75]).all()


def test_blocks_give_exact_forward_backward():
    chance = np.random.default_rng(0)
    counts = np.array([1, 31, 32, 33, 64, 200])
    emissions, transitions = chance.normal(0, 2, (counts.sum(), 3)), chance.normal(0, 1, (3, 3))
    found = language_crf.expected_words(emissions, counts, transitions)
    ends = np.cumsum(counts)
    for k, (count, end) in enumerate(zip(counts, ends)):
        exact, _ = language_crf._marginals(emissions[end - count : end][:, None, :], transitions)
        assert np.allclose(exact[:, 0].sum(axis=0), found[k])


def test_unseen_misspelling_scores_like_the_known_word():
    # Invented words; "grumblefax" plays the insult.
    chance = random.Random(1)
    plain = ["".join(chance.choices(["ta", "ro", "mi", "sel", "dun"], k=3)) for _ in range(300)]
    make = lambda bad: " ".join(chance.choices(plain, k=40) + (["grumblefax"] if bad else []) + chance.choices(plain, k=40))
    labels = np.array([k % 2 for k in range(300)])
    model = subword_bag.train(pa.array([make(k) for k in labels]), labels)
    clean, spelt, long = make(0), make(0) + " grumblefaxx", " ".join([make(0)] * 50 + ["grumblefax"])
    scores = model.score(next(chunks(pa.array([clean, spelt, long, "", None]))))
    assert (scores[1:3] > 0.5).all() and (scores[[0, 3, 4]] <= 0.5).all()


# The credentials below are made up for the test.
SECRET = "password=hunter2hunter2"


def test_secrets_are_found_under_nested_encodings():
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    layers = {
        SECRET: 0,
        urllib.parse.quote(SECRET, safe=""): 1,
        "".join(f"\\u{ord(c):04x}" for c in SECRET): 1,
        base64.b64encode(SECRET.encode()).decode(): 1,
        packed: 1,
        urllib.parse.quote(base64.b64encode(packed.encode()).decode(), safe=""): 2,
    }
    for encoded, depth in layers.items():
        text = f"é {encoded} end"
        found = [x for x in find_secrets(text) if x[0] == "assign"]
        assert found and found[0][1] == 2 and found[0][3] >= min(depth, 1)
        assert "hunter2" not in hide(text, found, "*") and hide(text, found, "*").startswith("é *")


def test_every_copy_of_an_encoded_secret_is_found():
    plain = base64.b64encode(SECRET.encode()).decode()
    packed = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    for encoded in (plain, packed, urllib.parse.quote(plain.replace("c", "%63"), safe="")):
        text = f"key: {encoded}; again: {encoded}; and {encoded}."
        assert hide(text, find_secrets(text), "*") == "key: *; again: *; and *."


def test_base64_is_found_across_lines_and_after_other_words():
    chance = random.Random(3)
    filler = " ".join(str(chance.random()) for _ in range(40))
    for data in (f"{filler} {SECRET} {filler}".encode(), gzip.compress(f"{filler} {SECRET}".encode())):
        plain = base64.b64encode(data).decode()
        for width in (10, 64, 75, 76):
            for end in ("\n", "\r\n", "\n    ", "\\n"):
                text = "key: " + end.join(plain[k : k + width] for k in range(0, len(plain), width)) + " ."
                spans = [text[a:b].replace(end, "") for _, a, b, _ in find_secrets(text)]
                found = [base64.b64decode(x) for x in spans if len(x) % 4 == 0]
                assert any(SECRET.encode() in (gzip.decompress(x) if x[:2] == b"\x1f\x8b" else x) for x in found)
    for path in ("com/cb/", "a-", "ab_", "abc+", "abcd/"):
        for data in (SECRET.encode(), gzip.compress(SECRET.encode())):
            text = f"https://x.example/{path}{base64.b64encode(data).decode()} end"
            assert hide(text, find_secrets(text), "*") == f"https://x.example/{path}* end"


def test_compressed_data_is_read_to_its_end():
    filler = b"some words, " * 100_000
    nested = base64.b64encode(gzip.compress(random.Random(4).randbytes(2_000_000) + SECRET.encode()))
    contents = {
        "far on": gzip.compress(b"some words, " * 6_000_000 + SECRET.encode(), 1),
        "across pieces": gzip.compress(b"x" * ((1 << 20) - 5) + b" " + SECRET.encode()),
        "later member": gzip.compress(filler) + gzip.compress(b"more") + gzip.compress(SECRET.encode()),
        "across members": gzip.compress(SECRET[:10].encode()) + gzip.compress(SECRET[10:].encode()),
        "packed twice": zlib.compress(gzip.compress(filler + SECRET.encode())),
        "long run inside": gzip.compress(b"a, " + nested, 1),
    }
    for name, data in contents.items():
        text = f"key: {base64.b64encode(data).decode()} end"
        assert hide(text, find_secrets(text), "*") == "key: * end", name


def test_secrets_of_one_kind_do_not_overlap():
    assert find_secrets("secret=token:abcdefgh") == []  # the short first value takes the second name
    assert find_secrets("TOKEN : 'abcdef' AKIA" + "A" * 16) == [("assign", 0, 15, 0), ("access", 17, 37, 0)]
    assert find_secrets("") == [] and find_secrets("%25" * 40) == []


def test_nested_escapes_are_decoded_to_the_end():
    nested = {
        "password%25252525" + "3Dhunter2hunter2": 5,
        "password\\u005cu005cu005cu003dhunter2hunter2": 4,
        "password%5Cu00253Dhunter2hunter2": 3,  # URL escape, Unicode escape, URL escape
        "password%2%353Dhunter2hunter2": 3,  # an escape whose own digit is escaped
        "password\\u{3d}hunter%32hunter2": 1,
    }
    for text, depth in nested.items():
        assert ("assign", 2, 2 + len(text), depth) in find_secrets(f"é {text} é%%4"), text


def test_long_escape_chains_take_linear_time():
    def seconds(text):
        start = time.perf_counter()
        find_secrets(text)
        return time.perf_counter() - start

    for unit in ("25", "5Cu0025", "41%"):
        short, long = (min(seconds("%" + unit * (size // len(unit))) for _ in range(2)) for size in (100_000, 400_000))
        assert long < 8 * short and long < 10


def test_plain_secrets_equal_single_patterns():
    chance = random.Random(8)
    parts = ["password", "API_KEY", "token", "=", ": ", '"', "'", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "xyz", " ", "\n", "é", "%41", "/"]
    patterns = {
        "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
    }
    least = {"access": 20, "hex": 24}
    for _ in range(500):
        text = "".join(chance.choices(parts, k=chance.randint(1, 25)))
        expected = {
            (kind, *match.span()) for kind, pattern in patterns.items() for match in regex.finditer(pattern, text)
            if (len(match[1]) >= 6 if kind == "assign" else len(match[0]) >= least[kind])
        }
        assert {x[:3] for x in find_secrets(text) if x[3] == 0} == expected


def test_languages_of_new_texts_and_wordless_samples():
    # Invented languages: each has its own syllables.
    chance = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["scht", "ung", "ver"], "cc": ["ção", "ez", "nh"]}
    line = lambda name, size=60: " ".join("".join(chance.choices(syllables[name], k=chance.randint(1, 4))) for _ in range(size))
    names = [*syllables] * 30
    model = language_crf.train(pa.array([line(name) for name in names]), names)
    shares, _ = model.predict(next(chunks(pa.array([*map(line, syllables), line("aa", 90) + " " + line("bb", 10), ""]))))
    assert [model.languages[k] for k in shares[:4].argmax(axis=1)] == ["aa", "bb", "cc", "aa"]
    assert 0.8 < shares[3, 0] < 0.97
    assert language_crf.train(pa.array(["", "!!"]), ["aa", "bb"]).languages == ["aa", "bb"]
