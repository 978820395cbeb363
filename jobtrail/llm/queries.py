"""Corpus queries: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm import (
    bpe_queue,
    grammar,
    language_crf,
    length_histogram,
    ngram_join,
    pitman_yor,
    scaled_sketch,
    secret_layers,
    subword_bag,
    target_resampling,
    token_alignment,
    url_rules,
    winnowing,
)
from jobtrail.llm.scratch import new_path
from jobtrail.llm.subwords import remainder
from jobtrail.sources.tables import load_table

#: Rules of the URL filter: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; its folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_table(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids as grammar-compressed shards and digest what reads back."""
    path = new_path(spark, "token-ids")
    grammar.write_table(load_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json", tokenizers))
    return grammar.read_digests(spark.read.schema(grammar.TABLE).parquet(path))


def token_length_histogram(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Histogram of encoded document lengths, with the totals of every context limit."""
    lengths = length_histogram.encoded_lengths(load_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))
    return length_histogram.context_totals(lengths)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, in plain sight and under nested encodings."""
    found = secret_layers.scan(load_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("findings", lambda x: x["depth"] == 0)
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_layers.KINDS),
        F.sha2(secret_layers.as_text(plain), 256).alias("base_sha256"),
        secret_layers.as_text(F.col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; one fold in five is never learnt from."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text")
    model = subword_bag.fit(documents, load_table(spark, folder, "labels"), folds=5, held_out=0)
    return subword_bag.score(documents, model).select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fold in three is never learnt from."""
    documents = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_crf.fit(documents, folds=3, held_out=1)
    return language_crf.identify(documents, model, keep=["doc_id"]).select(
        "doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with a many-language vocabulary, decode it, and digest both."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    return bpe_queue.round_trip(load_table(spark, folder, "documents"), ranks)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in every document and flag the contaminated ones."""
    found = winnowing.contamination(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        winnowing.is_contaminated().alias("contaminated"),
    )


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and its half-edited text, and compare the two."""
    return scaled_sketch.half_edited(load_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles are at least 80 percent alike."""
    return ngram_join.similar_groups(load_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load_table(spark, folder, "pages"), rules)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align every document's tokens between a byte-level and a sentencepiece vocabulary."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_alignment.align_documents(load_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers), model)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model; one fold in ten is never learnt from."""
    return pitman_yor.score_documents(load_table(spark, folder, "documents"), folds=10, held_out=0)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark's texts and draw one in twenty."""
    return target_resampling.resample(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
