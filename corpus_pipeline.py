"""Prepares a folder's documents for training a language model, in five stages.

Each stage takes the documents that its predecessor kept and is written as Parquet before the
next one starts. All but the last return the columns of ``documents``:

1. toxic documents go;
2. one document of each group of near duplicates stays, the one with the lowest id;
3. documents that repeat benchmark passages go;
4. secrets in the texts are masked;
5. texts become token ids.

Documents should have unique ids. Those without an id or text pass the filters. Columns of any
other names are carried along unchanged, up to the last stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm import bpe_queue, ngram_join, secret_layers, subword_bag, winnowing
from jobtrail.llm.queries import vocabulary
from jobtrail.llm.scratch import written
from jobtrail.sources.tables import load_table

#: Documents scored at or above this probability are rejected as toxic.
TOXIC = 0.5


#: Documents handed to a Python worker at once. Texts are long, so Spark's default of 10,000 rows
#: would keep several copies of tens of megabytes in every worker.
BATCH_ROWS = 500


def _in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a stage with ``BATCH_ROWS``. The setting stays, as the stage's result is computed later."""

    @wraps(stage)
    def prepared(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, documents, folder)

    return prepared


def _packed(documents: DataFrame) -> DataFrame:
    """The text beside a struct of the other columns, so that no column can clash with a result.

    Each text goes to the Python workers once, which halves what they hold.
    """
    others = [name for name in documents.columns if name != "text"]
    return documents.select(F.struct(*others).alias("row"), "text")


def _unpacked(packed: DataFrame, names: list[str], **fresh: Column) -> DataFrame:
    """The columns of ``names`` again: new ones where given, else from the packed ones."""
    return packed.select(*(fresh[name].alias(name) if name in fresh else F.col("row")[name].alias(name) for name in names))


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not listed. The list is stored first, so its size decides the join."""
    return documents.join(written(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(documents.columns)


@_in_small_batches
def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents that a model learnt from the folder's labels does not find toxic."""
    model = subword_bag.fit(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    scored = subword_bag.score(_packed(documents), model, keep=["row", "text"])
    return _unpacked(scored.where(F.col("score") < TOXIC), documents.columns, text=F.col("text"))


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the lowest id of every group of documents that are at least 80 percent alike."""
    groups = ngram_join.similar_groups(documents)
    return _without(documents, groups.where(F.col("component_id") < F.col("doc_id")))


@_in_small_batches
def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents of which less than a twentieth repeats benchmark passages."""
    found = winnowing.contamination(documents, load_table(spark, folder, "benchmark"))
    return _without(documents, found.where(winnowing.is_contaminated()))


@_in_small_batches
def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts, encoded ones included, and count characters anew."""
    found = secret_layers.scan(_packed(documents))
    return _unpacked(found, documents.columns, text=F.col("hidden_text"), n_chars=F.length("hidden_text").cast("long"))


@_in_small_batches
def encode_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids and their number: (doc_id, n_tokens, ids)."""
    encoded = bpe_queue.encode(documents.select("doc_id", "text"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
