"""Exact totals for every context limit, from one histogram of encoded lengths.

Documents are counted by their number of tokens. Sums over the longer lengths then say, for
any limit, how many documents it cuts, how many tokens remain if texts are truncated there,
and which share of documents fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.grammar import library_encoder
from jobtrail.llm.scratch import written
from jobtrail.llm.textscan import chunks

#: Lengths in a block. Sums run within blocks and over blocks, so no task sorts all lengths.
BLOCK = 1024


def _lengths(batches: Iterator[pa.RecordBatch], source) -> Iterator[pa.RecordBatch]:
    """How many texts of this task have each length."""
    encoder, counts = library_encoder(source.value), np.zeros(0, dtype=np.int64)
    for batch in batches:
        for texts in chunks(batch.column("text")):
            found = np.bincount(np.diff(encoder(texts)[1]))
            if len(found) > len(counts):
                found, counts = counts, found.astype(np.int64)
            counts[: len(found)] += found
    lengths = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts[lengths])], ["length", "n"])


def encoded_lengths(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """(length, n_documents): how many texts have each number of tokens; null counts as empty.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. No special tokens are added.
    """
    source = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return (
        documents.select(F.col(text).alias("text")).mapInArrow(partial(_lengths, source=source), "length long, n long")
        .groupBy("length").agg(F.sum("n").alias("n_documents"))
    )


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit at each length that occurs.

    Returns (length, n_documents, n_longer, tokens_longer, tokens_truncated, share_fitting):
    documents of this length; documents longer than it and their tokens; all tokens that remain
    if every text is cut to this length; and the share of documents no longer than it. For a
    limit between two lengths, take the lower row and add ``n_longer`` for each further token.
    """
    # Stored first, as it is used twice: texts are encoded once.
    histogram = written(histogram, "lengths").withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("n_documents") * F.col("length")
    blocks = histogram.groupBy("block").agg(F.sum("n_documents").alias("n"), F.sum(tokens).alias("tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    or_zero = lambda value: F.coalesce(value, F.lit(0))
    blocks = blocks.select(
        "block", or_zero(F.sum("n").over(above)).alias("n_above"), or_zero(F.sum("tokens").over(above)).alias("tokens_above"),
        F.sum("n").over(whole).alias("n_all"), F.sum("tokens").over(whole).alias("tokens_all"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.join(blocks, "block").select(
        "length", "n_documents", "n_all", "tokens_all",
        (F.col("n_above") + or_zero(F.sum("n_documents").over(longer))).alias("n_longer"),
        (F.col("tokens_above") + or_zero(F.sum(tokens).over(longer))).alias("tokens_longer"),
    )
    return rows.select(
        "length", "n_documents", "n_longer", "tokens_longer",
        (F.col("tokens_all") - F.col("tokens_longer") + F.col("n_longer") * F.col("length")).alias("tokens_truncated"),
        (1 - F.col("n_longer") / F.col("n_all")).alias("share_fitting"),
    )
