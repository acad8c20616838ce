"""How many tokens a corpus has, and how many are left when texts are cut to any context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.encoding import text_encoder
from restock.llm.storage import stored

#: Lengths are summed in blocks of this many, so that no task holds all distinct lengths.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count of every document: doc_id, n_tokens.  A null or empty text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            lengths = [len(encoder.encode(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Exact histogram of `n_tokens` with the sums that answer every context limit.

    One row per distinct length L, for a context limit of L tokens: `documents` of this
    length, `documents_longer` and `tokens_longer` of those that the limit cuts,
    `tokens_kept` (each document counts at most L), `tokens_cut`, `tokens_total`, and
    `share_whole`, the share of documents that fit, from which quantiles are read.  For a
    limit between two lengths A < B, `tokens_kept` grows by `documents_longer` of A for
    each token above A.  An empty table gives an empty histogram.
    """
    # Stored, since both the blocks and their rows come from it: texts are encoded once.
    counts = stored(lengths.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("documents"))
                    .withColumn("tokens", F.col("length") * F.col("documents"))
                    .withColumn("block", F.floor(F.col("length") / BLOCK)))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_after"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_after"),
                      F.sum("d").over(Window.partitionBy()).alias("d_all"),
                      F.sum("t").over(Window.partitionBy()).alias("t_all")))
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("d_after")
    tokens_longer = F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("t_after")
    return (counts.join(blocks, "block")
            .withColumn("documents_longer", longer).withColumn("tokens_longer", tokens_longer)
            .withColumn("tokens_cut", F.col("tokens_longer") - F.col("documents_longer") * F.col("length"))
            .select("length", "documents", "documents_longer", "tokens_longer",
                    (F.col("t_all") - F.col("tokens_cut")).alias("tokens_kept"), "tokens_cut",
                    F.col("t_all").alias("tokens_total"),
                    (1 - F.col("documents_longer") / F.col("d_all")).alias("share_whole")))
