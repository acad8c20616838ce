"""Cleaning and packing a corpus: toxicity, near duplicates, repeated passages, mixing, packing.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return
the columns of `docs`.  `run` writes each stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.mixing import mix_sources
from restock.llm.near_duplicates import near_duplicate_groups
from restock.llm.packing import pack_documents
from restock.llm.passages import remove_repeated_passages
from restock.llm.queries import source_domain, tokenizer_file
from restock.llm.storage import stored
from restock.llm.toxicity import toxicity_score, train_toxicity

#: Languages other than English get a quarter more than their natural share.
LANGUAGE_FACTORS = {"lang": {"de": 1.25, "fr": 1.25, "es": 1.25}}


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents but those that score above 0.5 on toxicity, learnt from the labelled ones among them.

    Without any label every text scores 0.5, so all documents stay.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    weights = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity_score(F.col("text"), weights) <= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold; other texts stay as they are."""
    cut, changed = remove_repeated_passages(docs, with_row=True), F.col("n_removed") > 0
    values = {c: F.col("row")[c] for c in docs.columns}
    values["text"] = F.when(changed, F.col("kept_text")).otherwise(values["text"])
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(values["n_chars"]).cast("long")
    return cut.select(*[value.alias(c) for c, value in values.items()])


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and more of the languages that are to weigh more."""
    return mix_sources(docs, source_domain(), LANGUAGE_FACTORS).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: the pieces of the documents with their token ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixture", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
