"""Each operator over its whole table: one function of (spark, data_dir) per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.main_text import extract_main_text
from restock.llm.manifest import folded_root, merkle_proofs, proof_hash, row_hash
from restock.llm.mixing import mix_sources
from restock.llm.near_duplicates import near_duplicate_groups
from restock.llm.packing import pack_documents
from restock.llm.passages import remove_repeated_passages
from restock.llm.quality_rules import quality_verdicts
from restock.llm.ranked_search import ranked_documents
from restock.llm.repeats import remove_repeated_strings
from restock.llm.search import top_k
from restock.llm.sharding import assign_shards, uniform_tree
from restock.llm.token_counts import encoded_lengths, length_histogram
from restock.llm.toxicity import toxicity_score, train_toxicity

SHARDS = 40
#: Sources by domain; all others are "community".
DOMAINS = {"web": ("src0",), "reference": ("src1", "src2", "src3", "src4", "src5"), "news": ("src6", "src7", "src8", "src9")}
#: How much more or less than its natural share each part of the mixture gets.
MIXTURE_FACTORS = {
    "domain": {"web": 0.6, "reference": 1.5, "news": 1.2},
    "lang": {"en": 0.9, "de": 1.2, "fr": 1.2, "es": 1.3},
}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_domain() -> Column:
    column = F.lit("community")
    for domain, sources in DOMAINS.items():
        column = F.when(F.col("source").isin(*sources), domain).otherwise(column)
    return column


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard if there were one more."""
    shards = assign_shards(documents(spark, data_dir), uniform_tree(SHARDS), uniform_tree(SHARDS + 1))
    return shards.withColumn("law", F.lit("key"))


def context_limit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every context limit keeps and cuts, from the exact histogram of lengths."""
    return length_histogram(encoded_lengths(documents(spark, data_dir), tokenizer_file()))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a mixture by domain, language and source, up to three epochs of each."""
    mixture = mix_sources(documents(spark, data_dir), source_domain(), MIXTURE_FACTORS, corpus_share=1.0, max_epochs=3)
    return mixture.select("doc.doc_id", "domain", "lang", "source", "epoch")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one of each group that stays."""
    return near_duplicate_groups(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document earlier ones hold, and a hash of what is left."""
    kept = remove_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_verdicts(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from training."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(True))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    weights = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document stood earlier in the corpus, and a hash of what is left."""
    kept = remove_repeated_strings(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the text of each benchmark item."""
    return ranked_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=50)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash, proof and root of every document, and a drill: a seventh of the rows is tampered with and must be found out."""
    def leaf(n_chars: Column) -> Column:
        return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    rows = documents(spark, data_dir).select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(tampered, leaf(F.col("n_chars") + 1)).alias("tampered_leaf"))
    proofs = merkle_proofs(rows, tree="lang", order="doc_id", leaf="leaf", carried=["tampered_leaf"])
    folded = folded_root(F.coalesce("tampered_leaf", "leaf"), F.col("path"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
