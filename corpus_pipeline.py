"""Turn raw documents into token ids for training: judge, deduplicate, decontaminate, encode.

Each stage takes what the one before has kept. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import bpe, decontaminate, line_dedup, ngram_join, quality
from aulamart.session import cut_lineage
from aulamart.sources.tables import table_path


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its id and text, so that no added column can clash with its own."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"), "doc_id", "text")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough, learnt from the labelled ones among them."""
    labels = quality.learning_labels(spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.score_quality(_whole(docs), labels, ["document"]).where(F.col("score") >= quality.ACCEPTED).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that have no word of their own left go."""
    left = line_dedup.remove_repeated_lines(docs, "removed line numbers")
    left = left.where((F.size("removed line numbers") == 0) | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")).drop("removed line numbers")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    found = decontaminate.find_passages(_whole(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), ["document"])
    return found.where("n_hit = 0").select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    vocabulary = bpe.Vocabulary.read()
    encoded = bpe.encode_texts(docs, vocabulary, ["doc_id", "text"])
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return bpe.decode_tokens(encoded, vocabulary).select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens", exact.alias("exact"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
