"""Corpus jobs: each reads the tables below a folder and returns one result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sportframe.llm.language_id import identify_languages, train_language_model
from sportframe.llm.decontamination import index_benchmark, mark_contamination
from sportframe.llm.exact_search import top_k
from sportframe.llm.minhash_groups import minhash_groups
from sportframe.llm.mixing import mix_sources
from sportframe.llm.personal_data import find_personal_data, personal_data_digest
from sportframe.llm.quality import score_quality, train_quality
from sportframe.llm.secrets import find_secrets, secret_digest
from sportframe.llm.shingle_join import near_duplicate_groups
from sportframe.llm.toxicity import score_toxicity, train_toxicity
from sportframe.llm.training import fold, labelled_examples


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    part = fold("doc_id", 5)
    model = train_toxicity(docs, labelled_examples(docs.where(part != 0), _table(spark, base, "labels"), "toxic"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(part == 0, F.lit(True)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def run_language_id(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, base, "documents").select("doc_id", "text", "lang")
    part = fold("doc_id", 5)
    model = train_language_model(docs.where(part != 0))
    return identify_languages(docs.select("doc_id", "text"), model, ["doc_id"]).select(
        "doc_id", F.coalesce(part == 0, F.lit(True)).alias("held_out"), "lang_pred", "score"
    )


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-duplicates of every document: 3-word shingles, Jaccard 0.9 or more."""
    return near_duplicate_groups(_table(spark, base, "documents").select("doc_id", "text")).drop("class")


def run_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    part = fold("doc_id", 4)
    model = train_quality(docs, labelled_examples(docs.where(part != 2), _table(spark, base, "labels"), "quality"))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(part == 2, F.lit(True)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def run_exact_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector by integer inner product."""
    return top_k(_table(spark, base, "embeddings").select("vec_id", "embedding"))


def document_worth(spark: SparkSession, base: str) -> DataFrame:
    """Sampling weight of labelled documents: 2 if good, 0.5 if bad."""
    worth = F.when(F.max("quality") == 1, 2.0).when(F.max("quality") == 0, 0.5)
    return _table(spark, base, "labels").where("doc_id is not null").groupBy("doc_id").agg(worth.alias("worth"))


def run_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words to take from each document so that sources meet their target weights.

    Documents that are labelled good are twice as likely to be among the first of a partial
    epoch, those labelled bad half as likely.
    """
    docs = _table(spark, base, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, quality=document_worth(spark, base), keep=["doc_id"])


def run_decontamination(spark: SparkSession, base: str) -> DataFrame:
    """Ten-word passages of benchmark items in every document."""
    index = index_benchmark(_table(spark, base, "benchmark"))
    found = mark_contamination(_table(spark, base, "documents").select("doc_id", "text"), index, ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def run_secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    return secret_digest(find_secrets(_table(spark, base, "documents").select("doc_id", "text")))


def run_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, by kind and position."""
    return personal_data_digest(find_personal_data(_table(spark, base, "documents").select("doc_id", "text")))


def run_minhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicates of every document by b-bit MinHash: 3-word shingles, Jaccard 0.85 or more."""
    return minhash_groups(_table(spark, base, "documents"), n=3, threshold=85)
