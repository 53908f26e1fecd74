"""From raw documents to a training mix: five stages, each over all that the last one kept.

Every stage takes ``(spark, docs, base)`` and returns a DataFrame; ``base`` holds the tables
``benchmark`` and ``labels``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sportframe.llm.decontamination import index_benchmark, mark_contamination
from sportframe.llm.language_id import identify_languages, train_language_model
from sportframe.llm.mixing import mix_sources
from sportframe.llm.queries import document_worth
from sportframe.llm.secrets import find_secrets
from sportframe.llm.shingle_join import near_duplicate_groups
from sportframe.session import cut_lineage

REDACTED = "[secret]"


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is null.

    Null texts and those without a letter have none. If no document with letters names its
    language, there is nothing to recognise languages by and all documents stay as they are.
    """
    if docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).isEmpty():
        return docs
    found = identify_languages(docs, train_language_model(docs))
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return found.where("lang_pred <> 'und' and score >= 0.5").select(*(lang if c == "lang" else c for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest doc_id.

    Texts are near-duplicates from a Jaccard similarity of 0.8 of their five-word sequences.
    """
    keyed = docs.withColumns({"_a": F.xxhash64(*docs.columns), "_b": F.hash(*docs.columns)})
    # The two hashes tell rows apart whose ids are null or repeat.
    groups = near_duplicate_groups(keyed.select(F.struct("_a", "_b").alias("row"), "doc_id", "text"), n=5, threshold=80, carry="row")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    first = groups.where("class is not null").groupBy("class").agg(F.min_by("row", order).alias("row")).select("row._a", "row._b")
    kept = first.union(groups.where("class is null").select("row._a", "row._b"))
    same = Window.partitionBy("_a", "_b").orderBy("_a")
    return keyed.join(kept, ["_a", "_b"], "left_semi").withColumn("_n", F.row_number().over(same)).where("_n = 1").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    index = index_benchmark(spark.read.parquet(f"{base}/benchmark.parquet"))
    return mark_contamination(docs, index).where("not contaminated").select(*docs.columns)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping ones, replaced."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(REDACTED)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), new.alias("out"))

    rest = F.aggregate(spans, begin, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    found = find_secrets(docs.withColumn("_original", F.col("text")))
    found = found.withColumn("text", redacted(F.col("_original"), F.col("spans")))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the mix takes, with the words taken from each, repeats counted."""
    return mix_sources(docs, quality=document_worth(spark, base)).where("taken > 0")


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, base), "pipeline")
    return STAGES[-1][1](spark, docs, base)
