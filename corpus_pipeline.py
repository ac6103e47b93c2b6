"""Prepare a training corpus from raw documents, one written stage after another.

Toxic documents go, repeated lines go, one document of each near-duplicate group
stays, sources are mixed to their target weights, and the result is packed into
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm.fuzzy_lines import deduplicate_lines
from regimelens.llm.mixture import mix_sources, word_count
from regimelens.llm.near_documents import near_documents
from regimelens.llm.packing import pack_documents
from regimelens.llm.toxicity import fit_toxicity, score_toxicity
from regimelens.session import new_work_dir
from regimelens.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; those without a doc_id stay."""
    labels = load_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one line of each group of equal or similar lines; ``n_chars`` follows the text."""
    cut = deduplicate_lines(docs)
    columns = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(columns).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    gone = near_documents(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without a doc_id take part, and equal rows share their copies."""
    # The hash skips nulls, so it also takes which columns are null.
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))
    copies = mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "source", "text")).groupBy(F.col("doc_id").alias("row_key")).agg(F.sum("copies").alias("copies"))
    taken = keyed.dropDuplicates(["row_key"]).join(copies.where("copies > 0"), "row_key")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The plan of training sequences, measured in words."""
    return pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("n_words")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under the checkpoint folder and read by the next stage."""
    docs, folder = load_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
