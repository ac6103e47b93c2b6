"""Queries that prepare a text corpus: (spark, folder of tables) -> DataFrame over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm.fuzzy_lines import deduplicate_lines
from regimelens.llm.language_id import fit_languages, identify_languages
from regimelens.llm.mixture import mix_sources, word_count
from regimelens.llm.near_documents import near_documents
from regimelens.llm.near_vectors import near_vectors
from regimelens.llm.packing import pack_documents
from regimelens.llm.periodic_runs import find_periodic_runs
from regimelens.llm.piece_encoding import encode_pieces
from regimelens.llm.repeated_passages import remove_repeated_passages
from regimelens.llm.token_alignment import align_tokens, link_counts, score_links
from regimelens.llm.token_attribution import section_tokens
from regimelens.llm.toxicity import fit_toxicity, score_toxicity
from regimelens.llm.vector_search import nearest_vectors
from regimelens.session import new_work_dir
from regimelens.sources.tables import load_table


def _remainder(n: int):
    """Fold of a document: the CRC-32 of its doc_id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds."""
    found = remove_repeated_passages(load_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a lexicon learned from four of five folds of the labelled ones."""
    docs = load_table(spark, root, "documents", ["doc_id", "text"])
    labels = load_table(spark, root, "labels", ["doc_id", "toxic"]).where(_remainder(5) != 0)
    scored = score_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of one label whose cosine is 0.93 or more."""
    return near_vectors(load_table(spark, root, "embeddings", ["vec_id", "label", "embedding"]))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents, measured in words, into sequences of four permitted lengths."""
    docs = load_table(spark, root, "documents", ["doc_id", "text"])
    return pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("n_words")))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Keep one line of each group of equal or similar lines in the corpus."""
    return deduplicate_lines(load_table(spark, root, "documents", ["doc_id", "text"]))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return section_tokens(load_table(spark, root, "documents", ["doc_id", "text"]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document from three of four folds of those with a known one."""
    docs = load_table(spark, root, "documents", ["doc_id", "text", "lang"])
    model = fit_languages(docs.where(_remainder(4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest other vectors of every vector whose vec_id is divisible by 100."""
    return nearest_vectors(load_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_documents(load_table(spark, root, "documents", ["doc_id", "text"]))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each document in a mix of 150% of the corpus with sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(load_table(spark, root, "documents", ["doc_id", "source", "text"]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text into pieces and decode it again: number of ids, and digests of the ids and of the decoded text."""
    encoded = encode_pieces(load_table(spark, root, "documents", ["doc_id", "text"]), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = find_periodic_runs(docs)
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    best = F.array_max(F.transform("runs", lambda run: F.struct(run.length, (-run.start).alias("back"), (-run.period).alias("short"))))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.back")).alias("start"),
        F.col("best.length"),
        (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document, and weigh their links by how often the corpus holds them.

    The ends of the groups are written to the work folder, as both the counts and the result need them.
    """
    aligned = align_tokens(load_table(spark, root, "documents", ["doc_id", "text"]))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = f"{new_work_dir(spark, 'alignment')}/links"
    aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").write.parquet(path)
    links = spark.read.parquet(path)
    # Each group ends in one link.
    return score_links(links, link_counts(links)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
