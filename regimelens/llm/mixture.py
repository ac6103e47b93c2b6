"""Mixing sources to target weights by Pareto order sampling.

Everything here is DataFrame expressions, so the work stays in Spark's own
operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
BINS = 1024


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and the controls from tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Words that the mix wants from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, take the ``weights`` in turn and divide ``share`` times all words
    by them.  No target exceeds ``most`` times its source's size; what is above
    goes to the other sources by weight.  Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    level = Window.orderBy((most * F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    rest = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weighted = sizes.withColumn("turn", ((F.row_number().over(order) - 1) % len(weights)).cast("int")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1)
    )
    # The level is the words for one unit of weight once all sources below it are full.
    levels = weighted.withColumn(
        "level",
        (share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / F.sum("weight").over(rest),
    )
    full = most * F.col("source_size") <= F.col("weight") * F.col("level")
    levels = levels.withColumn("common", F.max(F.when(~full, F.col("level"))).over(every))
    return levels.select(
        "source", "source_size", F.when(full, most * F.col("source_size")).otherwise(F.col("weight") * F.col("common")).cast("double").alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
    preference: Column | None = None, seed: int = 10,
) -> DataFrame:
    """Decide how many copies of each document a weighted mix of sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns for each row
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    wanted from its source, see :func:`source_targets`), ``copies`` and
    ``taken`` (copies times size).

    A source whose target is ``c`` times its size gives every document the whole
    part of ``c`` as certain copies.  The fraction left is the chance of one
    more.  Documents are ranked by random odds divided by their inclusion odds,
    and the first ones that fill the words still wanted are taken (Pareto order
    sampling).  ``preference`` multiplies a document's inclusion odds, 1 if
    null.  By default it is the logarithm of the document's words, as fragments of
    a few words teach little.  One document nearest in size to what is then missing or too
    much is added or left out.  The random numbers come from ``seed`` and
    doc_id, so reruns agree.  Null and empty texts have size 0 and are taken for
    whole copies only; null sources are one source.  Rows that repeat a doc_id
    are ranked together.
    """
    given = F.lit(None) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), given.cast("double").alias("prefer"))
    sized = sized.withColumn("prefer", F.coalesce("prefer", F.log2(F.greatest("size", F.lit(1)) + 1))).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))

    # The common inclusion odds of a source do not change the order of its documents, so they are left out of the
    # rank, which is brought back from odds to a number between 0 and 1.
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    odds = chance / (1 - chance) / F.col("prefer")
    ranked = sized.select("*", (odds / (1 + odds)).alias("rank"), F.monotonically_increasing_id().alias("row"))
    ranked = _with(ranked, targets, "source").withColumn("bin", F.floor(F.col("rank") * BINS))
    # A document that would overshoot by more than it fills is passed over.
    fits = F.col("size") / 2 <= F.col("wanted")
    ranked = ranked.withColumn("room", F.when(fits, F.col("size")).otherwise(0))

    # Running words in rank order: over bins, then within each bin, so that no task sorts a whole source.
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = ranked.groupBy("source", "bin").agg(F.sum("room").alias("bin_size"))
    bins = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(upto), F.lit(0))).drop("bin_size")
    within = Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("room").over(within), F.lit(0))
    drawn = _with(ranked, bins, "source", "bin").withColumn("drawn", (before + F.col("size") / 2 <= F.col("wanted")) & (F.col("size") > 0))
    drawn = drawn.drop("before", "bin", "prefer", "room").checkpoint()

    gaps = drawn.groupBy("source").agg((F.max("wanted") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    change = F.when(F.col("drawn"), -F.col("size")).otherwise(F.col("size"))
    left = F.abs(F.col("gap") - change)
    turned = (
        _with(drawn.select("source", "doc_id", "row", "size", "drawn"), gaps, "source")
        .where(left < F.abs("gap"))
        .groupBy("source").agg(F.min_by("row", F.struct(left, "doc_id", "row")).alias("row"))
        .select("row", F.lit(True).alias("turned"))
    )
    copies = F.col("whole") + (F.col("drawn") != F.coalesce("turned", F.lit(False))).cast("long")
    return drawn.join(turned, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _with(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join in which null keys are equal."""
    right = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    return left.join(right, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]).drop(*(f"{k}_" for k in keys))
