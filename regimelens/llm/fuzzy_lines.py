"""Fuzzy line deduplication: MinHash over character shingles, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.llm.components import connected_components
from regimelens.session import new_work_dir, written

SHINGLE = 9
THRESHOLD = 0.8
BANDS = 20
ROWS = 4
#: Values that the bands are made of; each is in several bands.
VALUES = 24
#: Runs of a line that are handled in one row.
STRIDE = 16
#: Lines of a bucket that are compared each with each at most; those of larger buckets are compared if they share a rare run.
SMALL_BUCKET = 16
#: Ids that are sent to every task at most, about 64 MB; more are joined by shuffling.
BROADCAST_IDS = 2_000_000
#: Lines that are there several times and whose first place is sent to every task at most; with more, all their copies are hashed.
BROADCAST_REPEATS = 500_000
#: Runs whose frequency is sent to every task at most.
BROADCAST_RUNS = 1_000_000
#: Bytes of places of removed lines that are sent to every task at most; more are joined by shuffling the documents.
BROADCAST_PLACES = 128 << 20


def shingles(lines: DataFrame, width: int = SHINGLE, hashed: Callable[[Column], Column] = F.hash) -> DataFrame:
    """Hashes of the runs of ``width`` characters in each line: the other columns, ``last`` (start of the last run) and ``h``, one row for each run.

    A line shorter than ``width`` is one run.
    """
    # In this encoding a character takes two bytes, so that any run is found without walking through the line.
    units = lines.withColumn("line", F.encode("line", "UTF-16BE"))
    last = F.greatest(F.length("line") / 2 - width, F.lit(0)).cast("int")
    runs = units.withColumn("last", last).withColumn("at", F.explode(F.sequence(F.lit(0), "last")))
    return runs.withColumn("h", hashed(F.expr(f"substring(line, 2 * at + 1, {2 * width})"))).drop("line", "at")


def strides(lines: DataFrame, width: int = SHINGLE) -> tuple[DataFrame, list[Column]]:
    """The runs of :func:`shingles`, ``STRIDE`` of them in a row: the rows, and the columns with the hashes.

    The last run of a line fills up its last row, so only use what repeats do not change.
    """
    units = lines.withColumn("line", F.encode("line", "UTF-16BE"))
    last = F.greatest(F.length("line") - 2 * width, F.lit(0)) + 1
    rows = units.withColumn("last", last).withColumn("at", F.explode(F.sequence(F.lit(1), "last", F.lit(2 * STRIDE))))
    hashes = {f"h{i}": F.hash(F.expr(f"substring(line, least(at + {2 * i}, last), {2 * width})")) for i in range(STRIDE)}
    return rows.withColumns(hashes).drop("line", "last", "at"), [F.col(name) for name in hashes]


def _run_sets(texts: DataFrame, width: int = SHINGLE) -> DataFrame:
    """The different hashes that :func:`shingles` has for each line, as ``id`` and ``runs``; ``texts`` has ``id`` and ``line``."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("line") - 2 * width, F.lit(0)) + 1, F.lit(2))
    # The array of one binds the encoded line to a name: it is encoded once, not for each run.
    runs = F.transform(F.array("line"), lambda line: F.transform(starts, lambda at: F.hash(F.substring(line, at, 2 * width))))
    return texts.withColumn("line", F.encode("line", "UTF-16BE")).select("id", F.array_distinct(F.flatten(runs)).alias("runs"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Jaccard similarity of the runs of each pair ``a``, ``b``, as ``similarity``; ``sets`` is from :func:`_run_sets`."""
    left, right = (sets.select(F.col("id").alias(k), F.col("runs").alias(f"runs_{k}")) for k in ("a", "b"))
    # Looking up what is missing is faster than gathering what is shared.
    common = F.size("runs_a") - F.size(F.array_except("runs_a", "runs_b"))
    held = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("runs_a") + F.size("runs_b")).alias("both"))
    return held.select("a", "b", (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity"))


def _sharing_rare_runs(lines: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Pairs ``a``, ``b`` of lines from different parts, among them all whose similarity reaches ``threshold``.

    ``lines`` has ``id``, ``part`` and ``line``.  If the runs of all lines are put
    in one order, two similar lines share a run near the start of both.  With the
    rarest runs first, a passage that very many lines share comes too late to
    make pairs, unless it makes the lines similar.
    """
    # Any order gives all pairs, so a sample of the lines is enough to tell which runs are common.
    counts = shingles(lines.where("pmod(id, 4) = 0"), hashed=F.xxhash64).groupBy("h").agg(F.count("*").alias("n")).where("n > 1")
    counts = written(counts, f"{folder}/common")
    above = Window.orderBy(F.desc("n"))
    fit = counts.groupBy("n").agg(F.count("*").alias("runs")).withColumn("runs", F.sum("runs").over(above)).where(F.col("runs") <= BROADCAST_RUNS)
    common = counts.where(F.col("n") >= F.lit(fit.agg(F.min("n")).first()[0])).select("h", F.floor(8 * F.log2("n")).alias("n"))
    runs = shingles(lines.repartition("id"), hashed=F.xxhash64).join(F.broadcast(common), "h", "left")
    # One number for each run, with its frequency in the first bits, is sorted much faster than a pair of numbers.
    run = F.shiftleft(F.coalesce("n", F.lit(0)).cast("long"), 54).bitwiseOR(F.shiftrightunsigned("h", 10))
    ordered = runs.groupBy("id", "part").agg(F.sort_array(F.collect_set(run)).alias("runs"))

    # ``rest`` runs from here on have to hold all that the two lines share.
    size, rest, slack = F.col("size"), F.col("rest"), 1e-6
    starts = ordered.withColumn("size", F.size("runs")).withColumn("runs", F.slice("runs", 1, F.floor(size * (1 - threshold) + slack).cast("int") + 1))
    starts = starts.select("id", "part", "size", F.posexplode("runs").alias("at", "h"))
    starts = starts.select("id", "part", "size", (size - F.col("at")).alias("rest"), "h")
    # Most runs are held by one part only and make no pairs: they go before anything is stored.
    holders = Window.partitionBy("h")
    starts = starts.withColumns({"low": F.min("part").over(holders), "high": F.max("part").over(holders)}).where("low < high").drop("low", "high")
    starts = written(starts, f"{folder}/starts")

    # Lines of the part that holds a run most often meet only those of other parts, so that a large part is not joined with itself.
    parts = starts.groupBy("h", "part").agg(F.count("*").alias("n")).groupBy("h").agg(F.max_by("part", "n").alias("main"))
    placed = starts.join(parts, "h").withColumn("free", F.col("part") != F.col("main"))
    share = threshold / (1 + threshold)
    shorter = placed.where(rest >= 2 * share * size - slack).select("h", "free", *(F.col(c).alias(f"{c}_a") for c in ("id", "part", "size", "rest")))
    longer = placed.withColumn("free", F.explode(F.when(F.col("free"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    longer = longer.select("h", "free", *(F.col(c).alias(f"{c}_b") for c in ("id", "part", "size", "rest")))
    met = shorter.join(longer, ["h", "free"]).where("part_a <> part_b and (size_a < size_b or size_a = size_b and id_a < id_b)")
    met = met.where(F.least("rest_a", "rest_b") >= share * (F.col("size_a") + F.col("size_b")) - slack)
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float, path: str) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose similarity reaches ``threshold``; each is compared once."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # A filter right on the comparison would be planned below it and work out the sets once for each mention.
    return written(_compared(pairs, sets), path).where(F.col("similarity") >= threshold).select("a", "b")


def _with_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines whose ``id`` is among the stored ``ids``, each of which is there once."""
    return lines.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id")


def _once(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """One copy of each line; ``firsts`` has ``id`` and ``first``, the place of the first copy, of those that are there several times."""
    if firsts.count() > BROADCAST_REPEATS:
        return lines
    return lines.join(F.broadcast(firsts), "id", "left").where(F.col("first").isNull() | (F.struct("doc_id", "at") == F.col("first"))).drop("first")


def _apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines of the buckets that hold several groups: ``key``, ``held`` (lines of the bucket), ``id`` and ``part``, the group."""
    placed = met.where("held > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("key", "held", "id", F.coalesce("component", "id").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    return placed.join(mixed, "key")


def _sharing_buckets(apart: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of lines from different parts of one bucket; ``apart`` is from :func:`_apart`."""
    left, right = (apart.select("key", F.col("id").alias(k), F.col("part").alias(f"part_{k}")) for k in ("a", "b"))
    return left.join(right, "key").where("a < b and part_a <> part_b").select("a", "b")


def similar_lines(lines: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of different lines that are similar, as ``node`` and ``component``.

    ``lines`` has ``id``, a 64-bit hash of the line, and ``line``; repeats are
    expected.  Lines meet if all ``rows`` values of one of ``bands`` are equal.
    Each line is then compared with the line of its bucket that meets most
    others.  Where this leaves a bucket in several groups, its lines are compared
    each with each, or, in a large bucket, those that share a rare run.  So every similar pair that
    meets ends in one group, also where very many lines share a passage.
    """
    # The value nearest to a constant, bit by bit, is as good a minimum as any, and costs one operation.  The constants
    # take both signs, as else negative values would always win.
    n = max(VALUES, rows * rows)
    constants = [(0x9E3779B9 * (i + 1) + 2**31) % 2**32 - 2**31 for i in range(n)]
    runs, hashes = strides(lines)
    minima = [F.min(F.least(*(h.bitwiseXOR(F.lit(c).cast("int")) for h in hashes))).alias(f"m{i}") for i, c in enumerate(constants)]
    signed = runs.groupBy("id").agg(*minima)
    # Bands share values at distances that are squares, so that hardly two bands have more than one in common.
    keys = [F.xxhash64(F.lit(band), *(f"m{(band * n // bands + i * i) % n}" for i in range(rows))) for band in range(bands)]
    members = signed.select("id", F.explode(F.array(*keys)).alias("key"))
    folder = new_work_dir(lines.sparkSession, "lines")
    # A window keeps the rows where they are, so that all lines move to their buckets only once.
    met = written(members.withColumn("held", F.count("*").over(Window.partitionBy("key"))).where("held > 1"), f"{folder}/met")

    # A line with few changes of its own meets most of those that were made from one text, and is similar to most of them.
    central = written(met.groupBy("id").agg(F.struct(F.sum("held").alias("met"), "id").alias("rank")), f"{folder}/central")
    texts = written(_with_ids(lines, central.select("id")).groupBy("id").agg(F.any_value("line").alias("line")), f"{folder}/texts")
    heads = met.join(central, "id").groupBy("key").agg(F.max("rank").alias("head"))
    pairs = met.join(heads, "key").select(F.col("id").alias("a"), F.col("head.id").alias("b"))
    # The sets take more room than the texts and longer to store than to work out again.
    near = _similar(pairs, _run_sets(texts), threshold, f"{folder}/near")

    apart = written(_apart(met, connected_components(near)), f"{folder}/apart")
    texts = written(texts.join(apart.select("id").distinct(), "id"), f"{folder}/open")
    crowded = apart.where(F.col("held") > SMALL_BUCKET).select("id", "part").distinct()
    rest = _sharing_rare_runs(texts.join(crowded, "id"), threshold, folder)
    rest = rest.union(_sharing_buckets(apart.where(F.col("held") <= SMALL_BUCKET)))
    return connected_components(near.union(_similar(rest, _run_sets(texts), threshold, f"{folder}/rest")))


def deduplicate_lines(docs: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Keep one line of each group of equal or similar lines, over all documents.

    ``docs`` has ``doc_id`` and ``text``.  Returns all its columns with ``text``
    cut, then ``n_lines`` and ``n_removed``, which replace columns of those
    names.  Lines end at a line feed.  Two lines are similar if their sets of
    :func:`shingles` have a Jaccard similarity of ``threshold`` or more; groups
    are connected over similar lines.  The line that stays is the first one of
    the smallest doc_id.

    Blank lines stay.  Null texts stay null, with 0 lines.  Rows without a doc_id
    are left as they are.  Rows that repeat a doc_id must repeat its text, and
    get equal results.
    """
    every = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    every = every.withColumn("id", F.when(F.col("line").rlike(r"\S"), F.xxhash64("line")))
    lines = every.where("id is not null")
    folder, place = new_work_dir(docs.sparkSession, "lines"), F.struct("doc_id", "at")
    placed = written(lines.select("doc_id", "at", "id"), f"{folder}/placed")
    repeats = written(placed.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), f"{folder}/repeats")
    firsts = written(_with_ids(placed, repeats).groupBy("id").agg(F.min(place).alias("first")), f"{folder}/firsts")
    groups = similar_lines(_once(lines, firsts).select("id", "line"), threshold, bands, rows).withColumnRenamed("node", "id")

    # Most lines are there once and like no other: they go before places are compared.
    listed = written(repeats.union(groups.select("id")).distinct(), f"{folder}/listed")
    lines = _with_ids(placed, listed)

    places = lines.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    kept = groups.join(places, "id").groupBy("component").agg(F.min("first").alias("kept"))
    places = places.join(groups.join(kept, "component").select("id", "kept"), "id", "left").withColumn("kept", F.coalesce("kept", "first"))
    repeated = places.where("first <> kept or last <> kept").select("id", "kept")

    gone = lines.join(repeated, "id").where(place != F.col("kept"))
    gone = gone.groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_set("at").alias("gone"))
    gone = written(gone, f"{folder}/gone")
    if (gone.agg(F.sum(F.size("gone") * 4 + 64)).first()[0] or 0) <= BROADCAST_PLACES:
        gone = F.broadcast(gone)

    # The columns of ``docs`` travel as one, so that none clashes with the names used here.
    cut = docs.select(F.struct(*docs.columns).alias("doc")).join(gone, F.col("doc.doc_id") == F.col("gone_from"), "left")
    parts = F.split("doc.text", "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
    # The array of one binds the lines to a name: they are split once, not for each line that stays.
    stays = F.flatten(F.transform(F.array(parts), lambda line: F.transform(staying, lambda at: F.get(line, at))))
    columns = {c: F.col("doc").getField(c) for c in docs.columns if c not in ("n_lines", "n_removed")}
    columns["text"] = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(stays, "\n"))
    return cut.select(
        *(column.alias(name) for name, column in columns.items()),
        F.when(F.col("doc.text").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
