"""Streaming loads: each micro-batch of raw rows is folded into a stored table.

Every merge is order-free: the winner of a key is decided by a value carried
in the data (download number, arrival time, request time, page time), never by
arrival order, so late and out-of-order rows and restarts all converge on the
result of the batch job over the same rows.

Storage is append-only (:mod:`regimelens.sources.store`).  Tables that grow
with the data (price history, fundamentals) are kept as a log of micro-batches,
for fundamentals with periodic compacted snapshots, and merged when read: a micro-batch writes
only its own rows, never the whole table.  Tables that grow with calendar time
or the number of securities only (regimes, the security dimension) are
rewritten as a new version per micro-batch.

A micro-batch retried after a failure has the same epoch id: it reads the state
committed *before* its epoch and commits a new attempt of its own epoch, which
readers prefer, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimelens.operators.merge import upsert
from regimelens.plans import macro
from regimelens.plans import prices as px
from regimelens.plans.fundamentals import stored_metrics
from regimelens.sources.html_tables import constituent_members
from regimelens.sources.payloads import metrics_from_parsed, parsed_payload, payload_rejects, with_parsed
from regimelens.sources.store import AppendLog, VersionedTable
from regimelens.sources.tables import conform_stocks

COMPACT_EVERY = 8


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_to_completion(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch_df, epoch_id)`` and stop.

    Restarting with the same checkpoint resumes after the last completed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class MacroReplay:
    """Regime table from macro downloads as they land.

    Raw rows are logged per epoch; the downloads touched by a micro-batch are
    relabelled from all their landed rows (a download may arrive in pieces),
    and the regime table is, per date, the row of the newest download that
    produced it.  The macro history grows with calendar time only.
    """

    RAW_SCHEMA = T.StructType(
        [
            T.StructField("vintage_id", T.LongType()),
            T.StructField("series_code", T.StringType()),
            T.StructField("obs_date", T.DateType()),
            T.StructField("value", T.StringType()),
        ]
    )

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.raw = AppendLog(spark, f"{store}/raw", self.RAW_SCHEMA)
        self.per_vintage = VersionedTable(spark, f"{store}/per_vintage")
        self.table = VersionedTable(spark, f"{store}/regimes")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        self.raw.append(batch.select(*self.RAW_SCHEMA.fieldNames()), epoch)
        touched = self.raw.read(upto=epoch, after=epoch - 1).select("vintage_id").distinct()
        rows = self.raw.read(upto=epoch).join(touched, "vintage_id", "left_semi")
        fresh = macro.regimes_per_vintage(rows)
        old = self.per_vintage.read(before=epoch)
        merged = fresh if old is None else old.join(touched, "vintage_id", "left_anti").unionByName(fresh)
        self.per_vintage.write(merged, epoch)
        self.table.write(macro.newest_per_date(self.per_vintage.read()), epoch)

    def result(self) -> DataFrame:
        out = self.table.read()
        if out is None:
            return self.spark.createDataFrame([], "date date, walcl double, fedfunds double, regime string")
        return out.select("date", "walcl", "fedfunds", "regime")


class FundamentalsStream:
    """Stored fundamentals kept current from vendor responses as they arrive.

    Per (symbol, run day) the usable response with the latest arrival wins
    (ties by the larger payload text).  Usable responses are logged per epoch
    and every ``compact_every`` epochs folded into a snapshot of the winners;
    unusable responses go to a quarantine log with their reason.  The stored
    table is the base metrics with every winner upserted.
    """

    USABLE_SCHEMA = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("requested_on", T.DateType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("payload", T.StringType()),
        ]
    )
    REJECT_SCHEMA = "symbol string, requested_on date, fetched_at timestamp_ntz, http_status int, reason string"

    def __init__(self, spark: SparkSession, store: str, base_metrics: DataFrame, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.base = stored_metrics(base_metrics)
        self.usable = AppendLog(spark, f"{store}/usable", self.USABLE_SCHEMA)
        self.snapshots = VersionedTable(spark, f"{store}/winners")
        self.rejects = AppendLog(spark, f"{store}/rejects", self.REJECT_SCHEMA)
        self.compact_every = compact_every

    @staticmethod
    def _winners(rows: DataFrame) -> DataFrame:
        order = F.struct("fetched_at", "payload")
        return rows.groupBy("symbol", "requested_on").agg(
            F.max_by(F.struct("fetched_at", "payload"), order).alias("_w")
        ).select("symbol", "requested_on", "_w.fetched_at", "_w.payload")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        p = with_parsed(batch)
        self.rejects.append(payload_rejects(batch), epoch)
        self.usable.append(p.where("usable").select(*self.USABLE_SCHEMA.fieldNames()), epoch)
        if (epoch + 1) % self.compact_every == 0:
            self.snapshots.write(self.winners(upto=epoch), epoch)

    def winners(self, upto: int | None = None) -> DataFrame:
        snap = self.snapshots.read(upto=upto)
        after = None if snap is None else self.snapshots.latest_version(before=None if upto is None else upto + 1)
        rows = self.usable.read(upto=upto, after=after)
        if snap is not None:
            rows = snap.select(*self.USABLE_SCHEMA.fieldNames()).unionByName(rows)
        return self._winners(rows)

    def result(self) -> DataFrame:
        parsed = self.winners().select(
            "symbol", F.col("requested_on").alias("date"), *metrics_from_parsed(parsed_payload(F.col("payload")))
        )
        return upsert(self.base, parsed, ["symbol", "date"])

    def quarantine(self) -> DataFrame:
        return self.rejects.read()


class PriceStore:
    """Stored price history kept current from price bars as downloads land.

    Each symbol's history belongs to the last non-empty batch (by request time,
    then id) that requested it.  A micro-batch logs the requests of the batches
    it makes non-empty and its clean bars.  Reading picks each symbol's winner by
    ``max_by``, then the winners' bars, one row per (symbol, date) with the
    largest close.

    Bars are committed before the requests that make them count.  A load that
    stops in between leaves bars that nothing refers to, and its retry replaces
    them.
    """

    REQUEST_SCHEMA = "symbol string, batch_id long, requested_at timestamp_ntz"
    BAR_SCHEMA = "symbol string, date date, close double, batch_id long"

    def __init__(self, spark: SparkSession, store: str, batches: DataFrame):
        self.spark = spark
        self.batches = batches
        self.requests = AppendLog(spark, f"{store}/requests", self.REQUEST_SCHEMA)
        self.bars = AppendLog(spark, f"{store}/bars", self.BAR_SCHEMA)

    def __call__(self, bars: DataFrame, epoch: int) -> None:
        clean = px.clean_bars(bars).select("symbol", F.col("bar_date").alias("date"), "close", "batch_id")
        self.bars.append(clean, epoch)
        touched = bars.select("batch_id").distinct()
        req = px.requests(self.batches.join(touched, "batch_id", "left_semi"))
        self.requests.append(req.select("symbol", "batch_id", "requested_at"), epoch)

    def result(self) -> DataFrame:
        order = F.struct("requested_at", "batch_id")
        winners = self.requests.read().groupBy("symbol").agg(F.max_by("batch_id", order).alias("batch_id"))
        kept = self.bars.read().join(winners, ["symbol", "batch_id"], "left_semi")
        return kept.groupBy("symbol", "date").agg(F.max("close").alias("close"))


class ListingReplay:
    """Security dimension kept current from constituent pages as they are fetched.

    Each member row replaces its symbol's row when it is newer (page time, page
    id, row number) than the row stored; stored rows never listed stay.  The
    dimension grows with the number of securities only, so each micro-batch
    writes it as a new version.
    """

    def __init__(self, spark: SparkSession, store: str, stocks: DataFrame):
        self.spark = spark
        self.base = conform_stocks(stocks).withColumn(
            "_order", F.lit(None).cast("struct<fetched_at:timestamp_ntz,page_id:bigint,row_no:int>")
        )
        self.table = VersionedTable(spark, f"{store}/stocks")

    def __call__(self, pages: DataFrame, epoch: int) -> None:
        members = constituent_members(pages).where(F.col("symbol").isNotNull())
        rows = members.select(
            "symbol",
            "name",
            "sector",
            "industry",
            F.col("index_code").alias("market_index"),
            F.struct(
                F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                F.col("page_id").cast("bigint").alias("page_id"),
                "row_no",
            ).alias("_order"),
        )
        old = self.table.read(before=epoch)
        current = self.base if old is None else old
        both = current.unionByName(rows)
        # Stored rows that were never listed carry no order and lose to any listing.
        lowest = F.struct(
            F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
            F.lit(-1).cast("bigint").alias("page_id"),
            F.lit(-1).alias("row_no"),
        )
        best = both.groupBy("symbol").agg(
            F.max_by(F.struct("name", "sector", "industry", "market_index", "_order"), F.coalesce("_order", lowest)).alias("_x")
        )
        merged = best.select("symbol", "_x.name", "_x.sector", "_x.industry", "_x.market_index", "_x._order")
        self.table.write(merged, epoch)

    def result(self) -> DataFrame:
        out = self.table.read()
        base = self.base if out is None else out
        return base.select("symbol", "name", "sector", "industry", "market_index")
