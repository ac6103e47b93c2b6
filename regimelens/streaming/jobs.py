"""Streaming jobs over a folder of tables: run the stream over what has landed and return the store.

Each job streams one table's files, processes everything available
(``availableNow``) through its merge, and returns the stored table.  Stores and
stream checkpoints live in a fresh folder under the cluster's
``spark.checkpoint.dir`` unless ``store`` is given; passing the same ``store``
again resumes from its checkpoint and applies only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimelens.session import new_work_dir
from regimelens.sources.tables import load_table, table_path
from regimelens.streaming.loads import (
    FundamentalsStream,
    ListingReplay,
    MacroReplay,
    PriceStore,
    file_stream,
    run_to_completion,
)


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream a table stored as one file, or as a folder of part files."""
    schema, path = load_table(spark, root, table).schema, spark._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return file_stream(spark, table_path(root, table), "*.parquet", schema)
    return file_stream(spark, root, f"{table}.parquet", schema)


def _run(spark: SparkSession, root: str, table: str, handler, store: str) -> None:
    run_to_completion(_stream(spark, root, table), handler, f"{store}/_checkpoint")


def macro_regimes_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Regime table after streaming every macro download, each replacing rows by date."""
    store = store or new_work_dir(spark, "macro-replay")
    handler = MacroReplay(spark, store)
    _run(spark, root, "macro_series", handler, store)
    return handler.result()


def fundamentals_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored fundamentals after streaming every vendor response."""
    store = store or new_work_dir(spark, "fundamentals-stream")
    handler = FundamentalsStream(spark, store, load_table(spark, root, "stock_metrics"))
    _run(spark, root, "fundamentals_payloads", handler, store)
    return handler.result()


def price_store_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored price history after streaming every price bar."""
    store = store or new_work_dir(spark, "price-store")
    handler = PriceStore(spark, store, load_table(spark, root, "price_batches"))
    _run(spark, root, "price_bars", handler, store)
    return handler.result()


def constituents_replay_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Security dimension after streaming every fetched listing page, oldest first."""
    store = store or new_work_dir(spark, "listing-replay")
    handler = ListingReplay(spark, store, load_table(spark, root, "stocks"))
    _run(spark, root, "index_pages", handler, store)
    return handler.result()
