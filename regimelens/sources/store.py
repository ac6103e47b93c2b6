"""Append-only table storage on plain Parquet and CSV folders.

Plain Parquet has no ``MERGE`` and no atomic replace, so stored tables here are
*versioned*: every write goes to a new, uniquely named folder, and a write
counts only once a row naming that folder is appended to the table's commit log
``<path>/_commits``.  Readers take the newest committed version.  Nothing is
ever overwritten or deleted, so

* a job that fails half way leaves an uncommitted folder that no reader sees;
* a retried micro-batch writes a second folder for the same version; the commit
  log keeps the newer attempt, which holds the same rows;
* an older version stays readable for audits and roll-backs.

The commit log holds one tiny row per version; reading its newest entry is the
only thing that reaches the driver.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version long, folder string, seq long"


def _attempt(prefix: str, version: int) -> str:
    return f"{prefix}={version:012d}-{uuid.uuid4().hex[:12]}"


class CommitLog:
    """Versions committed under a folder: (version, folder, seq), append only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"

    def entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def newest(self, before: int | None = None, upto: int | None = None) -> tuple[int, str] | None:
        """(version, folder) of the newest committed version in the range, or None."""
        log = self.entries()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        if upto is not None:
            log = log.where(F.col("version") <= upto)
        row = log.orderBy(F.col("version").desc(), F.col("seq").desc()).select("version", "folder").first()
        return None if row is None else (int(row[0]), row[1])

    def committed(self, upto: int | None = None, after: int | None = None, only: Sequence[int] | None = None) -> list[str]:
        """Folders of every committed version in (``after``, ``upto``] and ``only``, the newest attempt of each.

        A version whose newest attempt has no folder is empty and left out.
        """
        log = self.entries()
        if log is None:
            return []
        if after is not None:
            log = log.where(F.col("version") > after)
        if upto is not None:
            log = log.where(F.col("version") <= upto)
        if only is not None:
            log = log.where(F.col("version").isin(list(only)))
        best = log.groupBy("version").agg(F.max_by("folder", "seq").alias("folder")).where("folder is not null").orderBy("version")
        return [f"{self.path}/{r[0]}" for r in best.select("folder").collect()]

    def append(self, version: int, folder: str) -> None:
        self.append_all({version: folder})

    def append_all(self, folders: dict[int, str | None]) -> None:
        """Commit several versions at once: one file holds them all, so readers see all or none."""
        # Orders attempts of one version: a retry commits after the attempt it repeats.
        seq = time.time_ns()
        rows = self.spark.createDataFrame([(int(version), folder, seq) for version, folder in folders.items()], COMMIT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.log_path)


class VersionedTable:
    """A keyed table stored as whole committed versions (a snapshot per write)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, self.path)

    def latest_version(self, before: int | None = None) -> int | None:
        newest = self.log.newest(before=before)
        return None if newest is None else newest[0]

    def read(self, before: int | None = None, upto: int | None = None) -> DataFrame | None:
        """The newest committed version (strictly before ``before``, at most ``upto``)."""
        newest = self.log.newest(before=before, upto=upto)
        return None if newest is None else self.spark.read.parquet(f"{self.path}/{newest[1]}")

    def write(self, df: DataFrame, version: int | None = None, cluster_by: list[str] | None = None) -> int:
        """Write ``df`` as ``version`` (default: one after the newest) and commit it.

        ``cluster_by`` range-partitions and sorts the rows by those columns, so each
        file covers a narrow key range and Parquet statistics let later scans skip
        files and row groups on those keys; a hot key is spread over several files
        by the later columns.
        """
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        folder = _attempt("v", version)
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        self.log.append(version, folder)
        return version


class AppendLog:
    """Rows appended per epoch (one folder per committed epoch); read back as one table."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.log = CommitLog(spark, self.path)

    def append(self, df: DataFrame, epoch: int) -> None:
        folder = _attempt("e", epoch)
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        self.log.append(epoch, folder)

    def read(self, upto: int | None = None, after: int | None = None) -> DataFrame:
        """Every committed epoch's rows in (``after``, ``upto``] (an empty table when none)."""
        folders = self.log.committed(upto, after)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class BucketedTable:
    """A table in a fixed number of buckets by the hash of ``key``; a write replaces only the buckets it names.

    All files of the other buckets stay as they are.  Rows are sorted by key and
    ``order`` over several files, so that a key with very many rows does not end
    in one file.  ``buckets`` must stay the same for a stored table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key, self.order, self.buckets = key, order, buckets
        self.log = CommitLog(spark, self.path)

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Buckets that hold the keys of ``keys``: at most ``buckets`` numbers."""
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def read(self, only: Sequence[int] | None = None) -> DataFrame | None:
        """The stored rows, of the buckets ``only`` if given; None if the table was never written."""
        if self.log.entries() is None:
            return None
        folders = self.log.committed(only=only)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, df: DataFrame, only: Sequence[int] | None = None) -> None:
        """Store ``df`` in place of the buckets ``only`` (default: all), to which its rows must belong."""
        folder = f"b-{uuid.uuid4().hex[:12]}"
        keys = ["bucket", self.key, self.order]
        rows = df.select("*", self._bucket()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        rows.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.path}/{folder}")
        # Only buckets with rows have files, so their names tell which these are without a scan.
        filled = {int(name.rsplit("/bucket=", 1)[1].split("/")[0]) for name in written.inputFiles()}
        replaced = range(self.buckets) if only is None else only
        self.log.append_all({b: f"{folder}/bucket={b}" if b in filled else None for b in replaced})


class CsvExports:
    """Per-universe CSV outputs with a header; a new export of a universe supersedes
    its earlier one and leaves every other universe's output in place.

    Each export is a committed folder ``<path>/<universe>/v=...``; reading takes the
    newest export of each universe.  White space is preserved, an empty string is
    written as ``""`` and a NULL as an empty field, so both read back as written.
    """

    OPTIONS = {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "nullValue": "",
    }
    # The reader maps a quoted empty field to this marker so that it is not taken
    # for NULL (an unquoted empty field); the marker is turned back into "".
    _EMPTY_MARK = "\ue000"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _log(self, universe: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/universe={universe}")

    def write(self, df: DataFrame, universe: str) -> str:
        log = self._log(universe)
        newest = log.newest()
        version = 0 if newest is None else newest[0] + 1
        folder = _attempt("v", version)
        target = f"{log.path}/{folder}"
        df.write.mode("errorifexists").options(**self.OPTIONS, emptyValue='""').csv(target)
        log.append(version, folder)
        return target

    def read(self, universe: str) -> DataFrame:
        newest = self._log(universe).newest()
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        target = f"{self.path}/universe={universe}/{newest[1]}"
        df = self.spark.read.options(**self.OPTIONS, emptyValue=self._EMPTY_MARK, multiLine="true").schema(self.schema).csv(target)
        return df.select(
            *[
                F.when(F.col(f.name) == F.lit(self._EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if f.dataType.typeName() == "string"
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
