"""Download files as delivered by data vendors: a date column, then one column of values for each name in the header.

A price download has one adjusted-close column per symbol (symbols such as
``BRK-B`` or ``NESN.SW`` as column names), an economic series has a single one.
Every file has a header of its own.  Values become long rows, ready for
:func:`regimelens.operators.merge.replace_history`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.functions.numbers import nan_to_null, to_number
from regimelens.plans.prices import PRICE_START

# What download files call their date column.
DATE_HEADERS = ("Date", "DATE", "observation_date")

# A comma and the cell after it, in a CSV line.
CELL_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'


def _unquoted(cell: Column) -> Column:
    return F.when(cell.startswith('"'), F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """The cells of one CSV line; quotes around a cell go, and doubled ones in it become single."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), F.lit(1)), _unquoted)


def first_cell(line: Column) -> Column:
    """The first of a line's :func:`csv_cells`, without taking the line apart."""
    return _unquoted(F.regexp_extract(F.concat(F.lit(","), line), CELL_PATTERN, 1))


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Values of all CSV files under ``path``: (the folders' partition columns..., file, name, date, value, number).

    ``value`` is the text as given, ``number`` the finite number that it reads as, else NULL.

    Each file's columns are named by its own header, the line that starts with
    one of :data:`DATE_HEADERS`; files may differ in their columns and their
    order.  A cell that is empty, or missing at the end of a line, is NULL.  Cells
    hold no line breaks.
    """
    lines = spark.read.text(path)
    folders = [c for c in lines.columns if c != "value"]
    lines = lines.select(*folders, F.col("_metadata.file_path").alias("file"), "value")
    headed = first_cell(F.col("value")).isin(*DATE_HEADERS)
    headers = lines.where(headed).select("file", csv_cells(F.col("value")).alias("names"))
    # Lines are taken apart after the join: their cells would take more room in it than their text.
    rows = lines.where(~headed).join(headers, "file").select(*folders, "file", "names", csv_cells(F.col("value")).alias("cells"))
    pairs = F.slice(F.arrays_zip("names", "cells"), 2, F.size("names"))
    long = rows.select(*folders, "file", F.get("cells", F.lit(0)).try_cast("date").alias("date"), F.inline(pairs).alias("name", "value"))
    long = long.where("name is not null").select(*folders, "file", "name", "date", F.nullif("value", F.lit("")).alias("value"))
    return long.withColumn("number", to_number("value"))


def download_status(values: DataFrame, by: list[str], start: dt.date | None = None) -> DataFrame:
    """What each column of each download holds: dates with a number, the first and last of them, and the last number.

    ``values`` is as from :func:`read_downloads`; ``by`` names the columns that tell
    downloads apart.  Dates before ``start`` do not count.  A repeated date keeps
    its largest number.
    """
    counts = F.col("number").isNotNull() & F.col("date").isNotNull()
    if start is not None:
        counts = counts & (F.col("date") >= F.lit(start))
    # A column has no more dates than the calendar, so they are counted in the pass that finds the last number.
    held = values.groupBy(*by, "name").agg(
        F.collect_set(F.when(counts, F.col("date"))).alias("dates"), F.max(F.when(counts, F.struct("date", "number"))).alias("last")
    )
    return held.select(
        *by,
        "name",
        F.size("dates").cast("long").alias("stored"),
        F.array_min("dates").alias("first_date"),
        F.col("last.date").alias("last_date"),
        F.col("last.number").alias("last_value"),
    )


def prices_to_long(wide: DataFrame, date_col: str = "Date", start: dt.date = PRICE_START) -> DataFrame:
    """Melt a date x symbol frame to (symbol, date, close) from ``start``, dropping missing closes."""
    symbols = [c for c in wide.columns if c != date_col]
    if not symbols:
        return wide.sparkSession.createDataFrame([], "symbol string, date date, close double")
    long = wide.where(F.col(f"`{date_col}`") >= F.lit(start)).unpivot(
        [F.col(f"`{date_col}`").alias("date")], [F.col(f"`{s}`").cast("double").alias(s) for s in symbols], "symbol", "close"
    )
    return long.select("symbol", "date", nan_to_null("close").alias("close")).where(F.col("close").isNotNull())


def single_series(download: DataFrame, symbol: str, date_col: str = "Date", close_col: str = "Close") -> DataFrame:
    """A one-symbol download as a wide frame whose only close column is named by its symbol."""
    return download.select(F.col(f"`{date_col}`").alias(date_col), F.col(f"`{close_col}`").alias(symbol))
