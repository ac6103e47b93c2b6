"""Raw economic-series downloads -> typed observations.

Each download (a *vintage*) repeats the whole history of a series up to its
download time; :func:`regimelens.sources.downloads.read_downloads` reads its files.
Missing markers (``.``, empty text, ``NaN``) and junk become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.functions.numbers import to_number

BALANCE = "balance_sheet"
RATE = "policy_rate"


def parse_series(raw: DataFrame) -> DataFrame:
    """(vintage_id, series_code, obs_date, value text) -> value as a finite double or NULL.

    One output row per input row; repeated lines are kept.
    """
    return raw.select(
        "vintage_id", "series_code", "obs_date", to_number("value").alias("value")
    )


def newest_vintage(raw: DataFrame) -> DataFrame:
    """Rows of each known series' highest vintage (other series codes are ignored).

    The per-series maximum is a two-row aggregate, broadcast back to the rows.
    """
    known = raw.where(F.col("series_code").isin(BALANCE, RATE))
    # At most one row per known series: a broadcast of proven size.
    newest = known.groupBy("series_code").agg(F.max("vintage_id").alias("vintage_id"))
    return known.join(F.broadcast(newest), ["series_code", "vintage_id"], "left_semi")
