"""Report-ready text for numbers, with ``N/A`` for missing values.

Spark's ``format_string`` rounds half up and prints NULL as ``null``, so every
formatter guards NULL explicitly.  Compare numbers, not strings, where a value
lies exactly halfway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def fmt(c: Column, pattern: str, prefix: str = "", suffix: str = "") -> Column:
    text = F.format_string(pattern, c)
    if prefix or suffix:
        text = F.concat(F.lit(prefix), text, F.lit(suffix))
    return F.when(c.isNull(), F.lit(NA)).otherwise(text)


def money_billions(c: Column) -> Column:
    """Market value as ``$12.3B``."""
    return fmt(c / F.lit(1e9), "%.1f", "$", "B")


def ratio1(c: Column) -> Column:
    return fmt(c, "%.1f")


def ratio2(c: Column) -> Column:
    return fmt(c, "%.2f")


def growth_percent(c: Column) -> Column:
    """Fraction as a percentage with one decimal: 0.123 -> ``12.3%``."""
    return fmt(c * F.lit(100.0), "%.1f", suffix="%")


def percent2(c: Column) -> Column:
    return fmt(c, "%.2f", suffix="%")


def iso_date(c: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text (``N/A`` when missing)."""
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(NA))
