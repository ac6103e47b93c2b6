"""Lenient number parsing and arithmetic helpers on Columns.

Inputs arrive as text (series downloads, vendor payloads) or as doubles that may
hold NaN.  Everything downstream treats a missing value as SQL NULL only, so these
helpers convert at the boundary: NaN, infinities, missing markers such as ``.``
and junk text all become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``trim`` only removes ASCII spaces; tabs, newlines and no-break spaces survive it.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def to_number(c: Column | str) -> Column:
    """Text to double when it reads as a finite decimal number, else NULL."""
    text = strip_space(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values (NULL included) pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def simple_return(start: Column | str, end: Column | str) -> Column:
    """(end - start) / start; NULL when start is 0 or either side is NULL."""
    start, end = _col(start), _col(end)
    return F.try_divide(end - start, start)


def to_trillions(c: Column | str) -> Column:
    """Millions to trillions (balance-sheet totals are reported in millions)."""
    return _col(c) / F.lit(1_000_000.0)
