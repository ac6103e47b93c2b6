"""Regime, profile and cohort labels, and the recommendation table.

Regimes and profiles are computed as the codes Q1..Q4 and labelled last, so the
screener and the backtest share one classifier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monetary regime labels: rate level x balance-sheet trend.
REGIME_LABELS = {
    "Q1": "Q1: Low Rate / QE (Aggressive)",
    "Q2": "Q2: High Rate / QE (Selective)",
    "Q3": "Q3: Low Rate / QT (Selective)",
    "Q4": "Q4: High Rate / QT (Defensive)",
}

# Screener profile labels: forward P/E x debt/EBITDA against the universe medians.
PROFILE_LABELS = {
    "Q1": "Q1 Profile (Aggressive)",
    "Q2": "Q2 Profile (Moderate)",
    "Q3": "Q3 Profile (Value)",
    "Q4": "Q4 Profile (Defensive)",
}
UNCLASSIFIED = "Unclassified"

# Backtest cohort labels, one per profile.
COHORT_LABELS = {
    "Q1": "Q1: Aggressive",
    "Q2": "Q2: Moderate",
    "Q3": "Q3: Value",
    "Q4": "Q4: Defensive",
}

# Recommended allocation stance for each regime code.
STANCES = {
    "Q1": "Aggressive (Maximize growth exposure)",
    "Q2": "Selective (Moderate Growth / Moderate Leverage)",
    "Q3": "Selective (High Growth / High Leverage)",
    "Q4": "Defensive (Capital Preservation / Value)",
}

# Display names of the index codes in reports; any other code shows upper-cased.
INDEX_NAMES = {
    "sp500": "S&P 500",
    "nasdaq100": "Nasdaq-100",
    "smi": "Swiss Market Index (SMI)",
    "eurostoxx50": "Euro Stoxx 50",
    "custom": "Custom Ticker List",
}

CODES = ("Q1", "Q2", "Q3", "Q4")


def label_of(code: Column, labels: dict[str, str]) -> Column:
    """Map a Q1..Q4 code column through a label dictionary (NULL stays NULL)."""
    out = F.lit(None).cast("string")
    for k in reversed(CODES):
        out = F.when(code == F.lit(k), F.lit(labels[k])).otherwise(out)
    return out


def regime_code(c: Column) -> Column:
    """Text before the first ':' of a regime label, such as ``Q4``."""
    return F.substring_index(c, ":", 1)


def regime_short(c: Column) -> Column:
    """Regime label without its parenthesised stance: text before `` (``."""
    return F.substring_index(c, " (", 1)


def index_display(c: Column) -> Column:
    """Index code -> display name, else the upper-cased code."""
    pairs = []
    for k, v in INDEX_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.upper(c))


def recommendation(regime: Column) -> tuple[Column, Column]:
    """(target profile, stance) recommended for a regime label.

    Q1 -> aggressive growth; Q2 and Q3 -> selective; anything else defensive.
    """
    target = (
        F.when(regime.contains("Q1"), F.lit(PROFILE_LABELS["Q1"]))
        .when(regime.contains("Q2"), F.lit(PROFILE_LABELS["Q2"]))
        .when(regime.contains("Q3"), F.lit(PROFILE_LABELS["Q3"]))
        .otherwise(F.lit(PROFILE_LABELS["Q4"]))
    )
    stance = (
        F.when(regime.contains("Q1"), F.lit(STANCES["Q1"]))
        .when(regime.contains("Q2"), F.lit(STANCES["Q2"]))
        .when(regime.contains("Q3"), F.lit(STANCES["Q3"]))
        .otherwise(F.lit(STANCES["Q4"]))
    )
    return target, stance
