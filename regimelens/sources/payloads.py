"""Vendor fundamentals responses -> dated metrics rows.

A usable response has HTTP status 200 and a payload that parses as a JSON
object (``{}`` included).  The fields are read as text and converted leniently,
so JSON numbers and numeric strings both count while ``null``, ``NaN``,
infinities and other values become NULL.  Only the needed keys are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimelens.functions.numbers import strip_space, to_number

_FIELDS = ("revenueGrowth", "earningsGrowth", "forwardPE", "debtToEbitda", "marketCap", "totalDebt", "ebitda")
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in _FIELDS])


def parsed_payload(payload: Column) -> Column:
    """The payload's fields, or NULL unless the whole text is one JSON object.

    Inside brackets, a second object makes the list longer than one.  A bracket of
    its own would end the list early, with any text after it; as the value of a
    field, such a payload is invalid.
    """
    options = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), options)
    field = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), T.StructType([T.StructField("v", PAYLOAD_SCHEMA)]), options)
    return F.when((F.size(listed) == 1) & field["v"].isNotNull(), F.get(listed, F.lit(0)))


def is_json_object(parsed: Column) -> Column:
    return parsed.isNotNull()


def debt_to_ebitda(reported: Column, debt: Column, ebitda: Column) -> Column:
    """Reported ratio, else total debt / EBITDA when both exist and EBITDA is not 0."""
    return F.coalesce(reported, F.when(ebitda != 0, F.try_divide(debt, ebitda)))


def with_parsed(payloads: DataFrame) -> DataFrame:
    """Adds ``_p`` (parsed payload) and ``usable`` (status 200 and a JSON object)."""
    p = payloads.withColumn("_p", parsed_payload(F.col("payload")))
    return p.withColumn(
        "usable", F.coalesce((F.col("http_status") == 200) & is_json_object(F.col("_p")), F.lit(False))
    )


def metrics_from_parsed(parsed: Column) -> list[Column]:
    """The five metric columns from a parsed payload struct."""
    return [
        to_number(parsed["revenueGrowth"]).alias("revenue_growth"),
        to_number(parsed["earningsGrowth"]).alias("earnings_growth"),
        to_number(parsed["forwardPE"]).alias("forward_pe"),
        debt_to_ebitda(
            to_number(parsed["debtToEbitda"]), to_number(parsed["totalDebt"]), to_number(parsed["ebitda"])
        ).alias("debt_to_ebitda"),
        to_number(parsed["marketCap"]).alias("market_cap"),
    ]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One metrics row per usable response (repeats kept), dated by the requested run day."""
    p = with_parsed(payloads).where("usable")
    return p.select(
        "symbol",
        F.col("requested_on").alias("date"),
        "fetched_at",
        *metrics_from_parsed(F.col("_p")),
    )


def reject_reason(payloads_with_parsed: DataFrame) -> Column:
    status, payload = F.col("http_status"), F.col("payload")
    return (
        F.when(status.isNull() | (status != 200), F.lit("http_status"))
        .when(payload.isNull() | (strip_space(payload) == ""), F.lit("no_payload"))
        .when(~is_json_object(F.col("_p")), F.lit("not_json_object"))
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses that yield no metrics row, each with the first reason that applies."""
    p = with_parsed(payloads)
    return p.select(
        "symbol", "requested_on", "fetched_at", "http_status", reject_reason(p).alias("reason")
    ).where(F.col("reason").isNotNull())


def newest_usable(payloads: DataFrame, keys: tuple[str, ...] = ("symbol", "requested_on")) -> DataFrame:
    """Per key, the usable response with the latest arrival (ties: largest payload text).

    An aggregate with ``max_by`` rather than a window: the winner is combined map
    side, so a symbol retried many times never lands whole in one task.
    """
    p = with_parsed(payloads).where("usable")
    order = F.struct(F.col("fetched_at"), F.col("payload"))
    winner = p.groupBy(*keys).agg(F.max_by(F.struct("fetched_at", "_p"), order).alias("_w"))
    return winner.select(*keys, F.col("_w.fetched_at").alias("fetched_at"), F.col("_w._p").alias("_p"))
