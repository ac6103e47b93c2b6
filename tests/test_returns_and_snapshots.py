"""Returns and known fundamentals are worked out by many tasks, in one pass over each symbol's closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from regimelens.plans.prices import price_revisions
from regimelens.plans.screening import METRIC_COLUMNS, classify, known_snapshots


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(n)


def test_snapshots_of_few_rows_use_many_tasks(spark):
    metrics = spark.range(40).select(
        F.concat(F.lit("S"), F.col("id") % 20).alias("symbol"), F.when(F.col("id") < 20, F.lit(day(0))).otherwise(F.lit(day(10))).alias("date"),
        *[F.col("id").cast("double").alias(c) for c in METRIC_COLUMNS],
    )
    members = metrics.select(F.lit("one").alias("market_index"), "symbol").distinct()
    days = spark.createDataFrame([("one", day(n)) for n in (5, 10, 15)], "market_index string, entry_date date")
    found = known_snapshots(metrics, members, days)
    rows = {(r.symbol, r.entry_date): r.forward_pe for r in found.collect()}
    assert rows == {(f"S{i}", day(n)): float(i if n < 10 else i + 20) for i in range(20) for n in (5, 10, 15)}
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_medians_of_few_groups_move_to_the_rows(spark):
    # Made-up ratios: an even count, repeated rows, negative and missing values, a group without any, and one without a name.
    rows = [("a", "A", 10.0, 1.0), ("a", "B", 20.0, 3.0), ("a", "B", 20.0, 3.0), ("a", "C", 30.0, -2.0), ("a", "D", -5.0, None)]
    rows += [("b", "A", None, None), ("b", "B", None, 2.5), (None, "A", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "day string, symbol string, forward_pe double, debt_to_ebitda double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found, expected = classify(df, ["day"], few_groups=True), classify(df, ["day"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() == 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_revisions_shuffle_bars_once(spark):
    day, nan = dt.date(2020, 1, 6), float("nan")
    # Made-up closes: repeated bars of one batch, missing closes, a close of zero, and bars without a symbol.
    bars = [(1, "A", day, 2.0), (1, "A", day, 3.0), (2, "A", day, 2.5), (3, "A", day, nan), (1, "B", day, 1.0), (1, "B", day, 1.0), (2, "B", day, None)]
    bars += [(1, "C", day, 0.0), (2, "C", day, 4.0), (1, None, day, 1.0), (2, None, day, 1.0)]
    found = price_revisions(spark.createDataFrame(bars, "batch_id long, symbol string, bar_date date, close double"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in found.collect()} == {("A", day, 2, 2.0, 3.0, 0.5), ("C", day, 2, 0.0, 4.0, None), (None, day, 2, 1.0, 1.0, 0.0)}
