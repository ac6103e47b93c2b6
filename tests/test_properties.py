"""Properties of the generic operators on generated inputs, each against a plain-Python version."""

from __future__ import annotations

import bisect
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regimelens.operators.merge import insert_missing, latest_per_key, replace_history, upsert
from regimelens.operators.stats import exact_median
from regimelens.operators.timeseries import asof_index, asof_join, forward_fill, run_ids, with_lag

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
D0 = dt.date(2020, 1, 1)
days = st.integers(min_value=0, max_value=60).map(lambda k: D0 + dt.timedelta(days=k))


@SETTINGS
@given(
    cal=st.lists(st.tuples(st.sampled_from("ab"), days), min_size=1, max_size=15, unique=True),
    obs=st.lists(st.tuples(st.sampled_from("ab"), days), min_size=1, max_size=15),
)
def test_asof_join_and_index_match_bisect(spark, cal, obs):
    right = spark.createDataFrame(cal, "g string, t date")
    left = spark.createDataFrame([(g, d, i) for i, (g, d) in enumerate(obs)], "g string, d date, i int")
    expected = {}
    for i, (g, d) in enumerate(obs):
        pts = sorted(t for (gg, t) in cal if gg == g)
        k = bisect.bisect_right(pts, d) - 1
        if k >= 0:
            expected[i] = pts[k]
    got = {r.i: r.t for r in asof_join(left, right, "d", "t", by=["g"]).collect()}
    assert got == expected
    until = F.lit(D0 + dt.timedelta(days=60))
    index = asof_index(right, "t", until, by=["g"]).withColumnRenamed("day", "d")
    via_index = {r.i: r.t for r in left.join(index, ["g", "d"]).collect()}
    assert via_index == expected


def test_asof_join_splits_one_large_group(spark):
    """One group is matched by several tasks, with the result of a single scan; gaps, ties and missing times included."""
    left = spark.range(20_000).select(F.lit("a").alias("g"), F.when(F.col("id") % 97 != 0, F.col("id") * 7 % 5_000).alias("t"), "id")
    right = spark.range(300).select(F.lit("a").alias("g"), F.when(F.col("id") > 0, F.col("id") ** 2 % 3_001 + 50).cast("long").alias("at"))
    right = right.distinct()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = asof_join(left, right, "t", "at", by=["g"], how="left")
        tasks = many.select(F.spark_partition_id()).distinct().count()
        found = {r.id: r["at"] for r in many.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 4
    assert found == {r.id: r["at"] for r in asof_join(left, right, "t", "at", by=["g"], how="left", ranges=1).collect()}
    points = sorted(r["at"] for r in right.collect() if r["at"] is not None)
    expected = {r.id: None if r.t is None else ([None] + points)[bisect.bisect_right(points, r.t)] for r in left.collect()}
    assert found == expected


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=20))
def test_forward_fill_lag_and_runs(spark, values):
    rows = [(D0 + dt.timedelta(days=k), None if v is None else float(v)) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "date date, v double")
    filled = [r.v for r in forward_fill(df, ["v"], ["date"]).orderBy("date").collect()]
    last, expect = None, []
    for v in values:
        last = last if v is None else float(v)
        expect.append(last)
    assert filled == expect
    lagged = [r.v_lag for r in with_lag(df, "v", 3, ["date"]).orderBy("date").collect()]
    assert lagged == [None] * min(3, len(values)) + [r[1] for r in rows[:-3]]
    runs = [r.run_id for r in run_ids(df, "v", ["date"]).orderBy("date").collect()]
    n, expect_runs = 0, []
    for k, v in enumerate(values):
        if k == 0 or values[k - 1] != v:
            n += 1
        expect_runs.append(n)
    assert runs == expect_runs


keyed = st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 3), st.integers(0, 9)), max_size=15)


@SETTINGS
@given(target=keyed, updates=keyed)
def test_keyed_merges(spark, target, updates):
    schema = "k string, t int, v int"
    tgt = latest_per_key(spark.createDataFrame(target, schema), ["k"], ["t", "v"])
    upd = latest_per_key(spark.createDataFrame(updates, schema), ["k"], ["t", "v"])
    base = {}
    for k, t, v in target:
        base[k] = max(base.get(k, (t, v)), (t, v))
    new = {}
    for k, t, v in updates:
        new[k] = max(new.get(k, (t, v)), (t, v))
    assert {r.k: (r.t, r.v) for r in tgt.collect()} == base

    merged = upsert(tgt, upd, ["k"])
    assert {r.k: (r.t, r.v) for r in merged.collect()} == {**base, **new}
    assert sorted(map(tuple, upsert(merged, upd, ["k"]).collect())) == sorted(map(tuple, merged.collect()))

    kept = insert_missing(tgt, upd, ["k"])
    assert {r.k: (r.t, r.v) for r in kept.collect()} == {**{k: v for k, v in new.items() if k not in base}, **base}

    requested = spark.createDataFrame([(k,) for k in "ab"], "k string")
    replaced = replace_history(tgt, upd.where(F.col("k").isin("a")), requested, key="k")
    expect = {k: v for k, v in base.items() if k not in "ab"}
    if "a" in new:
        expect["a"] = new["a"]
    assert {r.k: (r.t, r.v) for r in replaced.collect()} == expect


@SETTINGS
@given(parts=st.integers(1, 7))
def test_screen_ignores_input_partitioning(spark, data_dir, parts):
    import os

    from regimelens.plans import screening as sc

    root = os.path.join(data_dir, "odd")
    stocks = spark.read.parquet(os.path.join(root, "stocks.parquet")).repartition(parts)
    metrics = spark.read.parquet(os.path.join(root, "stock_metrics.parquet")).repartition(parts, "date")
    got = sorted(map(tuple, sc.screen_all_indexes(stocks, metrics).select("market_index", "symbol", "profile").collect()))
    base = sc.screen_all_indexes(
        spark.read.parquet(os.path.join(root, "stocks.parquet")), spark.read.parquet(os.path.join(root, "stock_metrics.parquet"))
    )
    assert got == sorted(map(tuple, base.select("market_index", "symbol", "profile").collect()))


def _plain_median(values):
    """The median as Spark's ``median`` computes it: mean of the two middle values as 0.5 * lo + 0.5 * hi."""
    v = sorted(values)
    lo, hi = v[(len(v) - 1) // 2], v[len(v) // 2]
    return lo if lo == hi else 0.5 * lo + 0.5 * hi


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.sampled_from([-2.5, 0.0, 1.0, 1.5, 7.25]), st.floats(-1e6, 1e6))), max_size=40))
def test_exact_median_matches_sorted_middle(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.median, r.n) for r in exact_median(df, "v", ["g"]).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    assert got == {g: (_plain_median(vs) if vs else None, len(vs)) for g, vs in groups.items()}


def test_exact_median_of_a_hot_group(spark):
    # One group holds most rows, with many ties; small groups sit beside it.
    n = 60_000
    hot = spark.range(n).select(F.lit("hot").alias("g"), ((F.col("id") * 7919) % 997 / 4).alias("v"))
    small = spark.range(7).select(F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("g"), (F.col("id") * 1.5).alias("v"))
    got = {r.g: (r.median, r.n) for r in exact_median(hot.unionByName(small), "v", ["g"]).collect()}
    expected = {"hot": (_plain_median([(i * 7919) % 997 / 4 for i in range(n)]), n)}
    for g in range(3):
        vs = [i * 1.5 for i in range(7) if i % 3 == g]
        expected[f"s{g}"] = (_plain_median(vs), len(vs))
    assert got == expected
