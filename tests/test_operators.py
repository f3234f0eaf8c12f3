"""Skew-safe operators against straightforward versions on rows built here, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from helpers import rows
from nightjar.operators.key_bitmaps import likely_matches
from nightjar.operators.ordering import sequence_within, sessions, top_k_per_group
from nightjar.operators.skew import deal_for, hot_keys, lookup_join


def _facts(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        # A third of the rows share key 4; some keys are NULL, some match nothing.
        key = 4 if i % 3 == 0 else (None if i % 17 == 0 else rnd.randint(1, 60))
        data.append((i, key))
    return spark.createDataFrame(data, "id long, key long")


def test_lookup_join_matches_plain_join(spark):
    facts = _facts(spark)
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(1, 50)], "k long, name string")
    for how in ("inner", "left"):
        got = lookup_join(facts, "key", lookup, "k", how, rows_per_task=20)
        want = facts.join(lookup, facts["key"] == lookup["k"], how).select("id", "key", "name")
        assert rows(got.collect()) == rows(want.collect())


def _events(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 2, 3)
    data = []
    for i in range(1500):
        group = "hot" if i % 2 == 0 else f"g{rnd.randint(1, 40)}"
        ts = None if i % 97 == 0 else base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 6))
        data.append((i, group, ts))
    # Rows at exactly the session gap, and equal times.
    data += [(5000, "edge", base), (5001, "edge", base + dt.timedelta(minutes=30)),
             (5002, "edge", base + dt.timedelta(minutes=61)), (5003, "edge", base + dt.timedelta(minutes=61))]
    return spark.createDataFrame(data, "id long, grp string, ts timestamp_ntz")


def test_sequence_within_matches_window(spark):
    events = _events(spark)
    got = sequence_within(events, "grp", "ts", "id").select("id", "seq", "prev_id", "prev_ts")
    pdf = events.toPandas()
    pdf["_null"] = pdf["ts"].isna()
    pdf = pdf.sort_values(["grp", "_null", "ts", "id"])
    pdf["seq"] = pdf.groupby("grp").cumcount() + 1
    pdf["prev_id"] = pdf.groupby("grp")["id"].shift(1)
    pdf["prev_ts"] = pdf.groupby("grp")["ts"].shift(1)
    want = [
        (r.id, r.seq, None if pd.isna(r.prev_id) else int(r.prev_id), None if pd.isna(r.prev_ts) else r.prev_ts.to_pydatetime())
        for r in pdf.itertuples()
    ]
    assert rows(got.collect()) == rows(want)


def test_sessions_match_brute_force(spark):
    events = _events(spark)
    got = sessions(events, "grp", "ts", 30 * 60)
    pdf = events.toPandas().dropna(subset=["ts"]).sort_values(["grp", "ts"])
    want = []
    for grp, g in pdf.groupby("grp"):
        start = prev = None
        n = 0
        for ts in g["ts"]:
            if prev is not None and (ts - prev) > pd.Timedelta(minutes=30):
                want.append((grp, start.to_pydatetime(), prev.to_pydatetime(), n))
                start, n = None, 0
            start = ts if start is None else start
            prev, n = ts, n + 1
        want.append((grp, start.to_pydatetime(), prev.to_pydatetime(), n))
    assert rows(got.collect()) == rows(want)


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(11)
    data = [(m, f"r{rnd.randint(0, 300)}", rnd.randint(1, 20)) for m in range(3) for _ in range(400)]
    df = spark.createDataFrame(data, "m int, who string, n int").groupBy("m", "who").agg(F.sum("n").alias("n"))
    got = top_k_per_group(df, ["m"], [F.col("n").desc(), F.col("who").asc()], 10, spread="who", buckets=7)
    pdf = df.toPandas().sort_values(["m", "n", "who"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("m").cumcount() + 1
    want = [tuple(r) for r in pdf[pdf["rank"] <= 10][["m", "who", "n", "rank"]].itertuples(index=False)]
    assert rows(got.select("m", "who", "n", "rank").collect()) == rows(want)


def test_lookup_join_spreads_a_hot_key(spark):
    facts = _facts(spark)
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(1, 61)], "k long, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = lookup_join(facts, "key", lookup, "k", "inner", rows_per_task=20)
        tasks = joined.where(F.col("key") == 4).select(F.spark_partition_id().alias("p")).distinct().count()
        plain = facts.join(lookup, facts["key"] == lookup["k"]).where(F.col("key") == 4)
        plain_tasks = plain.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert plain_tasks == 1
    assert tasks >= 4


def test_a_larger_key_gets_more_salts(spark):
    facts = spark.createDataFrame([(1,)] * 100 + [(2,)] * 1000 + [(3,)] * 10 + [(None,)] * 500, "key long")
    assert {(r._hot_key, r._salts) for r in hot_keys(facts, "key", 50).collect()} == {(1, 2), (2, 20)}


def test_a_join_sorts_a_bounded_number_of_rows_in_each_task(spark):
    values = spark.range(20_000).select((F.col("id") % 5000).alias("k"), F.lit("Completed").alias("v"))
    keys = spark.range(5000).select(F.col("id").alias("k"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = values.join(deal_for(values, keys, rows_per_task=500), "k", "left_semi")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(sizes) == 20_000
    assert max(sizes) < 1000


def test_a_lookup_join_sorts_a_bounded_number_of_rows_in_each_task(spark):
    facts = spark.range(20_000).select("id", (F.col("id") % 5000).alias("key"))
    lookup = spark.range(5000).select(F.col("id").alias("k"), F.lit("name").alias("name"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(facts, "key", lookup, "k", sorted_rows_per_task=500)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(sizes) == 20_000
    assert max(sizes) < 1000


def test_rows_without_a_match_are_left_out_before_a_join(spark):
    offered = spark.createDataFrame([(i % 5000, f"GUID-{i % 5000}") for i in range(10_000)] + [(None, None)], "k long, guid string")
    asked = spark.createDataFrame([(i, f"GUID-{i}") for i in range(0, 6000, 100)] * 3 + [(None, None)], "k long, guid string")
    for key in ("k", "guid"):
        kept = [tuple(r) for r in likely_matches(offered, F.col(key), asked, F.col(key)).collect()]
        matching = [(i, f"GUID-{i}") for i in range(0, 5000, 100)] * 2
        assert sorted(r for r in kept if r in matching) == sorted(matching)
        assert len(kept) < 120
    assert likely_matches(offered, F.col("k"), asked.limit(0), F.col("k")).count() == 0
