"""The learned reports on rows built here with a known pattern."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from nightjar.plans.models import fit_and_score, time_split, weekly_anomalies


def test_rejection_model_learns_held_out_pattern(spark):
    rnd = random.Random(5)
    start = dt.datetime(2025, 2, 3)
    data = []
    for i in range(3000):
        op = rnd.choice(["Put", "Create", "Delete"])
        rejected = 1.0 if (op == "Delete") != (rnd.random() < 0.05) else 0.0
        data.append((i, i + 100000, start + dt.timedelta(minutes=30 * i), rejected, op, "Group", 1.0, 9.0, 2.0, 1.0, 1.0))
    schema = (
        "ResponseKey long, Request long, ApprovalTime timestamp_ntz, label double, Operation string, "
        "TargetObjectType string, user_request double, request_hour double, request_weekday double, "
        "parameters double, policies double"
    )
    scored = fit_and_score(time_split(spark.createDataFrame(data, schema)))
    test = scored.where(F.col("split") == "test").withColumn("rejected", F.col("rejected").cast("double"))
    assert test.count() > 400
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="rejected").evaluate(test)
    assert auc > 0.9


def test_weekly_anomalies_match_pandas(spark):
    rnd = random.Random(2)
    first = dt.date(2025, 2, 3)
    data = []
    for i in range(8 * 7):
        day = first + dt.timedelta(days=i)
        base = 100 if day.weekday() < 5 else 20
        data.append((day, base + rnd.randint(-5, 5), base // 2 + rnd.randint(-3, 3)))
    data[17] = (data[17][0], 400, data[17][2])  # a spike made up for the test
    daily = spark.createDataFrame(data, "day date, requests long, approvals long")
    got = {r.day: r.anomaly for r in weekly_anomalies(daily).collect()}

    pdf = pd.DataFrame(data, columns=["day", "requests", "approvals"])
    pdf["weekday"] = pd.to_datetime(pdf["day"]).dt.dayofweek
    flags = pd.Series(False, index=pdf.index)
    for col in ("requests", "approvals"):
        med = pdf.groupby("weekday")[col].transform("median")
        mad = (pdf[col] - med).abs().groupby(pdf["weekday"]).transform("median")
        z = (pdf[col] - med) / (mad * 1.4826).clip(lower=1.0)
        flags |= z.abs() > 3.5
    want = dict(zip(pdf["day"], flags))
    assert got == want
    assert got[data[17][0]]
