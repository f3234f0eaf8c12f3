"""Learned reports: which approval requests get rejected, and which days break the weekly pattern.

Both are fitted on the archived history with Spark: the rejection model with a distributed
logistic regression, the volume pattern with per-weekday medians and median absolute
deviations over a zero-filled calendar.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import SERVICE_ACCOUNTS, ArchiveConfig
from nightjar.functions.text import norm_text
from nightjar.functions.time import ntz_micros
from nightjar.operators.eav import attribute_key
from nightjar.operators.requests import request_log_rows
from nightjar.operators.totals import is_user_request
from nightjar.plans.logs import approvals_log, first_run_logs, staged_requests
from nightjar.session import materialize
from nightjar.sources.store import Store, read_store

# Known when the request is made; the final status is an outcome of the decision and is left out.
CATEGORICAL = ("Operation", "TargetObjectType")
NUMERIC = ("user_request", "request_hour", "request_weekday", "parameters", "policies")


def rejection_features(store: Store, requests_log: DataFrame, approvals_log: DataFrame) -> DataFrame:
    """One row per decided response with its request's features and ``label`` (1 = rejected)."""
    param_key = attribute_key(store, "RequestParameter")
    policy_key = attribute_key(store, "ManagementPolicy")
    params = store.value_text.where(F.col("AttributeKey") == F.lit(param_key)).groupBy("ObjectKey").agg(
        F.count(F.lit(1)).alias("parameters")
    )
    policies = store.value_reference.where(F.col("AttributeKey") == F.lit(policy_key)).groupBy("ObjectKey").agg(
        F.countDistinct("ValueReference").alias("policies")
    )
    requests = (
        requests_log.join(params, "ObjectKey", "left")
        .join(policies, "ObjectKey", "left")
        .select(
            F.col("ObjectKey").alias("Request"),
            *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
            is_user_request(F.col("RequestorName"), SERVICE_ACCOUNTS).cast("double").alias("user_request"),
            F.coalesce(F.hour("RequestTime"), F.lit(-1)).cast("double").alias("request_hour"),
            F.coalesce(F.dayofweek("RequestTime"), F.lit(0)).cast("double").alias("request_weekday"),
            F.coalesce(F.col("parameters"), F.lit(0)).cast("double").alias("parameters"),
            F.coalesce(F.col("policies"), F.lit(0)).cast("double").alias("policies"),
        )
    )
    decided = approvals_log.where(F.col("Decision").isNotNull() & F.col("ApprovalTime").isNotNull()).select(
        F.col("ObjectKey").alias("ResponseKey"),
        "Request",
        "ApprovalTime",
        (norm_text(F.col("Decision")) == F.lit("rejected")).cast("double").alias("label"),
    )
    return decided.join(requests, "Request", "inner")


def time_split(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Adds ``split``: 'train' for responses before the ``train_share`` quantile of time, else 'test'."""
    cut = features.select(ntz_micros(F.col("ApprovalTime")).alias("_t")).approxQuantile(
        "_t", [train_share], 0.001
    )
    cutoff = cut[0] if cut else 0
    return features.withColumn(
        "split",
        F.when(ntz_micros(F.col("ApprovalTime")) < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")),
    )


def fit_and_score(features: DataFrame) -> DataFrame:
    """Fit on the 'train' rows and score every row: ``score`` is the probability of rejection."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(features.where(F.col("split") == "train"))
    scored = fitted.transform(features)
    return scored.select(
        "ResponseKey", "Request", "ApprovalTime", F.col("label").cast("int").alias("rejected"),
        vector_to_array(F.col("probability"))[1].alias("score"), "split",
    )


def rejection_model(spark: SparkSession, store_path: str) -> DataFrame:
    """Rejection score of every decided response's request, learned from earlier responses."""
    store = read_store(spark, store_path)
    # Open requests are the ones worth scoring, so requests in any status have features.
    requests = request_log_rows(store, staged_requests(store, None), statuses=None)
    # Fitting passes over the features many times.
    features = materialize(rejection_features(store, requests, approvals_log(store)))
    return fit_and_score(time_split(features))


def _daily_counts(requests_log: DataFrame, approvals_log: DataFrame) -> DataFrame:
    req = requests_log.where(F.col("RequestTime").isNotNull()).groupBy(F.to_date("RequestTime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    app = approvals_log.where(F.col("ApprovalTime").isNotNull()).groupBy(F.to_date("ApprovalTime").alias("day")).agg(
        F.count(F.lit(1)).alias("approvals")
    )
    bounds = req.select("day").unionByName(app.select("day")).agg(F.min("day").alias("a"), F.max("day").alias("b"))
    calendar = bounds.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    return calendar.join(req, "day", "left").join(app, "day", "left").select(
        "day",
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.col("approvals"), F.lit(0)).cast("bigint").alias("approvals"),
    )


def weekly_anomalies(daily: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of each day's volumes against its weekday's median and MAD.

    ``daily`` holds ``day, requests, approvals``; a day is flagged when either |z| exceeds
    ``threshold``.  The scale is 1.4826 * MAD (the normal-consistent MAD), floored at 1.
    """
    days = daily.withColumn("weekday", F.dayofweek("day"))
    medians = days.groupBy("weekday").agg(
        F.median("requests").alias("expected_requests"), F.median("approvals").alias("expected_approvals")
    )
    dev = days.join(medians, "weekday").withColumns(
        {
            "_dr": F.abs(F.col("requests") - F.col("expected_requests")),
            "_da": F.abs(F.col("approvals") - F.col("expected_approvals")),
        }
    )
    mads = dev.groupBy("weekday").agg(F.median("_dr").alias("_mr"), F.median("_da").alias("_ma"))
    scored = dev.join(mads, "weekday").withColumns(
        {
            "requests_z": (F.col("requests") - F.col("expected_requests")) / F.greatest(F.col("_mr") * 1.4826, F.lit(1.0)),
            "approvals_z": (F.col("approvals") - F.col("expected_approvals")) / F.greatest(F.col("_ma") * 1.4826, F.lit(1.0)),
        }
    )
    return scored.select(
        "day", "weekday", "requests", "expected_requests", "requests_z", "approvals", "expected_approvals", "approvals_z",
        ((F.abs("requests_z") > threshold) | (F.abs("approvals_z") > threshold)).alias("anomaly"),
    )


def volume_anomaly_days(spark: SparkSession, store_path: str, threshold: float = 3.5) -> DataFrame:
    """Days whose archived request or response volume departs from the usual for that weekday."""
    store = read_store(spark, store_path)
    req, app = first_run_logs(store, ArchiveConfig())
    return weekly_anomalies(_daily_counts(req, app), threshold)
