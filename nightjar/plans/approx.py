"""Approximate summaries: distinct requestors per day, latency percentiles and most-targeted objects.

All three are single aggregations with bounded per-group state (HyperLogLog++ registers,
quantile summaries, one counter per key), merged map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import ArchiveConfig
from nightjar.operators.eav import attribute_key, filter_object_type
from nightjar.operators.totals import approval_latency_hours, join_approvals_requests
from nightjar.plans.logs import first_run_logs
from nightjar.sources.store import read_store

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_requestors_daily(spark: SparkSession, store_path: str) -> DataFrame:
    """Distinct creators of requests per day of creation, estimated with HyperLogLog++."""
    store = read_store(spark, store_path)
    requests = filter_object_type(store.objects, (26,)).select("ObjectKey")
    created_key = attribute_key(store, "CreatedTime")
    creator_key = attribute_key(store, "Creator")
    days = (
        store.value_datetime.where((F.col("AttributeKey") == F.lit(created_key)) & F.col("ValueDateTime").isNotNull())
        .join(requests, "ObjectKey", "left_semi")
        .select("ObjectKey", F.to_date("ValueDateTime").alias("day"))
        .distinct()
    )
    creators = (
        store.value_reference.where(F.col("AttributeKey") == F.lit(creator_key))
        .join(requests, "ObjectKey", "left_semi")
        .select("ObjectKey", "ValueReference")
        .distinct()
    )
    events = days.join(creators, "ObjectKey")
    return events.groupBy("day").agg(F.approx_count_distinct("ValueReference", DISTINCT_RSD).alias("requestors"))


def approx_latency_percentiles(spark: SparkSession, store_path: str) -> DataFrame:
    """Median, 90th and 99th percentile of approval latency in hour boundaries, per approval day."""
    store = read_store(spark, store_path)
    req, app = first_run_logs(store, ArchiveConfig())
    pairs = join_approvals_requests(app, req)
    latency = approval_latency_hours(pairs).join(pairs.select("ResponseKey", "ApprovalTime"), "ResponseKey")
    q = F.percentile_approx("Hours", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return latency.groupBy(F.to_date("ApprovalTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "day", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_targets(spark: SparkSession, store_path: str, k: int = 20) -> DataFrame:
    """The ``k`` objects most often targeted by requests, with their counts.

    Counts are combined map-side, so each task ships one counter per distinct target; the
    counts are exact, which meets any approximation bound.
    """
    store = read_store(spark, store_path)
    requests = filter_object_type(store.objects, (26,)).select("ObjectKey")
    target_key = attribute_key(store, "Target")
    targets = store.value_reference.where(F.col("AttributeKey") == F.lit(target_key)).join(
        requests, "ObjectKey", "left_semi"
    )
    counts = targets.groupBy(F.col("ValueReference").alias("Target")).agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col("Target").asc()).limit(k)
