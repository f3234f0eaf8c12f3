"""Daily request volumes and the approval-latency histogram, computed from the two logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import LATENCY_EDGES, SERVICE_ACCOUNTS
from nightjar.functions.text import norm_in
from nightjar.functions.time import day_range, hour_boundary_diff
from nightjar.schemas import DAILY_TOTALS

BUCKET_COLUMNS = ("Approvals12h", "Approvals12to24h", "Approvals24to48h", "Approvals48hPlus")
BUCKET_LABELS = ("le12", "12to24", "24to48", "gt48")


def filter_days_back(log: DataFrame, ts: str, day: dt.date) -> DataFrame:
    """Rows whose ``ts`` falls on ``day`` (half-open range, so the filter reaches the scan)."""
    return log.where(day_range(F.col(ts), day))


def is_user_request(name: Column, names: Iterable[str] = SERVICE_ACCOUNTS) -> Column:
    """True when the requestor name is present and is none of the service accounts."""
    return name.isNotNull() & ~norm_in(name, names)


def exclude_service_accounts(log: DataFrame, names: Iterable[str] = SERVICE_ACCOUNTS) -> DataFrame:
    """Requests made by people: a requestor name that is not a service account (NULL names drop)."""
    return log.where(is_user_request(F.col("RequestorName"), names))


def join_approvals_requests(approvals_log: DataFrame, requests_log: DataFrame) -> DataFrame:
    """Each logged response paired with the logged request it answers; unlinked responses drop out."""
    req = requests_log.select(
        F.col("ObjectKey").alias("Request"), "RequestTime", "RequestorName"
    )
    return approvals_log.select(
        F.col("ObjectKey").alias("ResponseKey"), "Request", "ApprovalTime", "ApproverName", "Decision"
    ).join(req, "Request", "inner").select(
        "ResponseKey", "Request", "RequestTime", "ApprovalTime", "RequestorName", "ApproverName", "Decision"
    )


def latency_bucket(hours: Column, edges: Iterable[int] = LATENCY_EDGES) -> Column:
    """Bucket label by upper-inclusive edges: le12, 12to24, 24to48, gt48."""
    e = list(edges)
    return (
        F.when(hours <= e[0], F.lit(BUCKET_LABELS[0]))
        .when(hours <= e[1], F.lit(BUCKET_LABELS[1]))
        .when(hours <= e[2], F.lit(BUCKET_LABELS[2]))
        .when(hours.isNotNull(), F.lit(BUCKET_LABELS[3]))
    )


def approval_latency_hours(pairs: DataFrame, edges: Iterable[int] = LATENCY_EDGES) -> DataFrame:
    """``ResponseKey, Request, Hours, Bucket`` for pairs with both times present."""
    hours = hour_boundary_diff(F.col("RequestTime"), F.col("ApprovalTime"))
    return (
        pairs.where(F.col("RequestTime").isNotNull() & F.col("ApprovalTime").isNotNull())
        .select("ResponseKey", "Request", hours.alias("Hours"))
        .withColumn("Bucket", latency_bucket(F.col("Hours"), edges))
    )


def _bucket_counts(hours: Column, edges: Iterable[int]) -> list[Column]:
    e = list(edges)
    conds = [hours <= e[0], (hours > e[0]) & (hours <= e[1]), (hours > e[1]) & (hours <= e[2]), hours > e[2]]
    return [F.count_if(c).alias(name) for c, name in zip(conds, BUCKET_COLUMNS)]


def count_requests(requests_log: DataFrame, day: dt.date, names: Iterable[str] = SERVICE_ACCOUNTS) -> DataFrame:
    """``Date, AllRequests, UserRequests`` for one day, from a single pass over the day's requests."""
    return filter_days_back(requests_log, "RequestTime", day).agg(
        F.count(F.lit(1)).alias("AllRequests"),
        F.count_if(is_user_request(F.col("RequestorName"), names)).alias("UserRequests"),
    ).select(F.lit(day).alias("Date"), "AllRequests", "UserRequests")


def count_approvals(approvals_log: DataFrame, day: dt.date) -> DataFrame:
    """``Date, Approvals``: responses given on the day, linked or not."""
    return filter_days_back(approvals_log, "ApprovalTime", day).agg(F.count(F.lit(1)).alias("Approvals")).select(
        F.lit(day).alias("Date"), "Approvals"
    )


def count_latencies(
    approvals_log: DataFrame, requests_log: DataFrame, day: dt.date, edges: Iterable[int] = LATENCY_EDGES
) -> DataFrame:
    """``Date`` and the four bucket counts of the day's linked responses (one join, one pass)."""
    day_approvals = filter_days_back(approvals_log, "ApprovalTime", day)
    pairs = join_approvals_requests(day_approvals, requests_log).where(F.col("RequestTime").isNotNull())
    hours = hour_boundary_diff(F.col("RequestTime"), F.col("ApprovalTime"))
    return pairs.agg(*_bucket_counts(hours, edges)).select(F.lit(day).alias("Date"), *BUCKET_COLUMNS)


def daily_totals(
    requests_log: DataFrame,
    approvals_log: DataFrame,
    day: dt.date,
    names: Iterable[str] = SERVICE_ACCOUNTS,
    edges: Iterable[int] = LATENCY_EDGES,
) -> DataFrame:
    """One row of the day's seven counters; a quiet day gives zeros.

    The day's requests, its responses and its linked (response, request) pairs are tagged and
    unioned, and one global aggregation counts them all: one pass, no join between the parts.
    """
    day_requests = filter_days_back(requests_log, "RequestTime", day)
    day_approvals = filter_days_back(approvals_log, "ApprovalTime", day)
    pairs = join_approvals_requests(day_approvals, requests_log).where(F.col("RequestTime").isNotNull())
    no_hours = F.lit(None).cast("bigint")
    tagged = (
        day_requests.select(
            F.lit("request").alias("_kind"), is_user_request(F.col("RequestorName"), names).alias("_user"), no_hours.alias("_h")
        )
        .unionByName(day_approvals.select(F.lit("approval").alias("_kind"), F.lit(False).alias("_user"), no_hours.alias("_h")))
        .unionByName(
            pairs.select(
                F.lit("pair").alias("_kind"), F.lit(False).alias("_user"),
                hour_boundary_diff(F.col("RequestTime"), F.col("ApprovalTime")).alias("_h"),
            )
        )
    )
    kind = F.col("_kind")
    hours = F.when(kind == F.lit("pair"), F.col("_h"))
    out = tagged.agg(
        F.count_if(kind == F.lit("request")).alias("AllRequests"),
        F.count_if((kind == F.lit("request")) & F.col("_user")).alias("UserRequests"),
        F.count_if(kind == F.lit("approval")).alias("Approvals"),
        *_bucket_counts(hours, edges),
    )
    return out.select(*[(F.lit(day) if f.name == "Date" else F.col(f.name)).cast(f.dataType).alias(f.name) for f in DAILY_TOTALS.fields])


def _per_day(
    requests_log: DataFrame, approvals_log: DataFrame, names: Iterable[str], edges: Iterable[int]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-day request counts, response counts and latency buckets (days of the responses)."""
    req_days = requests_log.where(F.col("RequestTime").isNotNull()).groupBy(F.to_date("RequestTime").alias("Date")).agg(
        F.count(F.lit(1)).alias("AllRequests"),
        F.count_if(is_user_request(F.col("RequestorName"), names)).alias("UserRequests"),
    )
    timed = approvals_log.where(F.col("ApprovalTime").isNotNull())
    app_days = timed.groupBy(F.to_date("ApprovalTime").alias("Date")).agg(F.count(F.lit(1)).alias("Approvals"))
    req = requests_log.select(F.col("ObjectKey").alias("Request"), "RequestTime").where(F.col("RequestTime").isNotNull())
    pairs = timed.select("Request", "ApprovalTime").join(req, "Request", "inner")
    hours = hour_boundary_diff(F.col("RequestTime"), F.col("ApprovalTime"))
    lat_days = pairs.groupBy(F.to_date("ApprovalTime").alias("Date")).agg(*_bucket_counts(hours, edges))
    return req_days, app_days, lat_days


def _on_calendar(calendar: DataFrame, parts: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    out = calendar
    for p in parts:
        out = out.join(p, "Date", "left")
    return out.select(
        *[
            F.col("Date") if f.name == "Date" else F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name)
            for f in DAILY_TOTALS.fields
        ]
    )


def daily_totals_for_days(
    requests_log: DataFrame,
    approvals_log: DataFrame,
    days: DataFrame,
    names: Iterable[str] = SERVICE_ACCOUNTS,
    edges: Iterable[int] = LATENCY_EDGES,
) -> DataFrame:
    """Totals rows for the dates in ``days`` (column ``Date``), reading only rows of those days."""
    req = requests_log.join(days, F.to_date(requests_log["RequestTime"]) == days["Date"], "left_semi")
    app = approvals_log.join(days, F.to_date(approvals_log["ApprovalTime"]) == days["Date"], "left_semi")
    req_days, app_days, _ = _per_day(req, app, names, edges)
    _, _, lat_days = _per_day(requests_log, app, names, edges)
    return _on_calendar(days.select("Date").distinct(), (req_days, app_days, lat_days))


def daily_totals_range(
    spark: SparkSession,
    requests_log: DataFrame,
    approvals_log: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
    names: Iterable[str] = SERVICE_ACCOUNTS,
    edges: Iterable[int] = LATENCY_EDGES,
) -> DataFrame:
    """Every day from ``first`` to ``last`` in one pass; quiet days give zeros.

    Without bounds, the range spans the smallest to the largest day of any RequestTime or
    ApprovalTime.  Days come from a generated calendar, joined by Date to per-day aggregates,
    which hold one row per day whatever the volume.
    """
    parts = _per_day(requests_log, approvals_log, names, edges)
    req_days, app_days, _ = parts
    if first is None or last is None:
        bounds = req_days.select("Date").unionByName(app_days.select("Date")).agg(
            F.min("Date").alias("first"), F.max("Date").alias("last")
        )
        if first is not None:
            bounds = bounds.withColumn("first", F.lit(first))
        if last is not None:
            bounds = bounds.withColumn("last", F.lit(last))
        calendar = bounds.where(F.col("first").isNotNull()).select(
            F.explode(F.sequence("first", "last")).alias("Date")
        )
    else:
        calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("Date"))
    return _on_calendar(calendar, parts)
