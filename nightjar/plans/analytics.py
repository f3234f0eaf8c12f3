"""Reports on the archived history: durations, workloads, volumes, rankings and change trails.

Inputs are the two logs, joined to the store where a report needs more than the logs hold.
With ``archive_root`` a report reads the logs the nightly job wrote; without it, it plans the
logs a first run would write.  Per-group orderings use the chunked operators of
:mod:`nightjar.operators.ordering`, so a requestor or target that holds a large share of the
rows does not end up in a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import SERVICE_ACCOUNTS, ArchiveConfig
from nightjar.functions.text import norm_in, norm_text
from nightjar.functions.time import ntz_literal
from nightjar.operators.eav import attribute_key, display_name_rows, filter_object_type, staged_objects
from nightjar.operators.ordering import sequence_within, sessions, top_k_per_group
from nightjar.operators.totals import approval_latency_hours, is_user_request, join_approvals_requests
from nightjar.plans.logs import FirstRunLogs, request_details
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import Store, read_store


@dataclass(frozen=True)
class ArchivedLogs:
    """A store with the logs that the archive job wrote."""

    store: Store
    requests: DataFrame
    approvals: DataFrame


def _logs(spark: SparkSession, store_path: str, archive_root: str | None = None) -> ArchivedLogs | FirstRunLogs:
    """The store and its two logs: read from ``archive_root`` when given, else planned as a first run."""
    store = read_store(spark, store_path)
    if archive_root is None:
        return FirstRunLogs(store)
    archive = ArchiveTables(spark, archive_root)
    return ArchivedLogs(store, archive.read("requests_log"), archive.read("approvals_log"))


def _latest_time(store: Store, attribute: str, alias: str) -> DataFrame:
    key = attribute_key(store, attribute)
    return store.value_datetime.where(F.col("AttributeKey") == F.lit(key)).groupBy("ObjectKey").agg(
        F.max("ValueDateTime").alias(alias)
    )


def _references(store: Store, attribute: str) -> DataFrame:
    key = attribute_key(store, attribute)
    return store.value_reference.where(F.col("AttributeKey") == F.lit(key)).select("ObjectKey", "ValueReference")


def _largest_names(store: Store) -> DataFrame:
    return display_name_rows(store).groupBy("ObjectKey").agg(F.max("ValueString").alias("_name"))


def _floor_div(micros, unit_micros: int):
    return F.floor(micros / F.lit(unit_micros)).cast("bigint")


def group_membership_snapshot(spark: SparkSession, store_path: str) -> DataFrame:
    """Per group: name, distinct members, member rows and the owner's name.

    A few large shared groups hold most member rows, so member references are aggregated
    before they meet the group list: first per (group, member), spread by both keys, then per
    group with map-side partial counts.  The join then pairs one row per group on each side.
    """
    store = read_store(spark, store_path)
    groups = filter_object_type(store.objects, (15,)).select("ObjectKey")
    names = _largest_names(store)
    pairs = _references(store, "Member").groupBy("ObjectKey", "ValueReference").agg(F.count(F.lit(1)).alias("_n"))
    members = pairs.groupBy("ObjectKey").agg(
        F.count(F.lit(1)).alias("members"), F.sum("_n").alias("member_rows")
    )
    owner = _references(store, "Owner").groupBy("ObjectKey").agg(F.max("ValueReference").alias("_owner"))
    owner_names = owner.join(names.withColumnRenamed("ObjectKey", "_owner"), "_owner", "left").select(
        "ObjectKey", F.col("_name").alias("owner_name")
    )
    return (
        groups.join(names, "ObjectKey", "left")
        .join(members, "ObjectKey", "left")
        .join(owner_names, "ObjectKey", "left")
        .select(
            "ObjectKey",
            F.col("_name").alias("group_name"),
            F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
            F.coalesce(F.col("member_rows"), F.lit(0)).cast("bigint").alias("member_rows"),
            "owner_name",
        )
    )


def request_lifecycle_durations(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Minutes from creation to commit of archived requests, per operation and final status."""
    logs = _logs(spark, store_path, archive_root)
    store, req = logs.store, logs.requests
    created = _latest_time(store, "CreatedTime", "_created")
    committed = _latest_time(store, "CommittedTime", "_committed")
    timed = req.select("ObjectKey", "Operation", "RequestStatus").join(created, "ObjectKey", "left").join(
        committed, "ObjectKey", "left"
    )
    minutes = _floor_div(F.timestamp_diff("MICROSECOND", F.col("_created"), F.col("_committed")), 60_000_000)
    return (
        timed.withColumn("_minutes", minutes)
        .groupBy("Operation", F.lower(F.trim(F.col("RequestStatus"))).alias("status"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("_minutes").alias("committed"),
            F.avg("_minutes").alias("avg_minutes"),
            F.max("_minutes").alias("max_minutes"),
        )
    )


def approval_latency_by_approver(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Per approver: linked responses, rejections and latency in hour boundaries."""
    logs = _logs(spark, store_path, archive_root)
    req, app = logs.requests, logs.approvals
    latency = approval_latency_hours(join_approvals_requests(app, req))
    rows = latency.join(
        app.select(F.col("ObjectKey").alias("ResponseKey"), "Approver", "ApproverName", "Decision"), "ResponseKey"
    )
    return rows.groupBy("Approver").agg(
        F.max("ApproverName").alias("ApproverName"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(norm_text(F.col("Decision")) == F.lit("rejected")).alias("rejected"),
        F.avg("Hours").alias("avg_hours"),
        F.max("Hours").alias("max_hours"),
        F.count_if(F.col("Hours") > 48).alias("over48"),
    )


def approver_workload_daily(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Responses per approver and day, split into approved, rejected and other."""
    app = _logs(spark, store_path, archive_root).approvals
    decision = norm_text(F.col("Decision"))
    approved = F.coalesce(decision == F.lit("approved"), F.lit(False))
    rejected = F.coalesce(decision == F.lit("rejected"), F.lit(False))
    return (
        app.where(F.col("ApprovalTime").isNotNull())
        .groupBy(F.to_date("ApprovalTime").alias("day"), "Approver")
        .agg(
            F.count_if(approved).alias("approved"),
            F.count_if(rejected).alias("rejected"),
            F.count_if(~approved & ~rejected).alias("other"),
            F.count(F.lit(1)).alias("total"),
        )
    )


def request_volume_by_status_daily(
    spark: SparkSession, store_path: str, archive_root: str | None = None, names=SERVICE_ACCOUNTS
) -> DataFrame:
    """Archived requests per day, final status and operation, with the share made by people."""
    req = _logs(spark, store_path, archive_root).requests
    return (
        req.where(F.col("RequestTime").isNotNull())
        .groupBy(
            F.to_date("RequestTime").alias("day"), F.lower(F.trim(F.col("RequestStatus"))).alias("status"), "Operation"
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_user_request(F.col("RequestorName"), names)).alias("user_requests"),
        )
    )


def top_requestors_monthly(
    spark: SparkSession, store_path: str, archive_root: str | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` requestors with the most archived requests in each calendar month."""
    req = _logs(spark, store_path, archive_root).requests
    per_requestor = (
        req.where(F.col("RequestTime").isNotNull() & F.col("Requestor").isNotNull())
        .groupBy(F.trunc(F.to_date("RequestTime"), "month").alias("month"), "Requestor")
        .agg(F.count(F.lit(1)).alias("requests"), F.max("RequestorName").alias("RequestorName"))
    )
    ranked = top_k_per_group(
        per_requestor, ["month"], [F.col("requests").desc(), F.col("Requestor").asc()], k, spread="Requestor"
    )
    return ranked.select("month", F.col("rank").cast("int"), "Requestor", "RequestorName", F.col("requests").cast("bigint"))


def pending_requests_aging(
    spark: SparkSession, store_path: str, as_of: dt.datetime = dt.datetime(2025, 4, 28)
) -> DataFrame:
    """Named requests without a final status, their age in hours at ``as_of`` and their approvals."""
    cfg = ArchiveConfig()
    store = read_store(spark, store_path)
    status_key = attribute_key(store, "RequestStatus")
    statuses = store.value_string.where(F.col("AttributeKey") == F.lit(status_key))
    final = statuses.where(norm_in(F.col("ValueString"), cfg.terminal_statuses)).select("ObjectKey")
    pending = staged_objects(store, (26,)).join(final, "ObjectKey", "left_anti")
    status = statuses.groupBy("ObjectKey").agg(F.max("ValueString").alias("status"))
    created = _latest_time(store, "CreatedTime", "created")
    approvals = filter_object_type(store.objects, (2,)).select("ObjectKey")
    # One row per request before joining: the request side never carries an approval list.
    per_request = (
        _references(store, "Request").join(approvals, "ObjectKey", "left_semi")
        .groupBy(F.col("ValueReference").alias("ObjectKey"))
        .agg(F.countDistinct("ObjectKey").alias("approvals"))
    )
    as_of_ts = ntz_literal(as_of)
    return (
        pending.join(status, "ObjectKey", "left")
        .join(created, "ObjectKey", "left")
        .join(per_request, "ObjectKey", "left")
        .select(
            "ObjectKey",
            "status",
            "created",
            _floor_div(F.timestamp_diff("MICROSECOND", F.col("created"), as_of_ts), 3_600_000_000).alias("age_hours"),
            F.coalesce(F.col("approvals"), F.lit(0)).cast("bigint").alias("approvals"),
        )
    )


def approval_sla_breaches(
    spark: SparkSession, store_path: str, archive_root: str | None = None, limit_hours: int = 48
) -> DataFrame:
    """Archived responses that took more than ``limit_hours`` hour boundaries, with both parties."""
    logs = _logs(spark, store_path, archive_root)
    req, app = logs.requests, logs.approvals
    pairs = join_approvals_requests(app, req)
    latency = approval_latency_hours(pairs).where(F.col("Hours") > limit_hours).select("ResponseKey", "Hours")
    return pairs.join(latency, "ResponseKey").select(
        "ResponseKey", "Request", "RequestorName", "ApproverName", "RequestTime", "ApprovalTime", "Hours", "Decision"
    )


def target_change_history(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Each changed object's archived requests in time order, with the previous one and the gap."""
    req = _logs(spark, store_path, archive_root).requests
    rows = req.where(F.col("Target").isNotNull()).select("ObjectKey", "Target", "TargetName", "RequestTime")
    seq = sequence_within(rows, "Target", "RequestTime", "ObjectKey")
    gap = _floor_div(F.timestamp_diff("MICROSECOND", F.col("prev_RequestTime"), F.col("RequestTime")), 60_000_000)
    return seq.select(
        "ObjectKey", "Target", "TargetName", "RequestTime", "seq",
        F.col("prev_ObjectKey").alias("prev_request"), gap.alias("gap_minutes"),
    )


def member_change_log(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Group-membership changes: who was added or removed, by whom, when and in which request."""
    logs = _logs(spark, store_path, archive_root)
    store, req = logs.store, logs.requests
    all_details = request_details(store) if archive_root is None else ArchiveTables(spark, archive_root).read("request_details")
    details = all_details.where(norm_text(F.col("Property")) == F.lit("member"))
    return details.join(
        req.select("ObjectKey", "RequestTime", "RequestorName", "TargetName", "RequestStatus"), "ObjectKey", "inner"
    ).select(
        "ObjectKey", "RequestTime", "RequestorName", "TargetName", "RequestStatus",
        F.col("Value").alias("member_guid"), F.col("DisplayName").alias("member_name"),
    )


def _policy_pairs(store: Store) -> DataFrame:
    """Distinct (request, policy) pairs from ManagementPolicy references."""
    return _references(store, "ManagementPolicy").select(
        F.col("ObjectKey").alias("_request"), F.col("ValueReference").alias("policy_key")
    ).distinct()


def policy_request_counts(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Per management policy rule: finished requests governed, distinct requestors and denials."""
    logs = _logs(spark, store_path, archive_root)
    store, req = logs.store, logs.requests
    logged = req.select(F.col("ObjectKey").alias("_request"), "Requestor", "RequestStatus")
    pairs = _policy_pairs(store).join(logged, "_request", "inner")
    denied = F.when(norm_text(F.col("RequestStatus")) == F.lit("denied"), F.col("_request"))
    counts = pairs.groupBy("policy_key").agg(
        F.countDistinct("_request").alias("requests"),
        F.countDistinct("Requestor").alias("requestors"),
        F.countDistinct(denied).alias("denied"),
    )
    return counts.join(_largest_names(store).withColumnRenamed("ObjectKey", "policy_key"), "policy_key", "left").select(
        "policy_key", F.col("_name").alias("policy_name"), "requests", "requestors", "denied"
    )


def decision_rates_by_policy(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Per management policy rule: responses to its requests and the share that rejected."""
    logs = _logs(spark, store_path, archive_root)
    store, app = logs.store, logs.approvals
    responses = app.where(F.col("Request").isNotNull()).select(F.col("Request").alias("_request"), "Decision")
    pairs = responses.join(_policy_pairs(store), "_request", "inner")
    return (
        pairs.groupBy("policy_key")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(norm_text(F.col("Decision")) == F.lit("rejected")).alias("rejected"),
        )
        .withColumn("reject_rate", F.col("rejected") / F.col("responses"))
    )


def requestor_sessions(spark: SparkSession, store_path: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of requests per creator separated by more than ``gap_minutes`` of quiet."""
    store = read_store(spark, store_path)
    requests = filter_object_type(store.objects, (26,)).select("ObjectKey")
    creator = _references(store, "Creator").join(requests, "ObjectKey", "left_semi").groupBy("ObjectKey").agg(
        F.max("ValueReference").alias("Creator")
    )
    created = _latest_time(store, "CreatedTime", "_t").join(requests, "ObjectKey", "left_semi")
    events = creator.join(created, "ObjectKey").where(F.col("Creator").isNotNull() & F.col("_t").isNotNull())
    out = sessions(events, "Creator", "_t", gap_minutes * 60)
    return out.select("Creator", "session_start", "session_end", F.col("events").alias("requests"))


def policy_approval_latency(spark: SparkSession, store_path: str, archive_root: str | None = None) -> DataFrame:
    """Per management policy rule: linked responses to its requests by latency bucket.

    Each linked response counts once for every distinct policy rule its request references.
    The join is on the request key (a few rules per request); the count per rule is combined
    map-side, so a rule referenced by almost every request stays cheap.
    """
    logs = _logs(spark, store_path, archive_root)
    store, req, app = logs.store, logs.requests, logs.approvals
    latency = approval_latency_hours(join_approvals_requests(app, req))
    pairs = latency.select(F.col("Request").alias("_request"), "Hours", "Bucket").join(
        _policy_pairs(store), "_request", "inner"
    )
    return pairs.groupBy("policy_key").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("Bucket") == "le12").alias("le12"),
        F.count_if(F.col("Bucket") == "12to24").alias("h12to24"),
        F.count_if(F.col("Bucket") == "24to48").alias("h24to48"),
        F.count_if(F.col("Bucket") == "gt48").alias("gt48"),
        F.avg("Hours").alias("avg_hours"),
    )
