"""Group memberships over time, from today's members and the changes that requests made to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import APPROVAL_RESPONSE_TYPE, APPROVAL_TYPE, GROUP_TYPE
from nightjar.functions.time import ntz_literal
from nightjar.operators.changes import applied_requests, membership_changes
from nightjar.operators.lookups import keys_of_type, largest, references, with_names, with_status
from nightjar.operators.skew import lookup_join
from nightjar.session import materialize
from nightjar.sources.store import Store, read_store

PAIR = ["group_key", "member_key"]


def members_today(store: Store) -> DataFrame:
    """``group_key`` and ``member_key`` of every current membership, dangling members included."""
    return references(store, "Member", *PAIR).join(keys_of_type(store, GROUP_TYPE, "group_key"), "group_key", "left_semi")


def members_as_of(store: Store, as_of: dt.datetime) -> DataFrame:
    """The memberships at a past moment, found by undoing all changes made since.

    The earliest later change of a membership tells how it was before: absent if that change added
    it, present if it deleted it (at equal times the deletion counts).  Without one, today's state holds.
    """
    later = materialize(applied_requests(store).where(F.col("committed") > ntz_literal(as_of)))
    changes = membership_changes(store, later).join(later.withColumnRenamed("ObjectKey", "request_key"), "request_key")
    first = changes.groupBy(*PAIR).agg(F.min(F.struct("committed", "added")).alias("first"))
    today = members_today(store).withColumn("member_now", F.lit(True))
    was_member = F.coalesce(~F.col("first.added"), F.lit(True))
    return today.join(first, PAIR, "full").where(was_member).select(
        *PAIR, F.coalesce("member_now", F.lit(False)).alias("member_now"))


def group_membership_as_of(spark: SparkSession, store_path: str, as_of: dt.datetime = dt.datetime(2025, 3, 15)) -> DataFrame:
    """Who belonged to each group at ``as_of``, with names, and whether they still do."""
    store = read_store(spark, store_path)
    found = materialize(members_as_of(store, as_of))
    named = with_names(with_names(found, store, "group_key", "group_name"), store, "member_key", "member_name")
    return named.select(*PAIR, "group_name", "member_name", "member_now")


def approver_counts(store: Store, requests: DataFrame) -> DataFrame:
    """``request_key`` and the number of people who approved it, for those of ``requests`` that have any."""
    approvals = references(store, "Request", "approval", "request_key").join(requests, "request_key", "left_semi").join(
        keys_of_type(store, APPROVAL_TYPE, "approval"), "approval", "left_semi")
    approved = keys_of_type(store, APPROVAL_RESPONSE_TYPE).join(with_status(store, ["Approved"], "Decision"), "ObjectKey", "left_semi")
    responses = references(store, "Approval", "ObjectKey", "approval").join(approved, "ObjectKey", "left_semi")
    people = references(store, "Creator", "ObjectKey", "person")
    return approvals.join(responses, "approval").join(people, "ObjectKey").groupBy("request_key").agg(
        F.count_distinct("person").alias("approvers"))


def membership_provenance(spark: SparkSession, store_path: str) -> DataFrame:
    """Every current membership with the request that granted it, who asked and how many approved.

    The latest change of the membership decides (at equal times a deletion, then the largest request
    key).  If that is a deletion, or no request ever changed it, its origin is unknown and NULL.
    """
    store = read_store(spark, store_path)
    applied = materialize(applied_requests(store))
    changes = membership_changes(store, applied).join(applied.withColumnRenamed("ObjectKey", "request_key"), "request_key")
    latest = changes.groupBy(*PAIR).agg(F.max(F.struct("committed", (~F.col("added")).alias("deleted"), "request_key")).alias("last"))
    granted = members_today(store).join(latest.where("not last.deleted"), PAIR, "left").select(
        *PAIR, F.col("last.request_key").alias("request_key"), F.col("last.committed").alias("granted_at"))
    granted = materialize(granted)
    requests = granted.select("request_key").where("request_key is not null").distinct()
    creators = largest(store, "value_reference", "Creator", "requestor_key").withColumnRenamed("ObjectKey", "request_key")
    facts = requests.join(creators, "request_key", "left").join(approver_counts(store, requests), "request_key", "left")
    # One request may have added a whole department, so its facts are spread like any hot key.
    found = lookup_join(granted, "request_key", facts.withColumnRenamed("request_key", "_request"), "_request", "left")
    found = materialize(found.withColumn("approvers", F.when(
        F.col("request_key").isNotNull(), F.coalesce("approvers", F.lit(0)).cast("bigint"))))
    for key in ("group", "member", "requestor"):
        found = with_names(found, store, f"{key}_key", f"{key}_name")
    return found.select(*PAIR, "group_name", "member_name", "request_key", "granted_at", "requestor_key", "requestor_name", "approvers")
