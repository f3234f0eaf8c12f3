"""What requests changed over time: the values objects held, and denied changes that were made later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions.text import norm_text
from nightjar.operators.changes import APPLIED, applied_requests, parameter_changes, requests_in
from nightjar.operators.lookups import largest, references
from nightjar.session import materialize
from nightjar.sources.store import Store, read_store

MANY_VALUED = ("member", "approver", "managementpolicy")


def attribute_value_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Each value that finished requests gave an object's single-valued attributes, with its span of time.

    A deletion sets NULL.  Of several changes at the same time the largest value counts.  A change that
    sets the value that already holds starts no new span.
    """
    store = read_store(spark, store_path)
    applied = materialize(applied_requests(store).where("committed is not null"))
    name = norm_text(F.col("property"))
    deleted = F.coalesce(norm_text(F.col("operation")) == "delete", F.lit(False))
    changes = parameter_changes(store, applied).where(~name.isin(*MANY_VALUED)).select(
        "ObjectKey", name.alias("property"), F.when(~deleted, F.col("value")).alias("value"))
    set_to = changes.join(applied, "ObjectKey").join(references(store, "Target", "ObjectKey", "object_key"), "ObjectKey")
    # NULL is the smallest value, so the largest pair has the counting value and its largest request.
    states = set_to.groupBy("object_key", "property", F.col("committed").alias("valid_from")).agg(
        F.max(F.struct("value", F.col("ObjectKey").alias("request_key"))).alias("state"))
    in_time = Window.partitionBy("object_key", "property").orderBy("valid_from")
    before = F.lag("state").over(in_time)
    spans = states.withColumn("new", before.isNull() | ~before["value"].eqNullSafe(F.col("state.value"))).where("new")
    return spans.select("object_key", "property", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
                        "state.value", "state.request_key")


def denied_then_granted(spark: SparkSession, store_path: str) -> DataFrame:
    """Changes that were denied and later made through another request, and whether the same person asked.

    Changes are equal if target, property, value and operation are, compared without case and trailing
    spaces.  The first granted request created after the denial counts.
    """
    store = read_store(spark, store_path)
    denied, granted = (materialize(requests_in(store, statuses).join(
        largest(store, "value_datetime", attribute, "at"), "ObjectKey")) for statuses, attribute in (
        (["Denied"], "CommittedTime"), (APPLIED, "CreatedTime")))
    change = ["target_key", "property", "value", "operation"]
    text = lambda c: F.coalesce(norm_text(F.col(c)), F.lit("")).alias(c)
    changes = materialize(parameter_changes(store, denied.unionByName(granted).select("ObjectKey").distinct()).select(
        "ObjectKey", *map(text, change[1:])).distinct().join(references(store, "Target", "ObjectKey", "target_key"), "ObjectKey"))
    # Only changes that were denied once can have been granted later.
    refused = changes.join(denied, "ObjectKey")
    allowed = changes.join(granted, "ObjectKey").join(refused.select(change), change, "left_semi")
    row = lambda rows, kind: rows.select(*change, "at", F.col("ObjectKey").alias("key"), F.lit(kind).alias("granted"))
    # Backwards in time, each row sees the granted request that comes next; at equal times it comes first.
    back = Window.partitionBy(*change).orderBy(F.desc("at"), "granted", F.desc("key"))
    so_far = F.last(F.when(F.col("granted"), F.struct("at", "key")), ignorenulls=True)
    following = row(refused, False).unionByName(row(allowed, True)).withColumn(
        "next", so_far.over(back.rowsBetween(Window.unboundedPreceding, -1)))
    both = F.last(F.when(F.col("granted"), F.struct("at", "key", "next")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))
    # A request with both kinds of status is no other request: then the one after it counts.
    found = following.withColumn("found", both).where("not granted").select(
        *change, F.col("key").alias("denied_key"), F.col("at").alias("denied_at"),
        F.when(F.col("found.key") == F.col("key"), F.col("found.next")).otherwise(
            F.struct(F.col("found.at").alias("at"), F.col("found.key").alias("key"))).alias("found")).where("found.key is not null")
    people = references(store, "Creator", "ObjectKey", "person").groupBy("ObjectKey").agg(F.collect_set("person").alias("people"))
    return (found.withColumn("granted_key", F.col("found.key"))
            .join(people.toDF("denied_key", "first"), "denied_key", "left").join(people.toDF("granted_key", "second"), "granted_key", "left")
            .select("denied_key", "target_key", "property", "value", "operation", "denied_at", "granted_key",
                    F.col("found.at").alias("asked_again_at"), F.coalesce(F.arrays_overlap("first", "second"), F.lit(False)).alias("same_requestor")))
