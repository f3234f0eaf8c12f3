"""Checks for auditors: the trail of a request, approvals against their own rules, losses before a purge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.config import APPROVAL_RESPONSE_TYPE, APPROVAL_TYPE, REQUEST_TYPE, TERMINAL_STATUSES
from nightjar.operators.changes import requests_in
from nightjar.operators.lookups import keys_of_type, largest, references, with_names, with_status
from nightjar.operators.requests import request_parameters
from nightjar.plans.logs import FirstRunLogs, request_details
from nightjar.session import materialize
from nightjar.sources.store import Store, read_store

# Shared by the statements below: named attributes, and approvals and responses with what they answer.
LINKS = """
WITH d AS (SELECT "Key" AS AttributeKey, Name FROM attribute_defs),
s AS (SELECT ObjectKey, Name, ValueString AS v FROM value_string JOIN d USING (AttributeKey)),
r AS (SELECT DISTINCT ObjectKey, Name, ValueReference AS v FROM value_reference JOIN d USING (AttributeKey)),
t AS (SELECT ObjectKey, Name, max(ValueDateTime) AS v FROM value_datetime JOIN d USING (AttributeKey) GROUP BY ALL),
o AS (SELECT ObjectKey AS k, ObjectTypeKey AS kind FROM objects),
approvals AS (SELECT r.v AS request, r.ObjectKey AS approval FROM r JOIN o a ON a.k = r.ObjectKey AND a.kind = 2
    JOIN o q ON q.k = r.v AND q.kind = 26 WHERE Name = 'Request'),
responses AS (SELECT request, approval, r.ObjectKey AS response FROM approvals JOIN r ON r.v = approval AND Name = 'Approval'
    JOIN o ON k = r.ObjectKey AND kind = 3)
"""

# Every event of every request, numbered in order of time.
AUDIT_TRAIL = LINKS + """,
events AS (
    SELECT k AS request, 0 AS place, 'created' AS event, 'CreatedTime' AS timed, k AS source, NULL AS said FROM o WHERE kind = 26
    UNION ALL SELECT request, 1, 'approval', 'CreatedTime', approval, NULL FROM approvals
    UNION ALL SELECT DISTINCT request, 2, 'response', 'CreatedTime', response, 'Decision' FROM responses
    UNION ALL SELECT k, 3, 'committed', 'CommittedTime', k, 'RequestStatus' FROM o WHERE kind = 26),
told AS (SELECT e.*, t.v AS event_time, CASE WHEN place < 3 THEN (SELECT max(v) FROM r WHERE r.ObjectKey = source AND Name = 'Creator') END AS actor
    FROM events e JOIN t ON t.ObjectKey = source AND t.Name = timed WHERE t.v IS NOT NULL)
SELECT request AS request_key, CAST(row_number() OVER (PARTITION BY request ORDER BY event_time, place, source) AS INT) AS seq, event, event_time,
    source AS source_key, actor AS actor_key, (SELECT max(v) FROM s WHERE s.ObjectKey = actor AND Name = 'DisplayName') AS actor_name,
    (SELECT max(v) FROM s WHERE s.ObjectKey = source AND Name = said) AS outcome
FROM told
"""

# Approvals and responses that break a rule, one rule after the other.
CONTROL_AUDIT = LINKS + """,
creators AS (SELECT ObjectKey AS k, v AS person FROM r WHERE Name = 'Creator'),
asked AS (SELECT ObjectKey AS k, v AS person FROM r WHERE Name = 'Approver')
SELECT request AS request_key, approval AS approval_key, response AS response_key, 'own_request' AS rule FROM responses
WHERE EXISTS (SELECT 1 FROM creators a JOIN creators b USING (person) WHERE a.k = request AND b.k = response)
UNION ALL SELECT request, approval, response, 'not_approver' FROM responses
WHERE EXISTS (SELECT 1 FROM creators WHERE k = response)
  AND NOT EXISTS (SELECT 1 FROM creators c JOIN asked USING (person) WHERE c.k = response AND asked.k = approval)
UNION ALL SELECT request, approval, response, 'expired' FROM responses
JOIN t a ON a.ObjectKey = response AND a.Name = 'CreatedTime' JOIN t b ON b.ObjectKey = approval AND b.Name = 'ExpirationTime' WHERE a.v > b.v
UNION ALL SELECT request, approval, NULL, 'too_few' FROM approvals
WHERE EXISTS (SELECT 1 FROM s WHERE s.ObjectKey = request AND Name = 'RequestStatus' AND lower(rtrim(v, ' ')) = 'completed')
  AND (SELECT count(DISTINCT response) FROM responses x JOIN s ON s.ObjectKey = response AND Name = 'Decision'
       WHERE x.approval = approvals.approval AND lower(rtrim(v, ' ')) = 'approved')
    < (SELECT max(ValueInteger) FROM value_integer JOIN d USING (AttributeKey) WHERE ObjectKey = approval AND Name = 'ApprovalThreshold')
"""


def approvals_of_requests(store: Store) -> DataFrame:
    """``request_key`` and ``approval_key`` of each approval with the requests it belongs to."""
    pairs = references(store, "Request", "approval_key", "request_key")
    return pairs.join(keys_of_type(store, APPROVAL_TYPE, "approval_key"), "approval_key", "left_semi").join(
        keys_of_type(store, REQUEST_TYPE, "request_key"), "request_key", "left_semi").select("request_key", "approval_key")


def responses_to(store: Store, approvals: DataFrame) -> DataFrame:
    """``approvals`` with each response to them in ``response_key``."""
    responses = references(store, "Approval", "response_key", "approval_key").join(
        keys_of_type(store, APPROVAL_RESPONSE_TYPE, "response_key"), "response_key", "left_semi")
    return approvals.join(responses, "approval_key")


def request_audit_trail(spark: SparkSession, store_path: str) -> DataFrame:
    """Creation, approvals, responses and commit of every request in order of time, with their actors.

    Events at the same time keep that order, then go by the object they come from.  Events without
    a time are left out.
    """
    store = read_store(spark, store_path)
    approvals = materialize(approvals_of_requests(store))
    created, committed = (largest(store, "value_datetime", name, "event_time") for name in ("CreatedTime", "CommittedTime"))
    requests = keys_of_type(store, REQUEST_TYPE, "request_key")
    own = requests.withColumn("source_key", F.col("request_key"))

    def events(sources: DataFrame, place: int, event: str, times: DataFrame) -> DataFrame:
        timed = sources.join(times.withColumnRenamed("ObjectKey", "source_key"), "source_key")
        return timed.select("request_key", F.lit(place).alias("place"), F.lit(event).alias("event"), "event_time", "source_key")

    responses = responses_to(store, approvals).select("request_key", F.col("response_key").alias("source_key")).distinct()
    found = (events(own, 0, "created", created)
             .unionByName(events(approvals.withColumnRenamed("approval_key", "source_key"), 1, "approval", created))
             .unionByName(events(responses, 2, "response", created))
             .unionByName(events(own, 3, "committed", committed)))
    facts = largest(store, "value_reference", "Creator", "actor_key")
    for attribute in ("Decision", "RequestStatus"):
        facts = facts.join(largest(store, "value_string", attribute, attribute), "ObjectKey", "full")
    told = found.join(facts.withColumnRenamed("ObjectKey", "source_key"), "source_key", "left").withColumns({
        "actor_key": F.when(F.col("event") != "committed", F.col("actor_key")),
        "outcome": F.when(F.col("event") == "response", F.col("Decision")).when(F.col("event") == "committed", F.col("RequestStatus"))})
    # A request has a bounded number of events, so its trail fits into one task.
    order = Window.partitionBy("request_key").orderBy("event_time", "place", "source_key")
    numbered = materialize(told.withColumn("seq", F.row_number().over(order)))
    return with_names(numbered, store, "actor_key", "actor_name").select(
        "request_key", "seq", "event", "event_time", "source_key", "actor_key", "actor_name", "outcome")


def approval_control_audit(spark: SparkSession, store_path: str) -> DataFrame:
    """Approvals that broke their own rules, one row per response (or approval) and rule.

    ``own_request``: the requestor answered.  ``not_approver``: somebody answered who was not asked.
    ``expired``: the answer came after the deadline.  ``too_few``: the request was completed with
    fewer approvals than its threshold.  Missing times and thresholds break no rule.
    """
    store = read_store(spark, store_path)
    approvals = materialize(approvals_of_requests(store))
    responses = materialize(responses_to(store, approvals))

    def people(attribute: str, key: str, alias: str) -> DataFrame:
        return references(store, attribute, key, "person").groupBy(key).agg(F.collect_set("person").alias(alias))

    def times(attribute: str, key: str, alias: str) -> DataFrame:
        return largest(store, "value_datetime", attribute, alias).withColumnRenamed("ObjectKey", key)

    facts = responses
    for lookup, key in ((people("Creator", "request_key", "askers"), "request_key"), (people("Creator", "response_key", "responders"), "response_key"),
                        (people("Approver", "approval_key", "approvers"), "approval_key"), (times("CreatedTime", "response_key", "given"), "response_key"),
                        (times("ExpirationTime", "approval_key", "expires"), "approval_key")):
        facts = facts.join(lookup, key, "left")
    broken = {"own_request": F.arrays_overlap("askers", "responders"),
              "not_approver": F.col("responders").isNotNull() & ~F.coalesce(F.arrays_overlap("responders", "approvers"), F.lit(False)),
              "expired": F.col("given") > F.col("expires")}
    rules = F.filter(F.array(*(F.when(test, F.lit(rule)) for rule, test in broken.items())), F.isnotnull)
    answered = facts.select("request_key", "approval_key", "response_key", F.explode(rules).alias("rule"))

    approved = responses.select("approval_key", "response_key").distinct().join(
        with_status(store, ["Approved"], "Decision").withColumnRenamed("ObjectKey", "response_key"), "response_key", "left_semi").groupBy(
        "approval_key").agg(F.count("*").alias("approved"))
    needed = largest(store, "value_integer", "ApprovalThreshold", "needed").withColumnRenamed("ObjectKey", "approval_key")
    completed = with_status(store, ["Completed"]).withColumnRenamed("ObjectKey", "request_key")
    few = approvals.join(completed, "request_key", "left_semi").join(needed, "approval_key").join(approved, "approval_key", "left").where(
        F.coalesce("approved", F.lit(0)) < F.col("needed"))
    return answered.unionByName(few.select(
        "request_key", "approval_key", F.lit(None).cast("bigint").alias("response_key"), F.lit("too_few").alias("rule")))


def purge_losses(store: Store, requests_log: DataFrame, details: DataFrame, approvals_log: DataFrame) -> DataFrame:
    """What the archive lacks of each finished request of the store, for those of which it lacks anything.

    ``lost_parameters`` counts parameters without a detail row, ``unlogged_responses`` responses without
    a log row, ``unlinked_responses`` logged ones that are not linked to the request.
    """
    finished = requests_in(store, TERMINAL_STATUSES)
    key = F.col("ObjectKey").alias("request_key")
    logged = requests_log.select(key, F.lit(True).alias("logged")).distinct()
    parameters = request_parameters(store, None).groupBy(key).agg(F.count("*").alias("parameters"))
    kept = details.groupBy(key).agg(F.count("*").alias("kept"))
    log = approvals_log.select(F.col("ObjectKey").alias("response_key"), F.col("Request").alias("linked"), F.lit(True).alias("found"))
    responses = responses_to(store, approvals_of_requests(store)).select("request_key", "response_key").distinct().join(
        log, "response_key", "left").groupBy("request_key").agg(
        F.count("*").alias("responses"), F.count_if(F.col("found").isNull()).alias("unlogged_responses"),
        F.count_if(F.col("found") & ~F.col("linked").eqNullSafe(F.col("request_key"))).alias("unlinked_responses"))
    report = finished.select(key)
    for part in (logged, parameters, kept, responses):
        report = report.join(part, "request_key", "left")
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return report.select(
        "request_key", F.coalesce("logged", F.lit(False)).alias("logged"), none("parameters").alias("parameters"),
        (none("parameters") - none("kept")).alias("lost_parameters"),
        *(none(c).alias(c) for c in ("responses", "unlogged_responses", "unlinked_responses"))).where(
        "not logged or lost_parameters <> 0 or unlogged_responses <> 0 or unlinked_responses <> 0")


def purge_loss_report(spark: SparkSession, store_path: str) -> DataFrame:
    """What would be lost if the source deleted its finished requests after a first archive run."""
    store = read_store(spark, store_path)
    logs = FirstRunLogs(store)
    return purge_losses(store, logs.requests, request_details(store), logs.approvals)
