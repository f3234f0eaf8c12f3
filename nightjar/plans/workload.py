"""Reports on open approvals and on what requests change, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.operators.eav import attribute_key, display_name_rows, filter_object_type
from nightjar.plans.logs import request_details
from nightjar.session import materialize
from nightjar.sources.store import Store, read_store

# Open approvals per approver at the end of each day, found day by day.
APPROVER_BACKLOG = """
WITH t AS (SELECT ObjectKey, max(ValueDateTime) AS t FROM value_datetime WHERE AttributeKey = 40 GROUP BY ObjectKey),
k AS (SELECT "Key" AS k, Name FROM attribute_defs),
a AS (SELECT o.ObjectKey, t.t AS created FROM objects o JOIN t USING (ObjectKey) WHERE ObjectTypeKey = 2 AND t.t IS NOT NULL),
r AS (SELECT v.ValueReference AS approval, t.t AS given FROM value_reference v JOIN k ON k.k = v.AttributeKey AND k.Name = 'Approval'
      JOIN objects o ON o.ObjectKey = v.ObjectKey AND o.ObjectTypeKey = 3 JOIN t ON t.ObjectKey = v.ObjectKey
      JOIN a ON a.ObjectKey = v.ValueReference WHERE t.t IS NOT NULL),
spans AS (SELECT a.ObjectKey, created, (SELECT min(given) FROM r WHERE approval = a.ObjectKey) AS closed FROM a),
days AS (SELECT CAST(unnest(generate_series((SELECT min(created)::DATE FROM a),
         (SELECT max(x)::DATE FROM (SELECT created AS x FROM a UNION ALL SELECT given FROM r)), INTERVAL 1 DAY)) AS DATE) AS day),
p AS (SELECT DISTINCT v.ObjectKey, v.ValueReference AS approver_key FROM value_reference v JOIN k ON k.k = v.AttributeKey AND k.Name = 'Approver'),
n AS (SELECT ObjectKey, max(ValueString) AS approver_name FROM value_string WHERE AttributeKey = 66 GROUP BY ObjectKey)
SELECT day, approver_key, any_value(approver_name) AS approver_name, count(*) AS open_approvals
FROM days JOIN spans ON created < day + INTERVAL 1 DAY AND (closed IS NULL OR closed >= day + INTERVAL 1 DAY)
JOIN p USING (ObjectKey) LEFT JOIN n ON n.ObjectKey = approver_key GROUP BY day, approver_key
"""


def _created(store: Store) -> DataFrame:
    key = attribute_key(store, "CreatedTime")
    return store.value_datetime.where(F.col("AttributeKey") == key).groupBy("ObjectKey").agg(
        F.max("ValueDateTime").alias("time")).where(F.col("time").isNotNull())


def _references(store: Store, attribute: str) -> DataFrame:
    return store.value_reference.where(F.col("AttributeKey") == attribute_key(store, attribute)).select(
        "ObjectKey", F.col("ValueReference").alias("other")).distinct()


def approver_backlog_daily(spark: SparkSession, store_path: str) -> DataFrame:
    """Approvals that wait for each approver at the end of each day.

    The earliest response closes an approval for all its approvers.  Openings and closings are added
    up per approver and day, so the work grows with the approvals and not with the days they wait.
    """
    store = read_store(spark, store_path)
    created = _created(store)
    approvals = created.join(filter_object_type(store.objects, (2,)).select("ObjectKey"), "ObjectKey", "left_semi").select(
        F.col("ObjectKey").alias("approval"), F.to_date("time").alias("opened"))
    responses = created.join(filter_object_type(store.objects, (3,)).select("ObjectKey"), "ObjectKey", "left_semi")
    closed = _references(store, "Approval").join(responses, "ObjectKey").groupBy(F.col("other").alias("approval")).agg(
        F.to_date(F.min("time")).alias("closed"), F.to_date(F.max("time")).alias("last"))
    spans = materialize(approvals.join(closed, "approval", "left"))
    last = spans.agg(F.max(F.greatest("opened", "last"))).first()[0] or dt.date.min

    waiting = spans.where(F.col("closed").isNull() | (F.col("closed") > F.col("opened"))).join(
        _references(store, "Approver").toDF("approval", "approver_key"), "approval")
    changes = waiting.select("approver_key", F.explode(F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("day"), F.lit(-1).alias("change")))).alias("at")).where("at.day is not null")
    daily = changes.groupBy("approver_key", "at.day").agg(F.sum("at.change").alias("change"))
    in_order = Window.partitionBy("approver_key").orderBy("day")
    levels = daily.select(
        "approver_key", "day", F.sum("change").over(in_order).alias("open_approvals"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last)).alias("until"))
    names = display_name_rows(store).groupBy(F.col("ObjectKey").alias("approver_key")).agg(
        F.max("ValueString").alias("approver_name"))
    return levels.where("open_approvals > 0").join(names, "approver_key", "left").select(
        F.explode(F.sequence("day", "until")).alias("day"), "approver_key", "approver_name", "open_approvals")


def request_parameter_changes_by_property(spark: SparkSession, store_path: str) -> DataFrame:
    """Detail rows and requests per day of creation, changed property and request operation."""
    store = read_store(spark, store_path)
    # One row per request and property first: a bulk change has many details.
    details = request_details(store).groupBy(
        "ObjectKey", F.lower(F.rtrim(F.col("Property"))).alias("property")).agg(F.count("*").alias("n"))
    operations = store.value_string.where(F.col("AttributeKey") == attribute_key(store, "Operation")).groupBy(
        "ObjectKey").agg(F.max("ValueString").alias("Operation"))
    return (details.join(_created(store), "ObjectKey", "left").join(operations, "ObjectKey", "left")
            .groupBy(F.to_date("time").alias("day"), "property", "Operation")
            .agg(F.sum("n").alias("changes"), F.count("*").alias("requests")))
