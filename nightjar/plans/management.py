"""Totals for managers: days in local time, and departments by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import PERSON_TYPE
from nightjar.functions.text import norm_text
from nightjar.functions.time import hour_boundary_diff
from nightjar.operators.lookups import keys_of_type, largest
from nightjar.operators.skew import lookup_join
from nightjar.operators.totals import daily_totals_range
from nightjar.plans import jobs
from nightjar.plans.logs import FirstRunLogs
from nightjar.plans.store_sql import LOGS_CTE
from nightjar.session import materialize, scratch_folder
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store, store_in_zone

# The report's four levels as grouping sets over one row per request.
DEPARTMENT_REPORT = f"""
WITH {LOGS_CTE},
dept AS (SELECT ObjectID AS Requestor, max(ValueString) AS department FROM objects JOIN value_string USING (ObjectKey)
         WHERE ObjectTypeKey = 24 AND AttributeKey = (SELECT "Key" FROM attribute_defs WHERE Name = 'Department') GROUP BY ObjectID),
given AS (SELECT r.ObjectKey, count(*) AS n, sum(date_diff('hour', r.RequestTime, a.ApprovalTime)) AS hours, count(a.ApprovalTime) AS timed
          FROM approvals_log a JOIN requests_log r ON r.ObjectKey = a.Request GROUP BY r.ObjectKey),
asked AS (SELECT r.*, department, n, hours, timed, CAST(date_trunc('month', RequestTime) AS DATE) AS month
          FROM requests_log r LEFT JOIN dept USING (Requestor) LEFT JOIN given USING (ObjectKey) WHERE RequestTime IS NOT NULL)
SELECT 3 - CAST(grouping(month) + grouping(department) + grouping(Operation) AS INT) AS level, month, department, Operation,
       count(*) AS requests, count(DISTINCT Requestor) AS requestors,
       count(*) FILTER (WHERE lower(rtrim(RequestStatus, ' ')) = 'denied') AS denied,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS responses, sum(hours) / nullif(sum(timed), 0) AS avg_hours
FROM asked GROUP BY GROUPING SETS ((month, department, Operation), (month, department), (month), ())
"""


def daily_totals_in_zone(spark: SparkSession, store_path: str, zone: str = "Europe/Berlin") -> DataFrame:
    """Archive requests and approvals in the wall clock of ``zone`` and total them per local day."""
    store = store_in_zone(read_store(spark, store_path), zone)
    archive = ArchiveTables(spark, scratch_folder(spark, "archive-in-zone"))
    jobs.archive_requests(store, archive)
    jobs.archive_approvals(store, archive)
    return daily_totals_range(spark, archive.read("requests_log"), archive.read("approvals_log"))


def department_report_monthly(spark: SparkSession, store_path: str) -> DataFrame:
    """Requests, requestors, denials and approval times by month, department and operation.

    ``level`` 3 has a row per month, department and operation, 2 per month and department, 1 per month,
    and 0 one row for everything.
    """
    store = read_store(spark, store_path)
    logs = FirstRunLogs(store)
    requests = materialize(logs.requests.where(F.col("RequestTime").isNotNull()))
    departments = store.objects.select("ObjectKey", "ObjectID").join(keys_of_type(store, PERSON_TYPE), "ObjectKey", "left_semi").join(
        largest(store, "value_string", "Department", "department"), "ObjectKey").select(F.col("ObjectID").alias("_person"), "department")
    times = requests.select(F.col("ObjectKey").alias("Request"), "RequestTime")
    hours = hour_boundary_diff(F.col("RequestTime"), F.col("ApprovalTime"))
    # One row per request first, so that a request with several responses counts once.
    given = logs.approvals.select("Request", "ApprovalTime").join(times, "Request").groupBy(F.col("Request").alias("ObjectKey")).agg(
        F.count("*").alias("n"), F.sum(hours).alias("hours"), F.count(hours).alias("timed"))
    asked = lookup_join(requests, "Requestor", departments, "_person", "left").join(given, "ObjectKey", "left").withColumn(
        "month", F.trunc(F.to_date("RequestTime"), "month"))
    level = F.lit(3) - F.grouping("month") - F.grouping("department") - F.grouping("Operation")
    return asked.rollup("month", "department", "Operation").agg(
        level.cast("int").alias("level"), F.count("*").alias("requests"), F.count_distinct("Requestor").alias("requestors"),
        F.count_if(norm_text(F.col("RequestStatus")) == "denied").alias("denied"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("responses"), (F.sum("hours") / F.sum("timed")).alias("avg_hours")).select(
        "level", "month", "department", "Operation", "requests", "requestors", "denied", "responses", "avg_hours")
