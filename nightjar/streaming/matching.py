"""Approval responses matched with the requests they answer while both logs stream in.

Either side may arrive first.  Both are kept as state only until the watermarks show that no match
can come any more: a response answers a request from a day before it (clocks differ) to 21 days after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from nightjar.functions.time import hour_boundary_diff, ntz_to_instant
from nightjar.plans.store_sql import LOGS_CTE
from nightjar.schemas import APPROVALS_LOG, REQUESTS_LOG
from nightjar.streaming.landing import BatchLanding

LATENESS = "21 days"
EARLIEST, LATEST = "INTERVAL 1 DAY", "INTERVAL 21 DAYS"

MATCHES = StructType([StructField(name, kind, True) for name, kind in (
    ("ResponseKey", LongType()), ("Request", LongType()), ("RequestTime", TimestampNTZType()), ("ApprovalTime", TimestampNTZType()),
    ("RequestorName", StringType()), ("ApproverName", StringType()), ("Decision", StringType()), ("Hours", LongType()))])

# The same matches from the whole logs at once.
MATCHED_RESPONSES = f"""
WITH {LOGS_CTE}
SELECT a.ObjectKey AS ResponseKey, a.Request, r.RequestTime, a.ApprovalTime, r.RequestorName, a.ApproverName, a.Decision,
       date_diff('hour', r.RequestTime, a.ApprovalTime) AS Hours
FROM approvals_log a JOIN requests_log r ON r.ObjectKey = a.Request
 AND a.ApprovalTime BETWEEN r.RequestTime - INTERVAL 1 DAY AND r.RequestTime + INTERVAL 21 DAY
"""


def start_response_matching(
    spark: SparkSession,
    requests_location: str,
    approvals_location: str,
    result_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start matching; results go to ``result_root``, each micro-batch once, and state to ``checkpoint``.

    Rows without a time never match.  Rows may arrive up to LATENESS late, in any split into batches.
    """
    def log(schema: StructType, location: str, time: str, at: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader
        return reader.parquet(location).where(F.col(time).isNotNull()).withColumn(at, ntz_to_instant(F.col(time))).withWatermark(at, LATENESS)

    requests = log(REQUESTS_LOG, requests_location, "RequestTime", "asked_at").select("ObjectKey", "RequestTime", "RequestorName", "asked_at")
    responses = log(APPROVALS_LOG, approvals_location, "ApprovalTime", "given_at").where(F.col("Request").isNotNull()).select(
        F.col("ObjectKey").alias("ResponseKey"), "Request", "ApprovalTime", "ApproverName", "Decision", "given_at")
    matches = responses.join(requests, F.expr(
        f"Request = ObjectKey AND given_at >= asked_at - {EARLIEST} AND given_at <= asked_at + {LATEST}")).withColumn(
        "Hours", hour_boundary_diff(F.col("RequestTime"), F.col("ApprovalTime"))).select(MATCHES.fieldNames())
    landing = BatchLanding(spark, result_root, MATCHES)
    writer = matches.writeStream.foreachBatch(lambda rows, batch_id: landing.append_once(batch_id, rows) and None).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def matched_responses(spark: SparkSession, result_root: str) -> DataFrame:
    """All matches so far.  A log row that was written again is matched again; the latest match counts."""
    rows = BatchLanding(spark, result_root, MATCHES).read()
    names = MATCHES.fieldNames()
    return rows.groupBy("ResponseKey").agg(F.max_by(F.struct(*names[1:]), "_batch").alias("m")).select("ResponseKey", "m.*")
