"""Daily totals kept up to date while the request and approval logs stream in.

Rows may arrive late and in any order: a response can arrive before the request it answers.
Each micro-batch is landed once; the days it can change are the days of its requests and
responses plus the days of already-landed responses that answer its requests.  Only those days
are recomputed from the landed rows and replaced in the totals table, so a late row updates its
day's row and leaves every other day as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from nightjar.config import SERVICE_ACCOUNTS
from nightjar.operators.totals import daily_totals_for_days
from nightjar.plans.jobs import write_daily_totals
from nightjar.schemas import APPROVALS_LOG, REQUESTS_LOG
from nightjar.sources.archive import ArchiveTables
from nightjar.streaming.landing import BatchLanding

LOG_ROWS = StructType(
    [
        StructField("kind", StringType(), True),
        StructField("ObjectKey", REQUESTS_LOG["ObjectKey"].dataType, True),
        StructField("RequestTime", REQUESTS_LOG["RequestTime"].dataType, True),
        StructField("RequestorName", REQUESTS_LOG["RequestorName"].dataType, True),
        StructField("ApprovalTime", APPROVALS_LOG["ApprovalTime"].dataType, True),
        StructField("Request", APPROVALS_LOG["Request"].dataType, True),
    ]
)


def log_stream(spark: SparkSession, requests_location: str, approvals_location: str, max_files_per_trigger=None) -> DataFrame:
    """Both logs as one stream of rows tagged 'request' or 'approval'."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    req = reader(REQUESTS_LOG).parquet(requests_location).select(
        F.lit("request").alias("kind"), "ObjectKey", "RequestTime", "RequestorName",
        F.lit(None).cast("timestamp_ntz").alias("ApprovalTime"), F.lit(None).cast("bigint").alias("Request"),
    )
    app = reader(APPROVALS_LOG).parquet(approvals_location).select(
        F.lit("approval").alias("kind"), "ObjectKey", F.lit(None).cast("timestamp_ntz").alias("RequestTime"),
        F.lit(None).cast("string").alias("RequestorName"), "ApprovalTime", "Request",
    )
    return req.unionByName(app)


def landed_logs(landing: BatchLanding) -> tuple[DataFrame, DataFrame]:
    """(requests, approvals) landed so far; a key landed twice keeps its latest row."""
    rows = landing.read()
    latest = rows.groupBy("kind", "ObjectKey").agg(F.max_by(F.struct(*LOG_ROWS.fieldNames()), F.col("_batch")).alias("r"))
    flat = latest.select("r.*")
    req = flat.where(F.col("kind") == "request").select("ObjectKey", "RequestTime", "RequestorName")
    app = flat.where(F.col("kind") == "approval").select("ObjectKey", "ApprovalTime", "Request")
    return req, app


def start_totals_stream(
    spark: SparkSession,
    requests_location: str,
    approvals_location: str,
    totals_root: str,
    checkpoint: str,
    names=SERVICE_ACCOUNTS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    landing = BatchLanding(spark, f"{checkpoint.rstrip('/')}/landing", LOG_ROWS)
    totals = ArchiveTables(spark, totals_root)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        landing.append_once(batch_id, batch)
        req, app = landed_logs(landing)
        new = landing.read().where(F.col("_batch") == F.lit(batch_id))
        new_req = new.where(F.col("kind") == "request")
        new_app = new.where(F.col("kind") == "approval")
        # A row that arrives again may have moved: the day it was counted on before changes too.
        earlier = landing.read().where(F.col("_batch") < F.lit(batch_id)).join(
            new.select("kind", "ObjectKey").distinct(), ["kind", "ObjectKey"], "left_semi"
        )
        days = (
            new_req.select(F.to_date("RequestTime").alias("Date"))
            .unionByName(new_app.select(F.to_date("ApprovalTime").alias("Date")))
            .unionByName(earlier.select(F.to_date(F.coalesce("RequestTime", "ApprovalTime")).alias("Date")))
            .unionByName(
                app.join(new_req.select(F.col("ObjectKey").alias("Request")), "Request", "left_semi").select(
                    F.to_date("ApprovalTime").alias("Date")
                )
            )
            .where(F.col("Date").isNotNull())
            .distinct()
        )
        write_daily_totals(totals, daily_totals_for_days(req, app, days, names))

    writer = log_stream(spark, requests_location, approvals_location, max_files_per_trigger).writeStream.foreachBatch(
        run_batch
    ).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
