"""Windowed counts over event-time streams: hourly request activity and sliding approval load.

Stored times are UTC wall clock (TIMESTAMP_NTZ); they are turned into instants for watermarks
and windows and back into wall clock for the output.  Objects and references are read as
static tables and joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from nightjar.functions.text import norm_text
from nightjar.functions.time import instant_to_ntz, ntz_to_instant
from nightjar.schemas import VALUE_TABLES
from nightjar.sources.archive import ArchiveTables
from nightjar.streaming.landing import BatchLanding

HOURLY = StructType(
    [
        StructField("window_start", TimestampNTZType(), True),
        StructField("requests", LongType(), True),
        StructField("requestors", LongType(), True),
    ]
)

SLIDING = StructType(
    [
        StructField("window_start", TimestampNTZType(), True),
        StructField("window_end", TimestampNTZType(), True),
        StructField("responses", LongType(), True),
        StructField("rejected", LongType(), True),
    ]
)


def _datetime_stream(spark: SparkSession, location: str, attribute_key: int, max_files_per_trigger=None) -> DataFrame:
    reader = spark.readStream.schema(VALUE_TABLES["value_datetime"][1])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location).where(
        (F.col("AttributeKey") == F.lit(attribute_key)) & F.col("ValueDateTime").isNotNull()
    )


def _upsert(table: ArchiveTables, name: str, key: str, rows: DataFrame) -> None:
    old = table.read(name)
    table.replace(name, old.join(rows.select(key), key, "left_anti").unionByName(rows))


def start_hourly_request_counts(
    spark: SparkSession,
    datetime_location: str,
    requests: DataFrame,
    creators: DataFrame,
    created_key: int,
    result_root: str,
    checkpoint: str,
    lateness: str = "21 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct requests and requestors per UTC hour of creation.

    ``requests`` lists request keys (ObjectKey); ``creators`` holds (ObjectKey, Creator).  Rows are
    deduplicated per (hour, request) and (hour, creator) within the watermark, then counted per
    hour in update mode; each batch's updated hours replace their rows in the result table.
    """
    events = (
        _datetime_stream(spark, datetime_location, created_key, max_files_per_trigger)
        .join(requests.select("ObjectKey"), "ObjectKey", "left_semi")
        .withColumn("t", ntz_to_instant(F.col("ValueDateTime")))
        .withWatermark("t", lateness)
        .withColumn("w", F.window("t", "1 hour").start)
    )
    by_request = events.select("w", "t", F.lit("request").alias("kind"), F.col("ObjectKey").alias("key"))
    by_creator = events.join(creators, "ObjectKey", "inner").select(
        "w", "t", F.lit("creator").alias("kind"), F.col("Creator").alias("key")
    )
    distinct = by_request.unionByName(by_creator).dropDuplicatesWithinWatermark(["w", "kind", "key"])
    counts = distinct.groupBy("w").agg(
        F.count_if(F.col("kind") == "request").alias("requests"),
        F.count_if(F.col("kind") == "creator").alias("requestors"),
    )
    table = ArchiveTables(spark, result_root, {"hourly": HOURLY})

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(instant_to_ntz(F.col("w")).alias("window_start"), "requests", "requestors")
        _upsert(table, "hourly", "window_start", rows)

    writer = counts.writeStream.outputMode("update").foreachBatch(run_batch).option(
        "checkpointLocation", f"{checkpoint.rstrip('/')}/query"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


LANDED_TIMES = StructType(
    [StructField("ObjectKey", LongType(), True), StructField("ValueDateTime", TimestampNTZType(), True)]
)


def start_sliding_approval_windows(
    spark: SparkSession,
    datetime_location: str,
    responses: DataFrame,
    rejected: DataFrame,
    created_key: int,
    result_root: str,
    checkpoint: str,
    length_hours: int = 24,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Responses and rejections per ``length_hours`` window starting on every whole UTC hour.

    Each response counts once, at its largest CreatedTime; a later, larger time moves it.  A
    batch lands its times, then recomputes only the windows that contain an old or new time of
    a response it touched, and replaces those window rows.
    """
    landing = BatchLanding(spark, f"{checkpoint.rstrip('/')}/landing", LANDED_TIMES)
    table = ArchiveTables(spark, result_root, {"sliding": SLIDING})

    def starts(ts):
        base = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
        return F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(length_hours - 1)), lambda i: base - F.make_dt_interval(F.lit(0), i))
        )

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        landing.append_once(batch_id, batch)
        landed = landing.read()
        touched = landed.where(F.col("_batch") == F.lit(batch_id)).select("ObjectKey").distinct()
        before = landed.where(F.col("_batch") < F.lit(batch_id)).join(touched, "ObjectKey", "left_semi").groupBy(
            "ObjectKey").agg(F.max("ValueDateTime").alias("t"))
        events = landed.groupBy("ObjectKey").agg(F.max("ValueDateTime").alias("t"))
        after = events.join(touched, "ObjectKey", "left_semi")
        affected = before.unionByName(after).select(starts(F.col("t")).alias("window_start")).distinct()
        flagged = events.join(rejected.select("ObjectKey", F.lit(True).alias("_rej")), "ObjectKey", "left")
        per_window = (
            flagged.select(starts(F.col("t")).alias("window_start"), "_rej")
            .join(affected, "window_start", "inner")
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(F.coalesce(F.col("_rej"), F.lit(False))).alias("rejected"))
        )
        rows = affected.join(per_window, "window_start", "left").select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(length_hours))).alias("window_end"),
            F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        )
        old = table.read("sliding")
        kept = old.join(rows.select("window_start"), "window_start", "left_anti")
        table.replace("sliding", kept.unionByName(rows.where(F.col("responses") > 0)))

    stream = _datetime_stream(spark, datetime_location, created_key, max_files_per_trigger).join(
        responses.select("ObjectKey"), "ObjectKey", "left_semi"
    ).select("ObjectKey", "ValueDateTime")
    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rejected_responses(decisions: DataFrame) -> DataFrame:
    """Responses whose largest Decision, without case or trailing spaces, is 'rejected'."""
    return (
        decisions.groupBy("ObjectKey").agg(F.max("ValueString").alias("_d"))
        .where(norm_text(F.col("_d")) == F.lit("rejected"))
        .select("ObjectKey")
    )
