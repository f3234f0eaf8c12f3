"""Streaming queries run to completion over a store folder: each processes every row once and stops.

Every query starts its stream with ``availableNow``, waits for it, and returns the table the
stream maintains, read back.  Checkpoints and results live under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import ArchiveConfig
from nightjar.operators.eav import attribute_key, filter_object_type
from nightjar.plans import jobs
from nightjar.session import scratch_folder
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store, read_table, stream_location
from nightjar.streaming.archive import STREAMED_TABLES, start_archive_stream
from nightjar.streaming.matching import matched_responses, start_response_matching
from nightjar.streaming.totals import start_totals_stream
from nightjar.streaming.windows import (
    HOURLY,
    SLIDING,
    rejected_responses,
    start_hourly_request_counts,
    start_sliding_approval_windows,
)


def stream_archive_cycle(
    spark: SparkSession, store_path: str, offset_hours: int = 0, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The archive over the store's tables read as streams; returns the request log it wrote."""
    root = scratch_folder(spark, "stream-archive")
    locations = {t: stream_location(spark, store_path, t) for t in STREAMED_TABLES}
    attrs = read_table(spark, store_path, "attribute_defs")
    query = start_archive_stream(
        spark, locations, attrs, f"{root}/archive", f"{root}/checkpoint", ArchiveConfig(offset_hours=offset_hours),
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return ArchiveTables(spark, f"{root}/archive").read("requests_log")


def stream_daily_totals(spark: SparkSession, store_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals maintained from the first-run logs read as streams."""
    root = scratch_folder(spark, "stream-totals")
    store = read_store(spark, store_path)
    archive = ArchiveTables(spark, f"{root}/archive")
    jobs.archive_requests(store, archive)
    jobs.archive_approvals(store, archive)
    query = start_totals_stream(
        spark,
        archive.live_pattern("requests_log"),
        archive.live_pattern("approvals_log"),
        f"{root}/totals",
        f"{root}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return ArchiveTables(spark, f"{root}/totals").read("daily_totals")


def stream_response_matching(spark: SparkSession, store_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses matched with the requests they answer, from the first-run logs read as streams."""
    root = scratch_folder(spark, "stream-matching")
    store = read_store(spark, store_path)
    archive = ArchiveTables(spark, f"{root}/archive")
    jobs.archive_requests(store, archive)
    jobs.archive_approvals(store, archive)
    query = start_response_matching(
        spark, archive.live_pattern("requests_log"), archive.live_pattern("approvals_log"), f"{root}/result", f"{root}/checkpoint",
        max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return matched_responses(spark, f"{root}/result")


def stream_hourly_request_counts(spark: SparkSession, store_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and distinct requestors per UTC hour from the creation-time stream."""
    root = scratch_folder(spark, "stream-hourly")
    store = read_store(spark, store_path)
    requests = filter_object_type(store.objects, (26,)).select("ObjectKey")
    creator = attribute_key(store, "Creator")
    creators = store.value_reference.where(F.col("AttributeKey") == F.lit(creator)).select(
        "ObjectKey", F.col("ValueReference").alias("Creator")
    )
    query = start_hourly_request_counts(
        spark,
        stream_location(spark, store_path, "value_datetime"),
        requests,
        creators,
        attribute_key(store, "CreatedTime"),
        f"{root}/result",
        f"{root}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return ArchiveTables(spark, f"{root}/result", {"hourly": HOURLY}).read("hourly")


def stream_approval_sliding_windows(
    spark: SparkSession, store_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sliding 24-hour response and rejection counts, one window per whole UTC hour."""
    root = scratch_folder(spark, "stream-sliding")
    store = read_store(spark, store_path)
    responses = filter_object_type(store.objects, (3,)).select("ObjectKey")
    decision = attribute_key(store, "Decision")
    decisions = store.value_string.where(F.col("AttributeKey") == F.lit(decision)).join(responses, "ObjectKey", "left_semi")
    query = start_sliding_approval_windows(
        spark,
        stream_location(spark, store_path, "value_datetime"),
        responses,
        rejected_responses(decisions),
        attribute_key(store, "CreatedTime"),
        f"{root}/result",
        f"{root}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return ArchiveTables(spark, f"{root}/result", {"sliding": SLIDING}).read("sliding")
