"""Taking over an archive that older procedures wrote, and removing what has passed its retention date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import ArchiveConfig
from nightjar.functions.time import ntz_literal
from nightjar.plans import jobs
from nightjar.session import materialize, scratch_folder
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store

LOGS = {"requests_log": "RequestTime", "approvals_log": "ApprovalTime"}


def common_divisor(a: Column, b: Column) -> Column:
    """The greatest common divisor of two counts, by Euclid's steps: 64 are enough below 2**44."""
    start = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, lambda s, _: F.when(s["b"] == 0, s).otherwise(
        F.struct(s["b"].alias("a"), (s["a"] % F.greatest(s["b"], F.lit(1))).alias("b"))), lambda s: s["a"])


def without_copies(details: DataFrame) -> DataFrame:
    """Each distinct detail row with ``rows_found`` and ``rows_kept``, the count without whole repeated copies.

    Copies repeat all rows of a request, so they multiply its counts; dividing them by their greatest
    common divisor undoes it, and keeps rows that a request really has twice.
    """
    counted = details.groupBy(*details.columns).agg(F.count("*").alias("rows_found"))
    copies = counted.groupBy("ObjectKey").agg(F.collect_set("rows_found").alias("_counts")).select(
        "ObjectKey", F.aggregate("_counts", F.lit(0).cast("bigint"), common_divisor).alias("_copies"))
    return counted.join(copies, "ObjectKey").withColumn("rows_kept", F.expr("rows_found div _copies")).drop("_copies")


def import_archive(archive: ArchiveTables, requests_log: DataFrame, details: DataFrame, approvals_log: DataFrame,
                   totals: DataFrame) -> DataFrame:
    """Write the tables of an older archive to ``archive`` without the copies that its reruns left behind.

    Both logs are taken as they are, equal totals rows once.  Returns what happened to each distinct
    detail row.  Importing the result again changes nothing.
    """
    counted = materialize(without_copies(details))
    repeated = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows_kept")))
    archive.replace("request_details", repeated.select(details.columns))
    archive.replace("requests_log", requests_log)
    archive.replace("approvals_log", approvals_log)
    archive.replace("daily_totals", totals.distinct())
    return counted


def expired_rows(requests_log: DataFrame, approvals_log: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Keys of the requests and of the responses that have passed ``cutoff``.

    A request goes with all its responses, once it and each of them is older than ``cutoff``.  A response
    without a logged request goes by its own time.  A missing time is never older.
    """
    before = lambda time: F.col(time) < ntz_literal(cutoff)
    recent = approvals_log.where(F.col("ApprovalTime") >= ntz_literal(cutoff)).select(F.col("Request").alias("ObjectKey"))
    requests = requests_log.where(before("RequestTime")).select("ObjectKey").join(recent, "ObjectKey", "left_anti")
    asked = lambda keys: keys.select(F.col("ObjectKey").alias("Request"))
    responses = approvals_log.join(asked(requests), "Request", "left_semi").select("ObjectKey")
    alone = approvals_log.where(before("ApprovalTime")).join(asked(requests_log), "Request", "left_anti").select("ObjectKey")
    return requests, responses.unionByName(alone)


def expire(archive: ArchiveTables, cutoff: dt.datetime) -> None:
    """Remove what has passed ``cutoff`` from both logs and the details, and remember it for later runs.

    The keys are remembered first and the requests go last, so an interrupted run is finished by
    running it again.  Daily totals stay.
    """
    requests, responses = map(materialize, expired_rows(archive.read("requests_log"), archive.read("approvals_log"), cutoff))
    keys = requests.unionByName(responses).join(archive.read("expired_keys"), "ObjectKey", "left_anti")
    if not keys.isEmpty():
        archive.append("expired_keys", keys)
    for table, gone in (("request_details", requests), ("approvals_log", responses), ("requests_log", requests)):
        archive.replace(table, archive.read(table).join(gone, "ObjectKey", "left_anti"))


def rows_per_day(archive: ArchiveTables, states: dict[str, str], alias: str) -> DataFrame:
    """Rows of each archive table by day, as of ``states``; details go by the day of their logged request."""
    tables = {name: archive.read(name, state) for name, state in states.items()}
    days = {name: tables[name].select(F.to_date(time).alias("day")) for name, time in LOGS.items()}
    days["daily_totals"] = tables["daily_totals"].select(F.col("Date").alias("day"))
    details = tables["request_details"].groupBy("ObjectKey").agg(F.count("*").alias("n")).join(
        tables["requests_log"].select("ObjectKey", F.to_date("RequestTime").alias("day")), "ObjectKey", "left")
    counts = details.groupBy(F.lit("request_details").alias("table_name"), "day").agg(F.sum("n").alias(alias))
    for name, rows in days.items():
        counts = counts.unionByName(rows.groupBy(F.lit(name).alias("table_name"), "day").agg(F.count("*").alias(alias)))
    return counts


def expire_archive(spark: SparkSession, store_path: str, cutoff: dt.datetime = dt.datetime(2025, 3, 1),
                   as_of: dt.date = dt.date(2025, 3, 12)) -> DataFrame:
    """Archive the store, expire what is older than ``cutoff`` and archive again: rows gone and kept by day."""
    store, cfg = read_store(spark, store_path), ArchiveConfig(as_of=as_of)
    archive = ArchiveTables(spark, scratch_folder(spark, "retention"))
    states = lambda: {name: archive.state(name) for name in (*LOGS, "request_details", "daily_totals")}
    jobs.archive_cycle(store, archive, cfg)
    before = states()
    expire(archive, cutoff)
    jobs.archive_cycle(store, archive, cfg)
    none = F.lit(0).cast("bigint")
    both = rows_per_day(archive, before, "before").withColumn("after", none).unionByName(
        rows_per_day(archive, states(), "after").withColumn("before", none))
    return both.groupBy("table_name", "day").agg(F.sum("before").alias("before"), F.sum("after").alias("rows_kept")).where("before > 0").select(
        "table_name", "day", (F.col("before") - F.col("rows_kept")).alias("rows_expired"), "rows_kept")
