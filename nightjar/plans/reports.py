"""Ready-to-run queries over a store folder: each takes ``(spark, store_path)`` plus parameters.

They read the store under its declared schemas and return a DataFrame without collecting it.
Queries that exercise a writing job run it against a fresh archive folder under the session's
checkpoint root and return what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import (
    REQUEST_PIVOT_ATTRIBUTES,
    SERVICE_ACCOUNTS,
    TERMINAL_STATUSES,
    ArchiveConfig,
)
from nightjar.functions.time import day_range, local_time
from nightjar.operators import eav
from nightjar.operators.approvals import link_response_to_request as _link
from nightjar.operators.approvals import register_responses as _register
from nightjar.operators.approvals import response_keys
from nightjar.operators.requests import project_request_log as _project
from nightjar.operators.requests import request_log_rows, request_parameters, xml_parameter_values
from nightjar.operators.totals import (
    BUCKET_COLUMNS,
    approval_latency_hours as _latency,
    count_approvals as _count_approvals,
    count_latencies,
    count_requests as _count_requests,
    daily_totals_range as _range,
    exclude_service_accounts as _exclude,
    filter_days_back as _days_back,
    join_approvals_requests as _pairs,
)
from nightjar.plans import jobs
from nightjar.plans.logs import FirstRunLogs, approvals_log, staged_requests
from nightjar.schemas import APPROVALS_LOG
from nightjar.session import materialize, scratch_folder
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store
from nightjar.sources.store import scan_store as _scan_store

# Reporting date used when a caller gives none.
DEFAULT_AS_OF = dt.date(2025, 3, 12)


def _store(spark: SparkSession, path: str):
    return read_store(spark, path)


def _fresh_archive(spark: SparkSession, purpose: str) -> ArchiveTables:
    return ArchiveTables(spark, scratch_folder(spark, purpose))


# ---------------------------------------------------------------- store checks


def scan_store(spark: SparkSession, store_path: str, quarantine: str | None = None) -> DataFrame:
    """Row counts read, quarantined and kept per store table; bad rows go to ``quarantine``."""
    target = quarantine or scratch_folder(spark, "quarantine")
    counts = _scan_store(spark, store_path, target)
    return counts


# ---------------------------------------------------------------- object selection


def filter_object_type(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (2, 3)) -> DataFrame:
    return eav.filter_object_type(_store(spark, store_path).objects, type_keys)


def require_display_name(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26, 2, 3)) -> DataFrame:
    return eav.require_display_name(_store(spark, store_path), type_keys)


def seed_rows(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,)) -> DataFrame:
    store = _store(spark, store_path)
    return eav.seed_rows(eav.staged_objects(store, type_keys))


# ---------------------------------------------------------------- extraction


def _staged(spark, store_path, type_keys):
    store = _store(spark, store_path)
    return store, eav.staged_objects(store, type_keys)


def extract_booleans(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,)) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.extract_booleans(store, staged)


def extract_datetimes(
    spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,), offset_hours: int = 0
) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.extract_datetimes(store, staged, offset_hours)


def extract_integers(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (2, 3)) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.extract_integers(store, staged)


def extract_strings(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,)) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.extract_strings(store, staged)


def extract_texts(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,)) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.extract_texts(store, staged)


def extract_reference_keys(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (2, 3)) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.extract_reference_keys(store, staged)


def resolve_reference_guids(
    spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,), suffix: str = ""
) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.resolve_reference_guids(store, staged, suffix)


def resolve_reference_names(spark: SparkSession, store_path: str, type_keys: Sequence[int] = (26,)) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.resolve_reference_names(store, staged)


def flatten_entities(
    spark: SparkSession,
    store_path: str,
    type_keys: Sequence[int] = (26,),
    style: str = "requests",
    offset_hours: int = 0,
) -> DataFrame:
    store, staged = _staged(spark, store_path, type_keys)
    return eav.flatten_entities(store, staged, style, offset_hours)


def shift_to_local(
    spark: SparkSession, store_path: str, offset_hours: int = 0, keep_seconds: bool = False
) -> DataFrame:
    """Every stored date-time moved to reporting-local wall clock, with its attribute name."""
    store = _store(spark, store_path)
    names = store.attribute_defs.select(F.col("Key").alias("AttributeKey"), F.col("Name").alias("Attribute"))
    return store.value_datetime.join(names, "AttributeKey", "left").select(
        "ObjectKey", "Attribute", local_time(F.col("ValueDateTime"), offset_hours, keep_seconds).alias("LocalTime")
    )


# ---------------------------------------------------------------- long rows to request log


def _request_long(spark, store_path, wanted=None, together=False):
    store, staged = _staged(spark, store_path, (26,))
    return store, eav.flatten_entities(store, staged, "requests", 0, wanted=wanted, together=together)


def pivot_attributes(
    spark: SparkSession, store_path: str, attributes: Sequence[str] = REQUEST_PIVOT_ATTRIBUTES
) -> DataFrame:
    _, long = _request_long(spark, store_path, [*attributes, "ObjectKey"], together=True)
    return eav.pivot_attributes(long, list(attributes))


def semi_join_terminal(
    spark: SparkSession, store_path: str, values: Sequence[str] = TERMINAL_STATUSES
) -> DataFrame:
    _, long = _request_long(spark, store_path)
    return eav.semi_join_terminal(long, values)


def filter_attribute_value(
    spark: SparkSession,
    store_path: str,
    attribute: str = "RequestStatus",
    values: Sequence[str] = TERMINAL_STATUSES,
) -> DataFrame:
    _, long = _request_long(spark, store_path)
    return eav.filter_attribute_value(long, attribute, values)


def project_request_log(spark: SparkSession, store_path: str) -> DataFrame:
    _, long = _request_long(spark, store_path, [*REQUEST_PIVOT_ATTRIBUTES, "ObjectKey"], together=True)
    wide = eav.pivot_attributes(long, REQUEST_PIVOT_ATTRIBUTES, {"_final": eav.terminal_condition()})
    return _project(wide.where(F.col("_final")))


def xml_first_value(spark: SparkSession, store_path: str) -> DataFrame:
    """Property and first Value of every RequestParameter fragment in the store, any object."""
    return xml_parameter_values(request_parameters(_store(spark, store_path), None))


# ---------------------------------------------------------------- approvals


def link_response_to_request(spark: SparkSession, store_path: str) -> DataFrame:
    store, staged = _staged(spark, store_path, (2, 3))
    return _link(store, staged)


def register_responses(spark: SparkSession, store_path: str) -> DataFrame:
    store, staged = _staged(spark, store_path, (2, 3))
    empty = spark.createDataFrame([], APPROVALS_LOG)
    return _register(response_keys(store, staged), empty)


# ---------------------------------------------------------------- jobs


def archive_requests(spark: SparkSession, store_path: str, offset_hours: int = 0) -> DataFrame:
    """Run the request archive on a fresh archive and return the request log it wrote."""
    archive = _fresh_archive(spark, "archive")
    jobs.archive_requests(_store(spark, store_path), archive, ArchiveConfig(offset_hours=offset_hours))
    return archive.read("requests_log")


def shred_request_details(spark: SparkSession, store_path: str, offset_hours: int = 0) -> DataFrame:
    """Run the request archive on a fresh archive and return the details table it wrote."""
    archive = _fresh_archive(spark, "archive")
    jobs.archive_requests(_store(spark, store_path), archive, ArchiveConfig(offset_hours=offset_hours))
    return archive.read("request_details")


def archive_approvals(spark: SparkSession, store_path: str, offset_hours: int = 0) -> DataFrame:
    """Run the approval archive on a fresh archive and return the approval log it wrote."""
    archive = _fresh_archive(spark, "archive")
    jobs.archive_approvals(_store(spark, store_path), archive, ArchiveConfig(offset_hours=offset_hours))
    return archive.read("approvals_log")


def archive_cycle(
    spark: SparkSession,
    store_path: str,
    as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = 1,
    offset_hours: int = 0,
    archive_root: str | None = None,
) -> DataFrame:
    """The nightly cycle on ``archive_root`` (a fresh folder by default); returns the totals table."""
    root = archive_root or scratch_folder(spark, "archive")
    return jobs.run_archive_cycle(spark, store_path, root, as_of, days_back, offset_hours)


def daily_totals(
    spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1, offset_hours: int = 0
) -> DataFrame:
    """The reporting day's totals row, as the cycle stores it."""
    day = as_of - dt.timedelta(days=days_back)
    return archive_cycle(spark, store_path, as_of, days_back, offset_hours).where(F.col("Date") == F.lit(day))


# ---------------------------------------------------------------- totals from first-run logs


def _logs(spark, store_path, offset_hours=0):
    return FirstRunLogs(_store(spark, store_path), ArchiveConfig(offset_hours=offset_hours))


def _day(as_of: dt.date, days_back: int) -> dt.date:
    return as_of - dt.timedelta(days=days_back)


def _created_on(store, day: dt.date) -> DataFrame:
    """Objects with a CreatedTime on ``day``; the filter reaches the scan of the date-times."""
    created = F.col("AttributeKey") == F.lit(eav.attribute_key(store, "CreatedTime"))
    return store.value_datetime.where(created & day_range(F.col("ValueDateTime"), day)).select("ObjectKey")


def _requests_on(store, day: dt.date) -> DataFrame:
    """First-run log rows of the requests that can have been made on ``day``, and few others."""
    staged = staged_requests(store, None).join(_created_on(store, day), "ObjectKey", "left_semi")
    return request_log_rows(store, staged)


def join_approvals_requests(spark: SparkSession, store_path: str) -> DataFrame:
    logs = _logs(spark, store_path)
    req, app = logs.requests, logs.approvals
    return _pairs(app, req)


def filter_days_back(
    spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1
) -> DataFrame:
    day = _day(as_of, days_back)
    return _days_back(_requests_on(_store(spark, store_path), day), "RequestTime", day)


def exclude_service_accounts(
    spark: SparkSession, store_path: str, names: Sequence[str] = SERVICE_ACCOUNTS
) -> DataFrame:
    req = _logs(spark, store_path).requests
    return _exclude(req, names)


def count_requests(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1) -> DataFrame:
    day = _day(as_of, days_back)
    return _count_requests(_requests_on(_store(spark, store_path), day), day).select("Date", "AllRequests")


def count_user_requests(
    spark: SparkSession,
    store_path: str,
    as_of: dt.date = DEFAULT_AS_OF,
    days_back: int = 1,
    names: Sequence[str] = SERVICE_ACCOUNTS,
) -> DataFrame:
    day = _day(as_of, days_back)
    return _count_requests(_requests_on(_store(spark, store_path), day), day, names).select("Date", "UserRequests")


def count_approvals(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1) -> DataFrame:
    store, day = _store(spark, store_path), _day(as_of, days_back)
    return _count_approvals(approvals_log(store, only=_created_on(store, day)), day)


def approval_latency_hours(spark: SparkSession, store_path: str) -> DataFrame:
    logs = _logs(spark, store_path)
    req, app = logs.requests, logs.approvals
    return _latency(_pairs(app, req))


def _latency_count(spark, store_path, as_of, days_back, column):
    store, day = _store(spark, store_path), _day(as_of, days_back)
    app = materialize(_days_back(approvals_log(store, only=_created_on(store, day)), "ApprovalTime", day))
    answered = app.select(F.col("Request").alias("ObjectKey"))
    req = request_log_rows(store, staged_requests(store, None).join(answered, "ObjectKey", "left_semi"))
    return count_latencies(app, req, day).select("Date", column)


def count_latency_le12(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1) -> DataFrame:
    return _latency_count(spark, store_path, as_of, days_back, BUCKET_COLUMNS[0])


def count_latency_12_24(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1) -> DataFrame:
    return _latency_count(spark, store_path, as_of, days_back, BUCKET_COLUMNS[1])


def count_latency_24_48(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1) -> DataFrame:
    return _latency_count(spark, store_path, as_of, days_back, BUCKET_COLUMNS[2])


def count_latency_gt48(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 1) -> DataFrame:
    return _latency_count(spark, store_path, as_of, days_back, BUCKET_COLUMNS[3])


def daily_totals_range(
    spark: SparkSession,
    store_path: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    offset_hours: int = 0,
) -> DataFrame:
    logs = _logs(spark, store_path, offset_hours)
    req, app = logs.requests, logs.approvals
    return _range(spark, req, app, first, last)


def request_history(spark: SparkSession, store_path: str, offset_hours: int = 0) -> DataFrame:
    """The request log a first run writes, planned without writing anything."""
    req = _logs(spark, store_path, offset_hours).requests
    return req


def stage_snapshot(spark: SparkSession, store_path: str, offset_hours: int = 0) -> DataFrame:
    """The staging rows of a request run, written once to the checkpoint folder and read back.

    Later steps of a run read this snapshot, so they all see the same rows even if the store
    changes underneath.
    """
    store, staged = _staged(spark, store_path, (26,))
    return materialize(eav.flatten_entities(store, staged, "requests", offset_hours))


def cast_to_text(spark: SparkSession, store_path: str, offset_hours: int = 0) -> DataFrame:
    """Every value row of the store in its text form under its attribute name.

    Booleans become '1'/'0', integers and referenced keys decimal text, times
    'yyyy-MM-dd HH:mm:ss' with seconds dropped; strings and texts stay as stored.
    """
    store = _store(spark, store_path)
    parts = [
        eav.extract_booleans(store, None),
        eav.extract_datetimes(store, None, offset_hours),
        eav.extract_integers(store, None),
        eav.extract_strings(store, None),
        eav.extract_texts(store, None),
        eav.extract_reference_keys(store, None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_boundary_diff(spark: SparkSession, store_path: str) -> DataFrame:
    """Midnights crossed between each finished request's creation and its commit (UTC as stored)."""
    store = _store(spark, store_path)
    req = _logs(spark, store_path).requests
    created = eav.attribute_key(store, "CreatedTime")
    committed = eav.attribute_key(store, "CommittedTime")
    times = (
        store.value_datetime.where(F.col("AttributeKey").isin([created, committed]))
        .groupBy("ObjectKey")
        .agg(
            F.max(F.when(F.col("AttributeKey") == created, F.col("ValueDateTime"))).alias("created"),
            F.max(F.when(F.col("AttributeKey") == committed, F.col("ValueDateTime"))).alias("committed"),
        )
    )
    return req.select("ObjectKey").join(times, "ObjectKey", "inner").select(
        "ObjectKey", "created", "committed", F.datediff(F.to_date("committed"), F.to_date("created")).alias("days")
    )


def scan_archive(spark: SparkSession, store_path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly cycle on a fresh archive and read each of its four tables back: row counts."""
    archive = _fresh_archive(spark, "archive")
    jobs.archive_cycle(_store(spark, store_path), archive, ArchiveConfig(as_of=as_of))
    counts = [
        archive.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in ("requests_log", "request_details", "approvals_log", "daily_totals")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
