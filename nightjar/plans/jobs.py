"""The nightly archive: jobs that read the store and write the four archive tables.

Order within a run, and why:

1. request details, then new request-log rows.  Details come first so that a failure between
   the two writes loses nothing: the unlogged requests are staged again on the rerun and their
   details replaced, never doubled.
2. the approval log, refreshed for every response still in the store.
3. the totals row of the reporting day, which reads both logs and so runs last.

Each write is all-or-nothing (:class:`~nightjar.sources.archive.ArchiveTables`), and each job
reads the archive's committed state when it starts, so a stopped run is finished by running it
again with the same inputs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.config import ArchiveConfig
from nightjar.operators.approvals import approval_values, fill_approval_columns
from nightjar.operators.compare import changed_rows
from nightjar.operators.eav import staged_objects
from nightjar.operators.key_bitmaps import key_bitmaps, keys_not_in
from nightjar.operators.requests import backfill_object_id, request_log_rows
from nightjar.operators.totals import BUCKET_COLUMNS, daily_totals, daily_totals_for_days
from nightjar.plans.logs import approvals_log, request_details, staged_requests
from nightjar.session import materialize
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import Store, read_store, store_in_zone


def logged_keys(archive: ArchiveTables) -> DataFrame:
    """Bitmaps of the keys in the request log, so that a run finds new requests without reading the log.

    They are built anew only if the log was changed by anything else than :func:`append_to_log`.
    """
    state = archive.state("requests_log")
    if state and archive.read("logged_keys").agg(F.max("log_state")).first()[0] != state:
        archive.replace("logged_keys", with_state(archive, key_bitmaps(archive.read("requests_log"))))
    return archive.read("logged_keys")


def with_state(archive: ArchiveTables, bitmaps: DataFrame) -> DataFrame:
    """``bitmaps`` marked with the state of the log that they cover, and a row for the mark alone."""
    mark = archive.spark.range(0, 1, 1, 1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in archive.schemas["logged_keys"][:2]))
    return bitmaps.unionByName(mark).withColumn("log_state", F.lit(archive.state("requests_log")))


def append_to_log(archive: ArchiveTables, rows: DataFrame) -> None:
    """Add new rows to the request log, and their keys to its bitmaps."""
    added = archive.append("requests_log", rows)
    archive.append("logged_keys", with_state(archive, key_bitmaps(added)))


def archive_requests(store: Store, archive: ArchiveTables, cfg: ArchiveConfig = ArchiveConfig()) -> None:
    """Archive newly finished requests and refresh the details of every staged request."""
    known = logged_keys(archive)
    old_details = archive.read("request_details")
    # The run's requests feed both writes: compute them once.
    staged = materialize(keys_not_in(staged_requests(store, archive.read("expired_keys"), cfg), known))
    # Details first; malformed XML fails here, before anything is written.
    archive.replace("request_details", request_details(store, None, old_details, cfg, staged=staged))
    append_to_log(archive, request_log_rows(store, staged, cfg, cfg.terminal_statuses))
    # Rows written by earlier tools may lack their GUID; fill them across the whole log.
    current = archive.read("requests_log")
    if current.where(F.col("ObjectID").isNull()).limit(1).count():
        archive.replace("requests_log", backfill_object_id(current, store.objects))


def archive_approvals(store: Store, archive: ArchiveTables, cfg: ArchiveConfig = ArchiveConfig()) -> None:
    """Register new approval responses and refresh every logged response still in the store."""
    log, expired = archive.read("approvals_log"), archive.read("expired_keys")
    archive.replace("approvals_log", approvals_log(store, log, cfg, expired=expired))


def replace_day(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with its rows for the Dates of ``rows`` replaced by ``rows``."""
    return table.join(rows.select("Date"), "Date", "left_anti").unionByName(rows)


def write_daily_totals(archive: ArchiveTables, rows: DataFrame) -> None:
    """Store totals rows, replacing any earlier row of the same Date."""
    archive.replace("daily_totals", replace_day(archive.read("daily_totals"), rows))


def archive_daily_totals(archive: ArchiveTables, cfg: ArchiveConfig) -> dt.date:
    """Compute the reporting day's totals from both logs and store them."""
    day = cfg.reporting_day()
    row = daily_totals(
        archive.read("requests_log"), archive.read("approvals_log"), day, cfg.service_accounts, cfg.latency_edges
    )
    write_daily_totals(archive, row)
    return day


def archive_cycle(store: Store, archive: ArchiveTables, cfg: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """The nightly run: requests with details, approvals, then the previous day's totals.

    The clock is read once, so a run that crosses midnight still reports one day.  Returns the
    totals table after the run.
    """
    cfg = cfg.with_clock()
    archive_requests(store, archive, cfg)
    archive_approvals(store, archive, cfg)
    archive_daily_totals(archive, cfg)
    return archive.read("daily_totals")


def run_archive_cycle(
    spark: SparkSession,
    store_path: str,
    archive_root: str,
    as_of: dt.date | None = None,
    days_back: int = 1,
    offset_hours: int = 0,
    zone: str | None = None,
) -> DataFrame:
    """Read the store under ``store_path`` and run :func:`archive_cycle` against ``archive_root``.

    With ``zone``, such as 'Europe/Berlin', all times are archived in that zone's wall clock.
    """
    cfg = ArchiveConfig(offset_hours=offset_hours, as_of=as_of, days_back=days_back)
    store = read_store(spark, store_path)
    return archive_cycle(store_in_zone(store, zone) if zone else store, ArchiveTables(spark, archive_root), cfg)


def restate_daily_totals(archive: ArchiveTables, cfg: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """Recompute the stored totals from both logs and replace the days that differ.

    A request that finishes after its day's run is logged later, so the stored row never counted it.
    Returns the new rows with ``late_requests`` and ``late_latencies``, the requests and the linked
    responses that each day lacked.  Other days stay as they are; running again replaces nothing.
    """
    stored = archive.read("daily_totals")
    names = archive.schemas["daily_totals"].fieldNames()
    fresh = daily_totals_for_days(archive.read("requests_log"), archive.read("approvals_log"), stored.select("Date"),
                                  cfg.service_accounts, cfg.latency_edges)
    old, new = F.struct(*(F.col(f"old.{c}") for c in names)), F.struct(*(F.col(f"new.{c}") for c in names))
    latencies = lambda side: sum((F.col(f"{side}.{c}") for c in BUCKET_COLUMNS), F.lit(0))
    # One row for each stored day, so the comparison stays small.
    replaced = materialize(fresh.alias("new").join(stored.alias("old"), "Date").where(~old.eqNullSafe(new)).select(
        "new.*", (F.col("new.AllRequests") - F.col("old.AllRequests")).alias("late_requests"),
        (latencies("new") - latencies("old")).cast("bigint").alias("late_latencies")))
    if not replaced.isEmpty():
        write_daily_totals(archive, replaced.select(names))
    return replaced


def refresh_approvals(
    store: Store, archive: ArchiveTables, cfg: ArchiveConfig = ArchiveConfig(), columns=None
) -> None:
    """Update logged responses from the store without registering new ones.

    Only the listed ``columns`` are refreshed; every row of the log is kept.
    """
    log = archive.read("approvals_log")
    staged = staged_objects(store, cfg.approval_types, None, cfg.display_name_key)
    values = approval_values(store, staged.join(log.select("ObjectKey"), "ObjectKey", "left_semi"), cfg)
    archive.replace("approvals_log", fill_approval_columns(log, values, None, columns))


def archive_states(archive: ArchiveTables) -> dict[str, str]:
    """The present state of both logs, for :func:`archive_changes`."""
    return {table: archive.state(table) for table in ("requests_log", "approvals_log")}


def archive_changes(archive: ArchiveTables, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Requests and responses that were added, changed or removed between two states of the archive."""
    found = [changed_rows(archive.read(table, before[table]), archive.read(table, after[table])).select(
        F.lit(table).alias("table_name"), "*") for table in before]
    return reduce(DataFrame.unionByName, found)
