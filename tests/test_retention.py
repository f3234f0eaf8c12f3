"""Importing archives with repeated copies, and expiring old requests for good."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F

from nightjar.config import ArchiveConfig
from nightjar.operators.totals import daily_totals
from nightjar.plans import jobs, retention
from nightjar.schemas import REQUEST_DETAILS
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store

CUTOFF = dt.datetime(2025, 3, 1)


def contents(archive, tables=("requests_log", "request_details", "approvals_log", "daily_totals")):
    return {t: Counter(map(tuple, archive.read(t).collect())) for t in tables}


def test_copies_of_whole_requests_are_removed(spark):
    # Made up: request 1 twice real, copied three times; request 2 has NULLs; request 3 was never copied.
    kept = {(1, "A", "x", None): 2, (1, "B", "y", "n"): 1, (2, "A", None, None): 1, (3, "A", "x", None): 3, (3, "C", "z", None): 2}
    copies = {1: 3, 2: 4, 3: 1}
    rows = [row for row, n in kept.items() for _ in range(n * copies[row[0]])]
    found = retention.without_copies(spark.createDataFrame(rows, REQUEST_DETAILS)).collect()
    assert {tuple(r)[:4]: r.rows_kept for r in found} == kept and sum(r.rows_found for r in found) == len(rows)


def test_archiving_goes_on_from_an_imported_archive(spark, tmp_path):
    store, cfg = read_store(spark, data_dir("sf0.001")), ArchiveConfig(as_of=dt.date(2025, 3, 12))
    old, new = (ArchiveTables(spark, str(tmp_path / name)) for name in ("old", "new"))
    jobs.archive_cycle(store, old, cfg)
    tables = [old.read(t) for t in ("requests_log", "request_details", "approvals_log", "daily_totals")]
    doubled = [t.unionAll(t) if "Property" in t.columns or "Date" in t.columns else t for t in tables]
    retention.import_archive(new, *doubled)
    logs = ("requests_log", "approvals_log", "daily_totals")
    assert contents(new, logs) == contents(old, logs)
    imported = contents(new)
    assert set(imported["request_details"]) == set(contents(old)["request_details"])
    retention.import_archive(new, *(new.read(t) for t in imported))
    assert contents(new) == imported
    jobs.archive_cycle(store, new, cfg)
    assert contents(new, logs) == contents(old, logs)


def test_expired_requests_do_not_come_back(spark, tmp_path):
    store, cfg = read_store(spark, data_dir("sf0.001")), ArchiveConfig(as_of=dt.date(2025, 3, 12))
    archive = ArchiveTables(spark, str(tmp_path))
    jobs.archive_cycle(store, archive, cfg)
    before, day = contents(archive), dt.date(2025, 3, 3)
    total = lambda: daily_totals(archive.read("requests_log"), archive.read("approvals_log"), day).collect()
    counted = total()
    requests = {r[0]: r for r in before["requests_log"]}
    answers = [(r[4], r[3]) for r in before["approvals_log"]]
    recent = {request for request, at in answers if at is not None and at >= CUTOFF}
    gone = {k for k, r in requests.items() if r[3] is not None and r[3] < CUTOFF and k not in recent}
    # A run that stopped after the responses were removed, before the requests were.
    _, responses = retention.expired_rows(archive.read("requests_log"), archive.read("approvals_log"), CUTOFF)
    left = archive.read("approvals_log").join(responses, "ObjectKey", "left_anti")
    archive.append("expired_keys", responses.unionByName(spark.createDataFrame([(k,) for k in gone], "ObjectKey long")))
    archive.replace("approvals_log", left)
    retention.expire(archive, CUTOFF)
    expired = contents(archive)
    assert gone and {r[0] for r in expired["requests_log"]} == requests.keys() - gone
    assert expired["request_details"] == Counter({r: n for r, n in before["request_details"].items() if r[0] not in gone})
    keep = lambda r: r[4] not in gone if r[4] in requests else r[3] is None or r[3] >= CUTOFF
    assert set(expired["approvals_log"]) == {r for r in before["approvals_log"] if keep(r)}
    jobs.archive_cycle(store, archive, cfg)
    assert contents(archive) == expired and total() == counted
    assert archive.read("expired_keys").groupBy("ObjectKey").count().where(F.col("count") > 1).count() == 0


def test_expiry_report_adds_up(spark):
    found = retention.expire_archive(spark, data_dir("odd")).collect()
    assert {r.table_name for r in found} == {"requests_log", "request_details", "approvals_log", "daily_totals"}
    assert all(r.rows_expired == 0 for r in found if r.table_name == "daily_totals" or r.day is None and r.table_name != "approvals_log")
    assert all(r.rows_expired == 0 for r in found if r.day and r.day >= CUTOFF.date())
    assert sum(r.rows_expired for r in found if r.table_name == "requests_log") > 0
