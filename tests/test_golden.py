"""Two nightly runs over a hand-built store, checked row by row."""

from __future__ import annotations

import datetime as dt

from golden import golden_store, guid, t
from nightjar.config import ArchiveConfig
from nightjar.plans import jobs
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store

CFG = ArchiveConfig(offset_hours=10, as_of=dt.date(2024, 3, 11), days_back=1)


def _run(spark, builder, folder, archive):
    store = read_store(spark, builder.write(spark, folder))
    return jobs.archive_cycle(store, archive, CFG)


def test_two_runs(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path / "archive"))
    builder = golden_store()
    totals = _run(spark, builder, str(tmp_path / "store1"), archive).collect()

    log = {r.ObjectKey: r for r in archive.read("requests_log").collect()}
    assert sorted(log) == [101, 102, 103, 104, 106, 108]
    assert log[101].RequestTime == t(3, 10, 0, 0) and log[102].RequestTime == t(3, 10, 0, 59)
    assert log[104].RequestorName is None and log[104].RequestTime == t(3, 10, 23, 59)
    assert log[101].Requestor == guid(1) and log[101].Target == guid(10) and log[101].TargetName == "Finance"
    assert log[101].ObjectID == guid(101)

    details = sorted((r.ObjectKey, r.Property, r.Value, r.DisplayName) for r in archive.read("request_details").collect())
    assert details == [
        (101, "Description", guid(2), None),
        (101, "Member", guid(2).lower(), "Ben"),
        (105, "Description", "pending", None),
    ]

    approvals = {r.ObjectKey: r for r in archive.read("approvals_log").collect()}
    assert sorted(approvals) == list(range(301, 311))
    assert approvals[301].ApprovalTime == t(3, 10, 12, 59) and approvals[301].Request == 101
    assert approvals[309].Request is None and approvals[307].Request == 105
    assert approvals[310].ApprovalTime == t(3, 11, 0, 0)
    assert approvals[302].Decision == "Rejected" and approvals[302].Reason == "not needed"
    assert [tuple(r) for r in totals] == [(dt.date(2024, 3, 10), 4, 2, 9, 2, 2, 2, 1)]

    # Second run: 105 finishes, person 2 is renamed, response 306 is purged.
    builder.rows["value_string"] = [
        (k, a, "Completed" if (k == 105 and v == "Authorizing") else v) for k, a, v in builder.rows["value_string"]
    ]
    builder.rename(2, "Benny").drop(306)
    totals = _run(spark, builder, str(tmp_path / "store2"), archive).collect()

    log = {r.ObjectKey: r for r in archive.read("requests_log").collect()}
    assert sorted(log) == [101, 102, 103, 104, 105, 106, 108]
    assert log[105].RequestorName == "Benny" and log[105].RequestTime == t(3, 10, 11, 0)
    assert log[106].RequestorName == "Ben" and log[108].RequestorName == "Ben"
    details = sorted((r.ObjectKey, r.Property, r.DisplayName) for r in archive.read("request_details").collect())
    assert details == [(101, "Description", None), (101, "Member", "Benny"), (105, "Description", None)]
    approvals = {r.ObjectKey: r for r in archive.read("approvals_log").collect()}
    assert len(approvals) == 10
    assert approvals[306].ApproverName == "Ben"
    assert all(r.ApproverName == "Benny" for k, r in approvals.items() if k != 306)
    assert [tuple(r) for r in totals] == [(dt.date(2024, 3, 10), 5, 3, 9, 3, 2, 2, 1)]


def test_rerun_changes_nothing(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path / "archive"))
    builder = golden_store()
    store = read_store(spark, builder.write(spark, str(tmp_path / "store")))
    jobs.archive_cycle(store, archive, CFG)
    first = {t: sorted(map(str, archive.read(t).collect())) for t in ("requests_log", "request_details", "approvals_log", "daily_totals")}
    jobs.archive_cycle(store, archive, CFG)
    second = {t: sorted(map(str, archive.read(t).collect())) for t in first}
    assert first == second


def test_later_day_adds_one_row(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path / "archive"))
    store = read_store(spark, golden_store().write(spark, str(tmp_path / "store")))
    first = [tuple(r) for r in jobs.archive_cycle(store, archive, CFG).collect()]
    later = ArchiveConfig(offset_hours=10, as_of=dt.date(2024, 3, 12), days_back=1)
    totals = sorted(tuple(r) for r in jobs.archive_cycle(store, archive, later).collect())
    assert totals[0] == first[0]
    # Response 310 at 03-11 00:00 answers request 101 of 03-10 00:00: 24 hour boundaries.
    assert totals[1] == (dt.date(2024, 3, 11), 0, 0, 1, 0, 1, 0, 0)
