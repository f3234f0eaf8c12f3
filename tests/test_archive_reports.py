"""History reports read from a written archive agree with the same reports planned from the store."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from helpers import rows
from nightjar.config import ArchiveConfig
from nightjar.plans import analytics, jobs, reports
from nightjar.plans.logs import FirstRunLogs, request_details
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store

REPORTS = [
    analytics.target_change_history,
    analytics.approval_latency_by_approver,
    analytics.member_change_log,
    analytics.policy_request_counts,
    analytics.top_requestors_monthly,
]


@pytest.fixture(scope="module")
def archive_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    store = read_store(spark, data_dir("sf0.001"))
    jobs.archive_cycle(store, ArchiveTables(spark, root), ArchiveConfig(as_of=dt.date(2025, 3, 12)))
    return root


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report_from_archive(spark, archive_root, report):
    path = data_dir("sf0.001")
    assert rows(report(spark, path, archive_root=archive_root).collect()) == rows(report(spark, path).collect())


def test_scan_archive_counts_what_the_jobs_write(spark):
    path = data_dir("sf0.001")
    store = read_store(spark, path)
    logs = FirstRunLogs(store)
    expected = {"requests_log": logs.requests.count(), "request_details": request_details(store).count(),
                "approvals_log": logs.approvals.count(), "daily_totals": 1}
    assert {r[0]: r[1] for r in reports.scan_archive(spark, path).collect()} == expected
