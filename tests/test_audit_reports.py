"""Audit and management reports against their statements, and losses found one by one."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from conftest import data_dir
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from nightjar.plans import audit, management
from nightjar.plans.jobs import restate_daily_totals
from nightjar.plans.logs import FirstRunLogs, request_details
from nightjar.plans.store_sql import TOTALS_BY_DAY
from nightjar.session import materialize
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store

CASES = {
    "trail": (audit.request_audit_trail, audit.AUDIT_TRAIL),
    "control": (audit.approval_control_audit, audit.CONTROL_AUDIT),
    "departments": (management.department_report_monthly, management.DEPARTMENT_REPORT),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_its_statement(spark, name, folder):
    report, statement = CASES[name]
    path = data_dir(folder)
    assert_same_rows(report(spark, path), duck(path), statement)


@pytest.mark.parametrize("zone", ["Europe/Berlin", "UTC", "America/St_Johns"])
def test_local_days_follow_the_zone(spark, zone):
    path = data_dir("odd")
    con = duck(path)
    times = con.sql("SELECT * FROM value_datetime").df()

    def local(at):
        return None if pd.isna(at) else at.to_pydatetime().replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)

    moved = pd.DataFrame({**times, "ValueDateTime": pd.Series([local(t) for t in times["ValueDateTime"]], dtype="datetime64[us]")})
    con.register("moved", moved)
    con.sql("CREATE OR REPLACE VIEW value_datetime AS SELECT * FROM moved")
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(management.daily_totals_in_zone(spark, path, zone), con, TOTALS_BY_DAY)
    finally:
        spark.conf.set("spark.sql.session.timeZone", session_zone)


def test_only_what_the_archive_lacks_is_reported(spark):
    store = read_store(spark, data_dir("sf0.001"))
    logs = FirstRunLogs(store)
    requests, details, approvals = map(materialize, (logs.requests, request_details(store), logs.approvals))
    before = {r.request_key: r for r in audit.purge_losses(store, requests, details, approvals).collect()}
    whole = [r.ObjectKey for r in requests.select("ObjectKey").collect() if r.ObjectKey not in before]
    with_details = details.where(F.col("ObjectKey").isin(whole)).first()
    answered = approvals.where(F.col("Request").isin([k for k in whole if k != with_details.ObjectKey])).orderBy("Request").collect()
    lost = answered[0]
    unlinked = next(r for r in answered if r.Request != lost.Request)
    unlogged = next(k for k in whole if k not in (with_details.ObjectKey, lost.Request, unlinked.Request))
    details_of = details.where(F.col("ObjectKey") == with_details.ObjectKey).count()
    link = F.when(F.col("ObjectKey") != unlinked.ObjectKey, F.col("Request"))
    after = {r.request_key: r for r in audit.purge_losses(
        store, requests.where(F.col("ObjectKey") != unlogged), details.where(F.col("ObjectKey") != with_details.ObjectKey),
        approvals.where(F.col("ObjectKey") != lost.ObjectKey).withColumn("Request", link)).collect()}
    new = {k: r for k, r in after.items() if r != before.get(k)}
    assert new.keys() == {with_details.ObjectKey, lost.Request, unlinked.Request, unlogged}
    assert new[with_details.ObjectKey].lost_parameters == details_of
    assert new[lost.Request].unlogged_responses == 1 and new[unlinked.Request].unlinked_responses == 1
    assert not new[unlogged].logged and all(r.logged for k, r in new.items() if k != unlogged)


def test_only_days_that_differ_are_restated(spark, scratch):
    archive = ArchiveTables(spark, scratch)
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    row = lambda key, time: (key, "R", "Ann Person", time, "Put", None, None, None, "Completed", None)
    archive.append("requests_log", spark.createDataFrame([row(1, at(3, 8)), row(2, at(3, 9)), row(3, at(4, 9))], archive.schemas["requests_log"]))
    answer = {"ObjectKey": 9, "ApprovalTime": at(4, 10), "Request": 2}
    archive.append("approvals_log", spark.createDataFrame([answer], archive.schemas["approvals_log"]))
    stored = [(dt.date(2025, 3, 3), 1, 1, 0, 0, 0, 0, 0), (dt.date(2025, 3, 4), 1, 1, 1, 0, 0, 0, 0), (dt.date(2025, 3, 5), 0, 0, 0, 0, 0, 0, 0)]
    archive.append("daily_totals", spark.createDataFrame(stored, archive.schemas["daily_totals"]))
    found = sorted(tuple(r) for r in restate_daily_totals(archive).collect())
    assert found == [(dt.date(2025, 3, 3), 2, 2, 0, 0, 0, 0, 0, 1, 0), (dt.date(2025, 3, 4), 1, 1, 1, 0, 0, 1, 0, 0, 1)]
    assert sorted(map(tuple, archive.read("daily_totals").collect())) == [r[:8] for r in found] + stored[2:]
    assert restate_daily_totals(archive).count() == 0
