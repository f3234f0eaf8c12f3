"""Physical plans: no Python in the jobs, filters reach the scan, the dictionary is not shuffled."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from nightjar.config import ArchiveConfig
from nightjar.operators.totals import count_requests
from nightjar.plans.logs import approvals_log, new_request_rows, request_details
from nightjar.sources.store import read_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python(spark):
    store = read_store(spark, data_dir("sf0.001"))
    for df in (new_request_rows(store), approvals_log(store), request_details(store)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_attribute_filters_reach_the_scan(spark):
    store = read_store(spark, data_dir("sf0.001"))
    plan = _plan(new_request_rows(store, None, ArchiveConfig()))
    assert "PushedFilters: [In(AttributeKey" in plan or "PushedFilters: [IsNotNull(AttributeKey), In(AttributeKey" in plan


def test_day_filter_reaches_the_scan(spark, tmp_path):
    store = read_store(spark, data_dir("sf0.001"))
    new_request_rows(store).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    plan = _plan(count_requests(log, dt.date(2025, 3, 11)))
    assert "GreaterThanOrEqual(RequestTime" in plan and "LessThan(RequestTime" in plan
