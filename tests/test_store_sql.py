"""Each store query against its DuckDB statement, on the small store and on the dirty copy."""

from __future__ import annotations

import pytest

from conftest import data_dir
from helpers import assert_same_rows, duck
from nightjar.plans import store_sql as sql
from nightjar.plans import reports

CASES = {
    "filter_object_type": (reports.filter_object_type, sql.OBJECTS_OF_TYPE),
    "require_display_name": (reports.require_display_name, sql.NAMED_OBJECTS),
    "seed_rows": (reports.seed_rows, sql.REQUEST_MARKERS),
    "extract_booleans": (reports.extract_booleans, sql.REQUEST_BOOLEANS),
    "extract_datetimes": (reports.extract_datetimes, sql.REQUEST_DATETIMES),
    "extract_integers": (reports.extract_integers, sql.APPROVAL_INTEGERS),
    "extract_strings": (reports.extract_strings, sql.REQUEST_STRINGS),
    "extract_texts": (reports.extract_texts, sql.REQUEST_TEXTS),
    "extract_reference_keys": (reports.extract_reference_keys, sql.APPROVAL_REFERENCE_KEYS),
    "resolve_reference_guids": (reports.resolve_reference_guids, sql.REQUEST_REFERENCE_GUIDS),
    "resolve_reference_names": (reports.resolve_reference_names, sql.REQUEST_REFERENCE_NAMES),
    "flatten_entities": (reports.flatten_entities, sql.REQUEST_LONG_ROWS),
    "shift_to_local": (reports.shift_to_local, sql.LOCAL_TIMES),
    "pivot_attributes": (reports.pivot_attributes, sql.REQUEST_PIVOT),
    "semi_join_terminal": (reports.semi_join_terminal, sql.FINISHED_REQUEST_ROWS),
    "filter_attribute_value": (reports.filter_attribute_value, sql.FINAL_STATUS_ROWS),
    "project_request_log": (reports.project_request_log, sql.PROJECTED_REQUESTS),
    "link_response_to_request": (reports.link_response_to_request, sql.RESPONSE_LINKS),
    "register_responses": (reports.register_responses, sql.REGISTERED_RESPONSES),
    "archive_requests": (reports.archive_requests, sql.FINISHED_REQUESTS),
    "archive_approvals": (reports.archive_approvals, sql.APPROVAL_RESPONSES),
    "join_approvals_requests": (reports.join_approvals_requests, sql.RESPONSE_REQUEST_PAIRS),
    "filter_days_back": (reports.filter_days_back, sql.REQUESTS_ON_DAY),
    "exclude_service_accounts": (reports.exclude_service_accounts, sql.USER_REQUESTS),
    "count_requests": (reports.count_requests, sql.COUNT_REQUESTS),
    "count_user_requests": (reports.count_user_requests, sql.COUNT_USER_REQUESTS),
    "count_approvals": (reports.count_approvals, sql.COUNT_APPROVALS),
    "approval_latency_hours": (reports.approval_latency_hours, sql.LATENCY_HOURS),
    "count_latency_le12": (reports.count_latency_le12, sql.COUNT_LE12),
    "count_latency_12_24": (reports.count_latency_12_24, sql.COUNT_12_24),
    "count_latency_24_48": (reports.count_latency_24_48, sql.COUNT_24_48),
    "count_latency_gt48": (reports.count_latency_gt48, sql.COUNT_GT48),
    "daily_totals": (reports.daily_totals, sql.DAY_TOTALS),
    "daily_totals_range": (reports.daily_totals_range, sql.TOTALS_BY_DAY),
    "archive_cycle": (reports.archive_cycle, sql.DAY_TOTALS),
    "stage_snapshot": (reports.stage_snapshot, sql.REQUEST_LONG_ROWS),
    "cast_to_text": (reports.cast_to_text, sql.STORE_AS_TEXT),
    "day_boundary_diff": (reports.day_boundary_diff, sql.COMMIT_DAYS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_store(spark, name):
    fn, statement = CASES[name]
    path = data_dir("sf0.001")
    assert_same_rows(fn(spark, path), duck(path), statement)


@pytest.mark.parametrize("name", ["archive_requests", "archive_approvals", "flatten_entities", "daily_totals_range"])
def test_dirty_store(spark, name):
    fn, statement = CASES[name]
    path = data_dir("odd")
    assert_same_rows(fn(spark, path), duck(path), statement)
