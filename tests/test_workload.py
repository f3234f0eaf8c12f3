"""Daily workload reports, and responses stamped too early, on the dirty store and on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows, duck
from nightjar.plans.logs import request_details
from nightjar.plans.workload import APPROVER_BACKLOG, approver_backlog_daily, request_parameter_changes_by_property
from nightjar.schemas import STORE_TABLES
from nightjar.sources.store import SchemaMismatch, read_store, scan_store


def _write(spark, tables, folder):
    for name, schema in STORE_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


DEFINITIONS = [(40, "CreatedTime", "DateTime"), (22, "Approval", "Reference"), (23, "Request", "Reference")]


def test_backlog_equals_a_count_for_every_day(spark):
    path = data_dir("odd")
    assert_same_rows(approver_backlog_daily(spark, path), duck(path), APPROVER_BACKLOG)


def test_changes_add_up_to_the_details(spark):
    path = data_dir("odd")
    changes = request_parameter_changes_by_property(spark, path)
    assert changes.agg(F.sum("changes")).first()[0] == request_details(read_store(spark, path)).count() > 0
    assert changes.groupBy("day", "property", "Operation").count().where("count > 1").count() == 0


def test_scan_counts_a_bad_row_once_and_checks_every_file(spark, tmp_path):
    store = {"attribute_defs": [*DEFINITIONS, DEFINITIONS[0]], "value_datetime": [(1, 40, None)]}
    path = _write(spark, store, tmp_path)
    counts = {r.table_name: (r.rows_read, r.rows_bad) for r in scan_store(spark, path).collect()}
    assert counts["value_datetime"] == (1, 1)
    spark.sql("select 1L ObjectKey, 40 AttributeKey, 'x' ValueInteger, 1 Extra").write.mode("append").parquet(
        f"{path}/value_integer.parquet")
    try:
        scan_store(spark, path)
    except SchemaMismatch:
        return
    raise AssertionError("a file with other columns was accepted")
