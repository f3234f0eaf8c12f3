"""Streaming queries give the batch answer whatever the micro-batch split."""

from __future__ import annotations

from conftest import data_dir
from helpers import assert_same_rows, duck
from nightjar.plans import jobs, report_sql, store_sql, stream_reports
from nightjar.plans.logs import approvals_log, new_request_rows
from nightjar.schemas import STORE_TABLES
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store
from nightjar.streaming import matching
from nightjar.streaming.archive import STREAMED_TABLES, start_archive_stream
from nightjar.streaming.landing import BatchLanding


def _split_store(spark, source: str, target: str, pieces: int = 3) -> str:
    """Copy every table into ``pieces`` files written one after another, in key order.

    Keys roughly follow arrival order, so the files arrive the way the store grew: no row is
    later than the streams' allowed lateness.
    """
    for name, schema in STORE_TABLES.items():
        df = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        key = df.columns[0]
        bounds = df.approxQuantile(key, [i / pieces for i in range(1, pieces)], 0.0) if name != "attribute_defs" else []
        edges = [None, *bounds, None]
        for lo, hi in zip(edges[:-1], edges[1:]):
            part = df
            if lo is not None:
                part = part.where(df[key] > lo)
            if hi is not None:
                part = part.where(df[key] <= hi)
            part.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
    return target


def test_stream_archive_cycle_in_batches(spark, tmp_path):
    source = data_dir("sf0.001")
    split = _split_store(spark, source, str(tmp_path / "store"))
    got = stream_reports.stream_archive_cycle(spark, split, max_files_per_trigger=2)
    assert_same_rows(got, duck(source), store_sql.FINISHED_REQUESTS)


def test_streamed_responses_equal_a_batch_run_and_expired_rows_stay_out(spark, tmp_path):
    source = data_dir("sf0.001")
    split = _split_store(spark, source, str(tmp_path / "store"), pieces=2)
    store, archive = read_store(spark, source), ArchiveTables(spark, str(tmp_path / "archive"))
    gone = [row.ObjectKey for table in (approvals_log(store), new_request_rows(store))
            for row in table.select("ObjectKey").orderBy("ObjectKey").limit(3).collect()]
    archive.append("expired_keys", spark.createDataFrame([(key,) for key in gone], "ObjectKey long"))
    locations = {table: f"{split}/{table}.parquet" for table in STREAMED_TABLES}
    start_archive_stream(spark, locations, store.attribute_defs, archive.root, str(tmp_path / "checkpoint"),
                         max_files_per_trigger=1).awaitTermination()
    con = duck(source)
    for table, expected in (("approvals_log", store_sql.APPROVAL_RESPONSES), ("requests_log", store_sql.FINISHED_REQUESTS)):
        kept = f"SELECT * FROM ({expected}) WHERE ObjectKey NOT IN ({', '.join(map(str, gone))})"
        assert_same_rows(archive.read(table), con, kept)


def test_stream_windows_in_batches(spark, tmp_path):
    source = data_dir("sf0.001")
    split = _split_store(spark, source, str(tmp_path / "store"), pieces=4)
    con = duck(source)
    assert_same_rows(
        stream_reports.stream_hourly_request_counts(spark, split, max_files_per_trigger=1), con, report_sql.HOURLY_REQUESTS
    )
    assert_same_rows(
        stream_reports.stream_approval_sliding_windows(spark, split, max_files_per_trigger=1), con,
        report_sql.SLIDING_APPROVALS,
    )


def test_stream_daily_totals(spark):
    source = data_dir("sf0.001")
    assert_same_rows(
        stream_reports.stream_daily_totals(spark, source, max_files_per_trigger=1), duck(source),
        report_sql.STREAMED_DAILY_TOTALS,
    )


def test_responses_match_in_any_split_and_after_a_restart(spark, tmp_path):
    source = data_dir("sf0.001")
    con = duck(source)
    archive = ArchiveTables(spark, str(tmp_path / "archive"))
    store = read_store(spark, source)
    jobs.archive_requests(store, archive)
    jobs.archive_approvals(store, archive)
    times = {"approvals_log": "ApprovalTime", "requests_log": "RequestTime"}
    logs = {t: sorted(archive.read(t).collect(), key=lambda r: str(r[times[t]])) for t in times}
    for run in range(3):  # each run of the stream finds the next third of both logs by time, responses first
        for table, rows in logs.items():
            part = rows[run * len(rows) // 3:(run + 1) * len(rows) // 3]
            for piece in (part[len(part) // 2:], part[:len(part) // 2]):
                spark.createDataFrame(piece, archive.schemas[table]).coalesce(1).write.mode("append").parquet(str(tmp_path / table))
        matching.start_response_matching(spark, *(str(tmp_path / t) for t in ("requests_log", "approvals_log")), str(tmp_path / "result"), str(tmp_path / "checkpoint"),
                                         max_files_per_trigger=1).awaitTermination()
    found = matching.matched_responses(spark, str(tmp_path / "result"))
    assert_same_rows(found, con, matching.MATCHED_RESPONSES)
    assert BatchLanding(spark, str(tmp_path / "result"), matching.MATCHES).read().count() == found.count() > 100
