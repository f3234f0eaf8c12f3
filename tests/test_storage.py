"""Archive versions and micro-batch landing: interrupted writes are invisible, replays write once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import data_dir
from nightjar.operators.compare import changed_rows
from nightjar.operators.key_bitmaps import key_bitmaps, keys_not_in
from nightjar.plans import jobs
from nightjar.schemas import APPROVALS_LOG, DAILY_TOTALS
from nightjar.sources import archive as archive_module
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import read_store
from nightjar.streaming.landing import BatchLanding


def _totals(spark, n):
    return spark.range(n).select(
        F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("Date"),
        *[F.col("id").alias(f.name) for f in DAILY_TOTALS.fields[1:]],
    )


def test_versions_and_interrupted_writes(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path))
    assert archive.read("daily_totals").count() == 0
    archive.replace("daily_totals", _totals(spark, 3))
    archive.append("daily_totals", _totals(spark, 2))
    assert archive.read("daily_totals").count() == 5
    # A version folder without _SUCCESS, as a job killed during its commit leaves it.
    broken = f"{archive.root}/daily_totals/v{archive._next('daily_totals'):08d}-base"
    _totals(spark, 7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{broken}/range=0")
    assert archive.read("daily_totals").count() == 5
    # The next write takes a new number and replaces everything before it.
    archive.replace("daily_totals", archive.read("daily_totals").where(F.col("AllRequests") > 0))
    assert archive.read("daily_totals").count() == 3


def test_landing_writes_each_batch_once(spark, tmp_path):
    landing = BatchLanding(spark, str(tmp_path), DAILY_TOTALS)
    assert landing.append_once(0, _totals(spark, 4))
    assert not landing.append_once(0, _totals(spark, 9))
    assert landing.append_once(1, _totals(spark, 2))
    rows = landing.read()
    assert rows.count() == 6
    assert sorted(r._batch for r in rows.select("_batch").distinct().collect()) == [0, 1]


def _log(spark, keys, decision):
    fields = [F.col("id").alias("ObjectKey") if f.name == "ObjectKey" else
              (F.lit(decision) if f.name == "Decision" else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in APPROVALS_LOG.fields]
    return spark.createDataFrame([(k,) for k in keys], "id long").select(*fields)


def test_replace_writes_only_changed_ranges(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path), keys_per_range=10)
    archive.replace("approvals_log", _log(spark, [1, 2, 11, 12, 25], "Approved"))
    first = archive.live_paths("approvals_log")
    assert len(first) == 3
    archive.replace("approvals_log", archive.read("approvals_log"))
    assert archive.live_paths("approvals_log") == first
    # One changed row, one added row and one range left without rows; the range of 1 and 2 stays.
    rows = _log(spark, [1, 2, 12, 13], "Approved").unionByName(_log(spark, [11], "Rejected"))
    archive.replace("approvals_log", rows)
    assert first[0] in archive.live_paths("approvals_log") and first[1] not in archive.live_paths("approvals_log")
    found = archive.read("approvals_log").select("ObjectKey", "Decision").collect()
    assert sorted(map(tuple, found)) == [(1, "Approved"), (2, "Approved"), (11, "Rejected"), (12, "Approved"), (13, "Approved")]
    archive.append("approvals_log", _log(spark, [3, 26], "Approved"))
    assert archive.read("approvals_log").count() == 7


def test_rerun_of_the_jobs_writes_no_rows(spark, tmp_path):
    store, archive = read_store(spark, data_dir("sf0.001")), ArchiveTables(spark, str(tmp_path), keys_per_range=500)
    for _ in range(2):
        jobs.archive_requests(store, archive)
        jobs.archive_approvals(store, archive)
        written = {t: archive.live_paths(t) for t in ("requests_log", "request_details", "approvals_log")}
        assert all(len(paths) > 1 for paths in written.values())
        assert all("/v00000001-" in path for paths in written.values() for path in paths)


def test_deltas_of_many_nights_are_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive_module, "MAX_DELTAS", 4)
    archive = ArchiveTables(spark, str(tmp_path), keys_per_range=100)
    for night in range(40):
        archive.append("approvals_log", _log(spark, [night, 1000 + night] if night % 2 else [night], "Approved"))
        assert len(archive.live_paths("approvals_log")) <= 8
    assert archive.read("approvals_log").count() == 60


def test_an_earlier_state_stays_readable(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path), keys_per_range=10)
    archive.append("approvals_log", _log(spark, [1, 2, 15], "Approved"))
    first = archive.state("approvals_log")
    archive.replace("approvals_log", _log(spark, [1], "Rejected").unionByName(_log(spark, [15, 16], "Approved")))
    before, after = archive.read("approvals_log", first), archive.read("approvals_log")
    assert sorted(map(tuple, changed_rows(before, after).collect())) == [
        (1, "changed", "Decision"), (2, "removed", None), (16, "added", None)]
    assert sorted(r.change for r in changed_rows(after, before).collect()) == ["added", "changed", "removed"]
    assert changed_rows(before, archive.read("approvals_log", first)).count() == 0


def test_bitmaps_find_the_same_new_keys_as_the_log(spark):
    rng = random.Random(4)
    keys = [rng.choice([0, 1, 32768, 32769, 11_000_000, 2**40]) + rng.randint(0, 40_000) for _ in range(3000)]
    logged = spark.createDataFrame([(k,) for k in keys[:2000]], "ObjectKey long")
    offered = spark.createDataFrame([(k, k % 3) for k in keys[1000:]], "ObjectKey long, other int")
    bitmaps = key_bitmaps(logged.limit(900)).unionByName(key_bitmaps(logged))
    expected = sorted((k, k % 3) for k in keys[1000:] if k not in set(keys[:2000]))
    assert sorted(map(tuple, keys_not_in(offered, bitmaps).collect())) == expected != []
    assert keys_not_in(offered, bitmaps.limit(0)).count() == 2000


def test_bitmaps_follow_the_log(spark, tmp_path):
    archive = ArchiveTables(spark, str(tmp_path))
    row = lambda *keys: spark.createDataFrame([{"ObjectKey": k} for k in keys], archive.schemas["requests_log"])
    new = lambda: sorted(r.ObjectKey for r in keys_not_in(row(1, 2, 3), jobs.logged_keys(archive)).collect())
    assert new() == [1, 2, 3]
    jobs.append_to_log(archive, row(1))
    state = archive.state("logged_keys")
    assert new() == [2, 3] and archive.state("logged_keys") == state
    jobs.append_to_log(archive, row())
    assert new() == [2, 3] and archive.state("logged_keys").endswith("-delta")
    archive.replace("requests_log", row(2))  # a change that the bitmaps do not know of
    assert new() == [1, 3] and archive.state("logged_keys").endswith("-base")
