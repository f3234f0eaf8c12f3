"""Reading the store: declared schemas, validation and quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows, duck
from nightjar.operators.eav import extract_strings, flatten_entities, pivot_attributes, staged_objects
from nightjar.plans import store_sql
from nightjar.sources.layout import read_bucketed_store, write_bucketed_store
from nightjar.sources.store import SchemaMismatch, read_store, scan_store
from nightjar.schemas import STORE_TABLES


def test_scan_store_counts_and_quarantine(spark, tmp_path):
    path = data_dir("odd")
    quarantine = str(tmp_path / "quarantine")
    counts = scan_store(spark, path, quarantine)
    assert_same_rows(counts, duck(path), store_sql.STORE_SCAN)
    bad = spark.read.schema("row string, table_name string").parquet(quarantine).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in bad} == {
        r.table_name: r.rows_bad for r in counts.collect() if r.rows_bad
    }


def test_a_file_with_another_schema_fails(spark, tmp_path):
    source = data_dir("sf0.001")
    for name, schema in STORE_TABLES.items():
        df = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        if name == "value_integer":
            df = df.withColumn("ValueInteger", F.col("ValueInteger").cast("int"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        read_store(spark, str(tmp_path))


def test_scan_store_quarantines_bad_rows(spark, tmp_path):
    from golden import golden_store

    b = golden_store()
    # Bad rows made up for the test: unknown attribute, attribute of another type, no object, repeated key.
    b.rows["value_string"].append((1, 999, "unknown attribute"))
    b.rows["value_reference"].append((1, 66, 2))
    b.rows["value_text"].append((77777, 30, "<RequestParameter/>"))
    b.rows["objects"].append((1, 100, "DUPLICATE"))
    path = b.write(spark, str(tmp_path / "store"))
    counts = {r.table_name: (r.rows_bad, r.rows_kept) for r in scan_store(spark, path, str(tmp_path / "q")).collect()}
    assert counts["value_string"][0] == 1
    assert counts["value_reference"][0] == 1
    assert counts["value_text"][0] == 1
    assert counts["objects"][0] == 2
    assert counts["value_integer"][0] == 0
    assert_same_rows(scan_store(spark, path, str(tmp_path / "q2")), duck(path), store_sql.STORE_SCAN)


def test_buckets_give_the_same_rows_without_exchanges(spark, tmp_path):
    def exchanges(df):
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning")

    plain = read_store(spark, data_dir("sf0.001"))
    write_bucketed_store(plain, str(tmp_path), 4)
    bucketed = read_bucketed_store(spark, str(tmp_path), 4)
    long = [flatten_entities(store, staged_objects(store, [26])) for store in (plain, bucketed)]
    assert sorted(map(tuple, long[0].collect()), key=repr) == sorted(map(tuple, long[1].collect()), key=repr)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = [pivot_attributes(extract_strings(store, staged_objects(store, [26])), ["Operation", "RequestStatus"]) for store in (plain, bucketed)]
        assert exchanges(wide[0]) >= 3 and exchanges(wide[1]) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(tuple, wide[0].collect()), key=repr) == sorted(map(tuple, wide[1].collect()), key=repr)


@pytest.mark.parametrize("style, kinds", [("requests", [26]), ("approvals", [2, 3, 15])])
def test_flattening_in_many_tasks_gives_the_same_rows(spark, style, kinds):
    store = read_store(spark, data_dir("sf0.001"))
    staged = staged_objects(store, kinds)
    whole, dealt = (flatten_entities(store, staged, style, sorted_rows_per_task=n).collect() for n in (10**9, 100))
    assert whole and sorted(map(tuple, whole), key=repr) == sorted(map(tuple, dealt), key=repr)


@pytest.mark.parametrize("style, kinds", [("requests", [26]), ("approvals", [2, 3])])
def test_a_pivot_of_dealt_rows_stays_in_their_tasks(spark, style, kinds):
    store, wanted = read_store(spark, data_dir("sf0.001")), ["CreatorName", "CreatedTime", "Decision", "Operation"]
    pivot = lambda n: pivot_attributes(flatten_entities(
        store, staged_objects(store, kinds), style, wanted=wanted, sorted_rows_per_task=n, together=True), wanted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole, dealt = pivot(10**9).collect(), pivot(100)
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < len(whole) / 4
        assert whole and sorted(map(tuple, whole), key=repr) == sorted(map(tuple, dealt.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
