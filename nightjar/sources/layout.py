"""The store kept in buckets by ObjectKey, so that work per object needs no shuffle.

All attribute values of an object lie in the bucket of the same number in every table.  Extraction,
filtering to staged objects and the pivot then run bucket by bucket; only references to other objects
still move.  Writing the buckets is one shuffle, worth it for a store that several jobs read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from nightjar.schemas import STORE_TABLES
from nightjar.sources.store import Store


def write_bucketed_store(store: Store, folder: str, buckets: int) -> None:
    """Write the store's tables below ``folder``, each with ``buckets`` files sorted by ObjectKey.

    ``buckets`` should keep a bucket of the largest table within a task's memory; it is the number of
    tasks of every later stage that uses the layout.
    """
    for name in STORE_TABLES:
        rows = store.table(name)
        if "ObjectKey" not in rows.columns:
            rows.write.parquet(f"{folder}/{name}")
            continue
        table = f"{name}_{uuid.uuid4().hex}"
        spread = rows.repartition(buckets, "ObjectKey")  # one file for each bucket
        spread.write.bucketBy(buckets, "ObjectKey").sortBy("ObjectKey").option("path", f"{folder}/{name}").saveAsTable(table)
        rows.sparkSession.sql(f"DROP TABLE {table}")  # the catalog entry only: the files belong to no table


def read_bucketed_store(spark: SparkSession, folder: str, buckets: int) -> Store:
    """The store under ``folder``, whose ``buckets`` Spark learns from catalog tables with names of their own."""
    tables, suffix = {}, uuid.uuid4().hex
    for name, schema in STORE_TABLES.items():
        if "ObjectKey" not in schema.fieldNames():
            tables[name] = spark.read.schema(schema).parquet(f"{folder}/{name}")
            continue
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name}_{suffix} ({columns}) USING parquet CLUSTERED BY (ObjectKey) SORTED BY (ObjectKey) "
                  f"INTO {buckets} BUCKETS LOCATION '{folder}/{name}'")
        tables[name] = spark.table(f"{name}_{suffix}")
    return Store(**tables, bucketed=True)
