"""The eight tables of the workflow store, read under declared schemas.

A file whose physical schema differs from the declared one fails the job at once rather than
producing silently coerced values.  :func:`scan_store` also validates every value row against the
dictionary and the object table and writes the rows that fail to a quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightjar.functions.time import in_zone
from nightjar.operators.skew import lookup_join
from nightjar.schemas import STORE_TABLES, VALUE_TABLES


class SchemaMismatch(ValueError):
    """A store file does not have the declared column names and types."""


@dataclass(frozen=True)
class Store:
    """DataFrames of the store, one per table; ``bucketed`` if all lie in equal buckets by ObjectKey."""

    objects: DataFrame
    attribute_defs: DataFrame
    value_string: DataFrame
    value_reference: DataFrame
    value_datetime: DataFrame
    value_text: DataFrame
    value_boolean: DataFrame
    value_integer: DataFrame
    bucketed: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Store":
        return Store(**{**{n: self.table(n) for n in STORE_TABLES}, **tables})


def _check_schema(name: str, found: StructType, declared: StructType) -> None:
    have = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if have != want:
        raise SchemaMismatch(f"{name}: file has {have}, declared {want}")


def read_table(spark: SparkSession, path: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<path>/<name>.parquet`` under its declared schema, failing on any difference."""
    declared = schema or STORE_TABLES[name]
    location = f"{path.rstrip('/')}/{name}.parquet"
    _check_schema(name, spark.read.parquet(location).schema, declared)
    return spark.read.schema(declared).parquet(location)


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Fail if any file of a table has a column of another type, or one that is not declared."""
    location = f"{path.rstrip('/')}/{name}.parquet"
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(location).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: its files have columns of different types") from error
    _check_schema(name, merged, STORE_TABLES[name])


def stream_location(spark: SparkSession, path: str, name: str) -> str:
    """Where a file stream finds table ``name``: its folder, or a pattern matching its single file.

    A file stream watches a folder for new files; a table kept as one Parquet file is matched
    by a one-file pattern instead.
    """
    location = f"{path.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(location)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return location
    return f"{path.rstrip('/')}/{name}.parque[t]"


def read_store(spark: SparkSession, path: str) -> Store:
    """Read the eight store tables under ``path`` (one Parquet file or folder per table)."""
    return Store(**{name: read_table(spark, path, name) for name in STORE_TABLES})


def store_in_zone(store: Store, zone: str) -> Store:
    """The store with all its date-times in the wall clock of ``zone``, daylight saving included."""
    times = store.value_datetime.withColumn("ValueDateTime", in_zone(F.col("ValueDateTime"), zone))
    return store.replace(value_datetime=times)


def flag_rows(store: Store, name: str) -> DataFrame:
    """The rows of one table with a boolean ``_bad`` column.

    In ``objects`` and ``attribute_defs`` a row is bad when its first column is NULL or repeated.
    A value row is bad when its AttributeKey is not in the dictionary, when the dictionary stores
    that attribute in another value table, or when its ObjectKey is not an object.  A dangling
    ValueReference is not bad.
    """
    rows = store.table(name)
    if name in ("objects", "attribute_defs"):
        key = rows.columns[0]
        # Keys are unique in a sound table, so this aggregate is one row per key.
        repeated = rows.groupBy(key).count().where(F.col("count") > 1).select(key, F.lit(True).alias("_rep"))
        flagged = rows.join(repeated, key, "left")
        return flagged.select(*rows.columns, (F.col(key).isNull() | F.col("_rep").isNotNull()).alias("_bad"))
    data_type = VALUE_TABLES[name][2]
    # One row per key, so that a repeated definition does not repeat the value rows.
    dictionary = store.attribute_defs.groupBy(F.col("Key").alias("AttributeKey")).agg(
        F.bool_or(F.col("DataType") == F.lit(data_type)).alias("_typed")
    )
    known = store.objects.select(F.col("ObjectKey").alias("_object"), F.lit(True).alias("_known")).dropDuplicates(
        ["_object"]
    )
    # A large group's member rows share one ObjectKey: the object check salts such keys.
    flagged = lookup_join(rows.join(dictionary, "AttributeKey", "left"), "ObjectKey", known, "_object", "left")
    bad = F.coalesce(~F.col("_typed"), F.lit(True)) | F.col("_known").isNull()
    return flagged.select(*rows.columns, bad.alias("_bad"))


def validate_store(store: Store) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, (kept rows, bad rows); kept rows are passed on unchanged."""
    out = {}
    for name in STORE_TABLES:
        flagged = flag_rows(store, name)
        cols = [c for c in flagged.columns if c != "_bad"]
        out[name] = (flagged.where(~F.col("_bad")).select(*cols), flagged.where(F.col("_bad")).select(*cols))
    return out


def scan_store(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Read and validate the store; write bad rows to ``quarantine`` when given.

    The quarantine holds each bad row as JSON text with its table name.  Returns one row per
    table: ``table_name, rows_read, rows_bad, rows_kept``.  With a quarantine, rows are flagged
    once: the bad rows are written, and their counts are read back from what was written.
    """
    for name in STORE_TABLES:
        check_files(spark, path, name)
    store = read_store(spark, path)
    if not quarantine:
        counts = [
            flag_rows(store, name).agg(
                F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("_bad")).alias("rows_bad")
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_bad")
            for name in STORE_TABLES
        ]
        result = counts[0]
        for c in counts[1:]:
            result = result.unionByName(c)
        return result.withColumn("rows_kept", F.col("rows_read") - F.col("rows_bad"))

    bad_rows = []
    for name in STORE_TABLES:
        flagged = flag_rows(store, name)
        cols = [c for c in flagged.columns if c != "_bad"]
        bad_rows.append(
            flagged.where(F.col("_bad")).select(F.lit(name).alias("table_name"), F.to_json(F.struct(*cols)).alias("row"))
        )
    quarantined = bad_rows[0]
    for b in bad_rows[1:]:
        quarantined = quarantined.unionByName(b)
    quarantined.write.partitionBy("table_name").parquet(quarantine)
    written = spark.read.schema("row string, table_name string").parquet(quarantine)
    parts = [written.select("table_name", F.lit(0).cast("bigint").alias("_read"), F.lit(1).cast("bigint").alias("_bad"))]
    for name in STORE_TABLES:
        # A global count gives one row even for an empty table.
        parts.append(
            store.table(name).agg(F.count(F.lit(1)).alias("_read")).select(
                F.lit(name).alias("table_name"), "_read", F.lit(0).cast("bigint").alias("_bad")
            )
        )
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.groupBy("table_name").agg(
        F.sum("_read").alias("rows_read"), F.sum("_bad").alias("rows_bad")
    ).withColumn("rows_kept", F.col("rows_read") - F.col("rows_bad"))
