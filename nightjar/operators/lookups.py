"""One value per object, and distinct references, straight from the value tables.

For reports that need a few attributes of many objects; repeated source rows change nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.text import norm_in
from nightjar.operators.eav import attribute_key, display_name_rows, filter_object_type
from nightjar.operators.skew import lookup_join
from nightjar.schemas import VALUE_TABLES
from nightjar.sources.store import Store


def attribute_rows(store: Store, table: str, attribute: str, alias: str) -> DataFrame:
    """``ObjectKey`` and the non-NULL values of one attribute, as ``alias``."""
    value = F.col(VALUE_TABLES[table][0])
    mine = F.col("AttributeKey") == F.lit(attribute_key(store, attribute))
    return store.table(table).where(mine & value.isNotNull()).select("ObjectKey", value.alias(alias))


def largest(store: Store, table: str, attribute: str, alias: str) -> DataFrame:
    """The largest value of an attribute for each object that has one."""
    return attribute_rows(store, table, attribute, alias).groupBy("ObjectKey").agg(F.max(alias).alias(alias))


def references(store: Store, attribute: str, holder: str, target: str) -> DataFrame:
    """Distinct pairs of referring and referenced object."""
    return attribute_rows(store, "value_reference", attribute, target).withColumnRenamed("ObjectKey", holder).distinct()


def keys_of_type(store: Store, type_key: int, alias: str = "ObjectKey") -> DataFrame:
    return filter_object_type(store.objects, [type_key]).select(F.col("ObjectKey").alias(alias))


def with_status(store: Store, statuses: Iterable[str], attribute: str = "RequestStatus") -> DataFrame:
    """Keys of the objects that have one of the given texts, compared without case and trailing spaces."""
    return attribute_rows(store, "value_string", attribute, "status").where(
        norm_in(F.col("status"), statuses)).select("ObjectKey").distinct()


def with_names(rows: DataFrame, store: Store, key: str, alias: str) -> DataFrame:
    """``rows`` with the largest display name of the object in ``key``, NULL if it has none.

    A key that a large share of the rows holds, such as a service account, is spread over tasks.
    """
    names = display_name_rows(store).groupBy(F.col("ObjectKey").alias("_named")).agg(F.max("ValueString").alias(alias))
    return lookup_join(rows, key, names, "_named", "left")
