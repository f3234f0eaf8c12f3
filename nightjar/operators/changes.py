"""The single changes that requests carry in their XML parameters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.config import GROUP_TYPE, OPERATION_PATH, PROPERTY_PATH, REQUEST_TYPE, VALUE_PATH
from nightjar.functions.text import norm_text
from nightjar.functions.xml import xml_first_values
from nightjar.operators.lookups import keys_of_type, largest, references, with_status
from nightjar.operators.requests import request_parameters
from nightjar.operators.skew import lookup_join
from nightjar.session import materialize
from nightjar.sources.store import Store

APPLIED = ("Completed", "PostProcessingError")


def requests_in(store: Store, statuses: Iterable[str]) -> DataFrame:
    """Keys of the requests that have one of ``statuses``, named or not."""
    return keys_of_type(store, REQUEST_TYPE).join(with_status(store, statuses), "ObjectKey", "left_semi")


def applied_requests(store: Store) -> DataFrame:
    """``ObjectKey`` of the requests whose changes took effect, and when: ``committed``."""
    return requests_in(store, APPLIED).join(largest(store, "value_datetime", "CommittedTime", "committed"), "ObjectKey")


def parameter_changes(store: Store, requests: DataFrame) -> DataFrame:
    """``ObjectKey``, ``property``, ``value`` and ``operation`` of each parameter that names a property.

    Of repeated XML elements the first counts; a missing one is NULL.  Each fragment is parsed once.
    """
    found = xml_first_values(F.col("ValueText"), [PROPERTY_PATH, VALUE_PATH, OPERATION_PATH])
    parsed = request_parameters(store, requests).select(
        "ObjectKey", *(c.alias(n) for c, n in zip(found, ("property", "value", "operation"))))
    return materialize(parsed).where(F.col("property").isNotNull())


def membership_changes(store: Store, requests: DataFrame) -> DataFrame:
    """``request_key``, ``group_key``, ``member_key`` and ``added`` of each membership that ``requests`` changed.

    The groups are the requests' targets, the member is the object whose ObjectID the change names.
    """
    members = parameter_changes(store, requests).where(norm_text(F.col("property")) == "member").select(
        F.col("ObjectKey").alias("request_key"), norm_text(F.col("value")).alias("_guid"), norm_text(F.col("operation")).alias("_operation")
    ).where(F.col("_operation").isin("add", "delete") & F.col("_guid").isNotNull()).distinct()
    # Unique: ObjectIDs that differ only in case are kept together.
    ids = store.objects.groupBy(norm_text(F.col("ObjectID")).alias("_id")).agg(F.collect_set("ObjectKey").alias("_members"))
    groups = references(store, "Target", "request_key", "group_key").join(keys_of_type(store, GROUP_TYPE, "group_key"), "group_key", "left_semi")
    return lookup_join(members, "_guid", ids, "_id").join(groups, "request_key").select(
        "request_key", "group_key", F.explode("_members").alias("member_key"), (F.col("_operation") == "add").alias("added"))
