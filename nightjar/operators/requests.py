"""Request history: one flat log row per finished request, and detail rows from its XML parameters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.config import (
    DISPLAY_NAME_KEY,
    PROPERTY_PATH,
    REQUEST_PIVOT_ATTRIBUTES,
    TERMINAL_STATUSES,
    VALUE_PATH,
    XML_TEXT_LIMIT,
    ArchiveConfig,
)
from nightjar.functions.text import norm_text
from nightjar.functions.xml import xml_first_values
from nightjar.operators.key_bitmaps import likely_matches
from nightjar.operators.skew import lookup_join
from nightjar.operators.eav import (
    dictionary,
    display_name_rows,
    flatten_entities,
    pivot_attributes,
    terminal_condition,
)
from nightjar.schemas import REQUEST_DETAILS, REQUESTS_LOG
from nightjar.session import materialize
from nightjar.sources.store import Store

REQUEST_PARAMETER = "RequestParameter"


def project_request_log(wide: DataFrame) -> DataFrame:
    """Rename pivoted request columns to the log's; ObjectID is written NULL, to be filled later."""
    return wide.select(
        F.col("ObjectKey").cast("bigint").alias("ObjectKey"),
        F.col("Creator").alias("Requestor"),
        F.col("CreatorName").alias("RequestorName"),
        F.col("CreatedTime").try_cast("timestamp_ntz").alias("RequestTime"),
        "Operation",
        "Target",
        "TargetName",
        "TargetObjectType",
        "RequestStatus",
        F.lit(None).cast("string").alias("ObjectID"),
    )


def backfill_object_id(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Fill each NULL ObjectID from the object table; a present ObjectID is kept."""
    ids = objects.select("ObjectKey", F.col("ObjectID").alias("_oid"))
    filled = log.join(ids, "ObjectKey", "left")
    return filled.select(
        *[F.coalesce(F.col("ObjectID"), F.col("_oid")).alias(c) if c == "ObjectID" else F.col(c) for c in log.columns]
    )


def request_log_rows(
    store: Store,
    staged: DataFrame,
    cfg: ArchiveConfig = ArchiveConfig(),
    statuses: Iterable[str] | None = TERMINAL_STATUSES,
) -> DataFrame:
    """New request-log rows for the staged requests that have reached a final status.

    Only the value rows that feed the nine pivoted attributes are read.  The final-status test
    runs inside the pivot's aggregation, so the staged rows are shuffled once, by ObjectKey.
    With ``statuses`` None, every staged request has a row, open ones too.
    """
    long = flatten_entities(
        store,
        staged,
        "requests",
        cfg.offset_hours,
        cfg.keep_seconds,
        wanted=[*REQUEST_PIVOT_ATTRIBUTES, *(["ObjectKey"] if statuses is None else [])],
        rows_per_task=cfg.rows_per_task,
        together=True,
    )
    if statuses is None:
        finished = pivot_attributes(long, REQUEST_PIVOT_ATTRIBUTES)
    else:
        wide = pivot_attributes(long, REQUEST_PIVOT_ATTRIBUTES, {"_final": terminal_condition(statuses)})
        finished = wide.where(F.col("_final")).drop("_final")
    return backfill_object_id(project_request_log(finished), store.objects).select(*REQUESTS_LOG.fieldNames())


# ---------------------------------------------------------------- details


def request_parameters(store: Store, staged: DataFrame | None) -> DataFrame:
    """The RequestParameter text rows of the staged objects: ``ObjectKey, ValueText``."""
    keys = [k for k, n, _ in dictionary(store) if n == REQUEST_PARAMETER]
    rows = store.value_text.where(F.col("AttributeKey").isin(keys) if keys else F.lit(False))
    if staged is not None:
        rows = rows.join(staged.select("ObjectKey"), "ObjectKey", "left_semi")
    return rows.select("ObjectKey", "ValueText")


def xml_parameter_values(params: DataFrame) -> DataFrame:
    """``ObjectKey, Property, Value`` of each parameter fragment, NULL where a child is missing."""
    prop, value = xml_first_values(F.col("ValueText"), [PROPERTY_PATH, VALUE_PATH], XML_TEXT_LIMIT)
    return params.select("ObjectKey", prop.alias("Property"), value.alias("Value"))


def reference_guid_names(store: Store, name_key: int = DISPLAY_NAME_KEY, asked: DataFrame | None = None) -> DataFrame:
    """Per normalised GUID of a named object, the largest display name: ``_guid, _name``.

    With ``asked``, most of the objects whose GUID is not in its ``_guid`` are left out.
    """
    objects = store.objects
    if asked is not None:
        objects = likely_matches(objects, norm_text(F.col("ObjectID")), asked, F.col("_guid"))
    names = display_name_rows(store, name_key).groupBy("ObjectKey").agg(F.max("ValueString").alias("_name"))
    return (
        objects.join(names, "ObjectKey", "inner")
        .groupBy(norm_text(F.col("ObjectID")).alias("_guid"))
        .agg(F.max("_name").alias("_name"))
    )


def reference_properties(store: Store) -> list[str]:
    """Normalised names of the attributes whose DataType is Reference."""
    return sorted({n.lower().rstrip(" ") for _, n, t in dictionary(store) if t == "Reference" and n is not None})


def resolve_detail_names(details: DataFrame, store: Store) -> DataFrame:
    """Name the objects that reference-valued details point to by GUID.

    When Property names a Reference attribute and Value equals a named object's ObjectID (both
    compared without case and trailing spaces), DisplayName becomes that object's largest name.
    Other rows keep their DisplayName.  Each GUID names one object, so the join adds no rows.
    """
    refs = reference_properties(store)
    is_ref = norm_text(F.col("Property")).isin(refs) if refs else F.lit(False)
    keyed = details.withColumn("_guid", F.when(is_ref, norm_text(F.col("Value"))))
    lookup = reference_guid_names(store, asked=keyed).withColumn("_hit", F.lit(True)).withColumnRenamed("_guid", "_ref_guid")
    joined = lookup_join(keyed, "_guid", lookup, "_ref_guid", "left")
    return joined.select(
        *[
            F.when(F.col("_hit"), F.col("_name")).otherwise(F.col("DisplayName")).alias(c) if c == "DisplayName" else F.col(c)
            for c in details.columns
        ]
    )


def shred_request_details(store: Store, staged: DataFrame, resolve: bool = True) -> DataFrame:
    """Detail rows of the staged requests' parameters that have a PropertyName child.

    Property and Value are the first PropertyName and Value texts (cut to 250 characters, Value
    NULL when absent); DisplayName names a referenced object when Property is a Reference
    attribute.  Repeated parameter rows give repeated detail rows.  With ``resolve`` False the
    names are left NULL for the caller to resolve together with other rows.
    """
    params = request_parameters(store, staged)
    # Parse each fragment once; the filter below must not be pushed into the XPath evaluation.
    parsed = materialize(xml_parameter_values(params))
    shredded = parsed.where(F.col("Property").isNotNull())
    details = shredded.withColumn("DisplayName", F.lit(None).cast("string"))
    if not resolve:
        return details.select(*REQUEST_DETAILS.fieldNames())
    return resolve_detail_names(details, store).select(*REQUEST_DETAILS.fieldNames())


def carry_over_names(new_details: DataFrame, old_details: DataFrame) -> DataFrame:
    """Keep an earlier DisplayName where the named object has since disappeared.

    A new row without a name takes the largest earlier name of the same (ObjectKey, Property, Value).
    """
    earlier = (
        old_details.where(F.col("DisplayName").isNotNull())
        .groupBy("ObjectKey", "Property", "Value")
        .agg(F.max("DisplayName").alias("_old_name"))
    )
    joined = new_details.join(earlier, ["ObjectKey", "Property", "Value"], "left")
    return joined.select(
        "ObjectKey", "Property", "Value", F.coalesce(F.col("DisplayName"), F.col("_old_name")).alias("DisplayName")
    )
