"""Approval history: one log row per approval response, linked back to the request it answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.config import RESPONSE_OBJECT_TYPE, ArchiveConfig
from nightjar.functions.text import norm_in
from nightjar.operators.eav import _named_values, flatten_entities, pivot_attributes, presence_flags
from nightjar.schemas import APPROVALS_LOG
from nightjar.sources.store import Store

# Log column -> staged attribute that fills it.
APPROVAL_COLUMN_SOURCES = {
    "Approver": "CreatorGUID",
    "ApproverName": "CreatorName",
    "ApprovalTime": "CreatedTime",
    "Decision": "Decision",
    "Reason": "Reason",
}


def response_keys(store: Store, staged: DataFrame, object_type_attribute: str = "ObjectType") -> DataFrame:
    """Staged objects with an ObjectType value equal to 'ApprovalResponse' (no case, no trailing spaces)."""
    types = _named_values(store, "value_string", [object_type_attribute]).where(
        norm_in(F.col("ValueString"), [RESPONSE_OBJECT_TYPE])
    )
    return staged.select("ObjectKey").join(types.select("ObjectKey"), "ObjectKey", "left_semi")


def register_responses(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Key-only log rows for the responses not yet in ``log``; all other columns NULL."""
    new = responses.select("ObjectKey").join(log.select("ObjectKey"), "ObjectKey", "left_anti")
    return new.select(
        *[F.col(f.name) if f.name == "ObjectKey" else F.lit(None).cast(f.dataType).alias(f.name) for f in APPROVALS_LOG.fields]
    )


def link_response_to_request(store: Store, staged: DataFrame) -> DataFrame:
    """``ObjectKey, Request``: through a response's Approval reference to that approval's Request.

    Both objects must be staged.  The largest Request key over all pairs is kept, even when the
    request itself is missing, unnamed or unfinished.  Keys are joined as BIGINT, never as text.
    """
    refs = _named_values(store, "value_reference", ["Approval", "Request"]).join(
        staged.select("ObjectKey"), "ObjectKey", "left_semi"
    )
    approval_of = refs.where(F.col("Name") == "Approval").select("ObjectKey", F.col("ValueReference").alias("_approval"))
    request_of = refs.where(F.col("Name") == "Request").select(
        F.col("ObjectKey").alias("_approval"), F.col("ValueReference").alias("_request")
    )
    # Reduce each side to one row per pair key before joining: an approval's Request list is
    # aggregated to its largest key, so the join is one-to-one on the approval.
    request_max = request_of.groupBy("_approval").agg(F.max("_request").alias("_request"))
    pairs = approval_of.dropDuplicates(["ObjectKey", "_approval"]).join(request_max, "_approval", "inner")
    return pairs.groupBy("ObjectKey").agg(F.max("_request").alias("Request"))


def approval_values(store: Store, staged: DataFrame, cfg: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """Per staged object: the five fill values and a presence flag for each.

    ``_has_<attr>`` is true when the object has any row of the attribute, even a NULL one, which
    is what decides between overwriting and keeping a logged value.
    """
    wanted = list(APPROVAL_COLUMN_SOURCES.values())
    long = flatten_entities(store, staged, "approvals", cfg.offset_hours, cfg.keep_seconds, wanted=wanted,
                            rows_per_task=cfg.rows_per_task, together=True)
    return pivot_attributes(long, wanted, presence_flags(wanted))


def fill_approval_columns(
    log: DataFrame,
    values: DataFrame,
    links: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Update semantics: each column takes the staged value when its attribute is present, else keeps its own.

    A present attribute whose values are all NULL overwrites with NULL.  With ``links``, Request is
    replaced for linked responses and kept for the others.  ``columns`` limits the update to
    some of the five filled columns; the others are left as they are.  Log rows without staged
    values are unchanged, and no row is added or lost.
    """
    updated = set(APPROVAL_COLUMN_SOURCES if columns is None else columns)
    renamed = values.select("ObjectKey", *[F.col(c).alias(f"_new_{c}") for c in values.columns if c != "ObjectKey"])
    joined = log.join(renamed, "ObjectKey", "left")
    if links is not None:
        joined = joined.join(links.select("ObjectKey", F.col("Request").alias("_link")), "ObjectKey", "left")
    cols = []
    for f in APPROVALS_LOG.fields:
        c = f.name
        if c in APPROVAL_COLUMN_SOURCES and c in updated:
            src = APPROVAL_COLUMN_SOURCES[c]
            new = F.col(f"_new_{src}")
            if c == "ApprovalTime":
                new = new.try_cast("timestamp_ntz")
            cols.append(F.when(F.coalesce(F.col(f"_new__has_{src}"), F.lit(False)), new).otherwise(F.col(c)).cast(f.dataType).alias(c))
        elif c == "Request" and links is not None:
            cols.append(F.coalesce(F.col("_link"), F.col("Request")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
