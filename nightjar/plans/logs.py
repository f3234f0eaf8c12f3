"""The three archive outputs as DataFrames, computed from a store and the current archive.

These functions only plan; the jobs in :mod:`nightjar.plans.jobs` write their results.  With an
empty archive they give what a first run writes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightjar.config import ArchiveConfig
from nightjar.operators.approvals import (
    approval_values,
    fill_approval_columns,
    link_response_to_request,
    register_responses,
    response_keys,
)
from nightjar.operators.eav import staged_objects
from nightjar.operators.requests import (
    carry_over_names,
    request_log_rows,
    resolve_detail_names,
    shred_request_details,
)
from nightjar.schemas import APPROVALS_LOG, REQUEST_DETAILS, REQUESTS_LOG
from nightjar.session import materialize
from nightjar.sources.store import Store


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def staged_requests(store: Store, requests_log: DataFrame | None, cfg: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """Named requests not yet in the request log, in any status."""
    return staged_objects(store, [cfg.request_type], requests_log, cfg.display_name_key)


def new_request_rows(store: Store, requests_log: DataFrame | None = None, cfg: ArchiveConfig = ArchiveConfig()) -> DataFrame:
    """Log rows for newly finished requests (all finished named requests on an empty log)."""
    return request_log_rows(store, staged_requests(store, requests_log, cfg), cfg, cfg.terminal_statuses)


def request_details(
    store: Store,
    requests_log: DataFrame | None = None,
    old_details: DataFrame | None = None,
    cfg: ArchiveConfig = ArchiveConfig(),
    staged: DataFrame | None = None,
) -> DataFrame:
    """The details table after replacing the rows of every staged request.

    ``staged`` overrides the requests to re-shred (by default: named requests not in the log).

    Rows of requests that are not staged stay, and names are refreshed across the whole table:
    a detail that names an object by GUID shows that object's current display name.  A row whose
    object is gone keeps the name it had, matched by (ObjectKey, Property, Value).
    """
    staged = staged if staged is not None else staged_requests(store, requests_log, cfg)
    fresh = shred_request_details(store, staged, resolve=old_details is None)
    if old_details is None:
        return fresh
    restaged_old = old_details.join(staged, "ObjectKey", "left_semi")
    fresh = carry_over_names(fresh, restaged_old)
    kept = old_details.join(staged, "ObjectKey", "left_anti")
    merged = kept.unionByName(fresh.select(*REQUEST_DETAILS.fieldNames()))
    return resolve_detail_names(merged, store).select(*REQUEST_DETAILS.fieldNames())


def approvals_log(store: Store, old_log: DataFrame | None = None, cfg: ArchiveConfig = ArchiveConfig(),
                  only: DataFrame | None = None, expired: DataFrame | None = None,
                  staged: DataFrame | None = None) -> DataFrame:
    """The approval log after registering new responses and refreshing every staged one.

    Every named approval and response is staged on every run, so logged responses that are still
    in the store are refreshed; purged ones keep their row.  ``only`` limits the new responses to
    the ObjectKeys it lists; those in ``expired`` are not registered again.  ``staged`` overrides
    the approvals and responses to read (by default: all named ones).
    """
    # Staged objects feed registration, values and links: compute them once.
    staged = materialize(staged if staged is not None else staged_objects(store, cfg.approval_types, None, cfg.display_name_key))
    spark = store.objects.sparkSession
    log = old_log if old_log is not None else _empty(spark, APPROVALS_LOG)
    responses = response_keys(store, staged)
    if only is not None:
        responses = responses.join(only.select("ObjectKey"), "ObjectKey", "left_semi")
    if expired is not None:
        responses = responses.join(expired, "ObjectKey", "left_anti")
    target = log.unionByName(register_responses(responses, log))
    # Values are only needed for objects that have a log row.
    values = approval_values(store, staged.join(target.select("ObjectKey"), "ObjectKey", "left_semi"), cfg)
    links = link_response_to_request(store, staged)
    return fill_approval_columns(target, values, links).select(*APPROVALS_LOG.fieldNames())


class FirstRunLogs:
    """The logs that a first run on an empty archive writes, each planned when it is first used."""

    def __init__(self, store: Store, cfg: ArchiveConfig = ArchiveConfig()):
        self.store, self.cfg = store, cfg

    @cached_property
    def requests(self) -> DataFrame:
        return new_request_rows(self.store, None, self.cfg)

    @cached_property
    def approvals(self) -> DataFrame:
        return approvals_log(self.store, None, self.cfg)


def first_run_logs(store: Store, cfg: ArchiveConfig = ArchiveConfig()) -> tuple[DataFrame, DataFrame]:
    """(requests_log, approvals_log) that a first run on an empty archive writes."""
    logs = FirstRunLogs(store, cfg)
    return logs.requests, logs.approvals


__all__ = [
    "REQUESTS_LOG",
    "FirstRunLogs",
    "approvals_log",
    "first_run_logs",
    "new_request_rows",
    "request_details",
    "staged_requests",
]
