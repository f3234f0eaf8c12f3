"""The archive run continuously over the store's tables read as append-only streams.

Objects and value rows may arrive in any order and any split: a request whose final status or
display name arrives in a later batch is archived in that batch, and a logged request whose
other values (or whose requestor's or target's names) arrive later is rewritten with them, so
the log always equals a first run over everything received.  Each micro-batch is landed once
(see :mod:`nightjar.streaming.landing`); only the requests and responses it touches are recomputed
and replaced by key.  A replayed batch writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from nightjar.config import ArchiveConfig
from nightjar.operators.eav import attribute_key, staged_objects
from nightjar.operators.requests import request_log_rows
from nightjar.operators.skew import lookup_join
from nightjar.plans.logs import approvals_log, request_details
from nightjar.session import materialize
from nightjar.schemas import STORE_TABLES, VALUE_TABLES
from nightjar.sources.archive import ArchiveTables
from nightjar.sources.store import Store
from nightjar.streaming.landing import BatchLanding

STREAMED_TABLES = ("objects", *VALUE_TABLES)


def _envelope_schema() -> StructType:
    fields = {"table": StringType()}
    for name in STREAMED_TABLES:
        for f in STORE_TABLES[name].fields:
            fields.setdefault(f.name, f.dataType)
    return StructType([StructField(n, t, True) for n, t in fields.items()])


ENVELOPE = _envelope_schema()


def table_stream(spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table under its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def store_stream(spark: SparkSession, locations: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Objects and value rows of all streamed tables as one stream of envelope rows."""
    parts = []
    for name in STREAMED_TABLES:
        s = table_stream(spark, locations[name], STORE_TABLES[name], max_files_per_trigger)
        parts.append(
            s.select(
                *[
                    F.lit(name).alias("table") if f.name == "table"
                    else (F.col(f.name) if f.name in s.columns else F.lit(None).cast(f.dataType).alias(f.name))
                    for f in ENVELOPE.fields
                ]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_store(landing: BatchLanding, attribute_defs: DataFrame) -> Store:
    """The store as landed so far: each table is the envelope rows of that table."""
    rows = landing.read()
    tables = {
        name: rows.where(F.col("table") == F.lit(name)).select(*STORE_TABLES[name].fieldNames())
        for name in STREAMED_TABLES
    }
    return Store(attribute_defs=attribute_defs, **tables)


def touched_objects(store: Store, arrived: DataFrame) -> DataFrame:
    """Objects whose log row can change: those with new rows, and those that refer to an object with new rows.

    A request depends on its Creator and Target, a response on its Creator and Approval.  A service
    account referenced by a third of all requests can arrive late; the reference rows are matched
    to the arrived objects with a salted join so that key is spread out.
    """
    keys = [k for k in (attribute_key(store, name) for name in ("Creator", "Target", "Approval")) if k is not None]
    refs = store.value_reference.where(F.col("AttributeKey").isin(keys)).select("ObjectKey", "ValueReference")
    hits = lookup_join(
        refs, "ValueReference", arrived.select(F.col("ObjectKey").alias("_arrived"), F.lit(True).alias("_hit")), "_arrived"
    )
    return arrived.unionByName(hits.select("ObjectKey")).distinct()


def refresh_requests(store: Store, archive: ArchiveTables, touched: DataFrame, cfg: ArchiveConfig) -> None:
    """Recompute the log rows and details of the touched requests and replace theirs by key; expired ones stay out."""
    staged = staged_objects(store, [cfg.request_type], archive.read("expired_keys"), cfg.display_name_key).join(
        touched, "ObjectKey", "left_semi")
    old_details = archive.read("request_details")
    archive.replace("request_details", request_details(store, None, old_details, cfg, staged=staged))
    old_log = archive.read("requests_log")
    rows = request_log_rows(store, staged, cfg, cfg.terminal_statuses)
    archive.replace("requests_log", old_log.join(touched, "ObjectKey", "left_anti").unionByName(rows))


def refresh_responses(store: Store, archive: ArchiveTables, touched: DataFrame, cfg: ArchiveConfig) -> None:
    """Recompute the log rows of the touched responses and replace theirs by key; expired ones stay out."""
    log = archive.read("approvals_log")
    # A response is linked through its approval, which may have arrived long before.
    approvals = store.value_reference.where(F.col("AttributeKey") == F.lit(attribute_key(store, "Approval"))).join(
        touched, "ObjectKey", "left_semi").select(F.col("ValueReference").alias("ObjectKey"))
    staged = staged_objects(store, cfg.approval_types, None, cfg.display_name_key).join(
        touched.unionByName(approvals), "ObjectKey", "left_semi")
    rows = approvals_log(store, log.join(touched, "ObjectKey", "left_semi"), cfg, only=touched,
                         expired=archive.read("expired_keys"), staged=staged)
    archive.replace("approvals_log", log.join(touched, "ObjectKey", "left_anti").unionByName(rows))


def start_archive_stream(
    spark: SparkSession,
    locations: dict[str, str],
    attribute_defs: DataFrame,
    archive_root: str,
    checkpoint: str,
    cfg: ArchiveConfig = ArchiveConfig(),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the continuous archive; ``available_now`` processes what exists and stops."""
    landing = BatchLanding(spark, f"{checkpoint.rstrip('/')}/landing", ENVELOPE)
    archive = ArchiveTables(spark, archive_root)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        landing.append_once(batch_id, batch.sortWithinPartitions("table"))
        store = landed_store(landing, attribute_defs)
        arrived = landing.read().where(F.col("_batch") == F.lit(batch_id)).select("ObjectKey").distinct()
        touched = materialize(touched_objects(store, arrived))
        refresh_requests(store, archive, touched, cfg)
        refresh_responses(store, archive, touched, cfg)

    writer = (
        store_stream(spark, locations, max_files_per_trigger)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
