"""Ordered operations per group that stay balanced when one group holds a large share of rows.

A window partitioned by a group key sends each whole group to one task.  When a single
requestor or target holds a third of all rows, that task does a third of the job.  The operators
here cut each group into ordered *chunks* (by default one per hour of event time), work inside
the chunks in parallel, and stitch the chunks together through a small per-chunk summary whose
size grows with the number of hours spanned, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.time import ntz_micros

DEFAULT_BUCKETS = 64
_LAST_CHUNK = 2**62


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 wall clock: a chunk key that increases with time."""
    return F.floor(ntz_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: str,
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, with their rank from 1.

    Each group is first cut into ``buckets`` by a hash of ``spread``; a bucket keeps its own
    first ``k`` rows, and only those (at most ``k * buckets`` per group) meet in the final
    ranking.  The result is exact because the order is total.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    short = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(local)).where(
        F.col("_local") <= k
    )
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = short.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_bucket", "_local")


def sequence_within(
    df: DataFrame,
    group: str,
    time_col: str,
    tie_col: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Position, previous row and time gap of each row within its group, ordered by time.

    Order: ``time_col`` ascending with NULLs last, then ``tie_col``.  Adds ``seq`` (from 1),
    ``prev_<tie_col>`` and ``prev_<time_col>`` (NULL for a group's first row).  ``chunk`` must
    be non-decreasing in that order; by default it is the hour of ``time_col``, NULL times last.
    """
    chunk = chunk if chunk is not None else F.coalesce(hour_index(F.col(time_col)), F.lit(_LAST_CHUNK))
    rows = df.withColumn("_chunk", chunk)
    order = [F.col(time_col).asc_nulls_last(), F.col(tie_col).asc()]
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(*order)
    local = (
        rows.withColumn("_rn", F.row_number().over(in_chunk))
        .withColumn("_lag_key", F.lag(tie_col).over(in_chunk))
        .withColumn("_lag_time", F.lag(time_col).over(in_chunk))
    )
    # One row per (group, chunk): its size and its last row.
    summary = rows.groupBy(group, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(F.col(time_col).isNull().alias("_null"), F.col(time_col), F.col(tie_col)),
                 F.struct(F.col(time_col).isNull(), F.col(time_col), F.col(tie_col))).alias("_last"),
    )
    by_chunk = Window.partitionBy(group).orderBy("_chunk")
    stitched = summary.select(
        group,
        "_chunk",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag(F.col("_last")).over(by_chunk).alias("_prev_last"),
    )
    joined = local.join(stitched, [group, "_chunk"], "inner")
    first_in_chunk = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_rn")).cast("int").alias("seq"),
        F.when(first_in_chunk, F.col(f"_prev_last.{tie_col}")).otherwise(F.col("_lag_key")).alias(f"prev_{tie_col}"),
        F.when(first_in_chunk, F.col(f"_prev_last.{time_col}")).otherwise(F.col("_lag_time")).alias(f"prev_{time_col}"),
    )


def sessions(
    df: DataFrame,
    group: str,
    time_col: str,
    gap_seconds: int,
    chunk: Column | None = None,
) -> DataFrame:
    """Bursts of activity per group: a new session starts after more than ``gap_seconds`` of quiet.

    Sessions are first found inside each (group, hour) chunk, then chunk sessions closer than
    the gap are merged.  Returns ``group, session_start, session_end, events``.
    """
    chunk = chunk if chunk is not None else hour_index(F.col(time_col))
    rows = df.where(F.col(time_col).isNotNull()).withColumn("_chunk", chunk)

    def _split(frame: DataFrame, keys: list[str], start: str, end: str, weight: Column) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
        prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        gap = F.timestamp_diff("MICROSECOND", prev_end, F.col(start))
        new = F.when(prev_end.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
        marked = frame.withColumn("_new", new).withColumn(
            "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        return marked.groupBy(*keys, "_sid").agg(
            F.min(start).alias("_start"), F.max(end).alias("_end"), F.sum(weight).alias("_events")
        )

    local = _split(
        rows.withColumn("_t", F.col(time_col)), [group, "_chunk"], "_t", "_t", F.lit(1)
    ).drop("_sid")
    merged = _split(local, [group], "_start", "_end", F.col("_events"))
    return merged.select(
        group, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"),
        F.col("_events").cast("bigint").alias("events"),
    )
