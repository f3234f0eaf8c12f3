"""Joins that stay balanced when a few keys hold a large share of the rows.

In the workflow store a single service account creates about a third of all requests and one
policy rule is referenced by almost every request.  A plain shuffle join sends every row of such
a key to one task.  :func:`lookup_join` salts the hot keys instead:

1. the rows of each key of the large side are counted (each task ships one count per distinct
   key); a key with more than ``rows_per_task`` rows is hot and gets one salt for each
   ``rows_per_task`` rows;
2. rows of a hot key get one of its salts from a hash of the row, so a retried task puts every row
   in the same bucket again; all other rows get salt 0;
3. the lookup rows of the hot keys are repeated once per salt (the lookup holds one row per key) and
   the join runs on (key, salt).

So a bucket holds about ``rows_per_task`` rows however large the key.  The list of hot keys is
broadcast; it is bounded by MAX_HOT_KEYS, and a key beyond that holds less than a hundred-thousandth
of all rows.  Rows with a NULL key never enter the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000
SORTED_ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 100_000


def sorted_tasks(rows: DataFrame, rows_per_task: int = SORTED_ROWS_PER_TASK) -> int | None:
    """In how many tasks to join ``rows`` so that each sorts about ``rows_per_task``; None if they fit into one.

    The rows are counted, so they should come straight from a scan.
    """
    tasks = -(-rows.count() // rows_per_task)
    if tasks < 2:
        return None
    # Spark keeps this number for a join only if it differs from its own and is no smaller.
    return max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1)


def deal_for(
    rows: DataFrame, keys: DataFrame, rows_per_task: int = SORTED_ROWS_PER_TASK, on: Sequence[str] | None = None
) -> DataFrame:
    """``keys`` dealt out to so many tasks that a join with ``rows`` on them sorts about ``rows_per_task`` rows in each.

    Spark sizes the tasks of a join by compressed bytes.  Short values of few kinds compress so well
    that one such task would have to sort many millions of rows.  No key may hold a large share of
    ``rows``.  They are counted first, so they should come straight from a scan; if they fit into one
    task, ``keys`` are returned as they are.  The join is on the columns ``on``, by default all of ``keys``.
    """
    tasks = sorted_tasks(rows, rows_per_task)
    return keys if tasks is None else keys.repartition(tasks, *(on or keys.columns))


def hot_keys(facts: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``_hot_key`` and ``_salts`` for every value of ``key`` with more than ``rows_per_task`` rows."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > rows_per_task).orderBy(F.col("_n").desc(), F.col(key)).limit(MAX_HOT_KEYS)
    return hot.select(F.col(key).alias("_hot_key"), F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_salts"))


def lookup_join(
    facts: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    sorted_rows_per_task: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``facts[key] == lookup[lookup_key]`` with hot keys salted.

    ``lookup`` must hold at most one row per ``lookup_key``; ``how`` is 'inner' or 'left'.
    The output has the columns of ``facts`` followed by those of ``lookup`` except its key.
    ``facts`` is read twice (to count keys, then to join); materialize it first if it is costly to compute.
    With ``sorted_rows_per_task`` its rows are counted at once, and each task of the join sorts about so many.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    info_cols = [c for c in lookup.columns if c != lookup_key]
    present = facts.where(F.col(key).isNotNull())
    # At most MAX_HOT_KEYS rows: a bounded broadcast.
    hot = F.broadcast(hot_keys(present, key, rows_per_task))

    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted = present.join(hot, F.col(key) == F.col("_hot_key"), "left").select(
        *[F.col(c) for c in facts.columns],
        F.coalesce(F.pmod(row_hash, F.col("_salts")), F.lit(0)).cast("int").alias("_salt"),
    )
    spread = lookup.join(hot, F.col(lookup_key) == F.col("_hot_key"), "left").select(
        F.col(lookup_key).alias("_lookup_key"),
        *[F.col(c) for c in info_cols],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)).alias("_lookup_salt"),
    )
    if sorted_rows_per_task is not None:
        spread = deal_for(present, spread, sorted_rows_per_task, ["_lookup_key", "_lookup_salt"])
    cond = (F.col(key) == F.col("_lookup_key")) & (F.col("_salt") == F.col("_lookup_salt"))
    out = salted.join(spread, cond, how).select(*[F.col(c) for c in facts.columns], *[F.col(c) for c in info_cols])
    if how == "left":
        types = {f.name: f.dataType for f in lookup.schema.fields}
        nulls = facts.where(F.col(key).isNull()).select(
            *facts.columns, *[F.lit(None).cast(types[c]).alias(c) for c in info_cols]
        )
        out = out.unionByName(nulls)
    return out
