"""Row-by-row comparison of two states of a table with one row per ObjectKey."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``ObjectKey``, ``change`` and ``changed_columns`` of every row that isn't the same in both states.

    ``change`` is 'added', 'removed' or 'changed'; for the last, the names of the columns that differ
    are listed in table order.  Two NULLs are the same.
    """
    names = [c for c in before.columns if c != "ObjectKey"]
    side = lambda rows, alias: rows.select("ObjectKey", F.struct(*names).alias(alias))
    both = side(before, "old").join(side(after, "new"), "ObjectKey", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        ~F.col("old").eqNullSafe(F.col("new")), "changed")
    differing = F.concat_ws(",", *(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names))
    return both.select("ObjectKey", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")).where(
        F.col("change").isNotNull())
