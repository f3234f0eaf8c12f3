"""Text forms of stored values and the case- and trailing-space-blind comparison."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bool_to_text(c: Column) -> Column:
    """'1' for true, '0' for false, NULL for NULL (Spark's own cast would give 'true')."""
    return c.cast("int").cast("string")


def key_to_text(c: Column) -> Column:
    """An integer or key in decimal, '-' for negatives, no padding."""
    return c.cast("string")


def norm_text(c: Column) -> Column:
    """Lower case without trailing spaces: how the store's text keys compare.

    Leading spaces are kept, so ' Completed' does not equal 'Completed'.
    """
    return F.lower(F.rtrim(c))


def norm_in(c: Column, values: Iterable[str]) -> Column:
    """True when ``c`` equals one of ``values`` under :func:`norm_text`; NULL never matches."""
    wanted = sorted({v.lower().rstrip(" ") for v in values})
    if not wanted:
        return F.lit(False)
    return norm_text(c).isin(wanted)


def suffix_name(c: Column, suffix: str) -> Column:
    """Attribute name followed by a suffix such as 'Name' or 'GUID'."""
    return F.concat(c, F.lit(suffix)) if suffix else c
