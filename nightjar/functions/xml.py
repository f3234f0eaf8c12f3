"""Reading the children of a RequestParameter XML fragment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightjar.config import XML_TEXT_LIMIT

# U+0001 cannot occur in XML 1.0 text, not even as a character reference, so it can separate
# the parts of one XPath result without ever colliding with document text.
_SEP = "\u0001"


def xml_has(xml: Column, path: str) -> Column:
    """True when the fragment has a node on ``path``; NULL for NULL or empty input."""
    return F.xpath_boolean(xml, F.lit(path))


def xml_first_value(xml: Column, path: str, limit: int = XML_TEXT_LIMIT) -> Column:
    """Text of the first node on ``path``, cut to ``limit`` characters; NULL when there is none.

    Entities are decoded and the text of nested elements is joined; an empty element gives ''.
    Malformed XML raises, failing the job before anything is written.
    """
    first = F.xpath_string(xml, F.lit(f"({path})[1]"))
    return F.when(xml_has(xml, path), F.substring(first, 1, limit))


def xml_parts(xml: Column, paths: Sequence[str]) -> tuple[list[Column], list[Column]]:
    """Node counts and first-node texts (uncut) of several paths, from one parse of the fragment.

    Counts are NULL for NULL or empty input.
    """
    n = len(paths)
    expr = "concat(" + ", ".join(
        [f"count({p}), '{_SEP}'" for p in paths] + [f"string({p}), '{_SEP}'" for p in paths]
    ) + ")"
    parts = F.split(F.xpath_string(xml, F.lit(expr)), _SEP, 2 * n + 1)
    counts = [parts[i].cast("int") for i in range(n)]
    texts = [parts[n + i] for i in range(n)]
    return counts, texts


def xml_first_values(xml: Column, paths: Sequence[str], limit: int = XML_TEXT_LIMIT) -> list[Column]:
    """:func:`xml_first_value` for several paths while parsing the fragment only once.

    One XPath expression returns the node count and the first node's text of every path; the
    parts are then split apart.
    """
    counts, texts = xml_parts(xml, paths)
    return [F.when(c > 0, F.substring(t, 1, limit)) for c, t in zip(counts, texts)]
