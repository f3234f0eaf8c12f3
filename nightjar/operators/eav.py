"""Operators over the entity-attribute-value store.

The store keeps every attribute value as a row of a typed value table.  These operators select
the objects a run works on, turn their values into long text rows ``(ObjectKey, Attribute,
Value)`` named through the attribute dictionary, resolve references to the referenced object's
GUID and display name, and pivot long rows back into one wide row per object.

Every operator takes and returns DataFrames; none of them writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.config import DISPLAY_NAME_KEY, TERMINAL_STATUSES
from nightjar.functions.text import bool_to_text, key_to_text, norm_in, suffix_name
from nightjar.functions.time import local_time_text
from nightjar.operators.key_bitmaps import likely_matches
from nightjar.operators.skew import ROWS_PER_TASK, SORTED_ROWS_PER_TASK, lookup_join, sorted_tasks
from nightjar.schemas import VALUE_TABLES
from nightjar.session import materialize
from nightjar.sources.store import Store

LONG_COLUMNS = ("ObjectKey", "Attribute", "Value")


def _long(df: DataFrame, attribute: Column, value: Column) -> DataFrame:
    return df.select(F.col("ObjectKey"), attribute.cast("string").alias("Attribute"), value.cast("string").alias("Value"))


# ---------------------------------------------------------------- object selection


def filter_object_type(objects: DataFrame, type_keys: Iterable[int]) -> DataFrame:
    """Objects whose ObjectTypeKey is one of ``type_keys`` (an empty list gives no rows)."""
    keys = [int(k) for k in type_keys]
    if not keys:
        return objects.where(F.lit(False))
    return objects.where(F.col("ObjectTypeKey").isin(keys))


def display_name_rows(store: Store, name_key: int = DISPLAY_NAME_KEY) -> DataFrame:
    """The DisplayName rows of the store: ``ObjectKey, ValueString``, NULL and repeats included."""
    return store.value_string.where(F.col("AttributeKey") == F.lit(name_key)).select("ObjectKey", "ValueString")


def require_display_name(
    store: Store, type_keys: Iterable[int], name_key: int = DISPLAY_NAME_KEY
) -> DataFrame:
    """Objects of ``type_keys`` with at least one DisplayName row, whatever its value.

    Returns ``ObjectKey, ObjectTypeKey, name_rows``; name rows are counted before the join, so an
    object with many of them still joins once.
    """
    names = display_name_rows(store, name_key).groupBy("ObjectKey").agg(F.count(F.lit(1)).alias("name_rows"))
    typed = filter_object_type(store.objects, type_keys).select("ObjectKey", "ObjectTypeKey")
    return typed.join(names, "ObjectKey", "inner")


def staged_objects(
    store: Store,
    type_keys: Iterable[int],
    logged: DataFrame | None = None,
    name_key: int = DISPLAY_NAME_KEY,
) -> DataFrame:
    """Keys of the objects a run works on: of ``type_keys``, named, and not in ``logged``.

    A semi-join keeps each object once however many DisplayName rows it has.
    """
    typed = filter_object_type(store.objects, type_keys).select("ObjectKey")
    named = typed.join(display_name_rows(store, name_key).select("ObjectKey"), "ObjectKey", "left_semi")
    if logged is not None:
        named = anti_join_archived(named, logged)
    return named


def anti_join_archived(keys: DataFrame, log: DataFrame) -> DataFrame:
    """Keys that are not yet in ``log`` (matched on ObjectKey)."""
    return keys.join(log.select("ObjectKey"), "ObjectKey", "left_anti")


def seed_rows(staged: DataFrame) -> DataFrame:
    """One marker row ``(k, 'ObjectKey', k)`` per staged object."""
    return _long(staged, F.lit("ObjectKey"), key_to_text(F.col("ObjectKey")))


# ---------------------------------------------------------------- dictionary


def dictionary(store: Store) -> list[tuple[int, str, str]]:
    """The attribute dictionary as ``(Key, Name, DataType)`` tuples.

    The dictionary is a fixed list of attribute definitions; it is read once per store so that
    attribute filters become literal key lists that reach the Parquet scan.
    """
    cached = getattr(store, "_dictionary_rows", None)
    if cached is None:
        cached = [(r.Key, r.Name, r.DataType) for r in store.attribute_defs.collect() if r.Key is not None]
        object.__setattr__(store, "_dictionary_rows", cached)
    return cached


def attribute_key(store: Store, name: str) -> int | None:
    """Key of the attribute called ``name`` (exact match), or None."""
    for key, attr, _ in dictionary(store):
        if attr == name:
            return key
    return None


def _named_values(store: Store, table: str, wanted: Sequence[str] | None = None) -> DataFrame:
    """Rows of a value table whose AttributeKey is in the dictionary, with the attribute's Name.

    With ``wanted``, only the attributes whose Name is listed are read, by a literal key filter.
    """
    value_col = VALUE_TABLES[table][0]
    entries = dictionary(store)
    if wanted is not None:
        entries = [e for e in entries if e[1] in set(wanted)]
    rows = store.table(table)
    if not entries:
        return rows.select("ObjectKey", F.lit(None).cast("string").alias("Name"), value_col).where(F.lit(False))
    keys = sorted({e[0] for e in entries})
    names = F.create_map(*[x for k, n, _ in entries for x in (F.lit(k), F.lit(n))])
    return rows.where(F.col("AttributeKey").isin(keys)).select(
        "ObjectKey", names[F.col("AttributeKey")].alias("Name"), value_col
    )


def _for_staged(rows: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Value rows of the staged objects.

    Staged objects (requests, approvals, responses) hold a bounded number of rows each; a large
    group's member list is the one hot key that can reach this join, and it never matches.
    Spark's adaptive skew handling splits that partition and its runtime Bloom filter drops
    such rows before the shuffle.
    """
    return rows if staged is None else rows.join(staged.select("ObjectKey"), "ObjectKey", "left_semi")


# ---------------------------------------------------------------- typed extraction


def extract_booleans(store: Store, staged: DataFrame | None, wanted: Sequence[str] | None = None) -> DataFrame:
    """Boolean values as '1', '0' or NULL under their attribute names."""
    rows = _for_staged(_named_values(store, "value_boolean", wanted), staged)
    return _long(rows, F.col("Name"), bool_to_text(F.col("ValueBoolean")))


def extract_datetimes(
    store: Store,
    staged: DataFrame | None,
    offset_hours: int = 0,
    keep_seconds: bool = False,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Date-times moved by ``offset_hours`` as 'yyyy-MM-dd HH:mm:ss' text, seconds 00 by default."""
    rows = _for_staged(_named_values(store, "value_datetime", wanted), staged)
    return _long(rows, F.col("Name"), local_time_text(F.col("ValueDateTime"), offset_hours, keep_seconds))


def extract_integers(store: Store, staged: DataFrame | None, wanted: Sequence[str] | None = None) -> DataFrame:
    """Integer values in decimal."""
    rows = _for_staged(_named_values(store, "value_integer", wanted), staged)
    return _long(rows, F.col("Name"), key_to_text(F.col("ValueInteger")))


def extract_strings(store: Store, staged: DataFrame | None, wanted: Sequence[str] | None = None) -> DataFrame:
    """Short string values exactly as stored, DisplayName included."""
    rows = _for_staged(_named_values(store, "value_string", wanted), staged)
    return _long(rows, F.col("Name"), F.col("ValueString"))


def extract_texts(store: Store, staged: DataFrame | None, wanted: Sequence[str] | None = None) -> DataFrame:
    """Long text values exactly as stored; no XML is parsed."""
    rows = _for_staged(_named_values(store, "value_text", wanted), staged)
    return _long(rows, F.col("Name"), F.col("ValueText"))


def extract_reference_keys(
    store: Store, staged: DataFrame | None, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Raw referenced keys in decimal under the bare attribute name; dangling ones included."""
    rows = _for_staged(_named_values(store, "value_reference", wanted), staged)
    return _long(rows, F.col("Name"), key_to_text(F.col("ValueReference")))


# ---------------------------------------------------------------- references


def object_info(store: Store, name_key: int = DISPLAY_NAME_KEY) -> DataFrame:
    """One row per object: ``ObjectKey, ObjectID, DisplayName, has_name``.

    ``DisplayName`` is the largest non-NULL name; ``has_name`` tells whether any name row exists.
    """
    names = display_name_rows(store, name_key).groupBy("ObjectKey").agg(
        F.max("ValueString").alias("DisplayName"), F.lit(True).alias("has_name")
    )
    return store.objects.select("ObjectKey", "ObjectID").join(names, "ObjectKey", "left").select(
        "ObjectKey", "ObjectID", "DisplayName", F.coalesce(F.col("has_name"), F.lit(False)).alias("has_name")
    )


def object_names(store: Store, name_key: int = DISPLAY_NAME_KEY) -> DataFrame:
    """One row per named object: ``ObjectKey, names`` where ``names`` lists every DisplayName row.

    NULL names are kept as list entries, so one output row per name row can be rebuilt.
    """
    names = display_name_rows(store, name_key).groupBy("ObjectKey").agg(
        F.collect_list(F.struct(F.col("ValueString").alias("name"))).alias("names")
    )
    return store.objects.select("ObjectKey").join(names, "ObjectKey", "inner")


def _references(store: Store, staged: DataFrame | None, wanted_bases: Sequence[str] | None) -> DataFrame:
    return _for_staged(_named_values(store, "value_reference", wanted_bases), staged)


def resolve_reference_guids(
    store: Store,
    staged: DataFrame | None,
    suffix: str = "",
    wanted: Sequence[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The referenced object's ObjectID under Name + ``suffix``; dangling references give no row."""
    bases = None if wanted is None else [w[: len(w) - len(suffix)] for w in wanted if w.endswith(suffix)]
    refs = _references(store, staged, bases)
    ids = store.objects.select(F.col("ObjectKey").alias("_ref"), "ObjectID")
    joined = lookup_join(refs, "ValueReference", ids, "_ref", "inner", rows_per_task)
    return _long(joined, suffix_name(F.col("Name"), suffix), F.col("ObjectID"))


def resolve_reference_names(
    store: Store,
    staged: DataFrame | None,
    wanted: Sequence[str] | None = None,
    name_key: int = DISPLAY_NAME_KEY,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """One row per DisplayName row of each referenced object, under Name + 'Name'.

    No row when the target is missing or unnamed; repeated reference or name rows multiply.
    """
    bases = None if wanted is None else [w[:-4] for w in wanted if w.endswith("Name")]
    refs = _references(store, staged, bases)
    names = object_names(store, name_key).withColumnRenamed("ObjectKey", "_ref")
    joined = lookup_join(refs, "ValueReference", names, "_ref", "inner", rows_per_task)
    exploded = joined.select("ObjectKey", "Name", F.explode("names").alias("_n"))
    return _long(exploded, suffix_name(F.col("Name"), "Name"), F.col("_n.name"))


def resolve_references(
    store: Store,
    staged: DataFrame | None,
    guid_suffix: str,
    wanted: Sequence[str] | None = None,
    name_key: int = DISPLAY_NAME_KEY,
    rows_per_task: int = ROWS_PER_TASK,
    sorted_rows_per_task: int = SORTED_ROWS_PER_TASK,
    tasks: int | None = None,
) -> DataFrame:
    """GUID and name rows of references in one join against :func:`object_names` and ObjectID.

    Same rows as :func:`resolve_reference_guids` plus :func:`resolve_reference_names`, with one
    pass over the references instead of two.  With ``tasks``, the rows are dealt out to so many by ObjectKey.
    """
    guid_bases = None if wanted is None else {w[: len(w) - len(guid_suffix)] for w in wanted if w.endswith(guid_suffix)}
    name_bases = None if wanted is None else {w[:-4] for w in wanted if w.endswith("Name")}
    bases = None if wanted is None else sorted(guid_bases | name_bases)
    refs = _references(store, staged, bases)
    objects, name_rows = store.objects, display_name_rows(store, name_key)
    if staged is not None:
        # References of staged objects come out of a shuffle: compute them once for all passes.
        refs = materialize(refs)
        # They point to a part of all objects, such as people and groups: only that part is shuffled.
        objects, name_rows = (
            likely_matches(rows, F.col("ObjectKey"), refs, F.col("ValueReference")) for rows in (objects, name_rows)
        )
    names = name_rows.groupBy("ObjectKey").agg(
        F.collect_list(F.struct(F.col("ValueString").alias("name"))).alias("names")
    )
    info = objects.select(F.col("ObjectKey").alias("_ref"), "ObjectID").join(
        names.withColumnRenamed("ObjectKey", "_ref"), "_ref", "left"
    )
    joined = lookup_join(refs, "ValueReference", info, "_ref", "inner", rows_per_task, sorted_rows_per_task)
    if tasks is not None:
        joined = joined.repartition(tasks, "ObjectKey")
    guid_ok = F.lit(True) if guid_bases is None else F.col("Name").isin(sorted(guid_bases))
    name_ok = F.lit(True) if name_bases is None else F.col("Name").isin(sorted(name_bases))
    guid_entry = F.when(guid_ok, F.array(F.struct(suffix_name(F.col("Name"), guid_suffix).alias("a"), F.col("ObjectID").alias("v"))))
    name_entries = F.when(
        name_ok,
        F.transform(
            F.coalesce(F.col("names"), F.array().cast("array<struct<name:string>>")),
            lambda n: F.struct(F.concat(F.col("Name"), F.lit("Name")).alias("a"), n["name"].alias("v")),
        ),
    )
    empty = F.array().cast("array<struct<a:string,v:string>>")
    entries = F.concat(F.coalesce(guid_entry, empty), F.coalesce(name_entries, empty))
    exploded = joined.select("ObjectKey", F.explode(entries).alias("_e"))
    return _long(exploded, F.col("_e.a"), F.col("_e.v"))


# ---------------------------------------------------------------- flatten and pivot


def flatten_entities(
    store: Store,
    staged: DataFrame,
    style: str = "requests",
    offset_hours: int = 0,
    keep_seconds: bool = False,
    wanted: Sequence[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    sorted_rows_per_task: int = SORTED_ROWS_PER_TASK,
    together: bool = False,
) -> DataFrame:
    """Every value of the staged objects as long text rows, references resolved.

    Rows: a marker ``(k, 'ObjectKey', k)`` per object; each typed value under its name; per
    reference to an existing object its ObjectID and, once per DisplayName row, its name under
    Name + 'Name'.  Style 'approvals' puts the ObjectID under Name + 'GUID' and adds the raw
    referenced key, dangling ones included, under Name.  ``wanted`` restricts the output to the
    listed attribute names, reading only the value rows that can produce them.

    ``together`` is for a pivot of the rows: resolved references go to the task that holds the other
    values of their object, so that the pivot moves no row again and each of its tasks stays small.
    """
    if style not in ("requests", "approvals"):
        raise ValueError("style must be 'requests' or 'approvals'")
    guid_suffix = "" if style == "requests" else "GUID"
    # Typed values are unioned first and filtered to the staged objects by one semi-join.
    typed = [
        extract_booleans(store, None, wanted),
        extract_datetimes(store, None, offset_hours, keep_seconds, wanted),
        extract_integers(store, None, wanted),
        extract_strings(store, None, wanted),
        extract_texts(store, None, wanted),
    ]
    values = typed[0]
    for p in typed[1:]:
        values = values.unionByName(p)
    # Buckets already bound what a task gets, and spare the shuffle.
    tasks = None if store.bucketed else sorted_tasks(values, sorted_rows_per_task)
    dealt = staged.select("ObjectKey") if tasks is None else staged.select("ObjectKey").repartition(tasks, "ObjectKey")
    parts = [values.join(dealt, "ObjectKey", "left_semi")]
    if style == "approvals":
        # Apart from the other values: a large group's member list is a hot key here.
        parts.append(extract_reference_keys(store, staged, wanted))
    parts.append(resolve_references(
        store, staged, guid_suffix, wanted, rows_per_task=rows_per_task, sorted_rows_per_task=sorted_rows_per_task,
        tasks=tasks if together else None,
    ))
    if wanted is None or "ObjectKey" in wanted:
        parts.append(seed_rows(dealt))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if wanted is not None:
        out = out.where(F.col("Attribute").isin(list(wanted)))
    return out


def pivot_attributes(
    long: DataFrame, attributes: Sequence[str], flags: dict[str, Column] | None = None
) -> DataFrame:
    """One row per ObjectKey; each listed attribute holds its largest non-NULL Value.

    Strings compare in code-point order.  ``flags`` adds boolean columns that are true when any
    row of the object satisfies the given condition, computed in the same aggregation.
    """
    aggs = [F.max(F.when(F.col("Attribute") == F.lit(a), F.col("Value"))).alias(a) for a in attributes]
    for name, cond in (flags or {}).items():
        aggs.append(F.max(F.when(cond, F.lit(True)).otherwise(F.lit(False))).alias(name))
    return long.groupBy("ObjectKey").agg(*aggs)


def presence_flags(attributes: Iterable[str]) -> dict[str, Column]:
    """Per attribute, a flag that is true when the object has any row of it, NULL value or not."""
    return {f"_has_{a}": F.col("Attribute") == F.lit(a) for a in attributes}


def filter_attribute_value(long: DataFrame, attribute: str, values: Iterable[str] | None = None) -> DataFrame:
    """Rows of ``attribute`` (exact name) whose Value matches one of ``values`` without case or trailing spaces."""
    keep = F.col("Attribute") == F.lit(attribute)
    values = list(values or [])
    if values:
        keep = keep & norm_in(F.col("Value"), values)
    return long.where(keep)


def terminal_condition(values: Iterable[str] = TERMINAL_STATUSES, attribute: str = "RequestStatus") -> Column:
    """Condition on long rows: a status row holding one of the final statuses."""
    return (F.col("Attribute") == F.lit(attribute)) & norm_in(F.col("Value"), values)


def semi_join_terminal(long: DataFrame, values: Iterable[str] = TERMINAL_STATUSES) -> DataFrame:
    """All rows of the objects that have at least one final status row."""
    final_keys = long.where(terminal_condition(values)).select("ObjectKey")
    return long.join(final_keys, "ObjectKey", "left_semi")
