"""Declared schemas of the source store, the staging rows and the four archive tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


OBJECTS = _struct(("ObjectKey", LongType()), ("ObjectTypeKey", IntegerType()), ("ObjectID", StringType()))
ATTRIBUTE_DEFS = _struct(("Key", IntegerType()), ("Name", StringType()), ("DataType", StringType()))


def _value_table(value_col: str, dtype) -> StructType:
    return _struct(("ObjectKey", LongType()), ("AttributeKey", IntegerType()), (value_col, dtype))


# Value table name -> (value column, schema, DataType of the dictionary stored in it).
VALUE_TABLES = {
    "value_string": ("ValueString", _value_table("ValueString", StringType()), "String"),
    "value_reference": ("ValueReference", _value_table("ValueReference", LongType()), "Reference"),
    "value_datetime": ("ValueDateTime", _value_table("ValueDateTime", TimestampNTZType()), "DateTime"),
    "value_text": ("ValueText", _value_table("ValueText", StringType()), "Text"),
    "value_boolean": ("ValueBoolean", _value_table("ValueBoolean", BooleanType()), "Boolean"),
    "value_integer": ("ValueInteger", _value_table("ValueInteger", LongType()), "Integer"),
}

STORE_TABLES = {
    "objects": OBJECTS,
    "attribute_defs": ATTRIBUTE_DEFS,
    **{name: spec[1] for name, spec in VALUE_TABLES.items()},
}

# Staging rows: every value as text under its attribute name.
LONG = _struct(("ObjectKey", LongType()), ("Attribute", StringType()), ("Value", StringType()))

REQUESTS_LOG = _struct(
    ("ObjectKey", LongType()),
    ("Requestor", StringType()),
    ("RequestorName", StringType()),
    ("RequestTime", TimestampNTZType()),
    ("Operation", StringType()),
    ("Target", StringType()),
    ("TargetName", StringType()),
    ("TargetObjectType", StringType()),
    ("RequestStatus", StringType()),
    ("ObjectID", StringType()),
)

REQUEST_DETAILS = _struct(
    ("ObjectKey", LongType()), ("Property", StringType()), ("Value", StringType()), ("DisplayName", StringType())
)

APPROVALS_LOG = _struct(
    ("ObjectKey", LongType()),
    ("Approver", StringType()),
    ("ApproverName", StringType()),
    ("ApprovalTime", TimestampNTZType()),
    ("Request", LongType()),
    ("Decision", StringType()),
    ("Reason", StringType()),
)

DAILY_TOTALS = _struct(
    ("Date", DateType()),
    ("AllRequests", LongType()),
    ("UserRequests", LongType()),
    ("Approvals", LongType()),
    ("Approvals12h", LongType()),
    ("Approvals12to24h", LongType()),
    ("Approvals24to48h", LongType()),
    ("Approvals48hPlus", LongType()),
)

# Requests and responses that were removed from the archive by age and must not come back.
EXPIRED_KEYS = _struct(("ObjectKey", LongType()))

# The keys of the request log as bitmaps, and the state of the log that they cover.
LOGGED_KEYS = _struct(("bucket", LongType()), ("bitmap", BinaryType()), ("log_state", StringType()))

ARCHIVE_TABLES = {
    "requests_log": REQUESTS_LOG,
    "request_details": REQUEST_DETAILS,
    "approvals_log": APPROVALS_LOG,
    "daily_totals": DAILY_TOTALS,
    "expired_keys": EXPIRED_KEYS,
    "logged_keys": LOGGED_KEYS,
}
