"""A small hand-built workflow store for end-to-end tests of the archive.

All names, keys and times are made up for the tests.  Two requests sit on either side of an
hour boundary, responses fall in every latency bucket, one request is pending, one approval and
one request have no display name.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession

from nightjar.schemas import STORE_TABLES

# Attribute dictionary of the test store: (Key, Name, DataType).
DICTIONARY = [
    (66, "DisplayName", "String"), (1, "ObjectType", "String"), (2, "Operation", "String"),
    (3, "TargetObjectType", "String"), (4, "RequestStatus", "String"), (5, "Decision", "String"),
    (6, "Description", "String"), (10, "Creator", "Reference"), (11, "Target", "Reference"),
    (12, "Approval", "Reference"), (13, "Request", "Reference"), (14, "Member", "Reference"),
    (20, "CreatedTime", "DateTime"), (30, "RequestParameter", "Text"), (31, "Reason", "Text"),
    (40, "IsUrgent", "Boolean"), (50, "Priority", "Integer"),
]
KEYS = {name: key for key, name, _ in DICTIONARY}
TYPE_NAMES = {26: "Request", 2: "Approval", 3: "ApprovalResponse", 100: "Person", 101: "Group"}


def guid(k: int) -> str:
    h = hashlib.md5(str(k).encode()).hexdigest().upper()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def param(prop: str, value: str) -> str:
    return f"<RequestParameter><PropertyName>{prop}</PropertyName><Value>{value}</Value></RequestParameter>"


def t(month: int, day: int, hour: int, minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute, second)


class StoreBuilder:
    def __init__(self):
        self.rows = {name: [] for name in STORE_TABLES}
        self.rows["attribute_defs"] = list(DICTIONARY)

    def obj(self, key: int, type_key: int, name: str | None = "default") -> "StoreBuilder":
        self.rows["objects"].append((key, type_key, guid(key)))
        self.value("ObjectType", key, TYPE_NAMES[type_key])
        if name == "default":
            name = f"{TYPE_NAMES[type_key]} {key}"
        if name is not None:
            self.value("DisplayName", key, name)
        return self

    def value(self, attr: str, key: int, value) -> "StoreBuilder":
        table = {
            "String": "value_string", "Reference": "value_reference", "DateTime": "value_datetime",
            "Text": "value_text", "Boolean": "value_boolean", "Integer": "value_integer",
        }[next(d for k, n, d in DICTIONARY if n == attr)]
        self.rows[table].append((key, KEYS[attr], value))
        return self

    def drop(self, key: int) -> "StoreBuilder":
        for name in STORE_TABLES:
            if name != "attribute_defs":
                self.rows[name] = [r for r in self.rows[name] if r[0] != key]
        return self

    def rename(self, key: int, name: str) -> "StoreBuilder":
        self.rows["value_string"] = [
            (k, a, name if (k == key and a == KEYS["DisplayName"]) else v) for k, a, v in self.rows["value_string"]
        ]
        return self

    def write(self, spark: SparkSession, folder: str) -> str:
        for name, schema in STORE_TABLES.items():
            spark.createDataFrame(self.rows[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return folder


def golden_store() -> StoreBuilder:
    b = StoreBuilder()
    b.obj(1, 100, "Ada").obj(2, 100, "Ben").obj(3, 100, "IdentityService, Service").obj(4, 100, None)
    b.obj(10, 101, "Finance")
    requests = {
        101: (1, t(3, 9, 14, 0, 30), "Completed"),
        102: (1, t(3, 9, 14, 59), "Denied"),
        103: (3, t(3, 10, 2, 0), "Failed"),
        104: (4, t(3, 10, 13, 59, 59), "PostProcessingError"),
        105: (2, t(3, 10, 1, 0), "Authorizing"),
        106: (2, t(3, 8, 0, 0), "Completed"),
        107: (1, t(3, 10, 3, 0), "Completed"),
        108: (2, t(3, 9, 0, 0), "Completed"),
    }
    for key, (creator, created, status) in requests.items():
        b.obj(key, 26, None if key == 107 else "default")
        b.value("Creator", key, creator).value("CreatedTime", key, created).value("RequestStatus", key, status)
        b.value("Operation", key, "Put").value("Target", key, 10).value("TargetObjectType", key, "Group")
    b.value("RequestParameter", 101, param("Member", guid(2).lower()))
    b.value("RequestParameter", 101, param("Description", guid(2)))
    b.value("RequestParameter", 105, param("Description", "pending"))
    b.value("RequestParameter", 107, param("Description", "hidden"))
    for approval, request in {201: 101, 202: 102, 203: 103, 205: 105, 206: 106, 208: 108, 209: 101}.items():
        b.obj(approval, 2, None if approval == 209 else "default")
        b.value("Request", approval, request).value("CreatedTime", approval, requests[request][1])
    responses = {
        301: (201, t(3, 10, 2, 59)), 302: (202, t(3, 10, 3, 0)), 303: (208, t(3, 10, 0, 30)),
        304: (208, t(3, 10, 1, 0)), 305: (206, t(3, 10, 0, 59)), 306: (206, t(3, 10, 1, 0)),
        307: (205, t(3, 10, 2, 0)), 308: (203, t(3, 10, 1, 59)), 309: (209, t(3, 10, 4, 0)),
        310: (201, t(3, 10, 14, 0)),
    }
    for key, (approval, created) in responses.items():
        b.obj(key, 3).value("Approval", key, approval).value("Creator", key, 2).value("CreatedTime", key, created)
        b.value("Decision", key, "Rejected" if key == 302 else "Approved")
        if key == 302:
            b.value("Reason", key, "not needed")
    return b
