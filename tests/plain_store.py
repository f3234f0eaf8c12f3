"""A store's tables as plain Python values, for tests that recompute reports by simple loops."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

TABLES = {"value_string": "ValueString", "value_reference": "ValueReference", "value_datetime": "ValueDateTime",
          "value_text": "ValueText", "value_integer": "ValueInteger"}


def norm(text):
    return None if text is None else text.lower().rstrip(" ")


class PlainStore:
    """``values[attribute][object]`` lists all values; ``kinds`` and ``ids`` are those of each object."""

    def __init__(self, folder: str):
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        names = {r["Key"]: r["Name"] for r in read("attribute_defs")}
        objects = read("objects")
        self.kinds = {r["ObjectKey"]: r["ObjectTypeKey"] for r in objects}
        self.by_id = defaultdict(set)
        for r in objects:
            self.by_id[norm(r["ObjectID"])].add(r["ObjectKey"])
        self.values = defaultdict(lambda: defaultdict(list))
        for table, column in TABLES.items():
            for r in read(table):
                self.values[names.get(r["AttributeKey"])][r["ObjectKey"]].append(r[column])

    def all(self, key, attribute):
        return [v for v in self.values[attribute].get(key, []) if v is not None]

    def largest(self, key, attribute):
        return max(self.all(key, attribute), default=None)

    def of_kind(self, kind):
        return [k for k, found in self.kinds.items() if found == kind]

    def has(self, key, attribute, *texts):
        return any(norm(v) in texts for v in self.all(key, attribute))

    def changes(self, request):
        """(property, value, operation) of every parameter with a property."""
        for xml in self.all(request, "RequestParameter"):
            root = ET.fromstring(xml)
            local = defaultdict(list)
            for child in root:
                local[child.tag.rpartition("}")[2]].append("".join(child.itertext())[:250])
            if local["PropertyName"]:
                yield tuple((local[n] or [None])[0] for n in ("PropertyName", "Value", "Operation"))
