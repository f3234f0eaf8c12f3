"""Micro-batches kept as files, written at most once per batch id.

``foreachBatch`` may run a batch again after a failure.  :class:`BatchLanding` keeps the rows of
each batch in its own folder; a batch whose folder is already committed (has ``_SUCCESS``) is
not written again, and an interrupted attempt is left aside and ignored by readers.  The landed
batches are the state of the streaming jobs: they survive restarts next to the query checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_BATCH = re.compile(r"^b(\d{12})-a(\d{3})$")


class BatchLanding:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self) -> list[tuple[int, int, bool]]:
        """(batch, attempt, committed) of every landed folder: one listing and one glob, not a check per folder."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        markers = self._fs.globStatus(self._Path(f"{self.root}/b*-a*/_SUCCESS")) or []
        done = {m.getPath().getParent().getName() for m in markers}
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            m = _BATCH.match(name)
            if m and status.isDirectory():
                out.append((int(m.group(1)), int(m.group(2)), name in done))
        return sorted(out)

    def committed(self) -> list[str]:
        """One committed folder per batch id (its first committed attempt)."""
        seen: dict[int, str] = {}
        for batch, attempt, ok in self._attempts():
            if ok and batch not in seen:
                seen[batch] = f"{self.root}/b{batch:012d}-a{attempt:03d}"
        return [seen[b] for b in sorted(seen)]

    def append_once(self, batch_id: int, rows: DataFrame) -> bool:
        """Write the rows of ``batch_id`` unless that batch is already committed; True if written."""
        attempts = [a for a in self._attempts() if a[0] == batch_id]
        if any(ok for _, _, ok in attempts):
            return False
        attempt = max((a for _, a, _ in attempts), default=-1) + 1
        rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("bigint").alias("_batch")).write.parquet(
            f"{self.root}/b{batch_id:012d}-a{attempt:03d}"
        )
        return True

    def read(self) -> DataFrame:
        """All landed rows, with the id of the batch that brought them in ``_batch``."""
        schema = StructType([*self.schema.fields, StructField("_batch", LongType(), True)])
        paths = self.committed()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
