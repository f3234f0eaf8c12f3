"""The four archive tables, stored as Parquet with all-or-nothing writes of what changed.

Plain Parquet has no transactions: an overwrite deletes the old files before writing new ones,
and a job that dies half way leaves a partial table behind.  Each archive table is therefore a
folder of numbered *versions*, and each version holds one sub-folder for every range of
ObjectKeys it writes.  A version is either

* a ``base``: the full contents of its ranges, or
* a ``delta``: rows added to its ranges.

Spark's file committer writes ``_SUCCESS`` into a version folder only after every task has
committed, so a version without it is an interrupted write and readers ignore it.  Readers take,
for every range, the newest committed base plus the committed deltas after it.  A new version
never touches an older one, so a job can read a table and write its next version in the same
plan, and a rerun after a failure starts again from the last committed state.

A range that has collected MAX_DELTAS deltas is written anew as a base, so reads stay cheap
however many nights have run.  Older versions are kept; they let a run be inspected, compared or
rolled back, and the library never deletes a folder it did not create in the same run.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightjar.schemas import ARCHIVE_TABLES
from nightjar.session import materialize

_VERSION = re.compile(r"^v(\d{8})-(base|delta)$")
KEYS_PER_RANGE = 1_000_000
MAX_DELTAS = 30


class ArchiveTables:
    """Read and write the archive tables under one root folder (any Hadoop file system).

    ``keys_per_range`` must stay the same for the life of an archive.  Tables without an
    ObjectKey hold a row for each day or hour; they are one range and always written whole.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None,
                 keys_per_range: int = KEYS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or ARCHIVE_TABLES)
        self.keys_per_range = keys_per_range
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ listing

    def _found(self, pattern: str) -> list[tuple[str, str]]:
        """(folder, name) of everything under the root that matches ``pattern``."""
        found = self._fs.globStatus(self._Path(f"{self.root}/{pattern}")) or []
        return [(f.getPath().getParent().getName(), f.getPath().getName()) for f in found]

    def live_paths(self, table: str, state: str | None = None) -> list[str]:
        """Folders that make up the contents of ``table``, oldest first: now, or as of an earlier ``state``."""
        committed = {version for version, _ in self._found(f"{table}/v*/_SUCCESS") if state is None or version <= state}
        live, complete = [], set()
        for version, part in sorted(self._found(f"{table}/v*/range=*"), reverse=True):
            if version in committed and part not in complete:
                live.append(f"{self.root}/{table}/{version}/{part}")
                if version.endswith("-base"):
                    complete.add(part)
        return list(reversed(live))

    def exists(self, table: str) -> bool:
        return bool(self._found(f"{table}/v*/_SUCCESS"))

    def state(self, table: str) -> str:
        """The newest committed version of ``table``, by which its present contents can be read later."""
        return max((version for version, _ in self._found(f"{table}/v*/_SUCCESS")), default="")

    def live_pattern(self, table: str) -> str:
        """One pattern for the data files of ``live_paths``, for readers that take a single location."""
        folders = [p.removeprefix(f"{self.root}/{table}/") for p in self.live_paths(table)]
        return f"{self.root}/{table}/{{{','.join(folders)}}}/*.parquet"

    # ------------------------------------------------------------ reading

    def read(self, table: str, state: str | None = None) -> DataFrame:
        """Rows of ``table`` under its declared schema, now or as of ``state``; empty before the first write."""
        schema = self.schemas[table]
        paths = self.live_paths(table, state)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ------------------------------------------------------------ writing

    def _next(self, table: str) -> int:
        versions = (_VERSION.match(name) for _, name in self._found(f"{table}/v*"))
        return max((int(v.group(1)) for v in versions if v), default=0) + 1

    def _in_ranges(self, table: str, df: DataFrame) -> DataFrame:
        """The table's columns of ``df`` and the ``range`` of each row."""
        names = self.schemas[table].fieldNames()
        number = F.expr(f"ObjectKey div {self.keys_per_range}") if "ObjectKey" in names else F.lit(0)
        return df.select(*names, number.cast("bigint").alias("range"))

    def _write(self, table: str, rows: DataFrame, kind: str, folders: list[int] = ()) -> str:
        path = f"{self.root}/{table}/v{self._next(table):08d}-{kind}"
        for number in folders:  # a folder that stays without files says that the range has no rows any more
            self._fs.mkdirs(self._Path(f"{path}/range={number}"))
        together = rows.hint("rebalance", F.col("range"))
        together.write.mode("append" if folders else "errorifexists").partitionBy("range").parquet(path)
        return path

    def _changed(self, table: str, rows: DataFrame) -> tuple[list[int], list[int]]:
        """Ranges in which ``rows`` differ from the current ones: those with rows, and those left without."""
        names = self.schemas[table].fieldNames()
        # The hash skips nulls, so their places are hashed too.
        row = F.xxhash64(*names, *[F.col(c).isNull() for c in names]).cast("decimal(20,0)")
        digests = lambda df: df.groupBy("range").agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias("digest"))
        old = digests(self._in_ranges(table, self.read(table))).withColumnRenamed("digest", "old")
        differ = digests(rows).join(old, "range", "full").where(~F.col("digest").eqNullSafe(F.col("old")))
        found = differ.select("range", F.col("digest").isNotNull().alias("filled")).collect()
        return [r["range"] for r in found if r.filled], [r["range"] for r in found if not r.filled]

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to ``table`` in one all-or-nothing write, and return the added rows as stored."""
        added = self._write(table, self._in_ranges(table, df), "delta")
        folders = (p.rsplit("/", 2)[1:] for p in self.live_paths(table))
        deltas = Counter(part.removeprefix("range=") for version, part in folders if version.endswith("-delta"))
        crowded = [int(part) for part, n in deltas.items() if n >= MAX_DELTAS]
        if crowded:
            rows = self._in_ranges(table, self.read(table))
            self._write(table, rows.where(F.col("range").isin(crowded)), "base")
        return self.spark.read.schema(self.schemas[table]).parquet(added)

    def replace(self, table: str, df: DataFrame) -> None:
        """Make ``df`` the whole contents of ``table`` in one all-or-nothing write.

        Only the ranges whose rows change are written, and nothing if none does.  ``df`` may read
        the current version of the same table: older versions stay in place.  It is computed once
        and kept under the checkpoint folder while it is compared and written.
        """
        rows = self._in_ranges(table, df)
        if "ObjectKey" not in self.schemas[table].fieldNames():
            self._write(table, rows, "base", [0])
        elif not self.live_paths(table):
            self._write(table, rows, "base")
        else:
            rows = materialize(rows)
            filled, emptied = self._changed(table, rows)
            if filled or emptied:
                self._write(table, rows.where(F.col("range").isin(filled)), "base", emptied)
