"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightjar.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    Spark then knows its real size, so a join broadcasts it exactly if it is small enough.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
