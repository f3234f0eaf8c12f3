"""Turns raw documents into packed training sequences, in five stages.

Every stage works on all documents that the one before has kept.  Its result is stored as Parquet
and read again, so a lost executor never reaches back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightjar.llm.contamination import drop_contaminated
from nightjar.llm.line_dedup import drop_shared_lines
from nightjar.llm.near_duplicates import keep_one_per_class
from nightjar.llm.packing import pack_documents
from nightjar.llm.quality import apply_quality_rules
from nightjar.session import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's repeated lines."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with lines that many of them share left in one."""
    return drop_shared_lines(docs).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences of all remaining documents, with equal lengths side by side in each file."""
    return pack_documents(docs).sortWithinPartitions("length")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the sequences."""
    folder = scratch_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
