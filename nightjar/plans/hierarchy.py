"""Manager chains: how far each person is from the top of the management tree.

Chains are followed by pointer doubling: every person keeps a pointer and a distance, and each
round replaces the pointer by the pointer's pointer, so a chain of length L is resolved in
about log2(L) rounds of one join each.  A pointer that gets more steps ahead than there are
people has gone round a cycle; it and every chain leading into it get no depth and no top.  Each round's result is checkpointed, so
lineage stays short and a lost executor re-reads the last round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators.eav import attribute_key, filter_object_type
from nightjar.operators.skew import lookup_join
from nightjar.session import materialize
from nightjar.sources.store import read_store


def manager_chains(objects: DataFrame, manager_refs: DataFrame, people: DataFrame) -> DataFrame:
    """``ObjectKey, depth, top_key`` for every person.

    ``manager_refs`` holds (ObjectKey, ValueReference) Manager references of people; with
    several, the largest counts.  A manager missing from ``objects`` ends the chain before it.
    """
    known = objects.select(F.col("ObjectKey").alias("ValueReference"))
    edges = (
        manager_refs.groupBy("ObjectKey").agg(F.max("ValueReference").alias("ValueReference"))
        .join(known, "ValueReference", "left_semi")
    )
    # state: node, ptr (NULL once the pointer has reached the top), dist, top.
    state = people.select("ObjectKey").join(edges, "ObjectKey", "left").select(
        "ObjectKey",
        F.col("ValueReference").alias("ptr"),
        F.when(F.col("ValueReference").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(F.col("ValueReference").isNull(), F.col("ObjectKey")).alias("top"),
    )
    # Nodes reachable as managers but not people are tops too: give them a terminal state.
    tops = edges.select(F.col("ValueReference").alias("ObjectKey")).distinct().join(
        people.select("ObjectKey"), "ObjectKey", "left_anti"
    ).select("ObjectKey", F.lit(None).cast("bigint").alias("ptr"), F.lit(0).alias("dist"), F.col("ObjectKey").alias("top"))
    state = materialize(state.unionByName(tops))
    n = state.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        if state.where(F.col("ptr").isNotNull()).limit(1).count() == 0:
            break
        lookup = state.select(
            F.col("ObjectKey").alias("_node"), F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist"), F.col("top").alias("_top")
        )
        moving = state.where(F.col("ptr").isNotNull())
        settled = state.where(F.col("ptr").isNull())
        # Many people share one manager: salt the hot pointers.
        stepped = lookup_join(moving, "ptr", lookup, "_node", "inner").select(
            "ObjectKey",
            F.col("_ptr").alias("ptr"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_top").alias("top"),
        )
        # A pointer more than n steps ahead has gone round a cycle: settle it without a top.
        looped = F.col("dist") > F.lit(n)
        stepped = stepped.select(
            "ObjectKey",
            F.when(looped, F.lit(None)).otherwise(F.col("ptr")).alias("ptr"),
            F.when(looped, F.lit(None)).otherwise(F.col("dist")).alias("dist"),
            F.when(looped, F.lit(None)).otherwise(F.col("top")).alias("top"),
        )
        state = materialize(settled.unionByName(stepped))
    cyclic = F.col("ptr").isNotNull() | F.col("top").isNull()
    return state.join(people.select("ObjectKey"), "ObjectKey", "left_semi").select(
        "ObjectKey",
        F.when(cyclic, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("top")).cast("bigint").alias("top_key"),
    )


def manager_hierarchy_levels(spark: SparkSession, store_path: str) -> DataFrame:
    """Manager-chain depth and top person for every Person object."""
    store = read_store(spark, store_path)
    people = filter_object_type(store.objects, (24,)).select("ObjectKey")
    key = attribute_key(store, "Manager")
    refs = store.value_reference.where(F.col("AttributeKey") == F.lit(key)).join(people, "ObjectKey", "left_semi")
    return manager_chains(store.objects, refs.select("ObjectKey", "ValueReference"), people)
