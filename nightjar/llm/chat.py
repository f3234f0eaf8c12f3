"""Formatting of conversations into training windows of a limited number of tokens.

Running sums of the turns' tokens decide which turns form a window, so turns are never cut.  Every
window repeats the system turn and the last turns before it, as context without loss; each answer
is a target exactly once.

A turn is written as ``<turn role>text</turn>``.  Inside roles and texts a backslash is doubled, and
one is put into anything that would read as a mark: ``<\\turn``, ``<\\/turn``, and ``\\>`` in roles.
Dropping the first of each pair restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nightjar.session import materialize

END = "</turn>"
TURNS_PER_CHUNK = 256


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<turn"), F.lit("<\\turn")), F.lit("</turn"), F.lit("<\\/turn"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def head(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.replace(escaped(role), F.lit(">"), F.lit("\\>")), F.lit(">"))


def most_tokens(written: Column) -> Column:
    """The bytes of a text, since no token of a byte-level vocabulary is shorter than one byte."""
    return F.octet_length(written).cast("long")


def numbered_turns(conversations: DataFrame, tokens) -> DataFrame:
    """Turns with ``place`` in their conversation and the tokens ``before`` them.

    Long conversations are summed in chunks of turn numbers, then chunk by chunk.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    written = F.concat(head(F.col("role")), escaped(F.col("text")), F.lit(END))
    turns = turns.withColumns({"tokens": tokens(written),
                               "chunk": F.coalesce(F.floor(F.col("turn") / TURNS_PER_CHUNK), F.lit(-(1 << 62)))})
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = turns.groupBy("conv_id", "chunk").agg(F.sum("tokens").alias("sum"), F.count("*").alias("n")).select(
        "conv_id", "chunk", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("chunk_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("chunk_place"))
    own = Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text")
    to_here = own.rowsBetween(Window.unboundedPreceding, 0)
    inner = turns.withColumns({"n": F.row_number().over(own), "sum": F.sum("tokens").over(to_here)})
    # The condition compares ids null-safe, so turns without a conv_id form one conversation.
    same = inner["conv_id"].eqNullSafe(chunks["conv_id"]) & (inner["chunk"] == chunks["chunk"])
    return inner.join(chunks, same).select(
        inner["conv_id"], "role", "text", "tokens", (F.col("chunk_place") + F.col("n") - 1).alias("place"),
        (F.col("chunk_before") + F.col("sum") - F.col("tokens")).alias("before"))


def format_conversations(conversations: DataFrame, max_tokens: int = 2048, history_tokens: int = 256,
                         tokens=most_tokens) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``text``, ``loss`` and ``n_context``.

    ``conversations`` has one row per turn (``conv_id``, ``turn``, ``role``, ``text``), ordered by turn
    and, where turns are equal, by role and text; null roles and texts are empty, other columns are
    ignored.  ``loss`` lists the spans of ``text`` (code points, ``stop`` exclusive) that are trained
    on: the texts of assistant turns, each in one window only.  The first ``n_context`` turns of a
    window are repeated: a leading system turn, and turns of up to ``history_tokens`` tokens before
    the window.  ``tokens`` gives the number of tokens of a written turn, marks included; the default
    can't be too low for any byte-level vocabulary, so most windows have room left.  A window stays
    within ``max_tokens`` unless a single turn, or the system turn, is too long for that.
    """
    turns = materialize(numbered_turns(conversations, tokens))
    system = turns.filter("place = 0 and role = 'system'").select("conv_id", F.col("tokens").alias("system_tokens"), "text")
    # Turns that start in the same cell share a window.  Those longer than a cell stand alone, so a
    # window holds less than two cells of new text.
    sized = turns.join(system.drop("text").withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    cell = F.greatest(F.lit(1), F.floor((max_tokens - history_tokens - F.coalesce("system_tokens", F.lit(0))) / 2))
    placed = sized.withColumn("cell", cell).select(
        "conv_id", "role", "text", "tokens", "place", "before",
        F.when(F.col("tokens") > F.col("cell"), F.col("place")).otherwise(-1).alias("alone"),
        F.floor(F.col("before") / F.col("cell")).alias("cell"))
    # A long turn inside a cell also parts the turns around it, which keeps windows in order.
    last_alone = placed.filter("alone >= 0").groupBy("conv_id", "cell").agg(F.min("place").alias("parted"))
    placed = placed.join(last_alone.withColumnsRenamed({"conv_id": "id", "cell": "c"}),
                         F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("cell") == F.col("c")), "left").drop("id", "c")
    after = F.coalesce(F.when(F.col("place") >= F.col("parted"), 1), F.lit(0))
    placed = placed.withColumn("part", F.struct("cell", after.alias("after"))).drop("alone", "parted", "cell")

    starts = placed.groupBy("conv_id", "part").agg(F.min("place").alias("window"), F.min("before").alias("start"))
    own = placed.join(starts.withColumnsRenamed({"conv_id": "id", "part": "p"}),
                      F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("p"))).select(
        "conv_id", "window", "place", "role", "text", F.lit(False).alias("repeated"))

    reach = F.lit(max(1, history_tokens))
    near = starts.filter("window > 0").select(
        F.col("conv_id").alias("id"), "window", "start",
        F.explode(F.array(F.floor(F.col("start") / reach), F.floor(F.col("start") / reach) - 1)).alias("step"))
    history = turns.withColumn("own_step", F.floor(F.col("before") / reach)).join(
        near, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("own_step") == F.col("step"))
        & (F.col("place") < F.col("window")) & (F.col("start") - F.col("before") <= history_tokens))
    history = history.filter("not (place = 0 and role = 'system')").select(
        "conv_id", "window", "place", "role", "text", F.lit(True).alias("repeated"))
    kept_system = starts.filter("window > 0").select(F.col("conv_id").alias("id"), "window").join(
        system, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "window", F.lit(0).cast("long").alias("place"), F.lit("system").alias("role"), "text", F.lit(True).alias("repeated"))

    start, body = head(F.col("role")), escaped(F.col("text"))
    written = own.unionByName(history).unionByName(kept_system).select(
        "conv_id", "window", F.struct("place", F.concat(start, body, F.lit(END)).alias("text"), F.length(start).alias("head"),
                                      F.length(body).alias("body"), "repeated",
                                      (~F.col("repeated") & (F.col("role") == "assistant")).alias("target")).alias("turn"))
    windows = written.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("loss"))
    marked = F.aggregate("turns", empty, lambda found, t: F.struct(
        (found["at"] + t["head"] + t["body"] + len(END)).alias("at"),
        F.when(t["target"], F.concat(found["loss"], F.array(F.struct(
            (found["at"] + t["head"]).alias("start"), (found["at"] + t["head"] + t["body"]).alias("stop")))))
        .otherwise(found["loss"]).alias("loss")), lambda found: found["loss"])
    return windows.select(
        "conv_id", "window", F.array_join("turns.text", "").alias("text"), marked.alias("loss"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_context"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``: role and text of each turn that is not repeated, as they were."""
    pieces = F.split("text", END)
    own = F.slice(pieces, F.col("n_context") + 1, F.size(pieces) - 1 - F.col("n_context"))
    role = lambda piece: F.regexp_extract(piece, r"(?s)^<turn ((?:[^>\\]|\\.)*+)>", 1)
    return windows.withColumn("turns", F.transform(own, lambda piece: F.struct(
        unescaped(role(piece)).alias("role"),
        unescaped(F.substr(piece, F.length(role(piece)) + len("<turn >") + 1)).alias("text"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and return counts and digests per conversation.

    A digest covers its whole conversation, so that much text meets in one row.
    """
    windows = read_turns(format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("text", s["start"] + 1, s["stop"] - s["start"]))), "")
    parts = F.array_sort(F.collect_list(F.struct("window", turns.alias("turns"), loss.alias("loss"))))
    whole = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"), parts.alias("parts"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    digest = lambda part: F.sha2(F.array_join(f"parts.{part}", "").cast("binary"), 256)
    return whole.select("conv_id", "n_turns", digest("turns").alias("turns_sha256"),
                        F.length(F.array_join("parts.loss", "")).cast("long").alias("loss_chars"),
                        digest("loss").alias("loss_sha256"), "formatted_chars")
