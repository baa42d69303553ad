"""Chat formatting: keep the longest snapshot of each logged conversation and render it.

Chat logs often store a conversation again after every exchange, so most
entries are prefixes of longer ones.  Each turn gets a running hash of the
turns up to it; a conversation whose last hash also occurs inside a longer
conversation is a snapshot of it and goes.  Of equal conversations the one
with the smallest id stays.  The rest is rendered in ChatML.

The running hash is a sum over the turns of hashes of (position, role, text).
Prefix hashes and last hashes are reduced to one row each before they meet, so a
first turn or a whole conversation that a third of the log shares costs one
row.  Each conversation is rendered in one row, whatever its length; where some
are too long for a row, ``turns_per_row`` spreads them over several.

Defined results: turns are ordered by ``turn``, nulls first, then role and
text; repeated turn rows count once; a null role becomes ``user`` and a null
text is empty; turns without a conversation id are left out, as nothing tells
which of them belong together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are ordered together.
BLOCK_TURNS = 512


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """``conv_id, role, text, position, prefix``: turns in order, with the hash of all turns so far.

    Turns are numbered within blocks of consecutive turn numbers, and the
    blocks' counts and sums are added, so a conversation of any length is
    spread over many tasks.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).where("conv_id is not null").distinct()
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 60))))
    blocks = rows.groupBy("conv_id", "block").count()
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    rows = (rows.withColumn("local", F.row_number().over(within)).join(blocks, ["conv_id", "block"])
            .withColumn("position", F.col("earlier") + F.col("local"))
            # 31-bit parts keep the running sums exact; two of them make one hash.
            .withColumn("h1", F.shiftrightunsigned(F.xxhash64("position", "role", "text"), 33))
            .withColumn("h2", F.shiftrightunsigned(F.xxhash64("text", "role", "position"), 33)))
    sums = rows.groupBy("conv_id", "block").agg(F.sum("h1").alias("s1"), F.sum("h2").alias("s2"))
    sums = sums.select("conv_id", "block", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("s1", "s2")))
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("r1", F.sum("h1").over(running)).withColumn("r2", F.sum("h2").over(running))
            .join(sums, ["conv_id", "block"])
            .select("conv_id", "role", "text", "position",
                    F.struct((F.col("r1") + F.col("s1")).alias("a"), (F.col("r2") + F.col("s2")).alias("b")).alias("prefix")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns`` of the conversations that are no prefix of another one.

    ``turns`` comes from :func:`numbered_turns`.
    """
    ends = turns.groupBy("conv_id").agg(F.max("position").alias("n_turns"),
                                        F.max_by("prefix", "position").alias("prefix"))
    lengths = ends.select("conv_id", "n_turns")
    inner = (turns.join(lengths, "conv_id").where("position < n_turns")
             .select(F.col("position").alias("n_turns"), "prefix").distinct())
    return (ends.groupBy("n_turns", "prefix").agg(F.min("conv_id").alias("conv_id"))
            .join(inner, ["n_turns", "prefix"], "left_anti").select("conv_id", "n_turns"))


def format_chats(conversations: DataFrame, turns_per_row: int | None = None, **columns: str) -> DataFrame:
    """``conv_id, part, n_turns, text``: maximal conversations in ChatML.

    ``part`` numbers a conversation's rows of at most ``turns_per_row`` turns; it
    is 0 without that limit.
    """
    turns = numbered_turns(conversations, **columns)
    line = F.concat(F.lit("<|im_start|>"), F.col("role"), F.lit("\n"), F.col("text"), F.lit("<|im_end|>\n"))
    kept = turns.select("conv_id", "position", line.alias("line")).join(maximal_conversations(turns), "conv_id")
    part = (F.floor((F.col("position") - 1) / turns_per_row) if turns_per_row else F.lit(0)).cast("int").alias("part")
    return (kept.groupBy("conv_id", part)
            .agg(F.max("n_turns").cast("long").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("position", "line"))).alias("lines"))
            .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text")))
