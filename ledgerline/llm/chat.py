"""Chat logs rendered as training texts, without the snapshots that longer logs continue.

Chat systems often log a conversation again after every turn, so most logged conversations are the
beginning of another. Each turn is hashed with its number, role and text; the hash of a conversation up
to a turn is the exclusive-or of its turns' hashes. A conversation whose whole hash is the hash of a
longer one up to some turn is dropped by an anti-join, and of equal conversations one stays. The rest is
rendered.

Everything is built from DataFrame functions. Turns are hashed in stretches of ``STRETCH_TURNS``, so a
conversation with a very large share of all turns is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Turn numbers of a conversation that are hashed together.
STRETCH_TURNS = 256

#: Marks around a turn in the rendered text.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def _both(aggregate) -> list[Column]:
    """The aggregate of both halves of the 128-bit hash."""
    return [aggregate("h1").alias("h1"), aggregate("h2").alias("h2")]


def turn_hashes(conversations: DataFrame) -> DataFrame:
    """One row per conversation and turn number: its stretch, 128-bit hash ``h1``, ``h2`` and size ``n``.

    Repeated rows count once. Different rows with the same turn number form one turn. NULL roles and
    texts differ from empty ones; a NULL turn number comes before all others.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    row = [turn, F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", turn.alias("turn"), F.xxhash64(F.lit(1), *row).alias("h1"), F.xxhash64(F.lit(2), *row).alias("h2"))
    return (rows.distinct().groupBy("conv_id", "turn")
            .agg(*_both(F.bit_xor), F.count(F.lit(1)).alias("n"))
            .withColumn("stretch", F.floor(F.col("turn") / STRETCH_TURNS)))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and ``copies`` of the conversations that no longer one continues.

    Of conversations with the same turns the one with the smallest id is returned; ``copies`` counts
    them. Rows with a NULL ``conv_id`` belong to no conversation.
    """
    turns = stored(turn_hashes(conversations), "chat-turns")
    stretches = stored(turns.groupBy("conv_id", "stretch").agg(*_both(F.bit_xor), F.sum("n").alias("n")),
                       "chat-stretches")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    before = stretches.select("conv_id", "stretch", *[
        F.coalesce(a.over(earlier), zero).alias(name)
        for a, name in ((F.bit_xor("h1"), "b1"), (F.bit_xor("h2"), "b2"), (F.sum("n"), "bn"))])
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn")
    running = turns.select("conv_id", "stretch", "turn", *[
        a.over(inside).alias(name) for a, name in ((F.bit_xor("h1"), "r1"), (F.bit_xor("h2"), "r2"), (F.sum("n"), "rn"))])
    # A conversation up to each of its turns; the last is the whole and no beginning of a longer one.
    prefixes = running.join(before, ["conv_id", "stretch"]).select(
        "conv_id", F.col("r1").bitwiseXOR(F.col("b1")).alias("h1"), F.col("r2").bitwiseXOR(F.col("b2")).alias("h2"),
        (F.col("rn") + F.col("bn")).alias("n"))
    whole = stored(stretches.groupBy("conv_id").agg(*_both(F.bit_xor), F.sum("n").alias("n"))
                   .groupBy("h1", "h2", "n").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")),
                   "chat-conversations")
    kept_sizes = whole.select("conv_id", F.col("n").alias("size"))
    beginnings = (prefixes.join(kept_sizes, "conv_id").where(F.col("n") < F.col("size"))
                  .select("h1", "h2", "n").distinct())
    return (whole.join(beginnings, ["h1", "h2", "n"], "left_anti")
            .select("conv_id", F.col("n").alias("turns"), "copies"))


def render(conversations: DataFrame, part_turns: int | None = None) -> DataFrame:
    """``conv_id``, ``part``, ``turns`` and ``text``: the conversations as marked-up texts.

    Turns follow their numbers. Each conversation is one text, part 0. With ``part_turns`` it continues in a
    further part after so many turns, for logs too long for one row. A NULL role is written as
    ``unknown`` and a NULL text as empty.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    start, end = TURN_START.split("{role}")
    text = F.concat(F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit(end), F.coalesce("text", F.lit("")),
                    F.lit("\n" + TURN_END))
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"), "role", "text").distinct() \
        .select("conv_id", "turn", text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "text")) - 1
    part = F.lit(0) if part_turns is None else F.floor(place / part_turns)
    return rows.withColumn("part", part.cast("long")).groupBy("conv_id", "part").agg(
        F.count(F.lit(1)).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turn", "text"))), lambda t: t["text"]), "")
        .alias("text"))


def format_conversations(conversations: DataFrame, part_turns: int | None = None) -> DataFrame:
    """The maximal conversations, rendered: ``conv_id``, ``part``, ``turns``, ``copies``, ``text``."""
    kept = stored(maximal_conversations(conversations).select("conv_id", "copies"), "chat-kept")
    chosen = conversations.select("conv_id", "turn", "role", "text").join(kept.select("conv_id"), "conv_id", "left_semi")
    return render(chosen, part_turns).join(kept, "conv_id").select("conv_id", "part", "turns", "copies", "text")
