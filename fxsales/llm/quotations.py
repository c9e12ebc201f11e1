"""Conversations rebuilt from quotations.

Messages often quote what they answer: lines that start with ``>``, once per level.
A line at the first level comes from the message answered, so the hashes of quoted
lines, normalised for case and spacing, are joined to the lines that messages say
themselves. The message that most quoted lines come from is the parent. If no line
of the first level is found, the next deeper level that is found counts. Following
parents gives each message its thread and depth, and its quotes can be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace

MARKS = r"^(?:\s*>)+"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def _spoken(line: Column) -> Column:
    """A line without its marks, lower-cased, each run of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"(?U)\s+", " "))


def link_quotations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """One row per message (``conv_id``, ``turn``): where it stands among the replies, and its own words.

    Adds ``parent`` (the turn it answers, null for a thread's first message),
    ``thread`` (the turn of that first message), ``depth`` (0 for it) and ``text``
    without quoted lines; ordering by ``conv_id, thread, depth, turn`` reads a
    thread in the order of replies. Only earlier turns of the same conversation
    can be answered. Of messages that share a quoted line the latest counts for
    it; of parents with equally many lines the later wins. Empty lines link
    nothing. Of rows that repeat a ``conv_id`` and ``turn`` the one with the
    largest text stays; rows with a null in either are dropped; a null text is
    empty. Columns besides ``role`` are not read.
    """
    work = Workspace(spark, "quotations")
    unique = (messages.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id", "turn")
              .agg(F.max(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("m"))
              .select("conv_id", "turn", "m.role", F.split("m.text", "\n").alias("lines")))
    unique = work.store(unique, "messages")
    lines = unique.select("conv_id", "turn", F.explode("lines").alias("line")).select(
        "conv_id", "turn", quote_level(F.col("line")).alias("level"), _spoken(F.col("line")).alias("said"))
    lines = lines.where("said != ''").withColumn("passage", F.sha2("said", 256)).drop("said")
    quoted = lines.where("level > 0").select("conv_id", "passage", "turn", "level").distinct()
    sources = lines.where("level = 0").select("conv_id", "passage", F.col("turn").alias("source")).distinct()
    # the latest earlier source of each quoted line, found by one ordered pass over a passage's uses
    uses = quoted.union(sources.select("conv_id", "passage", "source", F.lit(0)))
    spot = Window.partitionBy("conv_id", "passage").orderBy("turn", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    origin = uses.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(spot)).where(
        "level > 0 AND source IS NOT NULL")
    parents = (origin.groupBy("conv_id", "turn", "level", "source").count().groupBy("conv_id", "turn")
               .agg(F.max(F.struct(-F.col("level"), "count", "source")).alias("best")).select("conv_id", "turn", F.col("best.source").alias("parent")))
    own = F.array_join(F.filter("lines", lambda line: quote_level(line) == 0), "\n")
    replies = work.store(unique.join(parents, ["conv_id", "turn"], "left")
                         .select("conv_id", "turn", "role", "parent", F.trim(own).alias("text")), "replies")
    return replies.join(_threads(work, replies), ["conv_id", "turn"]).select(
        "conv_id", "thread", "depth", "turn", "parent", "role", "text")


def _threads(work: Workspace, replies: DataFrame) -> DataFrame:
    """``conv_id, turn, thread, depth``: every round doubles how far up a message looks, until it sees the first."""
    reach = replies.select("conv_id", "turn", F.coalesce("parent", "turn").alias("thread"),
                           F.col("parent").isNotNull().cast("int").alias("depth"))
    settled, moving = reach.where("depth = 0"), reach.where("depth > 0")
    while not moving.isEmpty():
        above = settled.union(moving).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"),
                                             F.col("depth").alias("more"))
        step = work.store(moving.join(above, ["conv_id", "thread"]).select(
            "conv_id", "turn", F.col("next").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "reach")
        settled, moving = settled.union(step.where("more = 0").drop("more")), step.where("more > 0").drop("more")
    return settled
