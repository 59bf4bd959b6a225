"""Conversations in reply order, from messages that quote each other.

Lines marked with ``>`` are quotes, one mark for each level. Quoted lines and passages, normalised and
hashed, are joined to the messages of the same conversation that said them; that tells which message
replies to which, also where it quotes a part or answers between the lines. The quotes themselves go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.text import filled, let
from payrisk.session import new_run_dir

MARKS = r"^[ \t>]*>"
QUOTED_LINE = r"(?dm)^[ \t]*+>[^\n]*+\n?"

#: Ranges of message numbers, of about equally many messages, that long conversations are read in.
RANGES = 500


def normalised(text: Column) -> Column:
    """Text as compared between quote and original: lower case, single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def hashes(texts: Column) -> Column:
    """The hashes of those texts that aren't blank."""
    return F.array_distinct(F.transform(F.filter(F.transform(texts, normalised), lambda t: t != ""), lambda t: F.xxhash64(t)))


def passages(text: Column) -> Column:
    """``level, lines, blocks`` for each stretch of lines of one quote level: hashes of its lines, and of
    the whole and its paragraphs, which mail programs may have wrapped anew.

    Level 0 is what the message itself says.
    """
    def parsed(line: Column) -> Column:
        return let(F.regexp_extract(line, MARKS, 0), lambda marks: F.struct(
            F.regexp_count(marks, F.lit(">")).alias("level"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("line")))

    # A zero character and the level come before each stretch.
    end = F.lit("\0")
    lines = F.transform(F.split(F.replace(filled(text), end, F.lit(" ")), "\n"), parsed)
    marked = let(lines, lambda all_lines: F.array_join(F.transform(all_lines, lambda x, i: F.concat(
        F.when(F.get(all_lines, i - 1)["level"] == x["level"], F.lit("")).otherwise(F.concat(end, x["level"].cast("string"), F.lit("\n"))),
        x["line"])), "\n"))
    stretches = F.filter(F.split(marked, r"\n?\x00"), lambda s: s != "")
    return F.transform(stretches, lambda s: let(F.substring(s, F.locate("\n", s) + 1, F.length(s)), lambda said: F.struct(
        F.substring_index(s, "\n", 1).cast("int").alias("level"), hashes(F.split(said, "\n")).alias("lines"),
        hashes(F.concat(F.array(said), F.split(said, r"\n\s*\n"))).alias("blocks"))))


def hashes_at(level: Column | int, kind: str) -> Column:
    """The distinct hashes of the lines or blocks that a message has at a quote level, in order."""
    return F.array_distinct(F.flatten(F.transform(F.filter("passages", lambda p: p["level"] == level), lambda p: p[kind])))


def all_hashes_at(level: Column) -> Column:
    """What is looked up of a quote level: its lines, each two lines in a row, and its blocks."""
    pairs = lambda lines: F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return let(hashes_at(level, "lines"), lambda lines: F.array_compact(F.array_distinct(
        F.concat(lines, pairs(lines), hashes_at(level, "blocks")))))


def latest_said(said: DataFrame, quoted: DataFrame, starts: list[int]) -> DataFrame:
    """The quoted rows with ``said``, the latest message of a lower number that says the same.

    A running maximum over the message numbers finds it, first within ranges of them that begin at
    ``starts``, then over the ranges, so that words repeated all through a long conversation are spread.
    """
    moments = said.select("thread", "hash", "said.sent", "said").union(
        quoted.select("thread", "hash", "me.sent", F.lit(None))).groupBy("thread", "hash", "sent").agg(F.max("said").alias("said"))
    moments = moments.withColumn("range", F.size(F.filter(F.lit(starts), lambda start: start <= F.col("sent"))))
    earlier = lambda order, *keys: F.max("said").over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranges = moments.groupBy("thread", "hash", "range").agg(F.max("said").alias("said")).select(
        "thread", "hash", "range", earlier("range", "thread", "hash").alias("before_range"))
    latest = moments.withColumn("in_range", earlier("sent", "thread", "hash", "range")).join(ranges, ["thread", "hash", "range"]).select(
        "thread", "hash", "sent", F.coalesce("in_range", "before_range").alias("said")).filter("said is not null")
    return quoted.withColumn("sent", F.col("me.sent")).join(latest, ["thread", "hash", "sent"]).drop("sent")


def reply_links(found: DataFrame) -> DataFrame:
    """``thread, me, reply_to``: the message that each message quotes.

    Each quoted line, each two of them in a row and each quoted block point to the latest message of a
    lower number that has the same as its own words. The reply is to a message quoted at the lowest level;
    of several, to the one that shares the most quoted lines, then the most blocks, then to the latest.
    """
    parts = found.select("thread", "me", "passages", F.explode(F.array_distinct("passages.level")).alias("level")).select(
        "thread", "me", "level", F.explode(all_hashes_at(F.col("level"))).alias("hash"))
    said = parts.filter("level = 0").select("thread", "hash", F.col("me").alias("said"))
    starts = found.agg(F.percentile_approx("me.sent", [i / RANGES for i in range(RANGES)])).first()[0]
    sources = latest_said(said, parts.filter("level > 0"), sorted(set(starts or [0])))
    lowest = sources.groupBy("thread", "me").agg(F.collect_set(F.struct("level", "said")).alias("sources")).select(
        "thread", "me", F.array_min("sources.level").alias("level"), "sources")
    options = lowest.select("thread", "me", "level", F.explode(
        F.filter("sources", lambda s: s["level"] == F.col("level"))["said"]).alias("said"))
    own = found.select("thread", F.col("me").alias("said"), hashes_at(0, "lines").alias("own_lines"), hashes_at(0, "blocks").alias("own_blocks"))
    shared = lambda kind: F.size(F.array_intersect(hashes_at(F.col("level"), kind), F.col(f"own_{kind}")))
    return (options.join(found.select("thread", "me", "passages"), ["thread", "me"]).join(own, ["thread", "said"])
            .groupBy("thread", "me").agg(F.max_by("said", F.struct(shared("lines"), shared("blocks"), "said")).alias("reply_to")))


def reply_depths(links: DataFrame) -> DataFrame:
    """The links with ``opener, depth``: the message that each chain of replies begins with, and how far
    it lies back. Each round doubles the distance looked back, and is written to the shared folder."""
    spark, run, k = links.sparkSession, new_run_dir(links.sparkSession, "reply-depths"), 0
    links.select("*", F.col("reply_to").alias("opener"), F.lit(1).alias("depth")).write.parquet(f"{run}/0")
    while True:
        reached = spark.read.parquet(f"{run}/{k}")
        further = reached.select("thread", F.col("me").alias("opener"), F.col("opener").alias("next"), F.col("depth").alias("more"))
        if reached.join(further, ["thread", "opener"], "left_semi").isEmpty():
            return reached
        k += 1
        reached.join(further, ["thread", "opener"], "left").select(
            "thread", "me", "reply_to", F.coalesce("next", "opener").alias("opener"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")).write.parquet(f"{run}/{k}")


def reply_ordered(messages: DataFrame, thread_col: str = "conv_id", sent_col: str = "turn", text_col: str = "text") -> DataFrame:
    """One row for each distinct message: ``thread, sent, message, reply_to, reply_to_message, opener,
    opener_message, depth, text, copies`` and the other input columns. The text is without quotes.

    Messages may share a number, so ``message``, a hash of the row, tells them apart; ``copies`` counts
    the rows that are equal in every column. Sorted by thread, opener, opener_message, depth and sent,
    the rows read as conversations. A message that quotes nothing known opens a conversation:
    ``reply_to`` is null, it is its own opener, at depth 0. So does one without thread or number, as
    nothing tells what came before it. Null texts are empty. Input columns named like an output give way
    to it. An empty table gives an empty result.
    """
    spark = messages.sparkSession
    columns = [messages[f"`{c}`"] for c in messages.columns]
    text = messages[f"`{text_col}`"]
    outputs = ["thread", "sent", "message", "reply_to", "reply_to_message", "opener", "opener_message", "depth", "text", "copies"]
    others = [c for c in messages.columns if c.lower() not in {*outputs, thread_col.lower(), sent_col.lower(), text_col.lower()}]
    path = f"{new_run_dir(spark, 'quotations')}/messages"
    messages.groupBy(*columns).agg(F.count("*").alias("_copies")).select(
        messages[f"`{thread_col}`"].alias("thread"),
        F.struct(messages[f"`{sent_col}`"].cast("long").alias("sent"), F.xxhash64(F.to_json(F.struct(*columns))).alias("message")).alias("me"),
        F.trim(F.regexp_replace(filled(text), QUOTED_LINE, ""), F.lit(" \t\r\n")).alias("text"), F.col("_copies").alias("copies"),
        passages(text).alias("passages"), F.struct(F.lit(0).alias("_"), *[messages[f"`{c}`"] for c in others]).alias("others"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    depths = reply_depths(reply_links(found.filter("thread is not null and me.sent is not null")))
    placed = found.join(depths, ["thread", "me"], "left").withColumn("opener", F.coalesce("opener", "me"))
    return placed.select(
        "thread", "me.sent", "me.message", F.col("reply_to.sent").alias("reply_to"), F.col("reply_to.message").alias("reply_to_message"),
        F.col("opener.sent").alias("opener"), F.col("opener.message").alias("opener_message"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "text", "copies", *[F.col(f"others.`{c}`").alias(c) for c in others])
