"""Rebuild conversations from messages that quote each other.

Mail and forum exports hold replies with the earlier text quoted behind ``>``
signs, one sign per level. Adjacent lines of one level are a passage. A reply
answers the message whose passage it quotes whole, at the outermost level that
leads anywhere; of several messages that wrote the same passage, the last one
before the reply. Only passages that nobody wrote whole, as when a reply quotes
a part, are searched by their lines and pairs of adjacent lines. Where that
leaves several messages, the one that wrote most of the quoted text counts.
Following those links gives the conversation and the depth of each message.

Many conversations may open with the same words. Their replies still find the
right one, as it is the nearest before them. A running maximum over such passages
finds it, spread over tasks however common a passage is. Rows of one conversation
are never gathered: the result is range-partitioned and sorted in reading order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.scan import prefix_aggregate
from .storage import keep, written


def quoted_passages(messages: DataFrame) -> DataFrame:
    """(message_id, level, hash, lines) for each passage of each text, where
    lines holds the hash and size of its lines. Level 0 is the message's own.
    Case, blanks and lines without letters or digits do not count."""
    parsed = messages.select("message_id", F.expr(r"""
        filter(transform(split(text, '\n'), raw -> named_struct(
            'level', length(regexp_replace(regexp_extract(raw, '^\\s*((?:>\\s?)*)', 1), '[^>]', '')),
            'line', trim(lower(regexp_replace(raw, '[^\\p{L}\\p{N}]+', ' '))))), x -> x.line != '')""").alias("lines"))
    # The array in an array keeps the parsed lines from being computed again for each use.
    parsed = parsed.select("message_id", F.explode(F.array("lines")).alias("lines")).where("size(lines) > 0")
    starts = parsed.withColumn("starts", F.expr(
        "filter(sequence(0, size(lines) - 1), i -> i = 0 or lines[i].level != lines[greatest(i - 1, 0)].level)"))
    passages = starts.select("message_id", F.expr("""
        inline(transform(starts, (at, k) -> named_struct('level', lines[at].level, 'lines', transform(
            slice(lines, at + 1, coalesce(get(starts, k + 1), size(lines)) - at),
            x -> named_struct('hash', xxhash64(x.line), 'size', length(x.line))))))"""))
    return passages.select("message_id", "level", F.xxhash64("lines.hash").alias("hash"), "lines")


def nearest_writers(pieces: DataFrame) -> DataFrame:
    """The quoted rows of ``pieces`` (message_id, level, hash and others) with
    parent_id, the last earlier message that wrote the same; null without one."""
    writers = pieces.where("level = 0").groupBy("hash").agg(F.min("message_id").alias("parent_id"), F.max("message_id").alias("last"))
    asked = pieces.where("level > 0").join(writers, "hash", "left")
    found = asked.where("parent_id is null or parent_id = last").withColumn("parent_id", F.expr("if(parent_id < message_id, parent_id, null)"))
    # A message's quotations are sorted before its own lines, so it never answers itself.
    common = pieces.join(writers.where("parent_id < last").select("hash"), "hash", "left_semi")
    author = F.when(F.col("level") == 0, F.col("message_id"))
    latest = prefix_aggregate(common, ["hash"], ["message_id", F.desc("level")], author, "parent_id", func="max").where("level > 0")
    columns = [*pieces.columns, "parent_id"]
    return found.select(columns).union(latest.select(columns))


def line_pieces(passages: DataFrame) -> DataFrame:
    """(message_id, level, hash) for each line and each pair of adjacent lines."""
    pairs = "zip_with(slice(lines, 1, size(lines) - 1), slice(lines, 2, size(lines) - 1), (a, b) -> xxhash64(a.hash, b.hash))"
    return passages.select("message_id", "level", F.explode(F.expr(f"concat(lines.hash, {pairs})")).alias("hash"))


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) for messages that quote an earlier message."""
    passages = written(quoted_passages(messages), "passages")
    whole = keep(nearest_writers(passages))
    found = whole.where("parent_id is not null").select("message_id", "level", "parent_id")
    partial = whole.where("parent_id is null").drop("parent_id")
    if not partial.isEmpty():
        quoted = keep(line_pieces(partial))
        own = line_pieces(passages.where("level = 0")).join(quoted.select("hash").distinct(), "hash", "left_semi")
        by_line = nearest_writers(keep(quoted.unionByName(own)))
        found = found.union(by_line.where("parent_id is not null").select("message_id", "level", "parent_id"))
    outermost = found.groupBy("message_id").agg(F.collect_set(F.struct("level", "parent_id")).alias("found")).select(
        "message_id", F.expr("array_min(found).level").alias("level"), F.expr("filter(found, x -> x.level = array_min(found).level).parent_id").alias("parents"))
    outermost = keep(outermost)
    links = outermost.where("size(parents) = 1").select("message_id", F.col("parents")[0].alias("parent_id"))
    several = outermost.where("size(parents) > 1").select("message_id", "level", F.explode("parents").alias("parent_id"))
    if several.isEmpty():
        return links
    lines = passages.select("message_id", "level", F.expr("inline(lines)"))
    wrote = lines.where("level = 0").select(F.col("message_id").alias("parent_id"), "hash")
    shared = several.join(lines.where("level > 0"), ["message_id", "level"]).join(wrote, ["parent_id", "hash"], "left_semi")
    sizes = shared.groupBy("message_id", "parent_id").agg(F.sum("size").alias("size"))
    return links.union(sizes.groupBy("message_id").agg(F.max_by("parent_id", F.struct("size", "parent_id")).alias("parent_id")))


def thread_roots(links: DataFrame) -> DataFrame:
    """(message_id, conversation_id, depth): follow each link to its first
    message, doubling the distance each round. Messages that have arrived there
    take no part in later rounds, so one long thread does not slow the others."""
    reach = keep(links.select("message_id", F.col("parent_id").alias("conversation_id"), F.lit(1).alias("depth"), F.lit(True).alias("open")))
    while True:
        onward = reach.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("next"),
                              F.col("depth").alias("more"))
        moved = keep(reach.where("open").join(onward, "conversation_id", "left").select(
            "message_id", F.coalesce("next", "conversation_id").alias("conversation_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("open")))
        reach = reach.where("not open").union(moved)
        if moved.where("open").isEmpty():
            return reach.drop("open")


def conversations_without_quotes(messages: DataFrame) -> DataFrame:
    """Each message's conversation_id (its first message), parent_id, depth and
    own text, sorted by conversation, depth and message.

    ``messages`` has message_id (long, rising with time) and text. A null text
    is empty. Rows without message_id are returned as conversations of their
    own with a null id. Of messages that repeat an id, all lines count together.
    """
    own = F.expr(r"trim(array_join(filter(split(coalesce(text, ''), '\n'), raw -> not raw rlike '^\\s*>'), '\n'))").alias("text")
    links = keep(reply_links(messages.where("message_id is not null").select("message_id", "text")))
    texts = messages.select("message_id", own)
    unnamed = texts.where("message_id is null")  # kept row by row, as grouping would make them one message
    texts = texts.where("message_id is not null").groupBy("message_id").agg(
        F.trim(F.array_join(F.array_sort(F.collect_list("text")), "\n")).alias("text")).union(unnamed)
    threads = texts.join(links, "message_id", "left").join(thread_roots(links), "message_id", "left")
    order = ["conversation_id", "depth", "message_id"]
    return threads.select(
        "message_id", F.coalesce("conversation_id", "message_id").alias("conversation_id"), "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"), "text",
    ).repartitionByRange(*order).sortWithinPartitions(*order)
