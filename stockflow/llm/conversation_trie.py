"""The prefix trie of a table of conversations.

Conversations that open alike share the nodes of their common turns, so the trie
tells how much a prefix cache saves and where conversations part.

Depths are cut in half again and again: first at the greatest power of two, then
in each half, and so on. Each cut splits a trie into an upper trie and the forest
below it. The turns above a cut have a name, which every deeper node of that
forest takes as the first part of its own name. Once all nodes are named, totals
take the same cuts back: what a node of a forest counts is added to its path in
the upper trie.

A node at depth d lies below the cuts that the set bits of d name. No cut needs
the result of another, so all upper tries and forests are worked on at once, and
the number of Spark jobs doesn't grow with the depth. Names and totals of half a
path are kept once for all nodes below it. That takes about log(depth) small rows
per turn, and no conversation, path or subtree is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.scan import rank_rows
from ..operators.skew import split_join
from .storage import keep

_NAME = ["a", "b"]  # 128 bits in two columns
_PIECE = 4096

# The cuts above a depth, as (level, half): the upper half that ends there. It
# holds the depths from half << level to ((half + 1) << level) - 1.
_ABOVE = """transform(filter(sequence(0, int(log2(depth + 1))), j -> shiftright(depth, j) & 1 = 1),
                      j -> struct(j as level, shiftright(depth, j) - 1 as half))"""
# The upper halves that hold a depth, if the conversation reaches below their cut.
_WITHIN = """transform(filter(sequence(0, int(log2(last + 1))), j -> shiftright(depth, j) & 1 = 0 and shiftright(last, j) > shiftright(depth, j)),
                       j -> struct(j as level, shiftright(depth, j) as half))"""


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``depth``: 1, 2, 3 for a conversation's rows by turn, null first. Rows
    of one turn follow each other by role and text; repeated rows count each."""
    return rank_rows(turns, ["conv_id"], ["turn", "role", "text"], "depth")


def _at_cuts(df: DataFrame, cuts: str) -> DataFrame:
    return df.withColumn("cut", F.explode(F.expr(cuts))).select("*", "cut.level", "cut.half").drop("cut")


def _named(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's nodes (conv_id, depth, last, chars) with their own name
    and their parent's (up_a, up_b); depth 0 is the root."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    steps = turns.where("conv_id is not null").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.length(content[1]).cast("long").alias("chars"),
        F.xxhash64("depth", *content).alias("a"), F.xxhash64(F.lit("b"), "depth", *content).alias("b"))
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("chars"), zero.alias("a"), zero.alias("b"))
    lasts = steps.groupBy("conv_id").agg(F.max("depth").alias("last"))
    nodes = keep(split_join(steps.union(roots), lasts, ["conv_id"]).withColumn("last", F.coalesce("last", zero)))

    mixed = lambda prefix: [F.bit_xor(c).alias(prefix + c) for c in _NAME]
    halves = _at_cuts(nodes, _WITHIN).groupBy("conv_id", "level", "half").agg(*mixed("half_"))
    below = split_join(_at_cuts(nodes.select("conv_id", "depth"), _ABOVE), halves, ["conv_id", "level", "half"], "inner")
    above = below.groupBy("conv_id", "depth").agg(F.bit_xor("half_a").alias("up_a"), F.bit_xor("half_b").alias("up_b"))
    joined = nodes.join(above, ["conv_id", "depth"], "left")
    return keep(joined.select("conv_id", "depth", "last", "chars", "up_a", "up_b", *[
        F.col(c).bitwiseXOR(F.coalesce(f"up_{c}", zero)).alias(c) for c in _NAME]))


def _totals(paths: DataFrame, nodes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """(a, b, *values) for every node: sums over its subtree, itself included."""
    sums = [F.sum(v).alias(v) for v in values]
    own = nodes.select("conv_id", "depth", *_NAME, *[value.alias(v) for v, value in values.items()])
    # A node lies on the path of its smallest member. Its values go to the upper halves of that path.
    grafted = _at_cuts(own, _ABOVE).groupBy("conv_id", "level", "half").agg(*sums)
    taken = split_join(_at_cuts(paths, _WITHIN).select("conv_id", "level", "half", *_NAME), grafted, ["conv_id", "level", "half"], "inner")
    return taken.select(*_NAME, *values).union(own.select(*_NAME, *values)).groupBy(*_NAME).agg(*sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each node, which follow each other."""
    name, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([name[0]], pa.int64()), pa.array([name[1]], pa.int64()), pa.array([digest.hexdigest()])],
                               names=[*_NAME, "ends_sha256"])

    for batch in batches:
        for a, b, ids in zip(*(batch[c].to_pylist() for c in (*_NAME, "ids"))):
            if (a, b) != name:
                if name:
                    yield row()
                name, digest = (a, b), sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if name:
        yield row()


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node. Their ids are put in
    order piece by piece, so that many conversations may end at one node."""
    ranked = rank_rows(paths.where("depth = last").select("conv_id", *_NAME), _NAME, ["conv_id"], "rank")
    pieces = ranked.groupBy(*_NAME, F.expr(f"(rank - 1) div {_PIECE}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    few = pieces.repartition(*_NAME).sortWithinPartitions(*_NAME, "piece")
    return few.select(*_NAME, "ids").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each distinct sequence of first turns (role and text).

    ``turns`` holds conv_id, depth (1, 2, 3, as from ``number_turns``), role and
    text; ``conversations`` the conv_id of every conversation, also of those
    without turns. Conversations that start with a node's sequence are its members.

    * conv_id: smallest member; depth; parent_conv_id: the parent's conv_id
    * n_convs: members; n_children; n_leaves: nodes without children in the subtree
    * saved_tokens: code points of last turns that need not be stored or computed
      again, summed over the subtree
    * ends_sha256: digest of the comma-joined ids of members without further turns

    The root has depth 0 and no parent. A null role or text is empty. Rows without
    conv_id belong to no conversation and are left out. An empty table has no
    nodes. Other columns don't matter.
    """
    paths = _named(turns, conversations)
    parent = ["up_a", "up_b"]
    nodes = keep(paths.groupBy(*_NAME).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "chars", *parent)]))
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(c) for p, c in zip(parent, _NAME)]).agg(F.count("*").alias("n_children"))
    counted = keep(nodes.join(children, _NAME, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    totals = _totals(paths, counted, {
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    parents = nodes.select(*[F.col(c).alias(p) for p, c in zip(parent, _NAME)], F.col("conv_id").alias("parent_conv_id"))
    found = split_join(counted.join(totals, _NAME).join(_ends(paths), _NAME, "left"), parents, parent, keys_from=nodes)
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
