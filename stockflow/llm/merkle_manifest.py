"""A Merkle manifest of a table: one digest for all rows, and a witness for each.

The rows of each part (a language, say) are the leaves of a tree in which every
RUN consecutive nodes become one. The roots of the parts are joined the same way
into the root of the table. A row's witness holds the nodes beside its path, so
anyone who has the row, its witness and the root can tell whether the row is
unchanged, without the rest of the table.

Witnesses grow while nodes are appended. A node joins the open run of its level.
When the run is complete, each of its members' witnesses is extended by the
others of the run, and their common parent is appended one level up. Tasks do
this for aligned blocks of BLOCK leaves at a time. The roots of these blocks are
appended to further blocks in the same way, until each part is one node, and what
they add to the witnesses is handed back down to the leaves. No task sees more
than one block, however large a part is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.scan import rank_rows
from .storage import keep, read_table

RUN = 8
BLOCK_LEVELS = 4
BLOCK = RUN**BLOCK_LEVELS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS = "array<struct<place: int, others: string>>"
_WITNESS_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row in lowercase hexadecimal digits. Each value goes in with
    its length, and null differs from every text, so different rows differ."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appender:
    """Nodes appended to a tree of ``levels`` levels, with their witnesses so far."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[str, list[list[dict]]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str, witness: list[dict]) -> None:
        """Append a leaf. Completed runs extend ``witness`` in place."""
        self._add(0, digest, [witness])

    def _add(self, level: int, digest: str, witnesses: list[list[dict]]) -> None:
        self.open[level].append((digest, witnesses))
        if len(self.open[level]) == RUN and level + 1 < len(self.open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, witnesses) in enumerate(run):
            step = {"place": place, "others": "".join(digests[:place] + digests[place + 1 :])}
            for witness in witnesses:
                witness.append(step)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), [w for _, ws in run for w in ws])

    def close(self) -> str:
        """Complete the short runs at the end and return the root."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0][0]


def _append_block(block: int, digests: list[str]) -> tuple[str, list[list[dict]]]:
    """Root and witnesses of a block. Only a part that fits into its first block
    may need fewer than all levels."""
    levels = BLOCK_LEVELS
    if block == 0:
        levels = next(n for n in range(BLOCK_LEVELS + 1) if RUN**n >= len(digests))
    tree, witnesses = Appender(levels), [[] for _ in digests]
    for digest, witness in zip(digests, witnesses):
        tree.append(digest, witness)
    return tree.close(), witnesses


def _block_root(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    block = table["block"][0].as_py()
    root, _ = _append_block(block, table["digest"].to_pylist())
    return pa.table({"part": table["part"][:1], "place": [block], "digest": [root]})


def _extend(table: pa.Table, top: pa.Table) -> pa.Table:
    """The block's nodes with whole witnesses: their own part, then their block's."""
    table = table.sort_by("place")
    _, witnesses = _append_block(table["block"][0].as_py(), table["digest"].to_pylist())
    above = top["witness"][0].as_py()
    for name in ("subroot", "root"):
        table = table.append_column(name, pa.array([top[name][0].as_py()] * len(table), pa.string()))
    return table.append_column("witness", pa.array([witness + above for witness in witnesses], _WITNESS_TYPE))


def _witnesses(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add subroot, root and witness to ``nodes`` (part, place, digest and any
    other columns). ``finish`` does so for the roots of the parts."""
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    roots = keep(blocks.groupBy("part", "block").applyInArrow(_block_root, "part string, place long, digest string"))
    last = roots.agg(F.max("place")).first()[0]  # null if the table is empty
    above = _witnesses(roots, finish) if last else finish(roots)
    top = above.select("part", F.col("place").alias("block"), "subroot", "root", "witness")
    schema = StructType([*blocks.schema, *top.schema[2:]])
    return blocks.groupBy("part", "block").cogroup(top.groupBy("part", "block")).applyInArrow(_extend, schema).drop("block")


def _finish_table(roots: DataFrame) -> DataFrame:
    return roots.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "witness": F.array().cast(_WITNESS)})


def _finish_parts(roots: DataFrame) -> DataFrame:
    """Append the roots of the parts, in the order of their names, to a last tree."""
    ranked = keep(rank_rows(roots, [], ["part"], "rank"))
    nodes = ranked.select(F.lit("").alias("part"), (F.col("rank") - 1).alias("place"), "digest", F.col("part").alias("name"))
    return _witnesses(nodes, _finish_table).select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "witness")


def manifest(df: DataFrame, columns: Sequence[str] = COLUMNS, part: str = "lang", order: str = "doc_id") -> DataFrame:
    """``df`` without its texts: ``order``, ``part`` and these columns for each row.

    * leaf: digest of the row's ``columns``
    * subroot, root: digests of the row's part and of the whole table
    * witness: for each level from the leaf to the root, the row's place in its
      run and the digests of the others there, from left to right

    Rows without ``part`` form the first part; the others follow in the byte order
    of their names. In a part, rows ascend by ``order``, nulls first; rows that
    share it by leaf. Repeated rows are leaves each, and may swap witnesses.
    Nulls and empty texts have different digests. An empty table has no root and
    no rows. Columns beside ``columns`` don't matter.
    """
    leaves = df.select(F.col(order).alias("key"), F.col(part).alias("name"), row_digest(*columns).alias("leaf"))
    return witnessed(leaves).select(F.col("key").alias(order), F.col("name").alias(part), "leaf", "subroot", "root", "witness")


def witnessed(leaves: DataFrame) -> DataFrame:
    """Add subroot, root and witness to rows (key, name, leaf) and any others."""
    # A name starts with "=" so that "-", which sorts before it, can stand for none.
    named = leaves.withColumn("part", F.coalesce(F.concat(F.lit("="), F.col("name").cast("string")), F.lit("-")))
    ranked = keep(rank_rows(named, ["part"], ["key", "leaf"], "rank"))
    nodes = ranked.withColumns({"place": F.col("rank") - 1, "digest": F.col("leaf")}).drop("rank")
    return _witnesses(nodes, _finish_parts).drop("part", "place", "digest")


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that follows from a leaf and a witness. It equals the manifest's
    root if, and only if, the leaf's row is unchanged."""
    first = lambda step: F.substring(step["others"], F.lit(1), step["place"] * 64)
    rest = lambda step: F.substring(step["others"], step["place"] * 64 + 1, F.lit(64 * RUN))
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(first(step), node, rest(step)), 256))


def witness_digest(witness: str) -> Column:
    """SHA-256 of a witness's digests in their order."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: step["others"]), ""), 256)


def tamper_report(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of ``documents``, and whether it exposes a change: in a third
    of the rows, chosen by doc_id, the text's capitals A-Z become small letters
    before the row is checked against its witness."""
    small = F.when(F.length("text") == F.octet_length("text"), F.lower("text")).otherwise(
        F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    changed = row_digest(*[small if c == "text" else c for c in COLUMNS])
    docs = read_table(spark, base, "documents")
    leaves = docs.select(F.col("doc_id").alias("key"), F.col("lang").alias("name"), row_digest(*COLUMNS).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed).alias("changed"))
    folded = witnessed(leaves).withColumn("folded_root", folded_root(F.coalesce("changed", "leaf"), "witness"))
    return folded.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", witness_digest("witness").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
