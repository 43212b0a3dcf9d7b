"""Join documents whose word shingles overlap, by adaptive prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. If each set is sorted by how many documents hold a shingle, rarest
first, linked documents must share some of their first shingles. Documents
whose first shingles are common would meet many others there. They get longer
prefixes, and a pair is only compared if it shares correspondingly many.

1. Count in how many documents each shingle occurs. Those found more than once
   go to the shared folder as sorted arrays, which tasks map into memory.
2. Look each document's shingles up there. Only repeated ones can be shared, so
   most documents have nothing to look for and drop out. Documents with equal
   sets go on as one.
3. For each prefix shingle, compare its most typical document with all others
   that have it. This joins large groups of copies in a linear number of
   comparisons.
4. Compare the documents that this left outside a group with all others that have
   one of their prefix shingles in common. They meet in blocks, where arrays count
   the shared prefix shingles, and only pairs that share enough are compared. No
   link between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import split_join
from ..session import scratch_dir
from .components import connected_components
from .shared_arrays import map_array, save_array
from .storage import keep, read_table, written
from .text_arrays import blocks, mix, shingles, utf8, word_hashes

WIDTH = 5
PERCENT = 75
MAX_MATCHES = 8
BLOCK = 2048  # documents that a task compares with as many others

_SETS = "doc_id long, n long, set_id long, matches int, rare int, prefix int, tokens binary"
_POSTINGS = "token long, set_id long, rare int"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of rows: the first and last row, distinct shingles and their rows, sorted by row."""
    data, offsets = utf8(texts)
    for a, b in blocks(offsets):
        found, rows = shingles(*word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), width)
        order = np.lexsort((found, rows))
        found, rows = found[order], rows[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])] if len(found) else np.zeros(0, bool)
        yield a, b, found[new], rows[new]


def _place(tokens: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """A token's shard and its 40 bits there. Two tokens that share both are
    counted together, which changes the order of prefixes but no result."""
    return (tokens % np.uint64(shards)).astype(np.int64), tokens >> np.uint64(24)


def _gathered(parts: Iterator[np.ndarray], size: int = 1 << 21) -> Iterator[np.ndarray]:
    """Join arrays up to about ``size`` elements, which bounds a task's memory."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part)
        if count >= size:
            yield np.concatenate(held)
            held, count = [], 0
    if held:
        yield np.concatenate(held)


def _count(width: int, shards: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _gathered(s for batch in batches for _, _, s, _ in shingle_sets(batch["text"], width)):
            shard, low = _place(found, shards)
            order = np.lexsort((low, shard))
            shard, low = shard[order], low[order]
            starts = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (shard[1:] != shard[:-1])]) if len(low) else order
            counts = np.diff(np.r_[starts, len(low)])
            bounds = np.searchsorted(shard[starts], np.arange(shards + 1))
            packed, often = low[starts].view(np.uint8).reshape(-1, 8)[:, :5], counts > 1
            rows = [(s, packed[a:b].tobytes(), np.flatnonzero(often[a:b]).astype(np.uint32).tobytes(), counts[a:b][often[a:b]].astype(np.uint32).tobytes())
                    for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.int32(), *[pa.binary()] * 3])], names=["shard", "tokens", "often", "counts"])

    return apply


def _save_repeated(folder: str):
    def apply(table: pa.Table) -> pa.Table:
        shard, tokens, counts = table["shard"][0].as_py(), [], []
        for packed, often, more in zip(table["tokens"], table["often"], table["counts"]):
            narrow = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
            wide = np.zeros((len(narrow), 8), np.uint8)
            wide[:, :5] = narrow
            tokens.append(wide.view(np.uint64).ravel())
            count = np.ones(len(narrow), np.uint32)
            count[np.frombuffer(often.as_buffer(), np.uint32)] = np.frombuffer(more.as_buffer(), np.uint32)
            counts.append(count)
        tokens, counts = np.concatenate(tokens), np.concatenate(counts)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        total = np.add.reduceat(counts[order], starts)
        save_array(f"{folder}/repeated-{shard}", tokens[starts[total > 1]])
        save_array(f"{folder}/documents-{shard}", total[total > 1].astype(np.uint32))
        return pa.table({"shard": pa.array([shard], pa.int32())})

    return apply


class _Frequencies:
    """In how many documents a token occurs, from the mapped arrays."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards, self.arrays = folder, shards, {}

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        shard, low = _place(tokens, self.shards)
        order = np.lexsort((low, shard))
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        out = np.ones(len(tokens), np.int64)
        for s, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a == b:
                continue
            if s not in self.arrays:
                self.arrays[s] = map_array(f"{self.folder}/repeated-{s}", "uint64"), map_array(f"{self.folder}/documents-{s}", "uint32")
            (there, count), asked = self.arrays[s], order[a:b]
            if len(there):
                at = np.minimum(np.searchsorted(there, low[asked]), len(there) - 1)
                out[asked] = np.where(there[at] == low[asked], count[at], 1)
        return out


def _describe(width: int, percent: int, folder: str, shards: int):
    """A row for each document, with the shingles that it may share, rarest first."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = _Frequencies(folder, shards)
        for batch in batches:
            ids, sent = batch["doc_id"].to_pylist(), set()
            for a, b, tokens, row in shingle_sets(batch["text"], width):
                n = np.bincount(row, minlength=b - a)
                ends = np.cumsum(n)
                sums = np.r_[np.uint64(0), np.cumsum(mix(tokens))]
                set_id = mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)
                count = frequency(tokens)
                order = np.lexsort((tokens, count, row))
                tokens, count = tokens[order], count[order]
                rare = np.bincount(row, count == 1, minlength=b - a).astype(np.int64)
                costs = np.r_[0, np.cumsum(np.where(count > 1, count, 0))]
                least = -(-percent * n // 100)  # shingles that any linked document shares
                cost = costs[ends - n + np.minimum(n - least + 1, n)] - costs[ends - n]
                matches = np.clip(np.log2(cost + 1).astype(np.int64), 1, np.clip(least, 1, MAX_MATCHES))
                prefix = np.maximum(np.minimum(n - least + matches, n) - rare, 0)
                rows = []
                for i in range(b - a):
                    blob = None
                    if prefix[i] and set_id[i] not in sent:
                        sent.add(set_id[i])
                        blob = tokens[ends[i] - n[i] + rare[i] : ends[i]].tobytes()
                    rows.append((ids[a + i], n[i], set_id[i], matches[i], rare[i], prefix[i], blob))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[p.split()[0] for p in _SETS.split(", ")])

    return apply


def _save_sets(folder: str):
    """Save a shard's distinct sets; return a row for each of their prefix shingles."""

    def apply(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        sets = [np.frombuffer(table["tokens"][i].as_buffer(), np.uint64) for i in first.tolist()]
        n, matches, rare, prefix = (table[c].to_numpy()[first] for c in ("n", "matches", "rare", "prefix"))
        starts = [s[:p] for s, p in zip(sets, prefix)]
        for name, array in {
                "sets": ids, "sizes": n.astype(np.int64), "matches": matches.astype(np.int64),
                "ends": np.cumsum([0, *map(len, sets)]), "tokens": np.concatenate([np.sort(s) for s in sets]),
                "prefix_ends": np.cumsum([0, *prefix]), "prefixes": np.concatenate(starts)}.items():
            save_array(f"{folder}/{name}-{shard}", array)
        tokens = np.concatenate(starts).view(np.int64)
        return pa.table([pa.array(tokens), *(pa.array(np.repeat(c, prefix)) for c in (ids, rare))], names=["token", "set_id", "rare"])

    return apply


class _Sets:
    """The saved sets, from the mapped arrays."""

    KINDS = {"sets": "int64", "sizes": "int64", "matches": "int64", "ends": "int64", "tokens": "uint64", "prefix_ends": "int64", "prefixes": "uint64"}

    def __init__(self, percent: int, folder: str, shards: int):
        self.percent, self.folder, self.shards, self.arrays = percent, folder, shards, {}

    def _at(self, set_id: int) -> tuple[dict[str, np.ndarray], int]:
        shard = set_id % self.shards
        if shard not in self.arrays:
            self.arrays[shard] = {name: map_array(f"{self.folder}/{name}-{shard}", kind) for name, kind in self.KINDS.items()}
        arrays = self.arrays[shard]
        return arrays, int(np.searchsorted(arrays["sets"], set_id))

    def tokens(self, set_id: int) -> tuple[int, np.ndarray]:
        """A set's size, and its repeated shingles in order."""
        arrays, at = self._at(set_id)
        return int(arrays["sizes"][at]), arrays["tokens"][arrays["ends"][at] : arrays["ends"][at + 1]]

    def prefix(self, set_id: int) -> tuple[int, int, int, np.ndarray]:
        """Size, number of repeated shingles, matches needed and prefix of a set."""
        arrays, at = self._at(set_id)
        return (int(arrays["sizes"][at]), int(arrays["ends"][at + 1] - arrays["ends"][at]), int(arrays["matches"][at]),
                arrays["prefixes"][arrays["prefix_ends"][at] : arrays["prefix_ends"][at + 1]])

    def reaches(self, shared, a, b):
        """Whether sets of sizes a and b that share so many shingles are similar."""
        return 100 * shared >= self.percent * (a + b - shared)

    def linked(self, one: tuple[int, np.ndarray], other: tuple[int, np.ndarray]) -> bool:
        if not self.reaches(min(len(one[1]), len(other[1])), one[0], other[0]):
            return False
        both = np.sort(np.concatenate([one[1], other[1]]), kind="stable")
        return bool(self.reaches(int((both[1:] == both[:-1]).sum()), one[0], other[0]))


def _linked(*saved):
    """The pairs (a, b) of sets whose similarity reaches the threshold."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(*saved)
        for batch in batches:
            links, last = [], None
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                if a != last:
                    last, tokens = a, sets.tokens(a)
                links.append(sets.linked(tokens, sets.tokens(b)))
            yield batch.filter(pa.array(links, pa.bool_()))

    return apply


def _links_in_block(*saved):
    """Links from the sets of a block that are outside the largest group to all
    sets of the block that belong to another component."""

    def apply(table: pa.Table) -> pa.Table:
        sets, links = _Sets(*saved), []
        outside = table["outside"].to_numpy()
        ids, components = table["set_id"].to_numpy(), table["component"].to_numpy()
        others, theirs = ids[~outside].tolist(), components[~outside]
        known = [sets.prefix(i) for i in others]
        sizes, repeated, matches = (np.array([k[c] for k in known], np.int64) for c in range(3))
        tokens = np.concatenate([k[3] for k in known]) if known else np.zeros(0, np.uint64)
        owners = np.repeat(np.arange(len(known)), [len(k[3]) for k in known])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        for a, component in zip(ids[outside].tolist(), components[outside]):
            size, own, needed, prefix = sets.prefix(a)
            first, last = np.searchsorted(tokens, prefix, "left"), np.searchsorted(tokens, prefix, "right")
            found = np.concatenate([owners[f:l] for f, l in zip(first, last)])
            shared = np.bincount(found, minlength=len(known))
            near = (shared >= np.minimum(needed, matches)) & (theirs != component) & sets.reaches(np.minimum(own, repeated), size, sizes)
            if near.any():
                mine = sets.tokens(a)
                links += [(a, others[i]) for i in np.flatnonzero(near).tolist() if sets.linked(mine, sets.tokens(others[i]))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return apply


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members (pivot, set_id, component, largest) of each pivot's group
    into blocks, so that every one outside the largest component meets all others
    once: as ``outside`` in a row of blocks, as one of the others in a column."""
    outside = F.col("component") != F.col("largest")
    counts = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("columns"),
                                          F.ceil(F.count_if(outside) / BLOCK).cast("int").alias("rows"))
    dealt = members.join(counts, "pivot")
    place = lambda parts: F.pmod(F.xxhash64("set_id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["pivot", "set_id", "component"]
    return dealt.where(outside).select(*columns, F.lit(True).alias("outside"), place("rows").alias("row"), every("columns").alias("column")).union(
        dealt.select(*columns, F.lit(False), every("rows"), place("columns")))


def similar_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Documents as (doc_id, n, set_id), where equal shingle sets share a
    set_id, and links (a, b) between sets that connect all similar ones."""
    spark = docs.sparkSession
    folder, shards = scratch_dir(spark, "shingles"), 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    counted = texts.select("text").mapInArrow(_count(width, shards), "shard int, tokens binary, often binary, counts binary")
    counted.groupBy("shard").applyInArrow(_save_repeated(folder), "shard int").count()
    sets = written(texts.mapInArrow(_describe(width, percent, folder, shards), _SETS), "shingle-sets")

    shared = sets.where("tokens is not null").withColumn("shard", F.expr(f"cast(pmod(set_id, {shards}) as int)"))
    postings = written(shared.groupBy("shard").applyInArrow(_save_sets(folder), _POSTINGS), "postings")

    saved = percent, folder, shards
    typical = postings.groupBy("token").agg(F.min_by("set_id", F.struct("rare", "set_id")).alias("pivot"))
    met = written(split_join(postings.select("token", "set_id"), typical, ["token"], "inner").select("pivot", "set_id").distinct(), "met")
    pairs = met.where("pivot != set_id").select(F.col("pivot").alias("a"), F.col("set_id").alias("b"))
    links = keep(pairs.repartition("a", "b").sortWithinPartitions("a").mapInArrow(_linked(*saved), "a long, b long"))

    # Sets that share a prefix shingle have met its pivot both.
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    members = keep(met.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    sizes = members.groupBy("pivot", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("pivot").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("groups"))
    blocks = _blocks(split_join(members, largest.where("groups > 1").drop("groups"), ["pivot"], "inner"))
    more = keep(blocks.groupBy("pivot", "row", "column").applyInArrow(_links_in_block(*saved), "a long, b long"))
    return sets.select("doc_id", "n", "set_id"), links.union(more)


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; component_id is the
    smallest doc_id that links lead to.

    A null or blank text has no shingles and no links. Repeated rows are copies
    of each other. Documents without doc_id count as one with a null id.
    """
    sets, links = similar_sets(docs, width, percent)
    nodes = connected_components(links).withColumnRenamed("node", "set_id")
    grouped = sets.where("n > 0").join(nodes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        sets.where("n = 0").select("doc_id", "n", "doc_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without documents that are near duplicates of one with a smaller
    doc_id. Rows that repeat a doc_id stay together."""
    groups = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
