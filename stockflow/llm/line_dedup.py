"""Remove lines that many documents share.

Each line becomes a (hash, document, position) row. The rows are
range-partitioned by hash and document and sorted, so equal lines stand
together in reading order, and a line found in a third of all documents spans
many tasks. One pass over each sorted partition marks the lines to drop. Only
numbers move: the result is a compressed bitmap of kept lines per document,
which is then applied to the text.

A line's key is the line without blanks (space, tab, LF, VT, FF, CR) at its
ends and with A-Z lower-cased. Lines with an empty key always stay. The last bit
of a line's hash says whether the line is long: a long line that few documents
share is copied text, where a short one may be a coincidence.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import keep, read_table, row_key
from .text_arrays import _BYTE_VALUES, BLANK, LOWER, blocks, span_hashes, utf8

MIN_DOCUMENTS = 10
LONG_LINE_WORDS = 50


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line that has a key."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        keys, ids = batch["key"].to_numpy(), batch["doc_id"]
        for a, b in blocks(offsets):
            text, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            breaks = np.flatnonzero(text == 10)
            starts = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
            ends = np.sort(np.concatenate([at[1:], breaks]), kind="stable")
            row = np.repeat(np.arange(b - a), np.diff(np.searchsorted(breaks, at)) + 1)
            position = np.arange(len(row)) - np.searchsorted(row, row)
            blank = BLANK[text]
            full, after_blank = np.flatnonzero(~blank), np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
            first, last = np.searchsorted(full, starts), np.searchsorted(full, ends)
            some = last > first
            first, last = full[first[some]], full[last[some] - 1] + 1
            words = np.searchsorted(after_blank, last) - np.searchsorted(after_blank, first, side="right") + 1
            hashes = span_hashes(_BYTE_VALUES[LOWER[text]], first, last) & ~np.uint64(1) | (words >= LONG_LINE_WORDS).astype(np.uint64)
            yield pa.record_batch(
                [pa.array(hashes.view(np.int64)), ids.take(pa.array(row[some] + a)), pa.array(keys[row[some] + a]),
                 pa.array(position[some].astype(np.int32))],
                names=["line", "doc_id", "key", "position"],
            )


def _column(parts: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([p[name].to_numpy(zero_copy_only=False) for p in parts])


def _documents_per_line(line: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted rows: the start of each run of equal lines, each row's run,
    and the number of documents in each run."""
    new_line = np.r_[True, line[1:] != line[:-1]]
    new_document = new_line | np.r_[True, key[1:] != key[:-1]]
    run = np.cumsum(new_line) - 1
    return np.flatnonzero(new_line), run, np.bincount(run, new_document).astype(np.int64)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last line of the partition, with the row each begins with
    and its document count: only these can go on in a neighbouring partition."""
    parts = [b for b in batches if b.num_rows]
    if parts:
        line, key = _column(parts, "line"), _column(parts, "key")
        starts, _, documents = _documents_per_line(line, key)
        runs = [0] if len(starts) == 1 else [0, len(starts) - 1]
        at = starts[runs]
        yield pa.record_batch([pa.array(x) for x in (line[at], key[at], _column(parts, "position")[at], documents[runs])],
                              names=["line", "key", "position", "documents"])


def _dropped(min_documents: int, min_documents_long: int, keep_first: bool, totals: dict[int, int], heads: dict[int, tuple[int, int]]):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        line, key, position = (_column(parts, c) for c in ("line", "key", "position"))
        starts, run, documents = _documents_per_line(line, key)
        for at in {0, len(starts) - 1}:
            documents[at] = totals[int(line[starts[at]])]
        drop = documents[run] >= np.where(line & 1, min_documents_long, min_documents)
        if keep_first:
            first_key, first_position = key[starts], position[starts]
            first_key[0], first_position[0] = heads[int(line[0])]
            drop &= (key != first_key[run]) | (position != first_position[run])
        yield pa.record_batch([pa.array(key[drop]), pa.array(position[drop])], names=["key", "position"])

    return apply


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False,
                   min_documents_long: int | None = None) -> DataFrame:
    """(key, position) of each line to drop from ``docs`` (doc_id, text, key).

    A line goes if at least ``min_documents`` documents hold it, or
    ``min_documents_long`` (if given) for a line of 50 words or more; with
    ``keep_first``, its first occurrence by doc_id and position stays.
    """
    rows = docs.select("doc_id", "text", "key").mapInArrow(_lines, "line long, doc_id long, key long, position int")
    order = ["line", "doc_id", "key"]
    rows = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order, "position"))
    edges = rows.mapInArrow(_edges, "line long, key long, position int, documents long").collect()  # two a partition
    totals: dict[int, int] = {}
    heads: dict[int, tuple[int, int]] = {}
    for e in edges:  # in the order of the partitions
        totals[e.line] = totals.get(e.line, 0) + e.documents
        heads.setdefault(e.line, (e.key, e.position))
    return rows.mapInArrow(_dropped(min_documents, min_documents_long or min_documents, keep_first, totals, heads), "key long, position int")


def _bitmap(positions: list[int]) -> bytes:
    """Compressed bits of the lines to keep; lines beyond the last bit stay."""
    bits = np.ones(max(positions) // 8 * 8 + 8, bool)
    bits[positions] = False
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes())


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["positions"].to_pylist()
        yield pa.record_batch([batch["key"], pa.array(map(_bitmap, lists), pa.binary()),
                               pa.array(map(len, lists), pa.int64())], names=["key", "kept_lines", "n_dropped"])


def line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False,
                 min_documents_long: int | None = None) -> DataFrame:
    """A row (key, kept_lines, n_dropped) for each document that loses lines."""
    dropped = repeated_lines(docs, min_documents, keep_first, min_documents_long)
    lists = dropped.groupBy("key").agg(F.collect_set("position").alias("positions"))
    return lists.mapInArrow(_bitmaps, "key long, kept_lines binary, n_dropped long")


def kept_text(text: str | None, bitmap: bytes | None) -> str | None:
    """The lines of ``text`` whose bit is set, joined by line feeds."""
    if bitmap is None:
        return text
    lines = (text or "").split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")
    return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])


def with_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False,
                 min_documents_long: int | None = None) -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, with doc_id, text, kept_lines and
    n_dropped. The last two are null where nothing goes.

    Rows equal in doc_id and text are one document. A null doc_id is an id like
    any other, and a null text is one empty line.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", row_key("doc_id", "text").alias("key"))
    return keyed.join(line_bitmaps(keyed, min_documents, keep_first, min_documents_long), "key", "left").drop("key")


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_documents_long: int | None = None) -> DataFrame:
    """``docs`` with each widely repeated line kept only where it occurs first.
    A document that loses all its lines is a copy of earlier text and goes."""
    names = docs.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = batch["kept_lines"].to_pylist()
            texts = [kept_text(t, m) for t, m in zip(batch["text"].to_pylist(), maps)]
            stays = [m is None or bool(t.strip()) for t, m in zip(texts, maps)]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch["row"].field(n) for n in names]
            yield pa.record_batch(columns, names=names).filter(pa.array(stays, pa.bool_()))

    marked = with_bitmaps(docs, min_documents, keep_first=True, min_documents_long=min_documents_long)
    return marked.mapInArrow(apply, docs.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, maps = batch["text"].to_pylist(), batch["kept_lines"].to_pylist()
        yield pa.record_batch(
            [batch["doc_id"], pa.array([(t or "").count("\n") + 1 for t in texts], pa.int64()), batch["n_dropped"].fill_null(0),
             pa.array([hashlib.sha256((kept_text(t, m) or "").encode()).hexdigest() for t, m in zip(texts, maps)], pa.string())],
            names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
        )


def repeated_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, how many go because ten documents or more share
    them, and the SHA-256 of what stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_bitmaps(docs).mapInArrow(_digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
