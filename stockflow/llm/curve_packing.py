"""Pack tokenised documents into training sequences along a Hilbert curve.

A document's tokens are hashed to random directions in DIMENSIONS dimensions,
and their mean is a point. Documents with similar words lie near each other.
The points' Hilbert keys put them on a line that keeps most neighbours
together. The documents are range-sorted by key and laid end to end, cut every
``length`` tokens, so a sequence holds related documents and only the last one
of each partition is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .storage import default_tokenizer, read_table, row_key, written
from .text_arrays import blocks, mix, utf8, word_hashes, words
from .token_cache import TokenCache

SEQUENCE_LENGTH = 2048
END_ID = 1
DIMENSIONS = 4
BITS = 12

_caches: dict[str, tuple[Tokenizer, TokenCache]] = {}


def _tokenizer(path: str) -> tuple[Tokenizer, TokenCache]:
    if path not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        tokenizer = Tokenizer.from_file(path)
        encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        _caches[path] = tokenizer, TokenCache(encode)
    return _caches[path]


def encode_documents(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """Token ids of each text. The tokenizer must ignore letter case and drop
    white space, so that words can be encoded one by one. A text with ``<|``,
    which may open a special token, is encoded as a whole."""
    tokenizer, cache = _tokenizer(path)
    data, offsets = utf8(texts)
    for a, b in blocks(offsets):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        hashes, first = word_hashes(part, at)
        starts, ends, _ = words(part, at)
        raw = part.tobytes()
        ids, lengths = cache.lookup(hashes, lambda i: raw[starts[i] : ends[i]].decode())
        bounds = np.r_[0, np.cumsum(lengths)][first]
        special = b"<|" in raw
        for i in range(b - a):
            if special and b"<|" in (text := raw[at[i] : at[i + 1]]):
                yield np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.int32)
            else:
                yield ids[bounds[i] : bounds[i + 1]]


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position along the Hilbert curve of each row of coordinates below
    2**bits. Works from the highest bit down: each step undoes the turns and
    mirrorings that the curve makes inside the cell found so far."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[n - 1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _directions(size: int) -> np.ndarray:
    """A direction for each token id, with coordinates from -1 to 1."""
    hashed = mix(np.arange(size * DIMENSIONS, dtype=np.uint64)) >> np.uint64(11)
    return hashed.reshape(size, DIMENSIONS) / 2.0**52 - 1


def _encoded(path: str):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = _directions(_tokenizer(path)[0].get_vocab_size())
        for batch in batches:
            blobs, points = [], []
            for ids in encode_documents(batch["text"], path):
                ids = np.append(ids, END_ID).astype("<u4")
                points.append(directions[ids].mean(axis=0))
                blobs.append(ids.astype("<u2").tobytes() if len(directions) <= 1 << 16 else ids.tobytes())
            cells = np.clip((np.tanh(4 * np.array(points).reshape(-1, DIMENSIONS)) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.record_batch([batch["doc_id"], batch["key"], pa.array(hilbert_keys(cells)), pa.array(blobs, pa.binary())],
                                  names=["doc_id", "key", "curve", "ids"])

    return apply


def _packed(path: str, length: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = "<u2" if _tokenizer(path)[0].get_vocab_size() <= 1 << 16 else "<u4"
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            rows = []
            for doc_id, blob in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(blob.as_buffer(), kind).astype("<u4")
                start = 0
                while start < len(ids):
                    size = min(len(ids) - start, length - filled)
                    rows.append((doc_id, start, size, ids[start : start + size].tobytes(), len(ids), sequence, filled))
                    start, filled = start + size, filled + size
                    if filled == length:
                        sequence, filled = sequence + 1, 0
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            if not rows:
                continue
            yield pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names=names)

    return apply


def pack_along_curve(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    A row has doc_id, start and length of the piece in its document, its ids
    (little-endian unsigned 32-bit), the document's doc_tokens, sequence_id and
    offset there. Every document ends with END_ID, so an empty or null text is
    one token. Repeated rows are packed each.
    """
    keyed = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    encoded = keyed.mapInArrow(_encoded(tokenizer_path), "doc_id long, key long, curve long, ids binary")
    encoded = written(encoded, "tokens")  # range partitioning reads its input twice
    ordered = encoded.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "doc_id")
    return ordered.mapInArrow(_packed(tokenizer_path, length), "doc_id long, start long, length long, ids binary, "
                              "doc_tokens long, sequence_id long, offset long")


def packing_report(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of ``documents`` lies, with a checksum of its ids."""
    path = tokenizer_path or default_tokenizer("word_bpe_49k.json")
    pieces = pack_along_curve(read_table(spark, base, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
