"""Encode and decode text with a byte-level BPE vocabulary.

The corpus's frequent words are compiled into a transducer with their token ids
and put into the shared folder, where every task maps it into memory. Words the
transducer lacks are merged exactly, pair by pair in the order of the
vocabulary's merges. Both ways give the ids that the tokenizer itself gives.

Text is split into words as the vocabulary asks: runs of letters, of digits or
of other signs, each with one space before it, the endings 's, 't, 're, 've,
'm, 'll and 'd, and runs of white space.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from .shared_arrays import map_array, save_array
from .storage import default_tokenizer, read_table
from .text_arrays import blocks, mix, span_hashes
from .token_cache import TokenCache, ragged
from .transducer import compile_words, ranks

LEXICON_WORDS = 50_000
ROWS = 1000  # texts that a worker holds encoded at a time
SPACE, LETTER, NUMBER, OTHER = range(4)

#: Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def split_words(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in an array of code points, and for each text the
    index of its first word. Words cover the texts without gaps."""
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _classes()[codes]
    opening = np.zeros(n + 1, bool)
    opening[offsets] = True
    opening = opening[:n]
    start = opening.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # A run of white space gives its last character away if a word follows: a space joins that word.
    follows = np.flatnonzero(start & (kind != SPACE) & ~opening)
    follows = follows[kind[follows - 1] == SPACE]
    start[follows - 1] = True
    joined = follows[codes[follows - 1] == 32]
    start[joined] = False
    # An ending such as 's is a word if its apostrophe starts one.
    mark = np.flatnonzero(start & (codes == 39))
    text_end = offsets[np.searchsorted(offsets, mark, "right")]
    at = lambda k: np.where(mark + k < text_end, codes[np.minimum(mark + k, n - 1)], 0)
    one, two = at(1), at(2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
    for found, size in ((short, 2), (long, 3)):
        inside = mark[found]
        start[inside + 1] = False
        after, limit = inside + size, text_end[found]
        # What follows the ending is a word of its own; a space before it stays with it.
        start[after[after < limit]] = True
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, offsets)


class Vocabulary:
    """Ids, bytes and merges of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        model = content["model"]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # these bytes stand for themselves
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = model["vocab"]
        self.first = [0] * 256
        for char, byte in byte_of.items():
            self.first[byte] = ids[char]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: merge the pair that ranks first, leftmost first, until none is left."""
        ids, merges = [self.first[b] for b in word], self.merges
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*found, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (found := merges.get((a, b)))]
        queue = [(rank, i, merged, a, b) for rank, merged, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, merged, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # a part has been merged meanwhile
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (found[0], i, found[1], merged, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1], ids[h], merged))
        return [i for i in ids if i >= 0]


@cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that make up at least one in 100,000 of a batch, with their counts."""
    for batch in batches:
        texts = batch["text"].fill_null("").to_pylist()
        counts: dict[str, int] = {}
        total = 0
        for codes, offsets, text, _ in _code_blocks(texts):
            starts, _ = split_words(codes, offsets)
            ends = np.r_[starts[1:], len(codes)]
            _, first, found = np.unique(span_hashes(_values(codes), starts, ends), return_index=True, return_counts=True)
            total += len(starts)
            for i in np.flatnonzero(found * 100_000 >= len(starts)).tolist():
                word = text[starts[first[i]] : ends[first[i]]]
                counts[word] = counts.get(word, 0) + int(found[i])
        kept = {w: c for w, c in counts.items() if c * 100_000 >= total and c > 1}
        yield pa.record_batch([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])


def build_lexicon(docs: DataFrame, vocabulary_path: str, folder: str, size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words of ``docs`` into ``folder``."""
    words = docs.select("text").mapInArrow(_frequent, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = sorted(r.word.encode() for r in words.orderBy(F.desc("n"), "word").limit(size).collect())
    vocabulary = _vocabulary(vocabulary_path)
    outputs = [vocabulary.merge(word) for word in top]
    arrays = compile_words(top) | {"ids": np.array([i for ids in outputs for i in ids], np.int64),
                                   "ends": np.cumsum([0, *map(len, outputs)]).astype(np.int64)}
    for name, array in arrays.items():
        save_array(f"{folder}/{name}", array)
    return folder


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes)


def _code_blocks(texts: list[str], size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, str, int]]:
    """Code points, text offsets, joined text and number of texts, in parts of about ``size`` characters."""
    offsets = np.cumsum([0, *map(len, texts)]).astype(np.int64)
    for a, b in blocks(offsets, size):
        joined = "".join(texts[a:b])
        yield np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets[a : b + 1] - offsets[a], joined, b - a


class Encoder:
    def __init__(self, vocabulary_path: str, folder: str):
        self.vocabulary = _vocabulary(vocabulary_path)
        self.lexicon = {name: map_array(f"{folder}/{name}", "int64") for name in ("keys", "targets", "outputs", "finals", "ids", "ends")}
        self.cache = TokenCache(self._encode_words)
        self.bytes = np.frombuffer(b"".join(self.vocabulary.spelled), np.uint8)
        self.sizes = np.array([len(x) for x in self.vocabulary.spelled], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        raw = [w.encode() for w in words]
        ids, ends = self.lexicon["ids"], self.lexicon["ends"]
        return [ids[ends[r] : ends[r + 1]].tolist() if r >= 0 else self.vocabulary.merge(w)
                for r, w in zip(ranks(self.lexicon, raw).tolist(), raw)]

    def _plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        for codes, offsets, joined, n in _code_blocks(texts):
            starts, first = split_words(codes, offsets)
            ends = np.r_[starts[1:], len(codes)]
            ids, lengths = self.cache.lookup(span_hashes(_values(codes), starts, ends), lambda i: joined[starts[i] : ends[i]])
            bounds = np.r_[0, np.cumsum(lengths)][first]
            for i in range(n):
                yield ids[bounds[i] : bounds[i + 1]]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. A special token's string becomes its id."""
        special = self.vocabulary.special
        cut = {i: text for i, text in enumerate(texts) if any(s in text for s in special)}
        for i, ids in enumerate(self._plain(["" if i in cut else t for i, t in enumerate(texts)])):
            yield self._with_special(cut[i]) if i in cut else ids

    def _with_special(self, text: str) -> np.ndarray:
        found = [(text.find(s), -len(s), s) for s in self.vocabulary.special if s in text]
        out = []
        while found:
            at, _, token = min(found)
            out += [*self._plain([text[:at]]), [self.vocabulary.special[token]]]
            text = text[at + len(token) :]
            found = [(text.find(s), -len(s), s) for s in self.vocabulary.special if s in text]
        return np.concatenate([*out, *self._plain([text])]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return self.bytes[ragged(self.begins[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace")


@cache
def _encoder(vocabulary_path: str, folder: str) -> Encoder:
    return Encoder(vocabulary_path, folder)


def encode_texts(docs: DataFrame, vocabulary_path: str, lexicon: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of each row; a null text has no ids. With ``decoded``, also
    the text that the ids give, from the same pass and worker."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_path, lexicon)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = list(encoder.encode(part["text"].fill_null("").to_pylist()))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32)
                columns = {"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(ends, flat)}
                if decoded:
                    columns["text"] = pa.array(map(encoder.decode, ids), pa.string())
                yield pa.record_batch(columns)

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_ids(encoded: DataFrame, vocabulary_path: str, lexicon: str) -> DataFrame:
    """Add the decoded text to rows of (doc_id, ids)."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_path, lexicon)
        for batch in batches:
            texts = [encoder.decode(x.values.to_numpy()) for x in batch["ids"]]
            yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.mapInArrow(apply, "doc_id long, ids array<int>, text string")


def encoding_report(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and decoded text."""
    path = vocabulary_path or default_tokenizer("byte_bpe_50k.json")
    docs = read_table(spark, base, "documents")
    lexicon = build_lexicon(docs, path, scratch_dir(spark, "lexicon"))
    return encode_texts(docs, path, lexicon, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
