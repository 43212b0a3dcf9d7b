"""A trigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word triples over the whole training text. A pair counts
once for each distinct word before it. The words lie in the shared folder as
sorted arrays of hashes; elsewhere a word is a number, small for frequent words.

Triples are spread over shards by their middle word, because all that a triple's
probability needs then lies in one shard: the triple, its first two words and its
last two. Scoring sends the triples of each text to their shards, so a shard of the
model is read once, by one task, however large the model is. The shards send back
a sum for each text. The triples around a very frequent word are spread over several
shards by their first word; what follows that word is added up in a file of its own.

Null texts are empty; repeated rows count and are scored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from .shared_arrays import map_array, save_array
from .storage import read_table
from .text_arrays import blocks, mix, utf8, word_hashes

BLOCK_BYTES = 8 << 20

#: Training tokens for which a shard of triples is made.
SHARD_TOKENS = 4_000_000

#: Stands after the last word of every text, and before the first.
END = np.uint64(0x5851F42D4C957F2D)

_WORDS = "shard int, words binary, counts binary"
_TOTALS = "shard int, words long, tokens long, frequent binary, counts binary"
_TRIPLES = "shard int, triples binary"
_FOLLOWERS = "part int, word int, followers binary"
_SUMS = "part int, sums binary"
_ASKED = "shard int, batch long, texts binary, triples binary"
_ANSWERS = "batch long, texts binary, sums binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins."""
    hashes, first = word_hashes(data, offsets)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _contexts(words: np.ndarray, first: np.ndarray, end: np.integer) -> np.ndarray:
    before = np.r_[end, words[:-1]].astype(words.dtype) if len(words) else words
    before[first[:-1]] = end
    return before


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before.astype(np.uint64) * np.uint64(3) + mix(after))


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each shard's elements, in order."""
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))]
    return ((s, order[a:b]) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of one length and type, compressed. Sorted columns take least."""
    steps = [np.diff(c, prepend=c.dtype.type(0)) for c in columns]
    planes = np.stack(steps).view(np.uint8).reshape(-1, steps[0].itemsize).T
    size = np.array([planes.size, len(columns), steps[0].itemsize], np.int64)
    return size.tobytes() + pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpacked(blob) -> np.ndarray:
    size, columns, width = np.frombuffer(blob, np.int64, 3).tolist()
    planes = np.frombuffer(pa.decompress(memoryview(blob)[24:], size, "zstd"), np.uint8).reshape(width, -1)
    steps = np.ascontiguousarray(planes.T).view(f"u{width}").reshape(columns, -1)
    return np.cumsum(steps, axis=1, dtype=steps.dtype)


def _all_unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpacked(x.as_buffer()) for x in column], axis=1)


def _summed(counts: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """The summed counts of distinct rows, and these rows in order."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    starts = _starts(*columns)
    return [np.add.reduceat(counts[order], starts, dtype=counts.dtype) if len(starts) else counts, *(c[starts] for c in columns)]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    return np.flatnonzero(np.r_[np.ones(min(1, len(columns[0])), bool), np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [part.split() for part in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, names)], names=[n for n, _ in names])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    return pa.Table.from_batches([_record(rows, schema)])


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[column]])


def _count_words(shards: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            hashes = [tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[0] for a, b in blocks(offsets, BLOCK_BYTES)]
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            counts = counts.astype(np.uint32)
            yield _record([(s, words[at].tobytes(), counts[at].tobytes()) for s, at in _by_shard(words % np.uint64(shards), shards)], _WORDS)

    return apply


def _merge_words(folder: str, frequent: int):
    """Save a shard's words in order, with their counts and their ranks by count."""

    def apply(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        counts, words = _summed(_joined(table, "counts", np.uint32).astype(np.int64), _joined(table, "words", np.uint64))
        ranks = np.empty(len(words), np.uint32)
        ranks[np.argsort(-counts, kind="stable")] = np.arange(len(words), dtype=np.uint32)
        for name, values in ("words", words), ("counts", counts.astype(np.uint32)), ("ranks", ranks):
            save_array(f"{folder}/{name}-{shard}", values)
        often = counts >= frequent
        return _table([(shard, len(words), int(counts.sum()), ranks[often].tobytes(), counts[often].tobytes())], _TOTALS)

    return apply


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].astype(np.int64)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more."""
    n = np.maximum(counts_of_counts.astype(float), 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    return np.r_[0.0, [np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3)]]


@dataclass
class Model:
    """Totals and discounts of a model whose arrays lie in ``folder``."""

    folder: str
    word_shards: int
    sizes: np.ndarray  # words in each of these shards
    tokens: int
    shards: int = 1
    split: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))  # words whose triples lie in several shards
    pieces: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # in how many
    pairs: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    triple_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    word_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    kinds_of_word: np.ndarray = field(default_factory=lambda: np.zeros(4))

    @property
    def words(self) -> int:
        return int(self.sizes.sum())

    @property
    def kind(self) -> type:
        """The type of word numbers. Its largest value stands for all unknown words."""
        return np.uint32 if (int(self.sizes.max()) + 1) * self.word_shards < 1 << 32 else np.uint64

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number and count."""
        distinct, place = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(distinct), np.iinfo(self.kind).max, self.kind), np.zeros(len(distinct), np.uint32)
        for s, asked in _by_shard(distinct % np.uint64(self.word_shards), self.word_shards):
            if self.sizes[s]:
                known = map_array(f"{self.folder}/words-{s}", "uint64")
                at = np.minimum(np.searchsorted(known, distinct[asked]), len(known) - 1)
                hit = known[at] == distinct[asked]
                asked, at = asked[hit], at[hit]
                numbers[asked] = map_array(f"{self.folder}/ranks-{s}", "uint32")[at].astype(self.kind) * self.kind(self.word_shards) + self.kind(s)
                counts[asked] = map_array(f"{self.folder}/counts-{s}", "uint32")[at]
        return numbers[place], counts[place]

    def triples(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: the numbers of the word before it, of itself and of the
        word before both, the shard of this triple, and the token's count."""
        numbers, counts = self.find(np.append(hashes, END))
        words, end = numbers[:-1], numbers[-1]
        middle = _contexts(words, first, end)
        before = _contexts(middle, first, end)
        shard = middle % self.kind(self.shards)
        for word, pieces in zip(self.split, self.pieces):
            at = np.flatnonzero(middle == word)
            shard[at] = (int(word) + (mix(before[at]) % np.uint64(pieces)).astype(np.int64)) % self.shards
        return np.stack([middle, words, before]), shard, counts[:-1]

    def followed(self, words: np.ndarray) -> np.ndarray:
        """How many distinct words each word follows."""
        out = np.zeros(len(words))
        known = np.flatnonzero(words != np.iinfo(self.kind).max)
        for s, at in _by_shard(words[known] % self.kind(self.word_shards), self.word_shards):
            out[known[at]] = map_array(f"{self.folder}/followed-{s}", "uint32")[words[known[at]] // self.kind(self.word_shards)]
        return out


def _count_triples(model: Model):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            found = [model.triples(*tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))[:2] for a, b in blocks(offsets, BLOCK_BYTES)]
            if found:
                triples, shard = (np.concatenate(x, axis=-1) for x in zip(*found))
                one = np.ones(len(shard), model.kind)
                rows = []
                for s, at in _by_shard(shard, model.shards):
                    counts, *words = _summed(one[at], *triples[:, at])
                    rows.append((s, _packed(*words, counts)))
                yield _record(rows, _TRIPLES)

    return apply


def _merge_triples(model: Model):
    """Save a shard's triples. Return which words follow how many others here, and
    counts of counts (part -1). Words that follow a split word go both to the part
    of the follower and, with their counts, to a part for the split word."""

    def apply(table: pa.Table) -> pa.Table:
        *triples, counts = _all_unpacked(table["triples"])
        counts, middle, last, before = _summed(counts, *triples)
        save_array(f"{model.folder}/triples-{table['shard'][0].as_py()}", np.frombuffer(_packed(middle, last, before, counts), np.uint8))
        starts = _starts(middle, last)
        pairs, middle, last = np.diff(np.r_[starts, len(last)]).astype(model.kind), middle[starts], last[starts]
        parts = model.word_shards
        rows, whole = [], ~np.isin(middle, model.split)
        own, followers = _summed(np.ones(whole.sum(), model.kind), last[whole])
        groups = [(-1, followers, own)]
        for i, word in enumerate(model.split):
            at = middle == word
            if at.any():
                groups.append((i, last[at], pairs[at]))
                rows.append((parts + i, i, _packed(last[at], pairs[at])))
        for i, words, numbers in groups:
            rows += [(s, i, _packed(words[at], numbers[at])) for s, at in _by_shard(words % model.kind(parts), parts)]
        rows.append((-1, -1, np.r_[_counts_of_counts(counts), _counts_of_counts(pairs[whole])].tobytes()))
        return _table(rows, _FOLLOWERS)

    return apply


def _merge_followers(model: Model):
    """Save what follows a split word, or how many words each word of a part follows."""

    def apply(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        if part < 0:
            return _table([(part, _joined(table, "followers", np.int64).reshape(-1, 8).sum(axis=0).tobytes())], _SUMS)
        if part >= model.word_shards:
            words, pairs = _all_unpacked(table["followers"])
            pairs, words = _summed(pairs, words)
            save_array(f"{model.folder}/followers-{part - model.word_shards}", np.frombuffer(_packed(words, pairs), np.uint8))
            return _table([(part, _counts_of_counts(pairs).tobytes())], _SUMS)
        followed = np.zeros(model.sizes[part], np.uint32)
        split = np.array(table["word"].to_pylist())
        for i in np.unique(split):
            words, numbers = _all_unpacked(table["followers"].filter(pa.array(split == i)))
            at = (words // model.kind(model.word_shards)).astype(np.int64)
            if i < 0:
                np.add.at(followed, at, numbers.astype(np.uint32))
            else:
                followed[np.unique(at)] += 1
        save_array(f"{model.folder}/followed-{part}", followed)
        return _table([(part, np.r_[_counts_of_counts(followed), followed.sum(dtype=np.int64)].tobytes())], _SUMS)

    return apply


def train(docs: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS) -> Model:
    """Count the texts of ``docs`` and save the model's arrays to ``folder``."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("text")
    totals = texts.mapInArrow(_count_words(parts), _WORDS).groupBy("shard").applyInArrow(
        _merge_words(folder, shard_tokens), _TOTALS).collect()  # with at most one word for each ``shard_tokens`` tokens
    sizes = np.zeros(parts, np.int64)
    sizes[[t.shard for t in totals]] = [t.words for t in totals]
    model = Model(folder, parts, sizes, sum(t.tokens for t in totals))
    model.shards = max(parts, model.tokens // shard_tokens)
    split = [(r * parts + t.shard, c // shard_tokens + 1) for t in totals
             for r, c in zip(np.frombuffer(t.frequent, np.uint32).tolist(), np.frombuffer(t.counts, np.int64).tolist())]
    model.split, model.pieces = np.array([w for w, _ in split], model.kind), np.array([p for _, p in split], np.int64)
    followers = texts.mapInArrow(_count_triples(model), _TRIPLES).groupBy("shard").applyInArrow(_merge_triples(model), _FOLLOWERS)
    pairs = np.zeros(4, np.int64)
    for row in followers.groupBy("part").applyInArrow(_merge_followers(model), _SUMS).collect():  # a few numbers a part
        found = np.frombuffer(row.sums, np.int64)
        if row.part < 0:
            model.triple_discounts = discounts(found[:4])
            pairs += found[4:]
        elif row.part >= parts:
            pairs += found
        else:
            model.kinds_of_word = model.kinds_of_word + found[:4]
            model.pairs += int(found[4])
    model.pair_discounts, model.word_discounts = discounts(pairs), discounts(model.kinds_of_word)
    return model


class _Lookup:
    """Columns of numbers by key; zero for keys that aren't there."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.columns = keys[order], [c[order] for c in columns]

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        if not len(self.keys):
            return [np.zeros(len(keys)) for _ in self.columns]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return [np.where(hit, c[at], 0).astype(float) for c in self.columns]


def _totals(keys: np.ndarray, counts: np.ndarray) -> _Lookup:
    """For each key: the sum of its counts, and how many are one, two and more."""
    seen, place = np.unique(keys, return_inverse=True)
    return _Lookup(seen, *(np.bincount(place, what, minlength=len(seen)).astype(np.uint32) for what in (counts, counts == 1, counts == 2, counts > 2)))


class _Shard:
    """The part of a model that holds all about some middle words."""

    def __init__(self, model: Model, shard: int):
        self.model = model
        saved = map_array(f"{model.folder}/triples-{shard}", "uint8")
        middle, last, before, counts = _unpacked(saved) if len(saved) else np.zeros((4, 0), model.kind)
        contexts = _pair_keys(before, middle)
        self.triples, self.contexts = _Lookup(_pair_keys(contexts, last), counts), _totals(contexts, counts)
        starts = _starts(middle, last)
        pairs, middle, last = np.diff(np.r_[starts, len(last)]).astype(model.kind), middle[starts], last[starts]
        here = np.flatnonzero(np.isin(model.split, middle) | ((shard - model.split.astype(np.int64)) % model.shards < model.pieces))
        whole = ~np.isin(middle, model.split)
        found = [(middle[whole], last[whole], pairs[whole])]
        for i in here:
            words, numbers = _unpacked(map_array(f"{model.folder}/followers-{i}", "uint8"))
            found.append((np.full(len(words), model.split[i]), words, numbers))
        middle, last, pairs = (np.concatenate(x) for x in zip(*found))
        self.pairs, self.middles = _Lookup(_pair_keys(middle, last), pairs), _totals(middle, pairs)
        kinds = np.r_[model.kinds_of_word[:2], model.words - model.kinds_of_word[:2].sum()]
        #: What the discounts leave for words by how many kinds of context they follow goes to all words alike.
        self.spare = float(model.word_discounts[1:] @ kinds) / max(model.pairs, 1) if model.pairs else 1.0

    def log10(self, middle: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of the probability of each last word after the two others."""
        model = self.model
        kinds = model.followed(last)
        chance = (kinds - model.word_discounts[np.minimum(kinds, 3).astype(int)]) / max(model.pairs, 1) + self.spare / (model.words + 1)
        contexts = _pair_keys(before, middle)
        for (count,), (total, *kinds), less in (
            (self.pairs(_pair_keys(middle, last)), self.middles(middle), model.pair_discounts),
            (self.triples(_pair_keys(contexts, last)), self.contexts(contexts), model.triple_discounts),
        ):
            seen = np.maximum(total, 1)
            share = np.where(total > 0, less[1:] @ np.stack(kinds) / seen, 1.0)
            chance = (count - less[np.minimum(count, 3).astype(int)]) / seen + share * chance
        return np.log10(chance)


class Scorer:
    """Scores texts in this process, with as many of the model's shards as they need."""

    def __init__(self, model: Model):
        self.model, self.shards = model, {}

    def log10(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability, and its count in training."""
        triples, shard, counts = self.model.triples(hashes, first)
        logs = np.zeros(len(hashes))
        for s, at in _by_shard(shard, self.model.shards):
            if s not in self.shards:
                self.shards[s] = _Shard(self.model, s)
            logs[at] = self.shards[s].log10(*triples[:, at])
        return logs, counts


def _ask(model: Model):
    """The triples of each shard with the places of their texts in the batch. What
    is known of the texts already passes by the shards, below shard numbers from
    ``shards`` on."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in blocks(offsets, BLOCK_BYTES):
                hashes, first = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                triples, shard, counts = model.triples(hashes, first)
                texts = np.repeat(np.arange(b - a, dtype=np.uint32), np.diff(first))
                base = np.log10((counts.astype(float) + 1) / (model.tokens + model.words + 1))
                known = pa.record_batch(
                    [batch["doc_id"][a:b], batch["held_out"][a:b], pa.array(np.diff(first)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), first[:-1])),
                     pa.array(np.full(b - a, model.tokens)), pa.array(np.add.reduceat(base, first[:-1]))], schema=_known_schema())
                number = batch["partition"][0].as_py() << 32 | n
                n += 1
                yield _record([(s, number, _packed(texts[at]), _packed(*triples[:, at])) for s, at in _by_shard(shard, model.shards)]
                              + [(model.shards + number % model.shards, number, known.serialize().to_pybytes(), None)], _ASKED)

    return apply


def _known_schema() -> pa.Schema:
    return pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                      ("train_tokens", pa.int64()), ("base_score", pa.float64())])


def _answer(model: Model):
    def apply(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        if shard >= model.shards:
            return table.select(["batch", "texts", "triples"]).rename_columns(["batch", "texts", "sums"])
        part, rows = _Shard(model, shard), []
        for batch, texts, triples in zip(table["batch"], table["texts"], table["triples"]):
            (places,), logs = _unpacked(texts.as_buffer()), part.log10(*_unpacked(triples.as_buffer()))
            starts = _starts(places)
            rows.append((batch.as_py(), _packed(places[starts]), np.add.reduceat(logs, starts).tobytes()))
        return _table(rows, _ANSWERS)

    return apply


def _add_up(table: pa.Table) -> pa.Table:
    """The scores of a batch of texts from the sums of all shards."""
    mine = table["sums"].is_null()
    known = pa.ipc.read_record_batch(pa.py_buffer(table.filter(mine)["texts"][0].as_py()), _known_schema())
    scores = np.zeros(len(known))
    for texts, sums in sorted((t.as_py(), s.as_py()) for t, s in zip(table["texts"], table["sums"]) if s.is_valid):  # in one order, for equal rounding
        scores[_unpacked(texts)[0]] += np.frombuffer(sums)
    return pa.Table.from_batches([known]).append_column("score", pa.array(scores))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of
    rows with doc_id, text and held_out. Scores are log10 probabilities of whole
    texts; base_score is that of single words with one added to each count."""
    asked = docs.select("doc_id", "held_out", "text", F.spark_partition_id().alias("partition")).mapInArrow(_ask(model), _ASKED)
    return asked.groupBy("shard").applyInArrow(_answer(model), _ANSWERS).groupBy("batch").applyInArrow(_add_up, _SCORES)


def held_out(doc_id: str, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def language_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Train on six of seven parts of ``documents`` and score all of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    return score(docs, train(docs.where("not held_out"), scratch_dir(spark, "trigrams")))
