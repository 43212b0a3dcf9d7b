"""Find secrets in text: known forms, and strings too random to be words.

Passwords after a key word, access keys and hexadecimal keys have forms that
patterns find. Other secrets only stand out by their randomness. Every long run of
key characters is a candidate. A window slides along it while the counts of its
characters are kept: each step adds one character and takes one away, which
updates the window's Shannon entropy. A candidate is reported if any of its
windows is as random as its class of characters allows for words and names, unless
its form is on the allow list.

Everything is array functions of Spark SQL inside one row; nothing is exploded or
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

#: Known forms: pattern, the group that holds the secret, and its least length.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

WINDOW = 24
CANDIDATE = r"[A-Za-z0-9+/_-]{%d,}" % WINDOW

#: Classes of candidates, the narrowest first: pattern, characters counted, and the
#: entropy in bits from which a window is random. Random keys reach about 3.5 bits
#: in hexadecimal and 4.2 bits in base 64; words in one case stay below 3.9.
CLASSES = [
    (r"^[0-9A-Fa-f]+$", "0123456789abcdef", 3.2),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 4.0),
]

#: Forms of candidates that aren't secrets, however random.
ALLOWED = [
    r"^[+/_-]*+((\p{Upper}?\p{Lower}++|\p{Upper}++|\d++)([+/_-]++|$))++$",  # words and numbers with separators: paths, slugs, dates
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # identifiers of 128 bits
    r"^(md5|sha\d+)-",  # digests of published files
    r"EXAMPLE",
    r"^[0-9a-f]+$",  # found as hex
]

_BLOCK = 64


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _running_totals(numbers: Column) -> Column:
    """1, 1 + 2, 1 + 2 + 3 for 1, 2, 3. Blocks keep the work nearly linear."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, block: F.concat(sums, F.array(F.element_at(sums, -1) + _total(block))))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(before) - 1), lambda block, start: F.transform(
        block, lambda _, i: start + _total(F.slice(block, 1, i + 1)))))


def highest_entropy(value: Column, characters: str, window: int = WINDOW) -> Column:
    """Shannon entropy in bits of the most random ``window`` of ``characters`` in
    ``value``. Null if ``value`` is shorter."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(characters), c))
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, i: Column) -> Column:
        counts, entering = state["counts"], F.get(codes, i)
        leaving = F.coalesce(F.get(codes, i - window), F.lit(0))
        n = lambda code: F.coalesce(F.get(counts, code - 1), F.lit(0))
        change = weight(n(entering) + 1) - weight(n(entering)) + weight(n(leaving) - 1) - weight(n(leaving))
        sum_ = F.when(entering == leaving, state["sum"]).otherwise(state["sum"] + change)
        moved = F.transform(counts, lambda c, k: c + (k + 1 == entering).cast("int") - (k + 1 == leaving).cast("int"))
        return F.struct(moved.alias("counts"), sum_.alias("sum"),
                        F.when(i >= window - 1, F.least(state["least"], sum_)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, slide, lambda state: math.log2(window) - state["least"] / window)


def _is_random(value: Column, allowed: Sequence[str]) -> Column:
    random = F.lit(False)
    for pattern, characters, bits in reversed(CLASSES):
        counted = F.lower(value) if characters == characters.lower() else value
        random = F.when(value.rlike(pattern), highest_entropy(counted, characters) >= bits).otherwise(random)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | value.rlike(pattern)
    return F.when(harmless, False).otherwise(random)


def find_secrets(df: DataFrame, text: str = "text", name: str = "secrets", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``name``: an array of (start, end, kind) of the secrets in ``text``.

    Start and end count code points from 0, the end exclusive. Kinds are those of
    FORMS, of which none overlaps another of its kind, and ``random``. Spans are
    sorted by start, then by kind in that order. Secrets of different kinds may
    overlap. ``allowed`` holds patterns of candidates that are never ``random``.

    A null or empty text has none. All other columns stay as they are, except one
    called ``name``, which is replaced.
    """
    kinds = [*FORMS, "random"]
    step = df.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    for kind, (pattern, _, _) in [*FORMS.items(), ("random", (CANDIDATE, 0, 0))]:
        there = F.col("text").rlike(pattern)
        step = step.withColumns({
            f"found_{kind}": F.when(there, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))),
            f"between_{kind}": F.when(there, F.transform(F.split("text", pattern), F.length))})
    spans = []
    for number, kind in enumerate(kinds):
        found = F.col(f"found_{kind}")
        # A match ends where all text up to the next one, less what is between, has passed.
        ends = _running_totals(F.zip_with(found, F.slice(f"between_{kind}", 1, F.size(found)), lambda f, b: F.length(f) + b))
        placed = F.zip_with(found, ends, lambda f, end: F.struct(
            (end - F.length(f)).alias("start"), F.lit(number).alias("number"), end.alias("end"), f.alias("value")))
        if kind == "random":
            real = F.filter(placed, lambda m: _is_random(m["value"], allowed))
        else:
            pattern, group, least = FORMS[kind]
            secret = lambda m: F.regexp_extract(m["value"], pattern, group)
            real = F.filter(placed, lambda m: F.length(secret(m)) >= least)
        bare = F.transform(real, lambda m: F.struct(m["start"].alias("start"), m["number"].alias("number"), m["end"].alias("end")))
        spans.append(F.when(found.isNotNull(), bare).otherwise(F.array().cast("array<struct<start: int, number: int, end: int>>")))
    names = F.array(*map(F.lit, kinds))
    secrets = F.transform(F.sort_array(F.concat(*spans)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["number"]).alias("kind")))
    found = step.select("row", secrets.alias("secrets"))
    return found.select(*[F.col("row")[c].alias(c) for c in df.columns if c != name], F.col("secrets").alias(name))


def spans_text(secrets: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in ``documents``: how many of each known form, and where all are."""
    found = find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(spans_text(known), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))
