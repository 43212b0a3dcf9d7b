"""Reject low-quality documents with a cascade of cheap text rules.

All measures are SQL expressions over the whole text. The rules run as one
CASE expression, so a document that one rule rejects never reaches the next.
Their order comes from a sample: each rule is timed there and its rejections
counted, and rules that reject most per second go first. The order changes the
cost, never the verdict.

A null text has no words and is rejected. Words are runs of characters other
than space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import keep, read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 1000

_BLANKS = r"' \t\n\u000B\u000C\r'"

#: Distinct words are counted in stretches of this many words, as the longer a
#: text is, the fewer of its words are new. The last stretch ends with the text.
STRETCH = 2000
_DISTINCT_WORDS = f"""aggregate(sequence(0, greatest(size(words) - 1, 0), {STRETCH}), 0, (n, at) ->
    n + size(array_distinct(slice(words, least(at, greatest(size(words) - {STRETCH}, 0)) + 1, {STRETCH}))))"""

#: A document is rejected when a condition holds. The conditions read the
#: measures below, or the text itself.
RULES = {
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 4 and 3 * n_dup_lines > size(split(text, '\\n'))",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "exclamations": "4 * (length(text) - length(replace(text, '!', ''))) > n_words",
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > word_chars",
    "few_letters": r"2 * regexp_count(text, '\\p{L}') < word_chars",
    "few_distinct_words": f"n_repeat_words > 0 and 10 * {_DISTINCT_WORDS} < least(n_words, {STRETCH}) * ceil(n_words / {STRETCH})",
}


def with_measures(docs: DataFrame) -> DataFrame:
    """Add words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    n_repeat_words counts the words inside three-word windows that the text
    holds at least twice. Each window becomes one integer, its hash above its
    position, so sorting brings equal windows together without moving text.
    """
    named = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    split = named.withColumn("words", F.expr(r"array_remove(split(text, '[ \\t\\n\\x0B\\f\\r]+'), '')"))
    counted = split.select(
        "row", "text", "words",
        F.expr("cast(size(words) as bigint)").alias("n_words"),
        F.expr("cast(length(array_join(words, '')) as bigint)").alias("word_chars"),
        F.expr("cast(length(text) - length(translate(text, '#*$%&|<>', '')) as bigint)").alias("n_symbols"),
        F.expr(f"filter(split(text, '\\n'), line -> btrim(line, {_BLANKS}) != '')").alias("lines"),
        F.expr("cast(ceil(log2(size(words) + 2)) as int)").alias("bits"),
    )
    windows = counted.withColumn("windows", F.expr("""
        if(n_words < 4, array(), sort_array(transform(sequence(0, size(words) - 3), i ->
            shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)))"""))
    same = """(shiftright(x, bits) = shiftright(windows[{0}], bits)
        and words[int(x & (shiftleft(1L, bits) - 1))] = words[int(windows[{0}] & (shiftleft(1L, bits) - 1))])"""
    repeated = windows.withColumn("repeated", F.expr(f"""
        sort_array(transform(filter(windows, (x, i) ->
            (i > 0 and {same.format("i - 1")}) or (i < size(windows) - 1 and {same.format("i + 1")})),
            x -> x & (shiftleft(1L, bits) - 1)))"""))
    measures = repeated.select(
        "row", "text", "words", "n_words", "word_chars", "n_symbols",
        F.expr("cast(size(lines) - size(array_distinct(lines)) as bigint)").alias("n_dup_lines"),
        F.expr("""aggregate(repeated, named_struct('next', 0L, 'covered', 0L), (seen, at) -> named_struct(
            'next', at + 3, 'covered', seen.covered + at + 3 - greatest(seen.next, at)), seen -> seen.covered)
            """).alias("n_repeat_words"),
    )
    # A filter on a measure would otherwise be pushed below and compute its arrays again for each word.
    return measures.select(F.inline_outer(F.array(F.struct(*measures.columns))))


def base_failed(min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def rule_order(measured: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on ``sample_rows`` documents."""
    sample = keep(measured.limit(sample_rows))

    def run(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, rejected

    run("n_words < 0")
    rates = {}
    for name, condition in rules.items():
        seconds, rejected = run(condition)
        rates[name] = rejected / max(seconds, 1e-6)
    return sorted(rules, key=lambda name: -rates[name])


def judge(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS, min_words: int = MIN_WORDS) -> DataFrame:
    """The measures of each document with base_failed and kept.

    The input's columns are in the struct ``row``, so their names never clash.
    """
    measured = with_measures(docs)
    failed = base_failed(min_words)
    cascade = F.when(failed, False)
    for name in rule_order(measured, rules, sample_rows):
        cascade = cascade.when(F.expr(rules[name]), False)
    return measured.select("*", failed.alias("base_failed"), cascade.otherwise(True).alias("kept"))


def keep_good_documents(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that have ``min_words`` words and that no rule rejects."""
    return judge(docs, min_words=min_words).where("kept").select("row.*")


def quality_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept")
