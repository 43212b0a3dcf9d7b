"""Document fingerprints that follow edit distance: order MinHash.

A document's k-mers are its runs of K words. Each is numbered by occurrence, so
the second "of the" differs from the first, and hashed once. The hashes fall
into BUCKETS buckets. In each, the TUPLE smallest are taken, put back into text
order and hashed as a tuple. Texts share a bucket's value if they share those
k-mers in the same order, so moved passages count as changes, which plain
MinHash does not see.

Everything is array functions of Spark SQL inside one row; nothing is exploded
or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import read_table, row_key

K = 2
BUCKET_BITS = 6

_POSITION = "(x & mask)"
_BUCKET = f"shiftrightunsigned({{}}, {64 - BUCKET_BITS})"


def with_signature(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array with a value for each bucket that the text fills.

    A null text is empty and fills none. A text of fewer than K words has its
    whole sequence as its only k-mer. Equal texts have equal signatures. All other
    columns stay as they are, except one called ``name``, which is replaced.
    """
    step = df.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    step = step.select("row", F.expr(r"array_remove(split(text, '[ \\t\\n\\x0B\\f\\r]+'), '')").alias("words"))
    # The low bits of a hash are replaced by the k-mer's position, in as many bits as the text needs.
    step = step.withColumn("mask", F.expr("shiftleft(1L, cast(ceil(log2(size(words) + 2)) as int)) - 1"))
    gram = ", ".join(f"get(words, i + {j})" for j in range(K))
    step = step.withColumn("grams", F.expr(f"""
        if(size(words) = 0, array(), sort_array(transform(sequence(0, greatest(size(words) - {K}, 0)), i ->
            (xxhash64({gram}) & ~mask) | i)))"""))
    step = step.withColumn("runs", F.expr("""
        if(size(grams) = 0, array(), filter(sequence(0, size(grams) - 1), i ->
            i = 0 or (grams[i] & ~mask) != (grams[i - 1] & ~mask)))"""))
    step = step.withColumn("numbered", F.expr(f"""
        sort_array(flatten(transform(runs, (start, r) -> transform(
            slice(grams, start + 1, if(r + 1 < size(runs), runs[r + 1], size(grams)) - start), (x, occurrence) ->
                (xxhash64(shiftrightunsigned(x, 32), occurrence) & ~mask) | {_POSITION}))))"""))
    step = step.withColumn("least", F.expr(f"""
        filter(numbered, (x, i) -> i < 2 or {_BUCKET.format("x")} != {_BUCKET.format("numbered[i - 2]")})"""))
    pair = "xxhash64(shiftrightunsigned(least[{0}], 32), shiftrightunsigned(least[{1}], 32))"
    value = f"""case
        when i + 1 >= size(least) or {_BUCKET.format("least[i]")} != {_BUCKET.format("least[i + 1]")}
            then xxhash64(shiftrightunsigned(least[i], 32))
        when (least[i] & mask) < (least[i + 1] & mask) then {pair.format("i", "i + 1")}
        else {pair.format("i + 1", "i")} end"""
    # A value has its bucket above 26 bits of the tuple's hash.
    step = step.withColumn("signature", F.expr(f"""
        if(size(least) = 0, cast(array() as array<int>), transform(
            filter(sequence(0, size(least) - 1), i -> i = 0 or {_BUCKET.format("least[i]")} != {_BUCKET.format("least[i - 1]")}),
            i -> cast(shiftleft({_BUCKET.format("least[i]")}, 25) | shiftrightunsigned({value}, 39) as int)))"""))
    return step.select(*[F.col("row")[c].alias(c) for c in df.columns if c != name], F.col("signature").alias(name))


def as_text(signature: str) -> Column:
    """Eight hexadecimal digits for each filled bucket."""
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Share of the buckets filled by either signature in which both agree, from
    0 to 1. Two empty texts are alike."""
    filled = F.expr(f"size(array_union(transform({a}, v -> shiftright(v, 25)), transform({b}, v -> shiftright(v, 25))))")
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def with_next(docs: DataFrame, columns: list[str], derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``derive`` to the rows and add next_<column> of the row that follows in descending doc_id; the last
    row is followed by the first. Rows without doc_id come last, and rows that
    share one follow each other by content.

    Ids are cut into ranges of about equal counts and each range is sorted on
    its own. The first row of a range is also added to the end of the range
    before it, so no row needs to look across ranges.
    """
    spark = docs.sparkSession
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(number.alias("n")).where(F.col("n") > -math.inf).approxQuantile(
        "n", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    cut = Bucketizer(splits=splits, inputCol="__number", outputCol="__range")
    rows = cut.transform(docs.withColumns({"__number": number, "__key": row_key("doc_id", "text")}))
    firsts = rows.groupBy("__range").agg(F.max(F.struct("__number", "doc_id", "__key")).alias("first")).orderBy(F.desc("__range")).collect()
    before = [(firsts[i - 1]["__range"], r["first"]["__key"]) for i, r in enumerate(firsts)]  # one row for each range
    guests = spark.createDataFrame(before, "__range double, __key long")
    both = rows.withColumn("__guest", F.lit(False)).unionByName(
        rows.drop("__range").join(F.broadcast(guests), "__key").withColumn("__guest", F.lit(True)))
    order = Window.partitionBy("__range").orderBy("__guest", F.desc("doc_id"), F.desc("__key"))
    return derive(both).withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not __guest").drop(
        "__range", "__number", "__key", "__guest")


def fingerprint_report(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and its likeness to the next document and to
    an edited copy, whose second half comes from the next document."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, ["text", "signature"], lambda rows: with_signature(rows, "text", "signature"))
    edited = paired.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", F.expr(
        "concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))"))
    signed = with_signature(edited, "edited", "edited_signature")
    return signed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("signature").alias("fingerprint"),
        as_text("edited_signature").alias("edited_fingerprint"), likeness("signature", "edited_signature").alias("near_edited"),
        likeness("signature", "next_signature").alias("near_next"))
