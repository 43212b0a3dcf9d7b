"""The manifest against a plain tree over all leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockflow.llm import merkle_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, witness string, rank int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of ``nodes``, and for each the (place, others) on its path."""
    witnesses, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i : i + 8], under[i : i + 8]) for i in range(0, len(nodes), 8)]
        for run, below in runs:
            for place, leaves in enumerate(below):
                for leaf in leaves:
                    witnesses[leaf].append((place, "".join(run[:place] + run[place + 1 :])))
        nodes, under = [digest(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return nodes[0], witnesses


def expected(rows):
    """{(doc_id, leaf): (subroot, root, witness)} by the definition."""
    parts = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        leaf = digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(parts[name])]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return {(i if known else None, leaf): (subroot, root, witness + top)
            for name, (subroot, witnesses), top in zip(names, trees, tops)
            for (known, i, leaf), witness in zip(sorted(parts[name]), witnesses)}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 127, None: 9, "": 8, "é": 1, "z": 65}, {l: 2 for l in "abcdefghij"}, {"en": 4096 * 8 + 3, "de": 4096}])
def test_witnesses_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 40009, None if i % 5 == 0 else "" if i % 5 == 1 else f"Text {i} ß", lang, None, i, "w", 1)
            for lang, n in sizes.items() for i in range(n)]
    rows.append((None, "no id", "en", "s", 3, "w", 1))
    got = merkle_manifest.manifest(spark.createDataFrame(rows, COLUMNS).repartition(5)).withColumn(
        "folded", merkle_manifest.folded_root("leaf", "witness")).collect()
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, [tuple(w) for w in r.witness]) for r in got} == expected(rows)


def test_a_changed_row_is_exposed(spark):
    rows = [(i, f"Text {i}", "en", "s", 6, "w", 1) for i in range(20)] + [(3, "Text 3", "en", "s", 6, "w", 1)] * 2
    docs = spark.createDataFrame(rows, COLUMNS)
    found = merkle_manifest.manifest(docs)
    assert found.count() == 22 and found.select("root").distinct().count() == 1
    other = merkle_manifest.row_digest(*[F.lit("other") if c == "text" else c for c in merkle_manifest.COLUMNS])
    changed = docs.select("doc_id", other.alias("changed")).join(found, "doc_id")
    assert changed.where(merkle_manifest.folded_root("changed", "witness") == F.col("root")).count() == 0


def test_an_empty_table_has_no_rows(spark):
    assert merkle_manifest.manifest(spark.createDataFrame([], COLUMNS)).count() == 0
