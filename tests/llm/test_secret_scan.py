"""Secrets against patterns and entropies computed in plain Python."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.llm import secret_scan

# All credentials in these tests are made up.
FORMS = {
    "assign": (re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def known(text):
    found = [(m.start(), n, m.end(), kind) for n, (kind, (form, group, least)) in enumerate(FORMS.items())
             for m in form.finditer(text or "") if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def made_up_texts():
    rng = random.Random(11)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "ſecret", "=", ":", " ", "  ", "'", '"', "\n", "é", "😀", "日本", "word", ".", "x",
             "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "Zz9", "/", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    many = " ".join(f"{i}: {rng.getrandbits(128):032x}" for i in range(3000))
    return [None, "", "secret=token : abcdefgh", *texts, many, "word " * 100000]


def test_known_forms(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, found_hex string, row int").repartition(4)
    found = secret_scan.find_secrets(docs)
    assert found.columns == [*docs.columns, "secrets"]
    for r in found.collect():
        assert r.text == texts[r.doc_id] and (r.found_hex, r.row) == ("s", 1)
        assert [tuple(s) for s in r.secrets if s.kind != "random"] == known(texts[r.doc_id]), r.doc_id
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_highest_entropy_of_a_window(spark):
    rng = random.Random(2)
    values = ["".join(rng.choice("abcde1") for _ in range(rng.randint(5, 60))) for _ in range(50)]
    entropy = lambda w: -sum(n / 10 * math.log2(n / 10) for n in Counter(w).values())
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.highest_entropy(F.col("v"), "abcde1", 10).alias("bits"))
    for r in rows.collect():
        windows = [r.v[i : i + 10] for i in range(len(r.v) - 9)]
        assert r.bits == (pytest.approx(max(map(entropy, windows))) if windows else None)


def test_random_strings_stand_out(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(40)) for _ in range(60)]
    keys += ["".join(rng.choice("0123456789ABCDEF") for _ in range(40)) for _ in range(40)]
    harmless = ["international-organisation-for-standardisation", "/usr/share/doc/packages/python/examples/2021", "x" * 50, "0123456789" * 4,
                "123e4567-e89b-12d3-a456-426614174000", "getHttpServletRequestAttributes", "a-b" * 20000, "sha512-" + keys[0]]
    texts = [(i, f"é see {k}.") for i, k in enumerate(keys + harmless)]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    hits = [i for i in range(len(keys)) if got[i] == [(6, 46, "random")]]
    assert len(hits) >= 97 and not any(kind == "random" for i in range(len(keys), len(texts)) for *_, kind in got[i])
