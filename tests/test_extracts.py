"""CSV extracts: typed round trip of every table, and quarantine of bad rows."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.plans import pipelines
from stockflow.schema import TABLES


def _breaks_rules(table):
    """Rows of a typed table that loading must reject: an over-wide string or
    a null required column (a missing fact warehouse is the default store)."""
    t = TABLES[table]
    bad = F.lit(False)
    for c in t.columns:
        if c.width is not None:
            bad = bad | F.coalesce(F.length(F.rtrim(F.col(c.name))) > c.width, F.lit(False))
        if c.required and not (c.name == "warehouse_id" and t.defaults_warehouse):
            bad = bad | F.col(c.name).isNull()
    return bad


def _csv(text):
    d = tempfile.mkdtemp(prefix="extract-")
    path = os.path.join(d, "mb52.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return d, path


def test_rejected_records_keep_their_text(spark, tmp_path):
    # Texts made up for this test.
    good = '"M1","two\n\nlines, ""rev""","G","","",ZMAT,01/02/2021,"01/02/2021"'
    bad = ['M2,"no\ngroup",,,,ZMAT,01/02/2021,01/02/2021', '"M3",x']
    twice = ['M4,a,G,,,ZMAT,01/02/2021,01/02/2021', '"M4","b\n",G,,,ZMAT,01/02/2021,01/02/2021']
    (tmp_path / "zmm001.csv").write_text("\n".join(["h,h,h,h,h,h,h,h", good, *bad, *twice]) + "\n")
    store = pipelines.open_store(spark)
    result = pipelines.load_extract(store, str(tmp_path), "zmm001", "load", multiline=True)
    assert (result.rows_read, result.rows_rejected, result.rows_loaded) == (5, 4, 1)
    assert [(r.material_id, r.material_description, r.unit) for r in store.read("zmm001").collect()] == [("M1", 'two\n\nlines, "rev"', None)]
    kept = spark.read.parquet(store.latest_output("quarantine/zmm001"))
    assert sorted(r.raw_line for r in kept.collect()) == sorted(bad + twice)
