"""Table store switches, idempotent appends, validated replaces and stub merges."""

import datetime as dt
import tempfile

import pytest

from stockflow.plans import pipelines
from stockflow.plans.views import register_views
from stockflow.schema import TABLES
from stockflow.sources.store import TableStore
from stockflow.sources.tables import normalise


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def _mb52(spark, rows):
    return spark.createDataFrame(rows, TABLES["mb52"].schema)


def test_replace_append_and_tags(spark, store):
    store.replace("mb52", _mb52(spark, [("P1", "W1", "M1", 1.0, 0.0, 0.0, 0.0)]), "first")
    store.append("mb52", _mb52(spark, [("P1", "W1", "M2", 2.0, 0.0, 0.0, 0.0)]), "more")
    assert store.read("mb52").count() == 2
    assert store.has("mb52", "more") and not store.has("mb52", "other")
    store.replace("mb52", _mb52(spark, [("P2", "W1", "M1", 5.0, 0.0, 0.0, 0.0)]), "second")
    assert [r.plant_id for r in store.read("mb52").collect()] == ["P2"]


def test_uncommitted_write_is_invisible(spark, store):
    store.replace("mb52", _mb52(spark, [("P1", "W1", "M1", 1.0, 0.0, 0.0, 0.0)]), "first")
    # A generation whose write never committed (no _SUCCESS marker) is ignored.
    broken = f"{store.root}/mb52/g00002/00000-broken"
    _mb52(spark, [("P9", "W9", "M9", 9.0, 0.0, 0.0, 0.0)]).write.parquet(broken)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()
    ).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(broken + "/_SUCCESS"), False)
    assert [r.plant_id for r in store.read("mb52").collect()] == ["P1"]


def _moves(spark, rows):
    schema = "plant_id string, warehouse_id string, material_id string, quantity double, movement_type string, " \
             "entry_date date, requisition_date date, movement_value double, reservation_id string"
    return spark.createDataFrame(rows, schema)


def test_append_movements_is_dense_ordered_and_idempotent(spark, store):
    existing = spark.createDataFrame(
        [(7, "P1", "W1", "M1", 1.0, "101", dt.date(2020, 1, 1), None, 1.0, None)], TABLES["mb51"].schema
    )
    store.replace("mb51", existing, "existing")
    d1, d0 = dt.date(2021, 2, 1), dt.date(2021, 1, 1)
    batch = _moves(
        spark,
        [
            ("P1", "W1", "M2", 1.0, "261", d1, None, 5.0, None),
            ("P1", "W1", "M2", 1.0, "261", d1, None, 5.0, None),  # an identical movement: both are kept
            ("P1", "W1", "M3", 2.0, "101", d0, None, 3.0, None),
            ("P1", "W1", "M4", 2.0, "101", None, None, 3.0, None),
        ],
    )
    out = pipelines.append_movements(store, batch, "b1")
    again = pipelines.append_movements(store, batch, "b1")
    ids = sorted((r.movement_id, r.material_id) for r in again.collect())
    assert out.count() == again.count() == 5
    assert ids == [(7, "M1"), (8, "M4"), (9, "M3"), (10, "M2"), (11, "M2")]


def test_replace_refused_on_conflicting_keys(spark, store):
    store.replace("mb52", _mb52(spark, [("P1", "W1", "Z1", 1.0, 0.0, 0.0, 0.0)]), "old")
    extract = _mb52(spark, [("p1 ", "W1", "M1", 1.0, 0.0, 0.0, 0.0), ("P1", "W1", "M1", 2.0, 0.0, 0.0, 0.0)])
    with pytest.raises(pipelines.ReplaceRefused):
        pipelines.replace_table(store, "mb52", extract, "new")
    assert [r.material_id for r in store.read("mb52").collect()] == ["Z1"]
    ok = _mb52(spark, [("p1 ", None, "m1", 1.0, 0.0, 0.0, 0.0), ("P1", "USTK", "M1", 1.0, 0.0, 0.0, 0.0),
                       ("PLANT", "W1", "M2", 1.0, 0.0, 0.0, 0.0)])
    rows = pipelines.replace_table(store, "mb52", ok, "new").collect()
    assert [(r.plant_id, r.warehouse_id, r.material_id) for r in rows] == [("P1", "USTK", "M1")]


def test_top_up_replaces_only_stubs(spark):
    schema = TABLES["zmm001"].schema
    d = dt.date(2020, 1, 1)
    stub = dt.date(1900, 1, 1)
    master = spark.createDataFrame(
        [("A", "real", "G1", None, "UN", "ZMAT", d, d), ("B", None, "0000000", None, None, "0000", stub, stub)], schema
    )
    supplement = spark.createDataFrame(
        [("a", "new A", "S", None, "UN", "ZMAT", d, d), ("B", "new B", "S", None, "UN", "ZMAT", d, d),
         ("C", "new C", "S", None, "UN", "ZMAT", d, d)],
        schema,
    )
    merged, rejected = pipelines.top_up_master(master, supplement)
    got = {r.material_id: r.material_description for r in merged.collect()}
    assert got == {"A": "real", "B": "new B", "C": "new C"}
    assert [r.material_id for r in rejected.collect()] == ["a"]


def test_merge_valuations(spark):
    schema = TABLES["sp99"].schema
    current = spark.createDataFrame(
        [("M1", None, None, None, None, "P1", "2021-01"), ("M1", None, None, None, None, "P1", "2021-01"),
         ("M2", 3.0, "UN", 9.0, "EUR", "P1", "2021-01")],
        schema,
    )
    batch = spark.createDataFrame(
        [("M1", 1.0, "UN", 10.0, "EUR", "P1", "2021-01"), ("M2", 1.0, "UN", 10.0, "EUR", "P1", "2021-01"),
         ("M3", 1.0, "UN", 10.0, "EUR", "P1", "2022-01")],
        schema,
    )
    merged, rejected = pipelines.merge_valuations(current, batch)
    got = sorted((r.material_id, r.quantity) for r in merged.collect())
    assert got == [("M1", 1.0), ("M2", 3.0), ("M3", 1.0)]
    assert [r.material_id for r in rejected.collect()] == ["M2"]


def test_movement_extract_without_identity(spark, store):
    # Made-up movement lines for the test, in the exchange format without the ID field.
    text = (
        "plant_id,warehouse_id,material_id,quantity,movement_type,entry_date,requisition_date,movement_value,reservation_id\n"
        '"P1","W1","M2","1","261","02/01/2021",,"5",\n'
        '"P1","W1","M1","1","261","01/01/2021",,"5",\n'
        '"P1",,"M3","1","261","01/01/2021",,,\n'
    )
    d = tempfile.mkdtemp(prefix="extract-")
    with open(f"{d}/mb51.csv", "w", encoding="utf-8") as f:
        f.write(text)
    existing = spark.createDataFrame(
        [(41, "P1", "W1", "M0", 1.0, "101", dt.date(2020, 1, 1), None, 1.0, None)], TABLES["mb51"].schema
    )
    store.replace("mb51", existing, "existing")
    pipelines.append_movement_extract(store, d, "b7")
    rows = pipelines.append_movement_extract(store, d, "b7").collect()
    got = sorted((r.movement_id, r.material_id, r.warehouse_id) for r in rows)
    assert got == [(41, "M0", "W1"), (42, "M1", "W1"), (43, "M2", "W1")]


def test_refresh_append_rejects_held_keys_and_replaces_stubs(spark, store):
    schema = TABLES["sp99"].schema
    store.replace(
        "sp99",
        spark.createDataFrame(
            [("M1", None, None, None, None, "P1", "2021-01"), ("M2", 3.0, "UN", 9.0, "EUR", "P1", "2021-01")], schema
        ),
        "existing",
    )
    incoming = spark.createDataFrame(
        [("M1", 1.0, "UN", 10.0, "EUR", "P1", "2021-01"), ("m2", 1.0, "UN", 10.0, "EUR", "P1", "2021-01"),
         ("M3", 1.0, "UN", 10.0, "EUR", "P1", "2021-02")],
        schema,
    )
    accepted, held = pipelines.split_held_keys(store, "sp99", normalise(incoming, "sp99"))
    assert [r.material_id for r in held.collect()] == ["M2"]
    pipelines.append_new_rows(store, "sp99", accepted, "r1")
    got = sorted((r.material_id, r.quantity) for r in store.read("sp99").collect())
    assert got == [("M1", 1.0), ("M2", 3.0), ("M3", 1.0)]


def test_backfill_is_appended_once(spark, data_root, store):
    first = pipelines.backfill_planning(spark, f"{data_root}/sf0.001", store.root).count()
    again = pipelines.backfill_planning(spark, f"{data_root}/sf0.001", store.root).count()
    assert store.has("zmrp", "backfill_planning") and again == first == store.read("zmrp").count()
    assert first > pipelines.store_table(spark, f"{data_root}/sf0.001", "zmrp").count()


def test_views_follow_a_table_switch(spark, store):
    names = register_views(spark, store.tables())
    other = spark.newSession()  # of the same application
    assert spark.table("zmm001_view").count() == 0 and other.table("global_temp.zmm001_view").count() == 0
    day = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([("A", "pipe", "G1", None, "UN", "ZMAT", day, day)], TABLES["zmm001"].schema)
    pipelines.replace_table(store, "zmm001", rows, "new")
    assert spark.table("zmm001_view").count() == 1
    assert all(other.table(f"global_temp.{name}").count() >= 0 for name in names) and other.table("global_temp.zmm001_view").count() == 1
    for name in names:
        spark.catalog.dropTempView(name)
        spark.catalog.dropGlobalTempView(name)


def test_fields_with_line_breaks_load_and_rejects_are_counted_again(spark, store):
    # Made-up master rows for the test; the last one has an invalid date.
    folder = tempfile.mkdtemp(prefix="extract-")
    with open(f"{folder}/zmm001.csv", "w", encoding="utf-8") as f:
        f.write(",".join(TABLES["zmm001"].names) + "\n")
        f.write('"A","two\nlines","G1",,"UN","ZMAT","01/02/2020","01/02/2020"\n')
        f.write('"B","one","G1",,"UN","ZMAT","41/02/2020","01/02/2020"\n')
    loaded = pipelines.load_extract(store, folder, "zmm001", "first", multiline=True)
    assert (loaded.rows_loaded, loaded.rows_rejected, pipelines.rejected_rows(store, "zmm001", "first")) == (1, 1, 1)
    assert [r.material_description for r in store.read("zmm001").collect()] == ["two\nlines"]


def test_months_are_replaced_as_a_whole(spark):
    row = lambda material, month, stock: ("P1", material, "W1", None, month, 0.0, 0.0, stock, 1.0, 0.0, 0.0)
    frame = lambda rows: spark.createDataFrame(rows, TABLES["mcba"].schema)
    store = pipelines.open_store(spark)
    store.replace("mcba", frame([row("A", m, 1.0) for m in ("2021-01", "2021-02", "2021-03")] * 2), "first")
    store.append("mcba", frame([row("B", "2021-03", 5.0)]), "second")
    before = store.read("mcba")
    folders = set(store.segment_paths("mcba"))
    extract = frame([row("a ", "2021-02", 7.0), row("C", "2021-02", 1.0), row("C", "2021-02", 2.0), row("D", "2021-01", 9.0)])
    for _ in range(2):
        after = pipelines.restate_history(store, extract, ["2021-02", "2021-03"], "restated")
        assert sorted((r.material_id, r.month_of_stock, r.stock_quantity) for r in after.collect()) == [("A", "2021-01", 1.0)] * 2 + [("A", "2021-02", 7.0)]
    assert before.count() == 7  # a reader that began earlier still has the old months
    kept = folders & set(store.segment_paths("mcba"))
    assert {p.rpartition("=")[2] for p in kept} == {"2021-01"}
    plan = store.read("mcba").where("month_of_stock = '2021-02'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(month_of_stock") == plan.count("FileScan") > 0
    rejected = spark.read.parquet(store.latest_output("quarantine/mcba"))
    assert rejected.count() == 2 and rejected.where("raw_line like 'P1,C,%'").count() == 2


def test_archiving_a_month_again_replaces_it(spark, odd):
    store = pipelines.attach_tables(spark, odd)
    once = pipelines.archive_reservations(store, "2021-12", "first").count()
    assert pipelines.archive_reservations(store, "2021-12", "again").count() == once
    earlier = "month_of_snapshot < '2021-12'"
    stored = spark.read.parquet(f"{odd}/zmb25_history.parquet").where(earlier)
    assert store.read("zmb25_history").where(earlier).exceptAll(stored).count() == 0


def test_unique_keys_cost_no_shuffle_of_rows(spark):
    columns = "material_id string, mono_category string"
    unique = spark.createDataFrame([("A", "x"), ("B", "x"), (None, "y")], columns)
    clean, conflicting = pipelines.split_key_conflicts(unique, "monos_categories")
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()
    assert clean.count() == 3 and conflicting.isEmpty()
    repeated = unique.union(spark.createDataFrame([("A", "x"), ("B", "z"), (None, "y"), (None, "w")], columns))
    clean, conflicting = pipelines.split_key_conflicts(repeated, "monos_categories")
    assert sorted(map(str, clean.collect())) == sorted(map(str, spark.createDataFrame([("A", "x"), (None, "y"), (None, "w")], columns).collect()))
    assert {r.mono_category for r in conflicting.collect()} == {"x", "z"}


def test_rows_are_not_shuffled_to_find_the_few_held_keys(spark, tmp_path):
    store = pipelines.open_store(spark, str(tmp_path))
    rows = spark.createDataFrame([(i, "P1", "W1", "A", 1.0, None, None, None, 1.0, None) for i in range(20)], TABLES["mb51"].schema)
    store.replace("mb51", rows.where("movement_id < 5"), "old")
    accepted, held = pipelines.split_held_keys(store, "mb51", rows)
    assert "SortMergeJoin" not in accepted._jdf.queryExecution().executedPlan().toString()
    assert (accepted.count(), held.count()) == (15, 5)
