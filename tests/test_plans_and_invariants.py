"""Plan checks and invariants that hold for every query."""

import pytest

from compare import same_rows
from stockflow.jobs import JOBS
from stockflow.plans import pipelines, views
from stockflow.schema import TABLES
from stockflow.sources.tables import Tables

WRITES_OR_TRAINS = {
    "publish_views",
    "load_seed_tables",
    "repair_integrity",
    "export_missing_materials",
    "reservation_deletion_risk",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITES_OR_TRAINS))
def test_no_cartesian_product_or_python_in_plans(spark, data_root, name):
    plan = JOBS[name](spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_views_keep_one_row_per_source_row(spark, sf001):
    t = Tables(spark, sf001)
    assert views.movements_in_euro(spark, sf001).count() == t.mb51.count()
    assert views.reservation_coverage(spark, sf001).count() == t.zmb25.distinct().count()
    assert views.stock_history_in_euro(spark, sf001).count() == t.mcba.distinct().count()
    assert views.stock_on_hand(spark, sf001).count() == t.mb52.distinct().count()


def test_repair_is_idempotent_and_leaves_views_unchanged(spark, data_root):
    base = f"{data_root}/sf0.001"
    store = pipelines.attach_tables(spark, base)
    before = {n: [tuple(r) for r in fn(spark, store.tables()).collect()] for n, fn in views.VIEWS.items()}
    audit = {r.constraint_name: r.orphan_rows for r in pipelines.repair(store, "first").collect()}
    sizes = {t: store.read(t).count() for t in ("zmm001", "picps", "monos_categories", "sp99", "zmrp")}
    pipelines.repair(store, "second")
    assert sizes == {t: store.read(t).count() for t in sizes}
    for name in ("fk_mb51_zmm001", "fk_mb52_zmm001", "fk_mcba_zmm001", "fk_zmb25_zmm001", "fk_zmm001_picps",
                 "fk_zmm001_monos_categories", "fk_mcba_sp99", "fk_mb52_zmrp"):
        assert audit[name] == 0, name
    after = store.tables()
    for name in ("mb52_view", "mcba_current_view", "zmb25_view", "mb51_view", "mcba_view", "locations_view"):
        rows = [tuple(r) for r in views.VIEWS[name](spark, after).collect()]
        assert same_rows(rows, before[name]) is None, name
    missing = [r.material_id for r in views.missing_materials(spark, after).collect()]
    assert missing in ([], [None])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    outputs = []
    for n in (3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        outputs.append([tuple(r) for r in views.reservation_coverage(spark, sf001).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert same_rows(outputs[0], outputs[1]) is None


def test_mono_categories_hold_all_current_stock(spark, sf001):
    total = views.current_stock_valuation(spark, sf001).agg({"stock_value_euro": "sum"}).first()[0]
    by_category = JOBS["mono_category_stock"](spark, sf001).agg({"stock_value_euro": "sum"}).first()[0]
    assert by_category == pytest.approx(total)


def test_rollup_of_an_unknown_location_has_no_plant(spark, sf001, tmp_path):
    for name in TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        known = table.where("plant_id != 'P101'") if name == "locations" else table
        known.write.parquet(f"{tmp_path}/{name}.parquet")
    plants = {r.plant_id for r in JOBS["stock_value_rollup"](spark, str(tmp_path)).where("level = 'plant'").collect()}
    assert None in plants and "P101" not in plants


@pytest.mark.parametrize("name", ["primary_key_violations"])
def test_groupings_with_many_keys_get_tasks_by_input_size(spark, data_root, name):
    plan = JOBS[name](spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
