"""Worked reservation-coverage cases and the allocation against a brute-force version."""

import datetime as dt
import random
import tempfile

import pytest

from stockflow.plans.allocation import allocate
from stockflow.plans.views import coverage_frame, reservation_lines
from stockflow.schema import TABLES
from stockflow.sources.tables import Tables


def _write(spark, base, name, rows):
    spark.createDataFrame(rows, TABLES[name].schema).write.parquet(f"{base}/{name}.parquet")


def _line(res, material, remaining, deleted=False, final=False, delivery=None, required=None, item=1):
    return ("P1", "W1", res, item, material, remaining, remaining, None, None, None, "261", deleted, final,
            required, delivery, dt.date(2021, 1, 1))


@pytest.fixture(scope="module")
def worked(spark):
    base = tempfile.mkdtemp(prefix="coverage-")
    d = dt.date
    lines = [
        _line("R1", "A", 4.0, delivery=d(2021, 1, 10)),
        _line("R2", "A", 8.0, delivery=d(2021, 1, 10)),
        _line("R3", "A", 7.0, deleted=True, delivery=d(2021, 1, 11)),
        _line("R4", "B", 2.0, required=d(2021, 1, 5)),
        _line("R5", "C", 3.0, deleted=None, final=None, delivery=d(2021, 1, 12)),
        _line("R6", "C", None),
    ]
    _write(spark, base, "zmb25", lines)
    _write(spark, base, "mb52", [("P1", "W1", "A", 10.0, 0.0, 0.0, 0.0), ("P1", "W1", "B", 5.0, 0.0, 0.0, 0.0)])
    _write(spark, base, "picps", [("G1", "A"), ("G1", "B")])
    _write(spark, base, "zmrp", [])
    return Tables(spark, base)


def test_worked_coverage(spark, worked):
    rows = {r.reservation_id: r for r in coverage_frame(reservation_lines(worked)).collect()}
    expect = {
        "R1": (4, 10, 6, 15, 9),
        "R2": (8, 10, -2, 15, 1),
        "R3": (0, 10, -2, 15, 1),
        "R4": (2, 5, 3, 15, 13),
        "R5": (3, 0, -3, 0, -3),
        "R6": (None, 0, None, 0, None),
    }
    for res, (corrected, total, left, similar, left_similar) in expect.items():
        r = rows[res]
        assert (r.corrected_remaining_quantity, r.total_stock, r.leftover_stock) == (corrected, total, left), res
        assert (r.total_similar_stock, r.leftover_similar_stock) == (similar, left_similar), res


def test_lines_that_repeat_an_item_follow_the_table_order(spark):
    base = tempfile.mkdtemp(prefix="ties-")
    tied = [("P1", "W1", "R1", 1, "A", required, remaining, None, None, None, "261", False, False, None, None, None)
            for required, remaining in ((1.0, 5.0), (2.0, 3.0))]
    _write(spark, base, "zmb25", tied)
    _write(spark, base, "mb52", [("P1", "W1", "A", 10.0, 0.0, 0.0, 0.0)])
    _write(spark, base, "picps", [])
    _write(spark, base, "zmrp", [])
    rows = coverage_frame(reservation_lines(Tables(spark, base))).collect()
    assert {r.required_quantity: (r.leftover_stock, r.leftover_similar_stock) for r in rows} == {1.0: (5.0, 5.0), 2.0: (2.0, 2.0)}


def _brute_allocation(lines, stock, category):
    """Sequential allocation over lines sorted in coverage order."""
    def key(r):
        return (r["date"] is not None, r["date"] or dt.date.min, r["res"], r["item"])

    own_left = dict(stock)
    out = {}
    demand = {}
    for r in lines:
        demand[r["m"]] = demand.get(r["m"], 0.0) + r["need"]
    pool = {}
    for m, s in stock.items():
        pool[category[m]] = pool.get(category[m], 0.0) + max(0.0, s - demand.get(m, 0.0))
    for r in sorted(lines, key=key):
        own = min(r["need"], max(0.0, own_left.get(r["m"], 0.0)))
        own_left[r["m"]] = own_left.get(r["m"], 0.0) - r["need"]
        rest = r["need"] - own
        c = category[r["m"]]
        sim = min(rest, max(0.0, pool.get(c, 0.0)))
        pool[c] = pool.get(c, 0.0) - rest
        out[(r["res"], r["item"])] = (own, sim, r["need"] - own - sim)
    return out


def test_allocation_matches_brute_force(spark):
    rng = random.Random(11)
    materials = ["A", "B", "C", "D", "E"]
    category = {"A": "G1", "B": "G1", "C": "G1", "D": "G2", "E": "E"}
    stock = {m: float(rng.randint(0, 30)) for m in materials}
    lines = []
    for i in range(120):
        m = rng.choice(materials) if i else "A"
        date = None if rng.random() < 0.1 else dt.date(2021, 1, rng.randint(1, 5))
        lines.append({"res": f"R{i:03d}", "item": 1, "m": m, "need": float(rng.randint(0, 9)), "date": date})
    base = tempfile.mkdtemp(prefix="allocation-")
    _write(spark, base, "zmb25", [_line(r["res"], r["m"], r["need"], delivery=r["date"]) for r in lines])
    _write(spark, base, "mb52", [("P1", "W1", m, s, 0.0, 0.0, 0.0) for m, s in stock.items()])
    _write(spark, base, "picps", [(c, m) for m, c in category.items() if c != m])
    _write(spark, base, "zmrp", [])
    t = Tables(spark, base)
    got = {(r.reservation_id, r.reservation_item_id): (r.allocated_own, r.allocated_similar, r.unallocated)
           for r in allocate(reservation_lines(t), t.mb52, t.picps).collect()}
    want = _brute_allocation(lines, stock, category)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k]), k
