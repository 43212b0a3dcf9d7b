"""Order-insensitive comparison of a Spark result with a DuckDB reference query.

Rows are matched on their non-floating-point values exactly; floating-point
values must agree to a relative tolerance, since sums taken in a different
order differ in the last bits.
"""

import math
from collections import defaultdict

import duckdb

from stockflow.schema import DECLARED


def _split(row):
    key, floats = [], []
    for v in row:
        if isinstance(v, float):
            key.append("<f>")
            floats.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(floats)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def _sort_key(floats):
    return tuple((v is None, 0.0 if v is None else round(v, 6)) for v in floats)


def same_rows(got, expected):
    """None when the bags of rows agree, else a short description of the difference."""
    if len(got) != len(expected):
        return f"{len(got)} rows vs {len(expected)} expected"
    g, e = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        g[k].append(f)
    for r in expected:
        k, f = _split(r)
        e[k].append(f)
    if set(g) != set(e):
        missing = [k for k in e if k not in g][:3]
        extra = [k for k in g if k not in e][:3]
        return f"keys differ; missing {missing}; extra {extra}"
    for k in e:
        a, b = sorted(g[k], key=_sort_key), sorted(e[k], key=_sort_key)
        if len(a) != len(b):
            return f"{k}: {len(a)} vs {len(b)} rows"
        for x, y in zip(a, b):
            if not all(_close(p, q) for p, q in zip(x, y)):
                return f"{k}: {x} vs {y}"
    return None


def duck(base, sql):
    con = duckdb.connect()
    for t in DECLARED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, base, sql):
    cols, expected = duck(base, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
