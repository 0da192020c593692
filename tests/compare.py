"""Row-set comparison between Spark results and DuckDB results."""

import datetime as dt
import decimal
import math

TABLES = ("responses", "payloads", "series_catalog", "series_dim", "observations", "load_tracker",
          "run_log", "date_dim", "monthly_fact")


def duck_rows(sf_dir, sql):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        if math.isnan(na[1]) and math.isnan(nb[1]):
            return True
        return abs(na[1] - nb[1]) <= max(tol, 1e-9 * max(abs(na[1]), abs(nb[1])))
    return na == nb


def assert_rows_match(actual, expected, columns, ordered=False, tolerances=None):
    tolerances = tolerances or {}
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        for c, x, y in zip(columns, a, e):
            assert _close(x, y, tolerances.get(c, 0.0)), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{e}"
