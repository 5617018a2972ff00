"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def canonical(value):
    """Comparable form of one cell: numbers as float, times as ISO text, NaN as None."""
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, int):
        return float(value)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canonical(value.asDict())
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return canonical_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    missing = [c for c in columns if c not in rel.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    return canonical_rows(rel.select(*[f'"{c}"' for c in columns]).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), f"row {i} col {j}: {x} != {y}\n{a}\n{e}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
