"""Order-insensitive comparison of Spark results with DuckDB results.

Rows are matched on their non-float values; floats are then compared with a relative tolerance,
since sums taken in a different order can differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

REL_TOL = 1e-9
ABS_TOL = 1e-9


class Num(float):
    """A float that takes part in the tolerant comparison."""


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else Num(f)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _split(row: tuple):
    exact = tuple("<num>" if isinstance(x, Num) else x for x in row)
    nums = tuple(float(x) for x in row if isinstance(x, Num))
    return exact, nums


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple]) -> None:
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows in Spark, {len(duck_rows)} in DuckDB"
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, n = _split(r)
        groups_a[repr(k)].append(n)
    for r in duck_rows:
        k, n = _split(r)
        groups_b[repr(k)].append(n)
    missing = [k for k in groups_a if k not in groups_b] + [k for k in groups_b if k not in groups_a]
    assert not missing, f"rows differ outside floats, e.g. {missing[:3]}"
    for k, nums_a in groups_a.items():
        nums_b = groups_b[k]
        assert len(nums_a) == len(nums_b), f"{k}: {len(nums_a)} vs {len(nums_b)} rows"
        for x, y in zip(sorted(nums_a), sorted(nums_b)):
            assert _close(x, y), f"{k}: {x} vs {y}"
