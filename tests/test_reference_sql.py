"""Each query with a SQL statement beside it must return what DuckDB returns for that SQL."""

import glob
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from ferrule.plans import catalog, reference_sql, reference_sql_names, telemetry, warehouse


def _query(name):
    for module in (warehouse, catalog, telemetry):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, dict):
        return tuple(sorted((str(k), _canon(x)) for k, x in v.items()))
    if isinstance(v, datetime) and v.tzinfo is not None:
        return str(v.astimezone(timezone.utc).replace(tzinfo=None))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        return tuple(_canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return v
    return str(v)


def _sort_key(row):
    return repr(tuple("%.6g" % v if isinstance(v, float) else v for v in row))


def _rows(records, columns):
    return sorted((tuple(_canon(r[c]) for c in columns) for r in records), key=_sort_key)


def _same(a, b):
    """Rows are equal, floats within a relative 1e-9 (sums of doubles differ in order)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not (isinstance(x, (int, float)) and isinstance(y, (int, float)) and math.isclose(x, y, rel_tol=1e-9)):
                return False
        elif x != y:
            return False
    return True


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_sql(spark, data_dir, name):
    duckdb = pytest.importorskip("duckdb")
    for root in _folders(data_dir):
        con = duckdb.connect()
        for path in glob.glob(os.path.join(root, "*.parquet")):
            table = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(reference_sql(name))
        columns = [d[0] for d in cur.description]
        expected = [dict(zip(columns, r)) for r in cur.fetchall()]
        got = _query(name)(spark, root)
        assert sorted(got.columns) == sorted(columns), root
        actual = [r.asDict() for r in got.collect()]
        want, have = _rows(expected, got.columns), _rows(actual, got.columns)
        assert len(have) == len(want), root
        bad = [(h, w) for h, w in zip(have, want) if not _same(h, w)]
        assert not bad, (root, bad[:3])
