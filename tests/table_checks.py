"""Comparing Spark results with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

INPUT_TABLES = ["housing_units", "person_records", "wage_sheet", "gen_requests",
                "race_by_age", "race_distribution", "hispanic_origin_by_age",
                "spousal_age_gaps", "couple_sex_patterns"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    """Order-insensitive equality of two frames with the same columns."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)),
               key=lambda t: tuple((x is None, str(x)) for x in t))
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)),
               key=lambda t: tuple((x is None, str(x)) for x in t))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, re_)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
