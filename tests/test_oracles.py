"""Every job with a reference SQL statement returns the same rows as DuckDB on the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same

MODULES = ("features", "explore", "pipeline", "events", "monitor", "scoring", "images", "responses", "investigate")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"riskloom.plans.{m}")
        for name in mod.QUERIES:
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append(pytest.param(mod, name, sql, id=name))
    return out


@pytest.mark.parametrize("mod,name,sql", _cases())
def test_job_matches_sql(spark, root, con, mod, name, sql):
    df = getattr(mod, name)(spark, root)
    assert_same(df, con, sql, rel=1e-9, abs_=1e-6)
