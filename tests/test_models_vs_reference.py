"""Staged models, marts and reports against independent DuckDB SQL at sf0.01."""

from __future__ import annotations

import inspect
import os
from datetime import datetime, timezone

import pytest

from salesforge import jobs
from salesforge.operators.duckdb_reference import REFERENCE_SQL
from salesforge.operators.quality import DataQualityError
from tests.duckdb_compare import assert_same_rows, duckdb_rows

RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)
DROP = {"loaded_at", "_modelled_at"}


def _run(spark, source_dir, name):
    """The job's rows.  A run that fails on its checks carries the report that
    it would have returned."""
    job = getattr(jobs, name)
    stamp = {"run_ts": RUN_TS} if "run_ts" in inspect.signature(job).parameters else {}
    try:
        return job(spark, source_dir, **stamp)
    except DataQualityError as failure:
        return failure.report


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, sf001, name):
    df = _run(spark, sf001, name)
    cols, expected = duckdb_rows(sf001, REFERENCE_SQL[name])
    keep = [c for c in df.columns if c not in DROP]
    assert [c for c in cols if c not in DROP] == keep
    idx = [cols.index(c) for c in keep]
    assert_same_rows(df.select(*keep).collect(), [tuple(r[i] for i in idx) for r in expected])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    """The same comparison over the small tables with NULLs, repeated rows and keys."""
    odd = os.path.join(data_dir, "odd")
    df = _run(spark, odd, name)
    cols, expected = duckdb_rows(odd, REFERENCE_SQL[name])
    keep = [c for c in df.columns if c not in DROP]
    idx = [cols.index(c) for c in keep]
    assert_same_rows(df.select(*keep).collect(), [tuple(r[i] for i in idx) for r in expected])
