"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib
import os

import pytest

from sensorflow.plans import reference_sql, sql_names
from tests.conftest import assert_same_rows, duck, tables

_MODULES = [
    "sensorflow.plans.ingest",
    "sensorflow.plans.alignment",
    "sensorflow.plans.profiling",
    "sensorflow.plans.quality",
    "sensorflow.plans.registry",
    "sensorflow.plans.splits",
    "sensorflow.plans.model",
    "sensorflow.plans.messages",
    "sensorflow.plans.comparisons",
    "sensorflow.streaming.plans",
]


def job(name: str):
    for module in _MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, name, folder):
    where = tables(folder)
    if not os.path.isdir(where):
        pytest.skip(f"no table folder {folder}")
    actual = job(name)(spark, where).collect()
    expected = duck(where, reference_sql(name))
    assert_same_rows(actual, expected, name)
