"""Every report with a DuckDB SQL statement of its rules gives the same rows as that SQL."""

import importlib
import os

import pytest

from tests.conftest import tables_dir
from tests.util import duckdb_rows, normalized, rows_of

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "tillroll", "plans", "sql")
MODULES = ["reports", "stores", "receipts", "items", "devices", "consumers", "products", "steps", "jobs",
           "changes", "entities", "history", "retention", "facts", "chains", "nowcast", "profile"]
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"tillroll.plans.{m}")
        if hasattr(mod, f"{name}_job"):
            return getattr(mod, f"{name}_job")
    raise LookupError(name)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, name, data):
    root = tables_dir(data)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        expected = duckdb_rows(fh.read(), root)
    got = rows_of(job(name)(spark, root))
    assert normalized(got) == normalized(expected)
