"""Every query with reference SQL matches DuckDB on the small and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same_rows, run_sql

MODULES = ["restock.plans.ingest", "restock.plans.features", "restock.plans.lookups", "restock.plans.reports",
           "restock.plans.encoders"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper() and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod_name, attr[:-4].lower(), id=f"{mod_name.rsplit('.', 1)[1]}.{attr[:-4].lower()}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module_name,query", list(_cases()))
def test_query_matches_reference_sql(spark, data_root, folder, module_name, query):
    mod = importlib.import_module(module_name)
    data_dir = f"{data_root}/{folder}"
    expected = run_sql(data_dir, getattr(mod, query.upper() + "_SQL"))
    assert_same_rows(getattr(mod, query)(spark, data_dir), expected)
