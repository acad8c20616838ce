"""Quarantine, drift, calibration and backtest, on small rows and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from restock.operators.quality import row_faults
from restock.sources.tables import read_table


def test_faults_of_single_rows(spark):
    """All rows are made up; the first is sound."""
    nan = float("nan")
    columns = ("ID string, OrderID string, CustomerID string, ProductDepartment string, CustomerBirthDate string, OrderDate string, "
               "ProductCost double, DiscountPct double, PurchasePrice double, ReceivedAt long")
    rows = [("a", "o", "c", "Mens", None, "2020-02-29", nan, 100.0, None, 1), ("b", "o", "c", "Mens", "2021-02-30", None, -1.0, 101.0, -0.5, 1),
            ("c", None, None, None, "2030-01-01", "2025-07-01", 1.0, -1.0, 1.0, 1)]
    rows += [("copy", "o", "c", "Mens", None, "2020-01-01", nan, None, 1.0, at) for at in (3, 1, 2)]
    rows += [("two", "o", None, "Mens", None, "2020-01-01", 1.0, None, 1.0, 1), ("two", None, "o", "Mens", None, "2020-01-01", 1.0, None, 1.0, 1)]
    found = [(r.ID, r.ReceivedAt, r.reasons) for r in row_faults(spark.createDataFrame(rows, columns).repartition(3), dt.date(2025, 6, 30)).collect()]
    assert sorted(found) == [
        ("a", 1, []),
        ("b", 1, ["CustomerBirthDate:unparseable", "DiscountPct:over_limit", "OrderDate:unparseable", "ProductCost:negative", "PurchasePrice:negative"]),
        ("c", 1, ["CustomerBirthDate:future", "CustomerID:missing", "DiscountPct:negative", "OrderDate:future", "OrderID:missing", "ProductDepartment:missing"]),
        ("copy", 1, []), ("copy", 2, ["ID:duplicate"]), ("copy", 3, ["ID:duplicate"]),
        ("two", 1, ["CustomerID:missing", "ID:duplicate"]), ("two", 1, ["ID:duplicate", "OrderID:missing"])]
