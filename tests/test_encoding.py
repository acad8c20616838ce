"""Encoders applied by lookup give each row what a plain dictionary would give it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from restock.operators import encoding
from restock.operators.models import MatrixSpec

ROWS = [("1", "b", "x", 1, 2.0), ("2", "a", None, 0, 4.0), ("3", None, "X", 1, None), ("4", None, None, None, 6.0),
        ("5", "B", "x", 0, 2.0), ("6", "é", "", 1, 2.0), ("6", "é", "", 1, 2.0)]


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def rows(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield spark.createDataFrame(ROWS, "ID string, c string, d string, Returned int, x double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _column(df, name):
    return sorted(((r["ID"], r[name]) for r in df.collect()), key=str)


def test_codes_follow_code_points(rows):
    want = {c: {v: i for i, v in enumerate(sorted({r[at] for r in ROWS} - {None}))} for at, c in ((1, "c"), (2, "d"))}
    got = encoding.encode_columns(rows, ["c", "d"], "label")
    assert got.columns == rows.columns
    for at, c in ((1, "c"), (2, "d")):
        assert _column(got, c) == sorted(((r[0], want[c].get(r[at])) for r in ROWS), key=str)


def test_frequency_and_target(rows):
    values = [r[1] for r in ROWS]
    shares = _column(encoding.encode_columns(rows, ["c"], "frequency"), "c")
    assert shares == sorted(((r[0], values.count(r[1]) / len(ROWS) if r[1] else None) for r in ROWS), key=str)
    target = dict(_column(encoding.encode_columns(rows, ["c"], "target", target="Returned"), "c"))
    assert target["3"] == target["4"] == pytest.approx(4 / 6)  # no value: the overall rate
    assert target["2"] < 4 / 6 < target["6"]


def test_binary_bits_spell_the_code(rows):
    got = encoding.encode_columns(rows, ["c"], "binary")
    bits = {r["ID"]: (r["c_1"], r["c_2"], r["c_3"]) for r in got.collect()}
    assert got.count() == len(ROWS)
    assert bits == {"1": (0, 0, 1), "2": (0, 1, 0), "3": (0, 0, 0), "4": (0, 0, 0), "5": (0, 1, 1), "6": (1, 0, 0)}


def test_feature_vectors_equal_one_column_per_value(rows):
    spec = MatrixSpec.fit(rows, ["d", "c"], ["x"])
    vocabulary = spec.vocabulary.collect()
    assert [r["value"] for r in sorted(vocabulary, key=lambda r: r["position"])] == ["", "X", "x", "B", "a", "b", "é"]
    wide = rows.select("ID", F.array(*encoding.onehot_columns(vocabulary)).alias("v"))
    vectors = {r["ID"]: list(r["features"].toArray()) for r in spec.transform(rows, ["ID"]).collect()}
    assert {i: v[:-1] for i, v in vectors.items()} == {r["ID"]: r["v"] for r in wide.collect()}
    assert vectors["3"][-1] == 0 and vectors["4"][-1] > 0 > vectors["1"][-1]


def test_no_value_at_all(rows):
    empty = rows.where("c IS NULL")
    assert encoding.onehot_vocabulary(empty, ["c"]).isEmpty()
    assert encoding.encode_columns(empty, ["c"], "binary").columns == ["ID", "d", "Returned", "x"]
    assert _column(encoding.encode_columns(empty, ["c"], "label"), "c") == [("3", None), ("4", None)]
