"""Small hand-built tables with known answers: features, quality rules, metrics, tests, encoders."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from restock.operators import encoding, profile, quality, stattests
from restock.operators import features as feat
from restock.operators.pointintime import point_in_time_features
from restock.sources.tables import PURCHASE_HISTORY_SCHEMA
from restock.sources.typed import typed_items

# Six purchases of three customers: unsorted input, a same-day pair, an observed holiday
# (2021-07-05 for 4 July), a 29 February birthday and a one-item customer.
SIX_ROWS = [
    ("t1", "o2", "c1", "New York", "1990-07-05", "2021-07-05", "Mens", "L", 20.0, 0.2, 50.0, 1),
    ("t2", "o1", "c1", "New York", "1990-07-05", "2021-07-04", "Mens", "M", 15.0, 0.0, 40.0, 0),
    ("t3", "o1", "c1", "New York", "1990-07-05", "2021-07-04", "Womens", "S", 30.0, 0.25, 80.0, 1),
    ("t4", "o3", "c2", "Texas", "2000-02-29", "2021-02-28", "Accessories", "~", 3.0, 0.1, 10.0, 0),
    ("t5", "o4", "c2", "Texas", "2000-02-29", "2021-03-01", "Womens", "M", 56.0, 0.5, 100.0, 1),
    ("t6", "o5", "c3", "DC", "1970-05-13", "2019-11-28", "Youth", "XS", 10.0, 0.2, 25.0, 0),
]


@pytest.fixture(scope="module")
def six(spark):
    return typed_items(spark.createDataFrame(SIX_ROWS, PURCHASE_HISTORY_SCHEMA))


@pytest.fixture(scope="module")
def six_features(six):
    return {r["ID"]: r for r in feat.feature_table(six).collect()}


def test_row_features(six_features):
    f = six_features
    assert [f[i]["msrp"] for i in ["t1", "t2", "t3", "t4", "t5", "t6"]] == [40, 40, 60, 9, 50, 20]
    assert f["t1"]["PriceSensitivity"] == pytest.approx(0.005)
    assert f["t2"]["PriceSensitivity"] == 0
    assert [f[i]["Season"] for i in ["t1", "t4", "t5", "t6"]] == ["Summer", "Winter", "Spring", "Fall"]
    assert [f[i]["CustomerAge"] for i in ["t1", "t2", "t4", "t5", "t6"]] == [31, 30, 20, 21, 49]
    assert [f[i]["Holiday"] for i in ["t1", "t2", "t3", "t4", "t5", "t6"]] == [1, 0, 0, 0, 0, 1]
    assert [f[i]["DayOfWeek"] for i in ["t1", "t2", "t4", "t6"]] == ["Monday", "Sunday", "Sunday", "Thursday"]


def test_customer_and_order_features(six_features):
    f = six_features
    ids = ["t1", "t2", "t3", "t4", "t5", "t6"]
    assert [f[i]["RepeatReturnFlag"] for i in ids] == [1, 1, 1, 0, 0, 0]
    assert [f[i]["MultiItemOrder"] for i in ids] == [0, 1, 1, 0, 0, 0]
    assert [f[i]["DaysSinceFirstOrder"] for i in ids] == [1, 0, 0, 0, 1, 0]
    assert [f[i]["CustomerLifetimeValue"] for i in ids] == [170, 170, 170, 110, 110, 25]
    assert [f[i]["OrderFrequency"] for i in ids] == [3, 3, 3, 2, 2, 1]
    assert [f[i]["ProductReturnRate"] for i in ids] == pytest.approx([0.5, 0.5, 1, 0, 1, 0])
    assert [f[i]["RecentReturnRate"] for i in ids] == pytest.approx([2 / 3, 0, 0.5, 0, 0.5, 0])
    assert [f[i]["DaysBetweenOrders"] for i in ids] == [1, 0, 0, 0, 1, 0]
    assert [f[i]["AvgDaysBetweenOrders"] for i in ids] == pytest.approx([1 / 3] * 3 + [0.5, 0.5, 0])


def test_features_survive_small_segments(six):
    # Segments of two rows force every customer across several segments with halo rows.
    rows = feat.row_features(six)
    small = {r["ID"]: r for r in feat.customer_history(rows, segment_rows=2, prefix_len=1).collect()}
    assert small["t1"]["RecentReturnRate"] == pytest.approx(2 / 3)
    assert small["t1"]["PreviousOrderDate"] == dt.date(2021, 7, 4)
    assert small["t3"]["seq"] == 2


def test_rolling_rate_with_unlabelled_rows(spark):
    labels = [1, None, 0] + [None] * 11
    rows = [(f"r{i:02d}", f"o{i}", "c", None, None, (dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat(),
             "Mens", "M", 1.0, 0.1, 10.0, y) for i, y in enumerate(labels)]
    df = typed_items(spark.createDataFrame(rows, PURCHASE_HISTORY_SCHEMA))
    got = [r["RecentReturnRate"] for r in feat.customer_history(df, segment_rows=4).orderBy("seq").collect()]
    assert got[:2] == [1, 1]
    assert got[2:10] == [0.5] * 8
    assert got[10:12] == [0, 0]
    assert got[12:] == [None, None]


def test_anonymous_rows_stand_alone(spark):
    rows = [("a", "o1", None, None, None, "2020-01-01", "Mens", "M", 1.0, 0.1, 10.0, 1),
            ("a", "o1", None, None, None, "2020-01-01", "Mens", "M", 1.0, 0.1, 10.0, 1)]
    df = typed_items(spark.createDataFrame(rows, PURCHASE_HISTORY_SCHEMA))
    out = feat.feature_table(df).collect()
    assert [r["OrderFrequency"] for r in out] == [1, 1]
    assert [r["MultiItemOrder"] for r in out] == [1, 1]
    assert [r["RepeatReturnFlag"] for r in out] == [0, 0]


def test_point_in_time_features_ignore_same_day(six):
    out = {r["ID"]: r for r in point_in_time_features(six).collect()}
    assert out["t1"]["RecentReturnRate"] == pytest.approx(0.5)
    assert out["t2"]["RecentReturnRate"] is None and out["t3"]["RecentReturnRate"] is None
    assert out["t1"]["RepeatReturnFlag"] == 0
    assert out["t1"]["ProductReturnRate"] == pytest.approx(0.0)
    assert out["t5"]["ProductReturnRate"] is None


def test_quality_rules_on_dirty_rows(spark):
    # Deliberately broken rows made up for the test: impossible dates, missing keys, bad amounts.
    rows = [("d1", "o1", "c1", None, "1990-01-01", "2020-02-30", "Mens", None, -1.0, 0.1, 10.0, None),
            ("d1", "o1", None, None, "not-a-date", "2999-01-01", None, None, 5.0, 101.0, 10.0, None),
            ("d3", "o2", None, None, None, "2020-01-01", "Youth", None, 5.0, 100.0, -2.0, None),
            ("d4", "o3", "c4", None, "1990-01-01", "2020-01-01", "Youth", None, float("nan"), float("nan"), 1.0,
             None)]
    raw = spark.createDataFrame(rows, PURCHASE_HISTORY_SCHEMA)
    got = {(r["column"], r["rule"]): r["violations"]
           for r in quality.quality_counts(raw, "train", dt.date(2024, 1, 1)).collect()}
    assert got[("CustomerBirthDate", "unparseable")] == 2
    assert got[("OrderDate", "unparseable")] == 1
    assert got[("OrderDate", "future")] == 1
    assert got[("CustomerID", "missing")] == 2
    assert got[("ProductDepartment", "missing")] == 1
    assert got[("ID", "duplicate")] == 1 and got[("OrderID", "duplicate")] == 1
    assert got[("CustomerID", "duplicate")] == 1
    assert got[("ProductCost", "negative")] == 1 and got[("PurchasePrice", "negative")] == 1
    assert got[("DiscountPct", "over_limit")] == 1
    assert len(got) == 15


def test_tests_on_six_rows(six_features, spark):
    df = spark.createDataFrame(list(six_features.values()))
    chi = stattests.chi_square_test(df, "ProductDepartment").first()
    assert (chi["statistic"], chi["dof"]) == (pytest.approx(4.0), 3)
    assert chi["p_value"] == pytest.approx(0.2615, abs=1e-4)
    flag = stattests.chi_square_test(df, "RepeatReturnFlag").first()
    assert flag["statistic"] == pytest.approx(0.0) and flag["dof"] == 1
    t = stattests.welch_t_test(df, "PurchasePrice").first()
    assert t["statistic"] == pytest.approx(-3.054521, abs=1e-6)
    assert t["dof"] == pytest.approx(3.261799, abs=1e-6)


def test_summary_and_scaler_on_six_rows(six, spark):
    s = profile.numeric_summary(six, ["PurchasePrice"]).first()
    assert s["mean"] == pytest.approx(50.833333, abs=1e-6)
    assert s["std"] == pytest.approx(33.825533, abs=1e-6)
    assert (s["p25"], s["p50"], s["p75"]) == pytest.approx((28.75, 45, 72.5))
    m = encoding.scaler_moments(six, ["PurchasePrice"]).first()
    assert m["std"] == pytest.approx(30.878346, abs=1e-6)


def test_encoders_on_six_rows(six):
    codes = {r["value"]: r["code"] for r in encoding.sorted_codes(six, ["ProductDepartment"]).collect()}
    assert codes == {"Accessories": 0, "Mens": 1, "Womens": 2, "Youth": 3}
    freq = {r["value"]: r["frequency"] for r in encoding.frequency_table(six, "ProductDepartment").collect()}
    assert freq["Mens"] == pytest.approx(1 / 3) and freq["Youth"] == pytest.approx(1 / 6)
    target = {r["value"]: r["encoding"] for r in encoding.target_table(six, "ProductDepartment").collect()}
    assert target["Mens"] == pytest.approx(0.5)
    assert target["Womens"] == pytest.approx(0.570926, abs=1e-6)
    assert target["Accessories"] == pytest.approx(0.434946, abs=1e-6)
    buckets = {r["ID"]: [r[f"col_{b}"] for b in range(8)]
               for r in encoding.hash_counts(six, ["ProductDepartment"]).collect()}
    assert buckets["t4"].index(1) == 6 and buckets["t1"].index(1) == 5 and buckets["t6"].index(1) == 0


def test_binary_codes_follow_first_appearance(six):
    bits = {r["value"]: r["bits"] for r in encoding.binary_codes(six, "ProductDepartment").collect()}
    # First appearance by smallest ID: Mens (t1), Womens (t3), Accessories (t4), Youth (t6).
    assert bits == {"Mens": "001", "Womens": "010", "Accessories": "011", "Youth": "100"}


def test_kernel_density_integrates_to_one(spark, six):
    dens = profile.kernel_density(spark, six, "PurchasePrice").orderBy("point").collect()
    xs = [r["x"] for r in dens]
    area = sum((xs[i + 1] - xs[i]) * (dens[i]["density"] + dens[i + 1]["density"]) / 2 for i in range(len(xs) - 1))
    assert len(dens) == 200 and math.isclose(area, 1.0, rel_tol=0.02)


def test_unknown_encoding_raises(six):
    with pytest.raises(encoding.EncodingError):
        encoding.encode_columns(six, ["ProductDepartment"], method="nope")
    with pytest.raises(encoding.EncodingError):
        encoding.encode_columns(six, ["ProductDepartment"], method="target")


def test_strict_dates(spark):
    from restock.sources.typed import DateParseError, strict_typed_items
    good = spark.createDataFrame([SIX_ROWS[0]], PURCHASE_HISTORY_SCHEMA)
    assert strict_typed_items(good).count() == 1
    bad = spark.createDataFrame([SIX_ROWS[0][:5] + ("2021-02-30",) + SIX_ROWS[0][6:]], PURCHASE_HISTORY_SCHEMA)
    with pytest.raises(DateParseError, match="OrderDate"):
        strict_typed_items(bad)
    with pytest.raises(DateParseError, match="CustomerBirthDate"):
        strict_typed_items(good.drop("CustomerBirthDate"))
    assert F is not None


def test_exploratory_gap_form(six):
    rows = feat.row_features(six)
    out = {r["ID"]: r for r in feat.customer_history(rows, first_gap=None).collect()}
    assert out["t2"]["DaysBetweenOrders"] is None or out["t3"]["DaysBetweenOrders"] is None
    assert out["t1"]["AvgDaysBetweenOrders"] == pytest.approx(0.5)
    assert out["t4"]["AvgDaysBetweenOrders"] == pytest.approx(1.0)
    assert out["t6"]["AvgDaysBetweenOrders"] is None


def test_csv_reader_fails_fast(spark, tmp_path):
    from restock.sources.tables import MissingInputError, read_csv_table
    good = tmp_path / "good.csv"
    good.write_text("ID,OrderID,CustomerID,CustomerState,CustomerBirthDate,OrderDate,ProductDepartment,"
                    "ProductSize,ProductCost,DiscountPct,PurchasePrice,Returned\n"
                    "t1,o2,c1,New York,1990-07-05,2021-07-05,Mens,L,20,0.2,50,1\n")
    assert read_csv_table(spark, str(good), "purchase_history").count() == 1
    empty = tmp_path / "empty.csv"
    empty.write_text(good.read_text().splitlines()[0] + "\n")
    with pytest.raises(MissingInputError):
        read_csv_table(spark, str(empty), "purchase_history")
    with pytest.raises(MissingInputError):
        read_csv_table(spark, str(tmp_path / "absent.csv"), "purchase_history")
    # A cost that is not a number, made up for the test.
    bad = tmp_path / "bad.csv"
    bad.write_text(good.read_text().replace(",20,", ",twenty,"))
    with pytest.raises(Exception):
        read_csv_table(spark, str(bad), "purchase_history").collect()


def test_point_in_time_feature_table_ignores_own_label(spark, six):
    flipped = six.withColumn("Returned", F.when(F.col("ID") == "t1", 1 - F.col("Returned")).otherwise(F.col("Returned")))
    cols = ["ID", "RepeatReturnFlag", "ProductReturnRate", "RecentReturnRate", "OrderFrequency", "msrp"]
    a = {r["ID"]: r for r in feat.feature_table(six, point_in_time=True).select(*cols).collect()}
    b = {r["ID"]: r for r in feat.feature_table(flipped, point_in_time=True).select(*cols).collect()}
    assert a["t1"] == b["t1"]
    assert a["t1"]["RecentReturnRate"] == pytest.approx(0.5) and a["t1"]["OrderFrequency"] == 3
