"""Profiling operators on small built tables with known answers."""

import os

import pytest
from pyspark.sql import functions as F

from tablelab.operators import profile
from tablelab.operators.profile import correlation_ratios
from tablelab.sources.files import DataLoadError, load_dataset, scan_csv


def _types(spark, rows, ddl):
    return profile.column_types(spark.createDataFrame(rows, ddl))


def test_semantic_types(spark):
    rows = [(1.0, "a", True, 0), (2.0, "b", False, 1), (3.0, "a", True, 0), (4.0, "b", False, 1), (5.0, "c", True, 0)]
    t = _types(spark, rows, "num_col double, cat_col string, bool_col boolean, target long")
    assert t == {"num_col": "numeric", "cat_col": "categorical", "bool_col": "boolean", "target": "boolean"}
    ids = [(f"user_{i}", i, i % 2) for i in range(100)]
    t = _types(spark, ids, "id_col string, num_col long, target long")
    assert t["id_col"] == "id-like" and t["num_col"] == "numeric"


def test_profile_flags(spark):
    rows = [(float(i % 2), i, f"group_{i % 5}", None if i % 3 == 0 else 1.0, i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "leak_col double, safe_col long, group_col string, sparse double, target long")
    p = {r.column_name: r for r in profile.profile_columns(df, "target").collect()}
    assert p["leak_col"].leak and not p["safe_col"].leak
    assert p["group_col"].grouping_key and not p["safe_col"].grouping_key
    assert p["sparse"].missing_fraction == pytest.approx(20 / 60) and p["sparse"].high_missing
    assert p["sparse"].semantic_type == "boolean"


def test_missing_fraction_counts_nan(spark):
    df = spark.createDataFrame([(1.0, 0), (float("nan"), 1), (3.0, 0), (None, 1), (5.0, 0)], "x double, target long")
    p = profile.profile_columns(df, "target").first()
    assert p.missing_fraction == pytest.approx(0.4)


def test_target_stats_known_values(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 1.0, 100.0]], "y double")
    r = profile.target_stats(df, "y").first()
    assert r.skewness == pytest.approx(2.2360679775) and r.kurtosis == pytest.approx(5.0)
    assert r.std == pytest.approx(44.2741459545) and r.is_heavy_skew
    df = spark.createDataFrame([(v,) for v in [10.0, 20.0, 30.0, 40.0, 50.0]], "y double")
    r = profile.target_stats(df, "y").first()
    assert r.skewness == pytest.approx(0.0, abs=1e-12) and r.kurtosis == pytest.approx(-1.2)
    assert r.q25 == 20.0 and r.median == 30.0 and r.pct_zeros == 0.0
    df = spark.createDataFrame([(3.0,)] * 5, "y double")
    r = profile.target_stats(df, "y").first()
    assert r.skewness == 0.0 and r.kurtosis == 0.0


def test_class_distribution_ratio(spark):
    df = spark.createDataFrame([(i, 0 if i < 6 else 1) for i in range(8)], "feat long, target long")
    got = {r.target: (r.n, r.imbalance_ratio) for r in profile.class_distribution(df, "target").collect()}
    assert got == {0: (6, 3.0), 1: (2, 3.0)}


def test_correlation_ratio_keeps_null_rows_in_totals(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("a", 1), ("b", 1), (None, 0)], "c string, y long")
    assert correlation_ratios(df, ["c"], "y")["c"] == pytest.approx(0.5322906474)


def test_constant_column_has_no_pearson(spark):
    df = spark.createDataFrame([(3.0, i % 2) for i in range(5)], "x double, target long")
    p = profile.profile_columns(df, "target").first()
    assert p.target_association is None and p.skewness == 0.0 and p.semantic_type == "numeric"


def test_text_pattern_hints(spark):
    # made-up names and codes for the test
    rows = [("Doe, Dr. Ann", "A123", "N/7", "12", "two words"), ("Roe, Mr. Bo", "B22", "S/9", "3.5", "more words"),
            ("Poe, Ms. Cy", "C9", "E/1", "44", "x y")]
    df = spark.createDataFrame(rows, "name string, code string, zone string, num string, text string")
    got = {r.column_name: r.hints for r in profile.text_pattern_hints(df, df.columns).collect()}
    assert got == {"name": "name_with_title", "code": "letter_number", "zone": "slash_code",
                   "num": "numeric_string", "text": "multi_word"}


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    got = [(r.rank, r.value, r.n) for r in profile.top_values(df, ["v"], 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_scan_csv_and_errors(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b,c\n1,3,x\nNA,4,\n2,,y\n")
    df = scan_csv(spark, str(path))
    assert dict(df.dtypes) == {"a": "bigint", "b": "bigint", "c": "string"}
    assert df.count() == 3 and df.filter(F.col("a").isNull()).count() == 1
    with pytest.raises(DataLoadError):
        load_dataset(spark, str(tmp_path / "missing.csv"))
    (tmp_path / "x.txt").write_text("a\n")
    with pytest.raises(DataLoadError):
        load_dataset(spark, str(tmp_path / "x.txt"))
    pq = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, 3), (2, 4)], "a long, b long").write.parquet(pq)
    assert load_dataset(spark, pq).count() == 2
    assert os.path.exists(pq)
