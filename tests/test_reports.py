"""Profiles with and without a target, their saved reports, typed CSV files, and jobs that go on where they stopped. Rows built here are made up."""

import json
import os
from datetime import datetime, timezone

import pytest

from tablelab.plans import orders, reports, snapshots, streams
from tablelab.plans.reports import save_full_report
from tablelab.operators import profile
from tablelab.sources.files import MISSING_TOKENS, DataLoadError, load_csv

SCHEMA = "id bigint, name string, x double, ok boolean, at timestamp"


def test_csv_text_comes_back_unchanged(spark, tmp_path):
    at = datetime(2022, 3, 27, 1, 30, 0, 123456, tzinfo=timezone.utc)
    names = [' a, "b" ', "back\\slash\\", "line\nbreak", "cr\r\nlf", '"', "É  ", "nan ", "-", "\\", '\\"', "#no comment", "'"]
    quoted = lambda t: '"' + t.replace('"', '""') + '"'
    lines = ["at,id,name,x,ok"] + [f"2022-03-27T01:30:00.123456Z,{i},{quoted(n)},{i}.5,true" for i, n in enumerate(names)]
    lines += [f",{100 + i},{t},{t},{t}" for i, t in enumerate(MISSING_TOKENS)]
    path = tmp_path / "t.CSV"
    path.write_bytes("\n".join(lines).encode() + b"\n")
    rows = load_csv(spark, str(path), SCHEMA).orderBy("id").collect()
    assert [r.name for r in rows[:len(names)]] == names
    assert all(r.at.astimezone(timezone.utc) == at and r.ok and r.x == r.id + 0.5 for r in rows[:len(names)])
    assert [tuple(r)[1:] for r in rows[len(names):]] == [(None,) * 4] * len(MISSING_TOKENS)
    for bad, schema in ((tmp_path / "none.csv", SCHEMA), (tmp_path / "t.txt", SCHEMA), (path, "other string")):
        with pytest.raises(DataLoadError):
            load_csv(spark, str(bad), schema)


def test_profile_without_target_and_its_report(spark):
    rows = [(i, "ab"[i % 2], float(i), None if i < 4 else "Doe, Dr. J") for i in range(9)] + [(9, None, float("nan"), "x")]
    df = spark.createDataFrame(rows, "id long, c string, x double, n string")
    found = profile.profile_columns(df, None, "id")
    assert found.columns == ["column_name", "semantic_type", "missing_fraction", "n_unique", "skewness", "high_missing", "likely_id", "grouping_key"]
    assert {r.column_name: (r.semantic_type, r.missing_fraction, r.n_unique) for r in found.collect()} == {
        "c": ("categorical", 0.1, 2), "x": ("numeric", 0.1, 9), "n": ("categorical", 0.4, 2)}
    text, = spark.read.text(save_full_report(df, found, "id", "test")).collect()
    report = json.loads(text.value)
    told = {c["column_name"]: c for c in report["columns"]}
    assert (report["n_rows"], report["n_columns"], len(told)) == (10, 4, 3)
    assert told["x"]["statistics"]["median"] == 4.0 and told["c"]["top_values"][0] == {"rank": 1, "value": "a", "n": 5}
    assert told["n"]["hints"] == "name_with_title" and len(told["c"]["samples"]) == 2


def test_spend_profile_ignores_the_targets_scale(spark):
    rows = [(i, float(i % 4), "ab"[i % 2], 0.1) for i in range(20)] + [(20, None, "a", 0.1)]
    df = spark.createDataFrame(rows, "id long, y double, c string, k double")
    of = lambda d: {r.column_name: r.target_association for r in profile.profile_columns(d, "y", "id", "regression").collect()}
    first, scaled = of(df), of(df.withColumn("y", df.y * 1000))
    assert first["k"] is None and first["c"] == pytest.approx(scaled["c"]) and first["c"] > 0
    assert of(df.withColumn("y", df.k)) == {"c": 0.0, "k": None}


def test_profile_jobs_save_reports(spark, small_dir, monkeypatch):
    saved, save = [], reports.save_full_report
    monkeypatch.setattr(reports, "save_full_report", lambda *a: saved.append(save(*a)))
    assert snapshots.profile_spend(spark, small_dir).count() == 16 and snapshots.profile_accounts(spark, small_dir).count() == 9
    spend, accounts = (json.loads(spark.read.text(path).first().value) for path in saved)
    assert spend["target"]["n"] > 0 and "target" not in accounts and len(accounts["columns"]) == 9


def test_jobs_go_on_in_the_folder_of_an_earlier_run(spark, small_dir, tmp_path):
    for job, name in ((orders.ingest_order_feed, "feed"), (streams.order_stream_daily, "daily"), (streams.run_status_stream, "runs")):
        once = sorted(map(str, job(spark, small_dir, str(tmp_path / name)).collect()))
        assert sorted(map(str, job(spark, small_dir, str(tmp_path / name)).collect())) == once
        assert os.listdir(tmp_path / name) and once
