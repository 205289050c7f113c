"""Constant columns, null metrics, long chains, quoted CSV text and folder tables."""

import random

import pytest
from pyspark.sql import functions as F
from tablelab.operators.families import connected_components
from tablelab.operators.features import group_relative, standard_scale
from tablelab.operators.models import fit
from tablelab.operators.ordered import exact_quantiles, previous_value, running_sums
from tablelab.operators.trials import best_per_run
from tablelab.plans import streams
from tablelab.sources.files import scan_csv


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501)], "a int, b int")
    got = dict(map(tuple, connected_components(edges, "a", "b").collect()))
    assert got == {**dict.fromkeys(range(300), 0), 500: 500, 501: 500}


def test_lasso_matches_its_closed_form(spark):
    """One scaled feature: the coefficient is the covariance shrunk by alpha."""
    rows = [(i, float(x), 3.0 * x + 5.0) for i, x in enumerate([-1, 1] * 50)]
    model = fit(spark.createDataFrame(rows, "id int, x double, y double"), "y", ["x"], [], "lasso", task="regression", alpha=1.0)
    got = model.score(spark.createDataFrame([(1, 1.0)], "id int, x double")).first().prediction
    assert got == pytest.approx(5.0 + 3.0 - 1.0, abs=0.05)


def test_runs_with_null_metrics_keep_their_first_trial(spark):
    t = spark.createDataFrame([(1, 0, "a", None, True), (1, 1, "b", None, True), (2, 0, "c", None, True), (2, 1, "d", 0.5, True)],
                              "run_id int, iteration int, experiment_id string, primary_metric_value double, feasible boolean")
    best = best_per_run(t.withColumn("mission_id", F.lit(1)).withColumn("__sign", F.lit(1.0)))
    assert {r.run_id: r.experiment_id for r in best.collect()} == {1: "a", 2: "d"}


def test_quoted_csv_text_stays_whole(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,note\n1,"two\nlines, ""quoted"""\n2,NA\n')
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path / "t.csv")).orderBy("id").collect()] == [(1, 'two\nlines, "quoted"'), (2, None)]


def test_streams_read_folder_tables(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/run_log.parquet").repartition(3).write.parquet(str(tmp_path / "run_log.parquet"))
    assert streams.run_status_stream(spark, str(tmp_path)).count() == streams.run_status_stream(spark, small_dir).count() > 0


@pytest.mark.parametrize("parts", [3, 5, 19, 38])
def test_equal_values_are_scaled_without_their_rounding(spark, parts):
    t = spark.range(997).select("id", F.lit(0.1).alias("c"), F.lit(1).alias("g")).repartition(parts)
    assert standard_scale(t, t, ["c"]).agg(F.max(F.abs("c"))).first()[0] < 1e-9
    assert group_relative(t, t, ["g"], "c").filter("zscore is not null").count() == 0


def test_quantiles_sort_each_distinct_value_once(spark):
    t = spark.range(10_000).select(F.when(F.col("id") < 9_990, 7.0).otherwise(F.col("id").cast("double")).alias("x"))
    got = exact_quantiles(t, [], F.col("x"), {"low": 0.0, "mid": 0.5, "high": 1.0}, with_count="n")
    assert got.first()[:] == (7.0, 7.0, 9_999.0, 10_000)
    assert exact_quantiles(t.filter("x < 0"), [], F.col("x"), {"mid": 0.5}, with_count="n").first()[:] == (None, None)
    plan = running_sums(t.groupBy("x").agg(F.count("*").alias("c")), [], [F.col("x")], {"upto": F.col("c")})
    assert plan.count() == 11


def test_previous_rows_are_found_across_slices(spark):
    rows = [(g, (i * 37) % 101, i) for g in (1, 1, 1, 2, None) for i in range(60)]
    t = spark.createDataFrame(rows, "g int, t int, id int").withColumn("id", F.monotonically_increasing_id())
    got = previous_value(t, ["g"], [F.col("t"), F.col("id")], "before", "place").toPandas()
    for _, part in got.groupby("g", dropna=False):
        part = part.sort_values(["t", "id"])
        assert list(part.place) == list(range(1, len(part) + 1))
        assert list(part.before)[1:] == list(part.t)[:-1] and part.before.isna().iloc[0]
