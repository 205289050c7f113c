"""Data policies: an ordered list of preparation steps, learned once and applied to any rows.

A step learns from the training rows as the steps before it left them. What a
policy has learned can be saved and loaded, so that rows scored months later
are prepared as the training rows were.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null
from tablelab.operators.features import column_quantiles, lookup_table, scalar_row, training_mode
from tablelab.operators.ordered import positions
from tablelab.session import new_folder


def _number(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


@dataclass
class Limit:
    """Keep numbers within two quantiles of the training values; ``columns`` maps each to (low, high)."""

    columns: dict[str, tuple[float, float]]
    learned: dict = field(default_factory=dict)

    def learn(self, train: DataFrame) -> None:
        for c, (low, high) in self.columns.items():
            found = column_quantiles(train, [c], {"low": low, "high": high})
            self.learned[c] = [found.get((c, "low")), found.get((c, "high"))]

    def apply(self, df: DataFrame) -> DataFrame:
        for c, (low, high) in self.learned.items():
            if low is not None:
                x = _number(c)
                df = df.withColumn(c, F.when(x < low, low).when(x > high, high).otherwise(x))
        return df


@dataclass
class Fill:
    """Fill gaps (null or NaN) by column: the training median, mean or mode, or a constant given as {"constant": value}."""

    columns: dict[str, str | dict]
    learned: dict = field(default_factory=dict)

    def learn(self, train: DataFrame) -> None:
        means = [c for c, how in self.columns.items() if how == "mean"]
        found = scalar_row(train.agg(*(F.avg(_number(c)).alias(c) for c in means))) if means else {}
        for c, how in self.columns.items():
            if how == "median":
                found[c] = column_quantiles(train, [c], {"median": 0.5}).get((c, "median"))
            elif how == "mode":
                found[c] = training_mode(train, c)
            elif isinstance(how, dict):
                found[c] = how["constant"]
            elif how != "mean":
                raise ValueError(f"unknown way to fill {c}: {how}")
        self.learned = found

    def apply(self, df: DataFrame) -> DataFrame:
        for c, value in self.learned.items():
            present = _number(c) if self.columns[c] in ("median", "mean") else F.col(c)
            df = df.withColumn(c, F.coalesce(present, F.lit(value)))
        return df


@dataclass
class Encode:
    """Replace text by zero-based codes in code-point order of its training values; unseen values get -1, null stays null."""

    columns: list[str]
    codes: DataFrame | None = None

    def learn(self, train: DataFrame) -> None:
        long = train.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in self.columns))).alias("v"))
        values = long.select("v.*").filter("value is not null").distinct()
        self.codes = positions(values, ["column_name"], [F.col("value")], "place").select("column_name", "value", (F.col("place") - 1).cast("int").alias("code"))

    def apply(self, df: DataFrame) -> DataFrame:
        for c in self.columns:
            own = lookup_table(self.codes.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"__{c}")))
            df = df.join(own, c, "left").withColumn(c, F.when(F.col(c).isNotNull(), F.coalesce(f"__{c}", F.lit(-1)))).drop(f"__{c}")
        return df


@dataclass
class Scale:
    """(x - mean) / population standard deviation of the training values; a constant column becomes x - mean."""

    columns: list[str]
    learned: dict = field(default_factory=dict)

    def learn(self, train: DataFrame) -> None:
        x = {c: _number(c) for c in self.columns}
        row = scalar_row(train.agg(*(F.avg(v).alias(f"m_{c}") for c, v in x.items()),
                                   *(F.when(F.min(v) < F.max(v), F.stddev_pop(v)).alias(f"s_{c}") for c, v in x.items())))
        self.learned = {c: [row[f"m_{c}"], row[f"s_{c}"] or 1.0] for c in self.columns}

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (_number(c) - F.lit(m).cast("double")) / F.lit(s) for c, (m, s) in self.learned.items()})


STEPS = {step.__name__: step for step in (Limit, Fill, Encode, Scale)}


@dataclass
class Policy:
    """Steps in order, the learned values with them."""

    steps: list

    def learn(self, train: DataFrame) -> Policy:
        for step in self.steps:
            step.learn(train)
            train = step.apply(train)
        return self

    def apply(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.apply(df)
        return df

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write the learned values below ``folder``: one JSON text, and a table for the codes of each encoding step."""
        told = []
        for i, step in enumerate(self.steps):
            told.append({"step": type(step).__name__, "columns": step.columns, "learned": getattr(step, "learned", None)})
            if isinstance(step, Encode):
                step.codes.write.parquet(f"{folder}/codes-{i}")
        spark.createDataFrame([(json.dumps(told),)], "value string").coalesce(1).write.text(f"{folder}/steps")
        return folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Policy:
        steps = []
        for i, told in enumerate(json.loads(spark.read.text(f"{folder}/steps").first().value)):
            state = spark.read.parquet(f"{folder}/codes-{i}") if told["step"] == "Encode" else told["learned"]
            steps.append(STEPS[told["step"]](told["columns"], state))
        return cls(steps)


def prepare_and_save(df: DataFrame, is_train: Column, policy: Policy, name: str) -> tuple[DataFrame, str]:
    """Learn ``policy`` from the training rows, write all rows prepared, by ``split``, and the policy beside them.

    Returns the written table and the folder that holds both.
    """
    spark, marked = df.sparkSession, df.withColumn("split", F.when(is_train, "train").otherwise("test"))
    folder = new_folder(spark, name)
    prepared = policy.learn(marked.filter("split = 'train'")).apply(marked)
    prepared.write.partitionBy("split").parquet(f"{folder}/table")
    policy.save(spark, f"{folder}/policy")
    return spark.read.schema(prepared.schema).parquet(f"{folder}/table"), folder
