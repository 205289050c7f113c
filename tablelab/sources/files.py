"""CSV and Parquet scans with the loader's missing-value rules, and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text tokens that a pandas CSV reader treats as missing by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


class DataLoadError(ValueError):
    """Raised when a dataset path is missing, of an unknown kind, or unreadable."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever storage Spark reads ``path`` from."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def _check_path(spark: SparkSession, path: str, suffix: str) -> None:
    if not path.lower().endswith(suffix):
        raise DataLoadError(f"unsupported file type: {path}")
    if not path_exists(spark, path):
        raise DataLoadError(f"no such file: {path}")


def load_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file with a header into the columns and types of ``schema``.

    Fields that equal one of MISSING_TOKENS are null. All other text comes back
    as written: outer spaces, case, quotes (doubled inside quoted fields),
    backslashes and line breaks. Columns are matched by name, in any order; a
    missing one is a load error. A field that doesn't fit its type stops the job
    that reads it, rather than turning into a null.
    """
    _check_path(spark, path, ".csv")
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
    wanted = StructType.fromDDL(schema)
    absent = [f.name for f in wanted if f.name not in raw.columns]
    if absent:
        raise DataLoadError(f"no columns {absent} in {path}")
    field = lambda c: F.when(~F.col(f"`{c}`").isin(MISSING_TOKENS), F.col(f"`{c}`"))
    return raw.select(*((field(f.name) if isinstance(f.dataType, StringType) else field(f.name).cast(f.dataType)).alias(f.name) for f in wanted))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, treating the usual missing tokens as null.

    Columns are read as text, then each is typed as boolean, bigint, double or
    left as string by one aggregate over failed ``try_cast``s, so that a
    column holding ``NA`` stays numeric and date-like text stays text.
    """
    _check_path(spark, path, ".csv")
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
    cleaned = raw.select([
        F.when(F.col(f"`{c}`").isin(MISSING_TOKENS), None).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    checks = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        lowered = F.lower(col)
        checks += [
            F.count_if(col.isNotNull() & ~lowered.isin("true", "false")).alias(f"b{len(checks)}"),
            F.count_if(col.isNotNull() & F.expr(f"try_cast(`{c}` AS BIGINT)").isNull()).alias(f"l{len(checks)}"),
            F.count_if(col.isNotNull() & F.expr(f"try_cast(`{c}` AS DOUBLE)").isNull()).alias(f"d{len(checks)}"),
        ]
    bad = cleaned.agg(*checks).first() if checks else []
    out = []
    for i, c in enumerate(cleaned.columns):
        not_bool, not_long, not_double = bad[3 * i], bad[3 * i + 1], bad[3 * i + 2]
        col = F.col(f"`{c}`")
        if not_bool == 0 and not_long > 0:
            out.append((F.lower(col) == "true").alias(c))
        elif not_long == 0:
            out.append(F.expr(f"try_cast(`{c}` AS BIGINT)").alias(c))
        elif not_double == 0:
            out.append(F.expr(f"try_cast(`{c}` AS DOUBLE)").alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(out)


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read Parquet, optionally with a declared schema."""
    _check_path(spark, path, ".parquet")
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except Exception as exc:  # surfaced as the loader's own error
        raise DataLoadError(f"cannot read {path}: {exc}") from exc


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    """CSV or Parquet by suffix (case-insensitive)."""
    lower = path.lower()
    if lower.endswith(".csv"):
        return scan_csv(spark, path)
    if lower.endswith(".parquet"):
        return scan_parquet(spark, path)
    if not path_exists(spark, path):
        raise DataLoadError(f"no such file: {path}")
    raise DataLoadError(f"unsupported file type: {path}")


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Save a report table as JSON lines (one file set per report)."""
    df.write.mode(mode).json(path)
    return path
