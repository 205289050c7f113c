"""tablelab: Spark-native tabular experiment analytics.

Profiles modelling tables, builds reproducible splits and leak-safe features,
fits MLlib models, computes exact metrics and error analyses overall and per
segment, and keeps a queryable ledger of experiment trials.

Layout:
    sources/    readers and writers (declared-schema tables, CSV/Parquet, ledger, feeds)
    functions/  column-expression helpers (hashing, NaN handling, moments, dates)
    operators/  DataFrame -> DataFrame operators (profile, metrics, splits, features, ...)
    plans/      end-to-end jobs over the project tables, one function per job
    streaming/  Structured Streaming jobs over the order feed and run log
"""

__version__ = "0.1.0"
