"""End-to-end jobs over the experiment workload's tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily.
"""
