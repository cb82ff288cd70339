"""Predefined queries over the service's tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is a directory of ``<table>.parquet``.
Queries that write output use a new directory under ``spark.checkpoint.dir``. Queries that can be
expressed in plain SQL are followed by a constant with the equivalent DuckDB SQL, and the tests
compare the two results.
"""
