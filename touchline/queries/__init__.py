"""Predefined jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``touchline.sources.inputs``. Queries that write data use
a new warehouse under ``spark.checkpoint.dir``; for a persistent warehouse, use ``touchline.plans`` or
the CLI. The ``.sql`` files next to the queries contain equivalent DuckDB SQL for cross-checking results.
"""
