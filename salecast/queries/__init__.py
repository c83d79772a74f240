"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a result can be expressed in plain SQL, the ``NAME_SQL`` constant next to the query holds a DuckDB reference
implementation over views of the same tables. That SQL is deliberately unoptimised, and tests check the query against it.
"""
