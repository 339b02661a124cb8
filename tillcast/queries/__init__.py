"""Predefined reports and pipelines over a directory of tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame and shows how to compose
the operators and jobs. Queries that write data take an ``output_dir``; rerunning with the same
directory overwrites or resumes the previous run. The default is a new directory under
``spark.checkpoint.dir``.

Each ``*_SQL`` constant is an independent DuckDB reference implementation of the function above it.
"""
