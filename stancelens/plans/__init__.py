"""Jobs that run on a directory of tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job
can be expressed in SQL, the adjacent ``<JOB>_SQL`` constant holds the equivalent DuckDB query, and
the tests compare the two results.
"""
