"""Runnable jobs: each reads the tables it needs from ``data_dir`` and returns a report.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. Where a job's result
can be stated in SQL, the module also holds that statement as a ``*_SQL`` constant,
written for DuckDB over views named like the tables; the tests compare both.
"""
