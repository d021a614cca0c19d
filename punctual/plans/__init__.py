"""Predefined jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB reference queries, which the tests compare the jobs against.
"""
