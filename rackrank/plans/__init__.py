"""Batch jobs.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the source tables, and returns its
main result. Jobs that write output also take ``output_dir``; without it they write to a new
directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module. The tests
compare their results.
"""
