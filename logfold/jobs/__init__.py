"""End-to-end jobs over a log archive.

Each job takes a SparkSession and the archive directory, ``data_dir``, and returns a DataFrame.
Jobs that write data also accept a ``work_dir``, which defaults to a new directory in the cluster's
shared storage.

Each module has a companion ``<module>_sql`` with DuckDB reference queries for its jobs. The queries
share no code with the jobs, and the tests compare their results.
"""
