"""Runnable jobs.

Each job takes a session and the locations it reads and writes.  Functions
named after a report take ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``; they write any outputs to fresh folders
under the cluster's shared folder (``spark.checkpoint.dir``) and to the
report database, and return the report as a DataFrame.
"""
