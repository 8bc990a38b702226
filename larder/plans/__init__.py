"""Batch jobs for the e-commerce dataset.

Each job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that write accept a ``store_dir``; if it is omitted, they use a new, empty store in
the cluster's shared directory. A ``.sql`` file next to a job defines its expected result in DuckDB
SQL.
"""
