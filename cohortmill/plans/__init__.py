"""Built-in jobs.

A job takes a SparkSession and a release directory and returns its result. Jobs that also write step tables and
reports take an ``output`` directory. Where a job's result can be expressed in SQL, a file named after the job holds
a DuckDB reference query, and the tests validate the job against it.
"""
