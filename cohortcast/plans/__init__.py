"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns its result. Jobs that persist output also take
a workspace path, ``work_dir``, which defaults to a new workspace in the cluster's shared directory. If a job's result
can be expressed in SQL, a file named after the job holds a DuckDB reference query, and the tests compare the two.
"""
