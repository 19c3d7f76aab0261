"""Predefined jobs: functions that take a SparkSession and an input path and return a DataFrame.

Jobs that publish results also take an ``output`` path, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds reference DuckDB SQL for the corresponding
jobs, which the tests use to verify their results.
"""
