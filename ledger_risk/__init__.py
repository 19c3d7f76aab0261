"""Detect money-laundering accounts in bank transactions with Spark.

``plans`` contains the end-to-end jobs, each taking a Spark session and an input path. They are
built from ``sources`` (reading and publishing), ``functions`` (column expressions), ``operators``
(DataFrame transformations), ``models`` (MLlib training) and ``streaming``.
"""

__version__ = "0.1.0"
