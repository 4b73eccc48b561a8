"""Predefined jobs and queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write output also accept ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``sql`` folder reimplements many of the queries in plain SQL as an independent check.
"""

from flatmarket.queries import (
    cleaning,
    estimates,
    features,
    inspection,
    loading,
    location,
    preparation,
    reporting,
    streams,
)
from flatmarket.queries.registry import QUERIES

__all__ = [
    "QUERIES",
    "cleaning",
    "estimates",
    "features",
    "inspection",
    "loading",
    "location",
    "preparation",
    "reporting",
    "streams",
]
