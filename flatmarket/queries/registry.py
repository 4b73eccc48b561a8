"""The query registry and its ``@query`` decorator."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flatmarket.scratch import Arguments, frees_scratch

QUERIES: dict[str, Callable[..., DataFrame]] = {}


def query(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Register the function in ``QUERIES``. After each call, delete the scratch tables its result does not read."""
    QUERIES[build.__name__] = frees_scratch(build)
    return QUERIES[build.__name__]
