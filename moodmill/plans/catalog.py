"""Look up and run predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from moodmill.plans import (
    archives,
    books,
    cleaning,
    customers,
    evaluation,
    features,
    feed,
    post_store,
    ratings,
    sampling,
    scoring,
    streams,
    training,
    weather,
)
from moodmill.storage.runs import Run, publish

_MODULES = (
    archives,
    books,
    cleaning,
    customers,
    evaluation,
    features,
    feed,
    post_store,
    ratings,
    sampling,
    scoring,
    streams,
    training,
    weather,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> Run:
    """Run a predefined query over a data directory and write its ``result`` table."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    with publish(spark, output) as run:
        run.write_table("result", queries[name](spark, data_dir), n_rows=count("*"))
    return run
