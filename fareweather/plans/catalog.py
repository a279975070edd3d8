"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "layers",
    "dashboard",
    "updates",
    "audits",
    "weather",
    "demand",
    "modelling",
    "streams",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return a topic's queries in definition order."""
    module = import_module(f"{__package__}.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all topics."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
