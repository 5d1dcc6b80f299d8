"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgflow.plans import (
    consumers,
    delivery,
    estimates,
    flow,
    live,
    payloads,
    recovery,
    relays,
    repairs,
    storage,
    texts,
    traffic,
)

_MODULES = (
    flow,
    relays,
    recovery,
    repairs,
    live,
    texts,
    payloads,
    storage,
    delivery,
    consumers,
    traffic,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
