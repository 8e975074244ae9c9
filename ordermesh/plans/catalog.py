"""Registry of all plans by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermesh.plans import (
    estimates,
    graph_building,
    graph_listings,
    graph_reports,
    ingestion,
    integrity,
    layouts,
    order_listings,
    reports,
    streams,
    upserts,
    workflows,
)

_MODULES = (
    ingestion,
    upserts,
    integrity,
    reports,
    layouts,
    graph_building,
    graph_reports,
    workflows,
    streams,
    estimates,
    order_listings,
    graph_listings,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
