"""Registry of built-in queries, collected from the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics import queries as analytics
from shoplake.models import queries as models
from shoplake.plans import queries as plans
from shoplake.quality import queries as quality
from shoplake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, quality, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
