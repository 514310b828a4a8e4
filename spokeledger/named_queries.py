"""Named query registry: the ``(spark, folder)`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeledger.analytics import queries as analytics
from spokeledger.jobs import queries as jobs
from spokeledger.models import queries as models
from spokeledger.plans import queries as plans
from spokeledger.streaming import queries as streaming

NAMED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, jobs, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
