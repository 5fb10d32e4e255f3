"""Registry of the library's queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from buyerlens.features import queries as features
from buyerlens.features import steps as feature_steps
from buyerlens.models import queries as models
from buyerlens.plans import queries as plans
from buyerlens.plans import steps as cleaning_steps
from buyerlens.products import queries as products
from buyerlens.quality import queries as quality
from buyerlens.reports import queries as reports
from buyerlens.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    plans,
    cleaning_steps,
    quality,
    features,
    feature_steps,
    reports,
    products,
    models,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules. Each takes a SparkSession and a folder of raw exports."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
