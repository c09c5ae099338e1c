"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    climate,
    conversion,
    geography,
    inventory,
    modelling,
    quality,
    streams,
    yearly,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    conversion,
    yearly,
    inventory,
    quality,
    climate,
    geography,
    modelling,
    streams,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
