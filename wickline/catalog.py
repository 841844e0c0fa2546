"""Registry of the warehouse commands and of the queries and jobs in each package's `queries` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wickline import commands
from wickline.analytics import queries as analytics
from wickline.audits import queries as audits
from wickline.models import queries as models
from wickline.plans import queries as plans
from wickline.sources import queries as sources
from wickline.streaming import queries as streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name. Each takes (spark, data_dir)."""
    return _public_functions(plans, sources, streaming, audits, analytics, models)


def named_commands() -> dict[str, Callable[..., DataFrame | None]]:
    return _public_functions(commands)


def _public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
