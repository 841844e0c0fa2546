"""Column expression helpers for prices, volumes and text."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_or_null(col_name: str) -> Column:
    """Return the column value if it is positive, otherwise null."""
    return F.when(F.col(col_name) > 0, F.col(col_name))


def as_double(col_name: str) -> Column:
    return F.col(col_name).cast("double")


def first_non_null(value: Column | str, order_col: str) -> Column:
    """Aggregate to the first non-null value, ordered by `order_col`."""
    return F.min_by(value, F.when(F.isnotnull(value), F.col(order_col)))


def last_non_null(value: Column | str, order_col: str) -> Column:
    """Aggregate to the last non-null value, ordered by `order_col`."""
    return F.max_by(value, F.when(F.isnotnull(value), F.col(order_col)))


def unpivot_values(values: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one (name, value) row per entry in `values`."""
    return F.explode(
        F.create_map(
            *(part for name, value in values.items() for part in (F.lit(name), value))
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
