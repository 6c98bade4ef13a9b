"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across conditional branches or across the
    iterations of a higher-order array function.
    """
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator for use in ``withColumn``.

    Catalyst otherwise inlines the column's whole expression into every downstream filter on it.
    """
    return explode_outer(array(value))
