"""Helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would re-evaluate it for each reference in a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]
