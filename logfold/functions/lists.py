"""Expressions for array columns, such as a web request's headers, labels and rules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    matching_headers = F.filter(
        headers, lambda header: F.lower(header["name"]) == name.lower()
    )
    return F.get(matching_headers, 0)["value"]


def distinct_values(values: Column) -> Column:
    """Deduplicate an array and drop nulls, so that a record is counted once per value."""
    return F.array_except(values, F.array(F.lit(None)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not re-evaluate it.

    Predicate pushdown copies a projected expression into the filter. Spark cannot push the filter
    through a generator, so exploding a single-element array prevents this.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
