"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, explode, expr, transform


def let(value: Column, body: Callable[[Column], Column] | str) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    ``body`` can also be a SQL lambda, such as ``x -> x + x``.
    """
    if isinstance(body, str):
        return call_function("transform", array(value), expr(body))[0]
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter, which would parse a
    document again for every condition. Filters on a generator's output are not pushed down.
    Use at most once per ``select``.
    """
    return explode(array(value))
