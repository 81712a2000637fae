"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Requires at least one condition."""
    return reduce(operator.and_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if all of the given columns are non-null."""
    return all_of(F.isnotnull(name) for name in column_names)


def sum_if(condition: Column, weight: Column) -> Column:
    """Sum `weight` over the rows matching `condition`. Equivalent to `count_if` for pre-aggregated rows."""
    return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that `expr` is evaluated once per row, regardless of downstream filters.

    Spark inlines a projected expression into every filter that references it. Those filters are not pushed
    below a generator, so a single-element `explode` avoids repeating expensive parsing.
    """
    return F.explode(F.array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once. Spark would re-evaluate it inside a higher-order function's lambda."""
    return F.transform(F.array(expr), func)[0]
