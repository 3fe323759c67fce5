"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, transform

ColumnOrName = Column | str


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`: `named_exprs(best="min(rank_position)")`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark re-evaluating `value` in branches or lambdas."""
    return transform(array(value), func)[0]
