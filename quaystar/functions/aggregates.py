"""Figures over groups of rows, shared by the reports.

A figure is made of parts, such as a sum and a count, that can be kept and added to
later, so a report can be brought up to date from new rows alone (see
``quaystar.operators.totals``).

Means are exact: the decimal sum divided by the count, then rounded half
away from zero. Spark's ``avg`` on decimals rounds to six places first,
which would turn 0.00499975 into 0.01; the sum-over-count form does not.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GATHER = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "distinct": F.count_distinct}


@dataclass(frozen=True)
class Figure:
    """``parts`` says how each part is gathered and from what; ``finish`` makes the figure of them."""

    parts: tuple[tuple[str, Column], ...]
    finish: Callable[..., Column] = lambda part: part

    def column(self) -> Column:
        """The figure as one aggregate expression."""
        return self.finish(*[GATHER[how](values) for how, values in self.parts])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str, scale: int = 2) -> Figure:
    """Mean of the non-NULL values, rounded half away from zero; NULL if none."""
    return Figure((("sum", _col(c)), ("count", _col(c))),
                  lambda total, n: F.round(F.try_divide(total, n), scale).cast(f"decimal(38,{scale})"))


def unrounded_mean(c: Column | str) -> Figure:
    return Figure((("sum", _col(c)), ("count", _col(c))), F.try_divide)


def deviation(c: Column | str) -> Figure:
    """Sample standard deviation of a decimal column to two places, from exact sums; NULL below two values."""
    def finish(total: Column, squares: Column, n: Column) -> Column:
        spread = (squares * n - total * total).cast("double")
        return F.round(F.sqrt(F.try_divide(spread, n.cast("double") * (n - 1))), 2)

    return Figure((("sum", _col(c)), ("sum", _col(c) * _col(c)), ("count", _col(c))), finish)


def smallest(c: Column | str) -> Figure:
    return Figure((("min", _col(c)),))


def largest(c: Column | str) -> Figure:
    return Figure((("max", _col(c)),))


def distinct(c: Column | str) -> Figure:
    """Distinct non-NULL values of a key column."""
    return Figure((("distinct", _col(c)),))


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 × part ÷ whole, exact, rounded half away from zero; NULL on a zero whole."""
    num = (part.cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    return F.round(F.try_divide(num, whole.cast("decimal(20,0)")), scale).cast(f"decimal(38,{scale})")


def row_count() -> Figure:
    return Figure((("count", F.lit(1)),))


def matching(pred: Column) -> Figure:
    """Rows where ``pred`` holds; 0 if none."""
    return Figure((("count", F.when(pred, F.lit(1))),))


def count_where(pred: Column) -> Figure:
    """Rows where ``pred`` holds; NULL on empty input, as a SUM of CASE gives."""
    return Figure((("sum", F.when(pred, F.lit(1)).otherwise(F.lit(0))),))


def calls(col: str = "call_key") -> Figure:
    """Distinct non-NULL call keys."""
    return distinct(col)


def boxes(col: str = "containers_handled") -> Figure:
    """Sum of containers handled, NULL when all are NULL."""
    return Figure((("sum", F.col(col)),))


def delayed(col: str = "status") -> Figure:
    """Operations whose status is exactly 'delayed' (case and spaces matter)."""
    return matching(F.col(col) == F.lit("delayed"))
