"""Per-row statistics over the cell voltages of a frame, unrolled into plain expressions.

Writing the moments out column by column keeps them inside whole-stage code
generation (no Python, no lambda functions). Every statistic skips NULL cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwise.schemas import CELLS


def _cols(cells: list[str]) -> list[Column]:
    return [F.col(c) for c in cells]


def present_count(cells: list[str] = CELLS) -> Column:
    """Number of non-NULL cells."""
    total = F.lit(0)
    for c in _cols(cells):
        total = total + F.when(c.isNotNull(), 1).otherwise(0)
    return total


def cell_sum(cells: list[str] = CELLS) -> Column:
    """Sum of the non-NULL cells; NULL when every cell is NULL."""
    total = F.lit(0.0)
    for c in _cols(cells):
        total = total + F.coalesce(c, F.lit(0.0))
    return F.when(present_count(cells) > 0, total)


def _positive(n: Column) -> Column:
    """``n`` when above zero, else NULL, so that dividing by it never raises."""
    return F.when(n > 0, n)


def cell_mean(cells: list[str] = CELLS) -> Column:
    return cell_sum(cells) / _positive(present_count(cells))


def central_moment_sum(power: int, cells: list[str] = CELLS, mean: Column | None = None) -> Column:
    """Sum over non-NULL cells of (cell - mean) ** power.

    Pass ``mean`` as a column computed in an earlier projection: repeating the
    mean inside every term makes the generated code too large to compile.
    """
    mean = cell_mean(cells) if mean is None else mean
    total = F.lit(0.0)
    for c in _cols(cells):
        d = c - mean
        term = d
        for _ in range(power - 1):
            term = term * d
        total = total + F.coalesce(term, F.lit(0.0))
    return total


def cell_spread(cells: list[str] = CELLS) -> Column:
    """max - min of the non-NULL cells (``greatest``/``least`` skip NULLs)."""
    return F.greatest(*_cols(cells)) - F.least(*_cols(cells))


def cell_sample_std(cells: list[str] = CELLS, mean: Column | None = None) -> Column:
    n = present_count(cells)
    return F.sqrt(central_moment_sum(2, cells, mean) / F.when(n >= 2, n - 1))


def cell_skew(cells: list[str] = CELLS, mean: Column | None = None) -> Column:
    """Population skewness m3 / m2^1.5; NULL for equal cells or no cell."""
    n = _positive(present_count(cells))
    m2 = central_moment_sum(2, cells, mean) / n
    m3 = central_moment_sum(3, cells, mean) / n
    return F.when(cell_spread(cells) != 0, m3 / _positive_double(F.pow(m2, 1.5)))


def cell_kurtosis(cells: list[str] = CELLS, mean: Column | None = None) -> Column:
    """Population excess kurtosis m4 / m2^2 - 3; NULL for equal cells or no cell."""
    n = _positive(present_count(cells))
    m2 = central_moment_sum(2, cells, mean) / n
    m4 = central_moment_sum(4, cells, mean) / n
    return F.when(cell_spread(cells) != 0, m4 / _positive_double(m2 * m2) - 3)


def _positive_double(x: Column) -> Column:
    return F.when(x > 0, x)
