"""Window helpers: strict trailing windows, forward fill and average ranks.

Trailing windows count rows, not calendar months, and a result is defined only
when every row of the frame exists and holds a value. Spark's own aggregates
skip NULLs and accept short frames, so ``strict`` guards them with a count.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys, order="period") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def strict(agg, c, n: int, window: WindowSpec) -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` exist and are non-null."""
    x = _col(c)
    w = window.rowsBetween(1 - n, 0)
    return F.when(F.count(x).over(w) == n, agg(x).over(w))


def running(agg, c, window: WindowSpec) -> Column:
    """``agg`` from the first row of the series up to the current row."""
    return agg(_col(c)).over(window.rowsBetween(Window.unboundedPreceding, 0))


def forward_fill(c, window: WindowSpec) -> Column:
    """Last non-null value up to the current row; leading NULLs stay NULL."""
    return F.last(_col(c), ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def average_rank(value, partition, descending: bool = True) -> Column:
    """Rank where tied values share the mean of the positions they cover.

    Three values 0.9, 0.9, 0.5 ranked descending give 1.5, 1.5, 3. The tie count
    window is partitioned by a superset of the rank window's keys, so both run
    over the same shuffle.
    """
    v = _col(value)
    order = v.desc() if descending else v.asc()
    rank = F.rank().over(Window.partitionBy(*partition).orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, v))
    return rank.cast("double") + (ties - F.lit(1)).cast("double") / F.lit(2.0)


def round10(c) -> Column:
    """Round to 10 places so float noise (six 0.8s averaging 0.7999999999999999)
    does not move a value across a band boundary or split a tie."""
    return F.round(_col(c), 10)
