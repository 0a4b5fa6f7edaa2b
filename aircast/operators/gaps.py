"""Gap repair of short hourly series: linear interpolation, forward and backward fill.

A series is one key (a live response) ordered by a position column.  Every
measure is filled in one ``select`` so all of them share the same two sorts:
a running frame in ascending order finds the previous known value and one in
descending order finds the next.  Both frames are ``unboundedPreceding ..
currentRow``, which Spark evaluates incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IDX = "_i"


def _frames(keys: Sequence[str], order: str):
    fwd = Window.partitionBy(*keys).orderBy(F.col(order).asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fwd, bwd


def _known(col: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(F.col(_IDX).alias("i"), F.col(col).alias("x")))


def _prev(col: str, fwd) -> Column:
    return F.last(_known(col), ignorenulls=True).over(fwd)


def _next(col: str, bwd) -> Column:
    return F.last(_known(col), ignorenulls=True).over(bwd)


def _with_index(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(_IDX, F.row_number().over(w))


def _interpolated(col: str, p: Column, n: Column) -> Column:
    step = F.try_divide(n["x"] - p["x"], (n["i"] - p["i"]).cast("double"))
    return F.coalesce(F.col(col), p["x"] + step * (F.col(_IDX) - p["i"]), p["x"])


def interpolate_linear(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Fill interior NULLs linearly by row position; trailing NULLs take the last value.

    Leading NULLs and all-NULL series stay NULL.  Known values never change.
    """
    fwd, bwd = _frames(keys, order)
    indexed = _with_index(df, keys, order)
    staged = indexed.select(*df.columns, _IDX,
                            *[_prev(c, fwd).alias(f"_p_{c}") for c in cols],
                            *[_next(c, bwd).alias(f"_n_{c}") for c in cols])
    return staged.select(*[
        _interpolated(c, F.col(f"_p_{c}"), F.col(f"_n_{c}")).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Each NULL takes the nearest earlier non-NULL value of its series."""
    fwd, _ = _frames(keys, order)
    return df.select(*[F.last(F.col(c), ignorenulls=True).over(fwd).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def backward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Each NULL takes the nearest later non-NULL value of its series."""
    _, bwd = _frames(keys, order)
    return df.select(*[F.last(F.col(c), ignorenulls=True).over(bwd).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def fill_gaps(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Interpolate, then forward fill, then backward fill, in one pass.

    After interpolation only leading NULLs remain; a forward fill leaves them
    and a backward fill gives them the first known value, so the three steps
    reduce to ``coalesce(x, interpolated, previous, next)``.
    """
    fwd, bwd = _frames(keys, order)
    indexed = _with_index(df, keys, order)
    staged = indexed.select(*df.columns, _IDX,
                            *[_prev(c, fwd).alias(f"_p_{c}") for c in cols],
                            *[_next(c, bwd).alias(f"_n_{c}") for c in cols])
    return staged.select(*[
        F.coalesce(_interpolated(c, F.col(f"_p_{c}"), F.col(f"_n_{c}")), F.col(f"_n_{c}.x")).alias(c)
        if c in cols else F.col(c)
        for c in df.columns])
