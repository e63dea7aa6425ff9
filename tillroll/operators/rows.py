"""Row selection that evaluates costly column expressions only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, keep: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``df`` for which ``keep(row)`` is true.

    ``df.filter(cond)`` on a column computed in a projection lets Catalyst
    push the filter below that projection, substituting the column's whole
    expression into the condition, so the expression runs twice per row:
    once in the filter and once in the projection.  For cleaning and JSON
    parsing that doubles the cost, and the inlined condition can grow past
    the size the JIT compiles.  Wrapping each row in a one-element array,
    filtering the array and exploding it keeps the single evaluation.
    ``keep`` receives the row as a struct column.
    """
    packed = F.filter(F.array(F.struct(*[F.col(c) for c in df.columns])), keep)
    return df.select(F.inline(packed))
