"""Value mapping helpers: right-closed bucketing, recoding and money parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding the value; NULL outside.

    (MLlib's Bucketizer uses left-closed bins, hence this expression.)
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    v = _col(c)
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > low) & (v <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def recode(c, mapping: dict) -> Column:
    """Map values through ``mapping``; unmapped values and NULL become NULL."""
    v = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(v == key, F.lit(value)) if expr is None else expr.when(v == key, F.lit(value))
    return expr


def to_decimal(c, precision: int = 10, scale: int = 2) -> Column:
    """Numeric text or numbers to a decimal; anything that does not parse becomes NULL."""
    return _col(c).cast("string").try_cast(f"decimal({precision},{scale})")
