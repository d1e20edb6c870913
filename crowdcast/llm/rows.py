"""Helpers for operators over tables of any shape."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    Columns of an earlier ``select`` give no such promise: the optimizer may
    copy their expressions into every place that uses them.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The array of the first value, the first two merged, the first three merged, and so on.

    Works in blocks of about the square root of the array's size, as adding to an
    array copies it.
    """

    def scan(items: Column) -> Column:
        return let(items, lambda v: F.aggregate(F.slice(v, F.lit(2), F.size(v)), F.slice(v, 1, 1),
                                                lambda a, x: F.concat(a, F.array(merge(F.element_at(a, -1), x)))))

    def join(blocks: Column) -> Column:
        ends = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(ends, lambda e: F.flatten(F.transform(
            blocks, lambda b, i: F.when(i == 0, b).otherwise(F.transform(b, lambda x: merge(F.get(e, i - 1), x))))))

    def scan_all(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        return let(F.transform(F.sequence(F.lit(1), F.size(v), size), lambda at: scan(F.slice(v, at, size))), join)

    return let(values, lambda v: F.when(F.size(v) > 0, scan_all(v)).otherwise(v))
