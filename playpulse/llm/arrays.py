"""Array columns worked on in blocks, so that time stays near to linear in their length.

Spark's array functions copy an array to add an element to it and search it from
its start. With blocks, only short arrays are copied or searched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements of a block.
BLOCK = 128


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks(values: Column) -> Column:
    """The array cut into arrays of BLOCK elements; no blocks for an empty one."""
    cut = lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")), lambda b: F.slice(all_, b * BLOCK + 1, F.lit(BLOCK))
    )
    return once(values, lambda all_: F.when(F.size(all_) > 0, cut(all_)).otherwise(F.slice(F.array(all_), 1, 0)))


def before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each whole number in the array, those before it merged, starting from 0: running sums or maxima."""

    def scan(numbers: Column, start: Column) -> Column:
        empty = F.struct(start.alias("now"), F.array().cast("array<int>").alias("out"))
        grow = lambda done, x: F.struct(
            merge(done["now"], x).alias("now"), F.concat(done["out"], F.array(done["now"])).alias("out")
        )
        return F.aggregate(numbers, empty, grow)["out"]

    def joined(parts: Column) -> Column:
        starts = scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), merge)), F.lit(0))
        return F.flatten(F.transform(F.arrays_zip(parts.alias("part"), starts.alias("first")), lambda x: scan(x["part"], x["first"])))

    return once(blocks(values), joined)
