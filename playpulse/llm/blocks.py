"""Comparing the members of a group with each other, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def block_pairs(members: DataFrame, group: str, block: int = BLOCK) -> DataFrame:
    """`members` (group, id, size, ...) dealt out so that any two of a group meet exactly once.

    `size` is the group's number of members. Rows that share (group, left, right) belong together, about
    two blocks of them however large the group is. `side` is the row's own block: where left
    and right differ, only rows of different sides are to be compared.
    """
    blocks = F.ceil(F.col("size") / block)
    own = members.withColumns({"side": F.pmod(F.xxhash64("id"), blocks).cast("int"), "_other": F.sequence(F.lit(0), blocks - 1)})
    spread = own.withColumn("_other", F.explode("_other")).withColumn("_other", F.col("_other").cast("int"))
    return spread.withColumns({"left": F.least("side", "_other"), "right": F.greatest("side", "_other")}).drop("_other")


def meeting(left: int, right: int, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two sets to compare; for a block with itself, both are all rows."""
    everyone = np.arange(len(side))
    return (everyone, everyone) if left == right else (np.flatnonzero(side == left), np.flatnonzero(side == right))
