"""Dealing a large feed out over enough tasks.

Adaptive execution merges the parts of a shuffle until they reach a number of compressed
bytes. Account-days compress to a few bytes each, so such a part unfolds to many
gigabytes in the sorts and aggregations that follow. Work on a large feed is
therefore dealt out by its number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
#: Feeds with fewer rows are left to adaptive execution, which is faster for them.
LARGE = 5_000_000


def parts_for(feed: DataFrame) -> int | None:
    """Into how many parts to deal work on the rows of `feed`; None if it isn't large.

    Counting the rows of a Parquet table reads only the ends of its files. There are at least as many parts
    as the session has shuffle partitions, since Spark would deal fewer ones anew at the next join.
    """
    rows = feed.count()
    if rows < LARGE:
        return None
    return max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """`df` dealt by `keys` into `parts` parts, or as it is without a number."""
    return df.repartition(parts, *keys) if parts else df
