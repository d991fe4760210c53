"""Splitting the rows of very large groups, so that a join by group does not fill one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_OF_SHARE = 10_000
_PART_OF_ALL = 10_000


def large_groups(groups: DataFrame, rows: str = "rows", rows_of_share: int = ROWS_OF_SHARE) -> DataFrame:
    """The rows of ``groups`` that need several shares, and their number as ``shares``.

    ``groups`` has one row per group, with its number of rows. A group is large if it takes more than
    one share and holds over one in 10,000 of all rows. So there are fewer than 10,000 large groups,
    however many groups there are, and the result may be broadcast.
    """
    every = F.broadcast(groups.agg(F.sum(rows).alias("_every")))
    large = groups.crossJoin(every).where((F.col(rows) > rows_of_share) & (F.col(rows) * _PART_OF_ALL > F.col("_every")))
    return large.withColumn("shares", F.ceil(F.col(rows) / rows_of_share).cast("int")).drop("_every")
