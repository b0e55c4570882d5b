"""The dense core of the ratings, in which everyone has enough in common to compare.

Users and items with too few ratings are taken out, which can leave others with
too few, and so on until nothing changes.  Each round counts with partial sums and
takes out the few that fall short, so no user or item is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.session import checkpointed

LEAST_RATINGS = 5


def rating_core(ratings: DataFrame, least: int = LEAST_RATINGS) -> DataFrame:
    """The ratings of the largest set in which every user and every item has ``least`` ratings or more."""
    left = checkpointed(ratings)
    n, before = left.count(), None
    while n != before:
        for key in ("user_id", "item_id"):
            few = left.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") < least).select(key)
            left = left.join(few, key, "left_anti")
        left = checkpointed(left.select(*ratings.columns))
        n, before = left.count(), n
    return left
