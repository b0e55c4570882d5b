"""Column expressions for rating agreement and neighbor lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The top of the rating scale; agreement on one item is this less the
# absolute difference of the two scores.
MAX_RATING = 10

# How many neighbors each user keeps.
TOP_K = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_agreement(a: Column | str, b: Column | str, max_rating: int = MAX_RATING) -> Column:
    """``max_rating - |a - b|`` as an int; negative when scores differ by more than the scale."""
    return (F.lit(max_rating) - F.abs(_col(a) - _col(b))).cast("int")


def ordered_neighbors(rank: Column | str, neighbor_id: Column | str, relevance: Column | str) -> Column:
    """Aggregate: the group's neighbors as ``array<struct<id, relevance>>`` in rank order.

    ``collect_list`` order is not defined, so the list is sorted by rank
    before the rank is dropped.
    """
    collected = F.array_sort(
        F.collect_list(
            F.struct(
                _col(rank).alias("rank"),
                _col(neighbor_id).alias("id"),
                _col(relevance).cast("bigint").alias("relevance"),
            )
        )
    )
    return F.transform(collected, lambda e: F.struct(e["id"].alias("id"), e["relevance"].alias("relevance")))


def neighbors_json(neighbors: Column | str) -> Column:
    """Compact JSON text of a neighbor list, ``[]`` for an empty or null list."""
    return F.coalesce(F.to_json(_col(neighbors)), F.lit("[]"))
