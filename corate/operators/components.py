"""Connected components, and those of users linked through commonly rated items.

Links are rewired until every component is a star around its smallest member.
Two steps alternate: each node hands its larger neighbours to the smallest node
it knows, then its smaller ones.  The number of rounds grows with the logarithm
of the longest chain, so there is no limit on it.  Both steps are partially
aggregated minima and joins that can be split, so a node with very many links
is never gathered; links are checkpointed every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.ratings import LATEST_RATINGS_SQL
from corate.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links(a, b)``: the smallest node it is linked to.

    Links have no direction and may repeat or lead from a node to itself.  Those
    with a null end are ignored.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    stars, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), None
    stars = checkpointed(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.where("a > m")).distinct()
        stars = checkpointed(stars)
        least = stars.groupBy("a").agg(F.min("b").alias("b"))
        rest = stars.join(least.withColumnRenamed("b", "m"), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = checkpointed(rest.union(least).distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return nodes.distinct().join(stars.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def user_components(ratings: DataFrame) -> DataFrame:
    """``user_id, component``: the smallest user id of each user's component."""
    rated = ratings.select("user_id", "item_id")
    first = rated.groupBy("item_id").agg(F.min("user_id").alias("b"))
    links = checkpointed(rated.join(first, "item_id").select(F.col("user_id").alias("a"), "b"))
    return connected_components(links).withColumnRenamed("node", "user_id")


# Reference SQL (DuckDB) over the table rating_messages: a recursive walk
# from every user through shared items, keeping the smallest user reached.
USER_COMPONENTS_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT user_id, item_id FROM ({LATEST_RATINGS_SQL}) lr),
walk(user_id, component) AS (
  SELECT DISTINCT user_id, user_id FROM r
  UNION
  SELECT r2.user_id, w.component
  FROM walk w JOIN r r1 ON w.user_id = r1.user_id JOIN r r2 ON r1.item_id = r2.item_id
)
SELECT user_id, min(component) AS component FROM walk GROUP BY user_id
"""
