"""User similarity over co-rated items.

relevance(u, v) is the sum, over the items both u and v rate, of
``max_rating - |score_u - score_v|``: symmetric, not normalised and not
clamped, so it can be zero or negative.  A user's neighbors are the ``k``
other users of highest relevance, ties broken by neighbor id in binary
string order.

The neighbors of many users come from :mod:`corate.operators.pairs`, which
neither stores nor shuffles a row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.similarity import MAX_RATING, TOP_K, neighbors_json, ordered_neighbors, rating_agreement
from corate.operators.graph import ordered_positions
from corate.operators.pairs import DEFAULT_HOT_RATERS, DEFAULT_SPLIT_RATINGS, numbered_ratings, pair_relevance
from corate.operators.ratings import LATEST_RATINGS_SQL


def corated_subgraph(ratings: DataFrame, target: str) -> DataFrame:
    """The ratings of the items ``target`` rates, the target's own included."""
    items = ratings.where(F.col("user_id") == F.lit(target)).select("item_id")
    return ratings.join(items, "item_id", "left_semi").select("user_id", "item_id", "score")


def corating_pairs(ratings: DataFrame, target: str) -> DataFrame:
    """Each rating of an item ``target`` rates, with the target's score for it as ``target_score``."""
    mine = ratings.where(F.col("user_id") == F.lit(target)).select(
        "item_id", F.col("score").alias("target_score")
    )
    return ratings.join(mine, "item_id").select("user_id", "item_id", "score", "target_score")


def target_agreement(ratings: DataFrame, target: str, max_rating: int = MAX_RATING) -> DataFrame:
    """``user_id, item_id, agreement`` for every other user on every item shared with ``target``."""
    pairs = corating_pairs(ratings, target).where(F.col("user_id") != F.lit(target))
    return pairs.select(
        "user_id", "item_id", rating_agreement("score", "target_score", max_rating).alias("agreement")
    )


def user_relevance(ratings: DataFrame, target: str, max_rating: int = MAX_RATING) -> DataFrame:
    """``user_id, relevance`` to ``target`` for every user sharing an item, the target included."""
    pairs = corating_pairs(ratings, target)
    return pairs.groupBy("user_id").agg(
        F.sum(rating_agreement("score", "target_score", max_rating).cast("bigint")).alias("relevance")
    )


def _rank_order(relevance: str, other: str) -> list[Column]:
    return [F.col(relevance).desc(), F.col(other).asc()]


def ranked_users(ratings: DataFrame, target: str, max_rating: int = MAX_RATING) -> DataFrame:
    """The target's candidates, itself included, with ``rank`` by relevance desc then id.

    The ranking is distributed: candidates are range-partitioned on the
    order and numbered with per-partition offsets, so no single task sorts
    all of a popular target's candidates.
    """
    rel = user_relevance(ratings, target, max_rating)
    ranked = ordered_positions(rel, _rank_order("relevance", "user_id"), start=1)
    return ranked.select("user_id", "relevance", F.col("_pos").cast("int").alias("rank"))


def similar_users(ratings: DataFrame, target: str, k: int = TOP_K, max_rating: int = MAX_RATING) -> DataFrame:
    """``neighbor_id, relevance, rank``: the ``k`` other users most similar to ``target``.

    The cut is a top-k (each partition keeps its best ``k``, then they are
    merged); only those ``k`` rows are ranked.
    """
    rel = (
        user_relevance(ratings, target, max_rating)
        .where(F.col("user_id") != F.lit(target))
        .select(F.col("user_id").alias("neighbor_id"), "relevance")
    )
    best = rel.orderBy(*_rank_order("relevance", "neighbor_id")).limit(k)
    w = Window.orderBy(*_rank_order("relevance", "neighbor_id"))
    return best.select("neighbor_id", "relevance", F.row_number().over(w).alias("rank"))


def default_blocks(ratings: DataFrame) -> int:
    """Three tasks for every core, so that none is long idle at the end."""
    return 3 * ratings.sparkSession.sparkContext.defaultParallelism


def all_pairs_relevance(
    ratings: DataFrame,
    max_rating: int = MAX_RATING,
    blocks: int | None = None,
    split_ratings: int = DEFAULT_SPLIT_RATINGS,
    hot_raters: int = DEFAULT_HOT_RATERS,
) -> DataFrame:
    """``user_id, neighbor_id, relevance`` for every ordered pair of distinct co-raters.

    The pairs are complete, and named, where they are made, so they are never shuffled.
    """
    numbered = numbered_ratings(ratings, hot_raters)
    return pair_relevance(numbered, blocks or default_blocks(ratings), max_rating, split_ratings=split_ratings)


def top_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """``user_id, neighbor_id, relevance, rank``: the first ``k`` neighbors of every user of ``pairs``."""
    order = Window.partitionBy("user_id").orderBy(*_rank_order("relevance", "neighbor_id"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_users_all(
    ratings: DataFrame,
    k: int = TOP_K,
    max_rating: int = MAX_RATING,
    blocks: int | None = None,
    split_ratings: int = DEFAULT_SPLIT_RATINGS,
    hot_raters: int = DEFAULT_HOT_RATERS,
) -> DataFrame:
    """``user_id, neighbor_id, relevance, rank``: every user's ``k`` most similar other users.

    Ties in relevance are broken by neighbor id ascending in binary order,
    and ``rank`` counts 1 to k without gaps.  Users who share no item with
    anyone get no rows.
    """
    numbered = numbered_ratings(ratings, hot_raters)
    pairs = pair_relevance(numbered, blocks or default_blocks(ratings), max_rating, k, split_ratings=split_ratings)
    return top_neighbors(pairs, k)


def similar_users_for_keys(
    ratings: DataFrame,
    targets: DataFrame,
    k: int = TOP_K,
    max_rating: int = MAX_RATING,
    blocks: int | None = None,
    split_ratings: int = DEFAULT_SPLIT_RATINGS,
    hot_raters: int = DEFAULT_HOT_RATERS,
) -> DataFrame:
    """Neighbors of many requested users in one job.

    ``targets`` has a ``user_id`` column.  Only pairs whose first user is a
    target are made, with all other users, so relevance counts all ratings.
    """
    numbered = numbered_ratings(ratings, hot_raters)
    pairs = pair_relevance(numbered, blocks or default_blocks(ratings), max_rating, k, targets, split_ratings)
    return top_neighbors(pairs, k)


def neighbors_nested(ratings: DataFrame, top: DataFrame) -> DataFrame:
    """``user_id, neighbors``: each rated user's ordered list, empty when it has no neighbor."""
    lists = top.groupBy("user_id").agg(ordered_neighbors("rank", "neighbor_id", "relevance").alias("neighbors"))
    users = ratings.select("user_id").distinct()
    empty = F.array().cast("array<struct<id:string,relevance:bigint>>")
    return users.join(lists, "user_id", "left").select("user_id", F.coalesce("neighbors", empty).alias("neighbors"))


def neighbors_json_lists(ratings: DataFrame, top: DataFrame) -> DataFrame:
    """``user_id, neighbors``: each rated user's ordered list as compact JSON, ``[]`` when empty."""
    nested = neighbors_nested(ratings, top)
    return nested.select("user_id", neighbors_json("neighbors").alias("neighbors"))


# Reference SQL (DuckDB) over the table rating_messages.

def all_pairs_sql(ratings_sql: str) -> str:
    return f"""
SELECT a.user_id, b.user_id AS neighbor_id,
       CAST(sum({MAX_RATING} - abs(a.score - b.score)) AS BIGINT) AS relevance
FROM ({ratings_sql}) a JOIN ({ratings_sql}) b
  ON a.item_id = b.item_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id
"""


def similar_users_all_sql(ratings_sql: str) -> str:
    return f"""
SELECT user_id, neighbor_id, relevance, rank FROM (
  SELECT user_id, neighbor_id, relevance,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY relevance DESC, neighbor_id) AS INT) AS rank
  FROM ({all_pairs_sql(ratings_sql)}) p
) WHERE rank <= {TOP_K}
"""


ALL_PAIRS_RELEVANCE_SQL = all_pairs_sql(LATEST_RATINGS_SQL)

SIMILAR_USERS_ALL_SQL = similar_users_all_sql(LATEST_RATINGS_SQL)

NEIGHBORS_JSON_SQL = f"""
SELECT u.user_id,
       coalesce(to_json(list({{'id': t.neighbor_id, 'relevance': t.relevance}} ORDER BY t.rank)
                        FILTER (WHERE t.neighbor_id IS NOT NULL))::VARCHAR, '[]') AS neighbors
FROM (SELECT DISTINCT user_id FROM ({LATEST_RATINGS_SQL}) r) u
LEFT JOIN ({SIMILAR_USERS_ALL_SQL}) t ON u.user_id = t.user_id
GROUP BY u.user_id
"""

SIMILAR_USERS_FOR_KEYS_SQL = f"""
SELECT * FROM ({SIMILAR_USERS_ALL_SQL}) s
WHERE user_id IN (SELECT row_key FROM lookup_keys WHERE row_key IS NOT NULL)
"""


def _target_pairs_sql(target: str) -> str:
    return f"""
SELECT r.user_id, r.item_id, r.score, t.score AS target_score
FROM ({LATEST_RATINGS_SQL}) r JOIN ({LATEST_RATINGS_SQL}) t
  ON r.item_id = t.item_id AND t.user_id = '{target}'
"""


def corated_subgraph_sql(target: str) -> str:
    return f"SELECT user_id, item_id, score FROM ({_target_pairs_sql(target)}) p"


def corating_pairs_sql(target: str) -> str:
    return _target_pairs_sql(target)


def rating_agreement_sql(target: str) -> str:
    return f"""
SELECT user_id, item_id, CAST({MAX_RATING} - abs(score - target_score) AS INT) AS agreement
FROM ({_target_pairs_sql(target)}) p WHERE user_id <> '{target}'
"""


def user_relevance_sql(target: str) -> str:
    return f"""
SELECT user_id, CAST(sum({MAX_RATING} - abs(score - target_score)) AS BIGINT) AS relevance
FROM ({_target_pairs_sql(target)}) p GROUP BY user_id
"""


def ranked_users_sql(target: str) -> str:
    return f"""
SELECT user_id, relevance,
       CAST(row_number() OVER (ORDER BY relevance DESC, user_id) AS INT) AS rank
FROM ({user_relevance_sql(target)}) r
"""


def similar_users_sql(target: str) -> str:
    return f"""
SELECT neighbor_id, relevance, rank FROM ({SIMILAR_USERS_ALL_SQL}) s WHERE user_id = '{target}'
"""

NEIGHBORS_NESTED_SQL = f"""
SELECT u.user_id,
       coalesce(list({{'id': t.neighbor_id, 'relevance': t.relevance}} ORDER BY t.rank)
                FILTER (WHERE t.neighbor_id IS NOT NULL), []) AS neighbors
FROM (SELECT DISTINCT user_id FROM ({LATEST_RATINGS_SQL}) r) u
LEFT JOIN ({SIMILAR_USERS_ALL_SQL}) t ON u.user_id = t.user_id
GROUP BY u.user_id
"""
