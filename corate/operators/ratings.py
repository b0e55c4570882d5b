"""Ratings: the current score of each user and item, and what derives from it.

``ratings`` DataFrames have the columns ``user_id string, item_id string,
score int`` with one row per (user, item).  Ids are exact text: white space,
case and Unicode spelling all matter, and a user and an item with the same
text are unrelated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scores import score_sql, score_value
from corate.sources.messages import RATING_LOG_SQL

RAISE = "raise"
DROP = "drop"


def _check_on_invalid(on_invalid: str) -> None:
    if on_invalid not in (RAISE, DROP):
        raise ValueError(f"on_invalid must be {RAISE!r} or {DROP!r}, not {on_invalid!r}")


def resolve_scores(current: DataFrame, text_col: str, on_invalid: str) -> DataFrame:
    """Add ``score`` converted from ``text_col``; fail or drop where it is invalid."""
    _check_on_invalid(on_invalid)
    scored = current.withColumn("score", score_value(text_col))
    if on_invalid == DROP:
        return scored.where(F.col("score").isNotNull())
    failing = F.raise_error(
        F.concat(F.lit("invalid current score text: "), F.to_json(F.struct(F.col(text_col))))
    )
    return scored.where(F.when(F.col("score").isNotNull(), F.lit(True)).otherwise(failing.cast("boolean")))


def score_log(log: DataFrame) -> DataFrame:
    """Each rating log row with its converted ``score`` (null marks invalid text)."""
    return log.select("user_id", "item_id", "seq", "score_text", score_value("score_text").alias("score"))


def latest_texts(log: DataFrame) -> DataFrame:
    """The winning (largest ``seq``) ``score_text`` and ``seq`` per (user, item).

    Rows with equal key and ``seq`` are replays of one message, so the winner
    is well defined.  This is one partially aggregated shuffle on the key.
    """
    return log.groupBy("user_id", "item_id").agg(
        F.max_by("score_text", "seq").alias("score_text"), F.max("seq").alias("seq")
    )


def latest_ratings(log: DataFrame, on_invalid: str = RAISE) -> DataFrame:
    """The current rating per (user, item): the latest message wins, then its text is converted.

    Text that was later overwritten does no harm; a winning text that is
    invalid fails the job (``on_invalid='raise'``) or drops the pair
    (``'drop'``).
    """
    return resolve_scores(latest_texts(log), "score_text", on_invalid).select("user_id", "item_id", "score")


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """One row per user: ``ratings`` as ``array<struct<item_id, score>>`` in byte order of item id."""
    return ratings.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "score"))).alias("ratings")
    )


def flatten_ratings(by_user: DataFrame) -> DataFrame:
    """Unnest per-user rating lists back into one row per user and item."""
    return by_user.select("user_id", F.inline("ratings"))


def user_ratings(ratings: DataFrame, user_id: str) -> DataFrame:
    """One user's ``(item_id, score)`` pairs; the filter reaches the scan where it can."""
    return ratings.where(F.col("user_id") == F.lit(user_id)).select("item_id", "score")


def distinct_items(ratings: DataFrame) -> DataFrame:
    """The items with at least one current rating."""
    return ratings.select("item_id").distinct()


def user_activity(ratings: DataFrame) -> DataFrame:
    """``user_id, activity``: the number of items each user rates (out-degree)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))


def item_rater_counts(ratings: DataFrame) -> DataFrame:
    """``item_id, raters``: the number of users rating each item (in-degree).

    An item with ``d`` raters adds ``d * (d - 1)`` ordered pairs to the
    similarity work, so this is the table to watch for pair growth.
    """
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))


# Reference SQL (DuckDB) over the table rating_messages.
SCORE_TO_INT_SQL = f"""
SELECT user_id, item_id, seq, score_text, {score_sql('score_text')} AS score
FROM ({RATING_LOG_SQL}) log
"""


def latest_ratings_sql(condition: str = "true") -> str:
    """The current ratings by the messages that meet ``condition`` alone."""
    return f"""
SELECT user_id, item_id, score FROM (
  SELECT user_id, item_id, {score_sql('arg_max(score_text, seq)')} AS score
  FROM ({RATING_LOG_SQL}) log WHERE {condition} GROUP BY user_id, item_id
) WHERE score IS NOT NULL
"""


LATEST_RATINGS_SQL = latest_ratings_sql()

USER_ACTIVITY_SQL = f"SELECT user_id, count(*)::BIGINT AS activity FROM ({LATEST_RATINGS_SQL}) r GROUP BY user_id"

ITEM_RATER_COUNTS_SQL = f"SELECT item_id, count(*)::BIGINT AS raters FROM ({LATEST_RATINGS_SQL}) r GROUP BY item_id"

DISTINCT_ITEMS_SQL = f"SELECT DISTINCT item_id FROM ({LATEST_RATINGS_SQL}) r"


def user_ratings_sql(user_id: str) -> str:
    return f"SELECT item_id, score FROM ({LATEST_RATINGS_SQL}) r WHERE user_id = '{user_id}'"

RATINGS_BY_USER_SQL = f"""
SELECT user_id, list({{'item_id': item_id, 'score': score}} ORDER BY item_id) AS ratings
FROM ({LATEST_RATINGS_SQL}) r GROUP BY user_id
"""
