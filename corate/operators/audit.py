"""Checks on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.sources.messages import RATING_LOG_SQL, decoded_messages


def replayed_messages(messages: DataFrame) -> DataFrame:
    """``seq, copies, identical`` for every ``seq`` that occurs in two or more rows.

    ``identical`` is true when all copies agree in ``value`` and
    ``produced_at`` (nulls equal to nulls).  A first pass counts rows per
    ``seq`` with only the key shuffled; only the repeated seqs' rows, a small
    part of the log, are compared in full.
    """
    repeated = (
        messages.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = messages.join(repeated.select("seq"), "seq", "left_semi")
    variants = rows.select("seq", "value", "produced_at").distinct().groupBy("seq").agg(
        F.count(F.lit(1)).alias("_variants")
    )
    return repeated.join(variants, "seq").select(
        "seq", "copies", (F.col("_variants") == 1).alias("identical")
    )


def changed_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """The keys that were added, lost or given other content between two states of a table.

    ``key`` is unique in both and never null; every other column is content.
    """
    content = [c for c in before.columns if c not in key]
    side = lambda df, name: df.select(*key, F.struct(F.lit(True).alias("present"), *content).alias(name))
    both = side(before, "_before").join(side(after, "_after"), key, "full")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(*key)


def late_overwrites(messages: DataFrame) -> DataFrame:
    """Current ratings that a late message decided: it arrived last, but a newer one had been sent.

    ``messages`` has ``seq``, ``value`` and ``produced_at``; invalid ones don't
    count. Of messages sent at the same time the last to arrive is the newest.
    Both are found in one partially aggregated shuffle on user and item.
    """
    valid = decoded_messages(messages.select("seq", "value", "produced_at")).where(F.col("reason").isNull())
    found = valid.groupBy("user_id", "item_id").agg(
        F.max(F.struct("seq", "produced_at", "score_text")).alias("current"),
        F.max(F.struct("produced_at", "seq", "score_text")).alias("newest"),
    )
    return found.where(F.col("newest.produced_at") > F.col("current.produced_at")).select(
        "user_id", "item_id",
        F.col("current.score_text").alias("current_text"), F.col("newest.score_text").alias("newest_text"),
        F.col("current.produced_at").alias("current_produced_at"), F.col("newest.produced_at").alias("newest_produced_at"),
    )


# Reference SQL (DuckDB) over the table rating_messages.
LATE_OVERWRITES_SQL = f"""
SELECT * FROM (
  SELECT user_id, item_id,
         first(score_text ORDER BY seq DESC) AS current_text,
         first(score_text ORDER BY produced_at DESC, seq DESC) AS newest_text,
         first(produced_at ORDER BY seq DESC) AS current_produced_at, max(produced_at) AS newest_produced_at
  FROM ({RATING_LOG_SQL}) log JOIN (SELECT DISTINCT seq, produced_at AT TIME ZONE 'UTC' AS produced_at FROM rating_messages) sent USING (seq)
  GROUP BY user_id, item_id)
WHERE newest_produced_at > current_produced_at
"""

REPLAYED_MESSAGES_SQL = """
SELECT seq, count(*)::BIGINT AS copies, count(DISTINCT {'value': value, 'produced_at': produced_at}) = 1 AS identical
FROM rating_messages GROUP BY seq HAVING count(*) > 1
"""
