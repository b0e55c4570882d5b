"""When ratings are sent: raters by day and month, and sessions.

Both go by the time a message was produced, not by its arrival, so late messages
count where they belong.  Input is a message log with ``seq``, ``value`` and
``produced_at``; invalid messages don't count, replayed ones count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.sources.messages import decoded_messages, rating_log_sql

SESSION_GAP_MINUTES = 30
_MINUTE = 60_000_000
_DAY = 24 * 60 * _MINUTE


def utc_day(instant: Column) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / _DAY).cast("int"))


def valid_messages(messages: DataFrame) -> DataFrame:
    decoded = decoded_messages(messages.select("seq", "value", "produced_at"))
    return decoded.where(F.col("reason").isNull()).select("user_id", "item_id", "seq", "produced_at")


def raters_by_period(messages: DataFrame) -> DataFrame:
    """``item_id, period, raters``: exact counts of users by day (``2026-01-05``), month (``2026-01``) and in ``all``.

    One pass gathers the days on which each user rated each item; these give that
    pair's months as well, so every period is then a plain count of pairs.
    """
    days = valid_messages(messages).select("item_id", "user_id", utc_day(F.col("produced_at")).cast("string").alias("day"))
    pairs = days.groupBy("item_id", "user_id").agg(F.collect_set("day").alias("days"))
    months = F.array_distinct(F.transform("days", lambda day: F.substring(day, 1, 7)))
    periods = pairs.select("item_id", F.explode(F.concat("days", months, F.array(F.lit("all")))).alias("period"))
    return periods.groupBy("item_id", "period").agg(F.count("*").alias("raters"))


def _joined(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Neighbouring stretches ``first`` to ``last`` joined where at most ``gap`` microseconds part them."""
    ordered = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("starts", F.coalesce(F.col("first") - reached > gap, F.lit(True)).cast("int"))
    numbered = marked.withColumn("no", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "no").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"))


def rating_sessions(messages: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``user_id, session_start, session_end, messages``: runs of messages no further apart than the gap.

    Each day of a user is cut into sessions first, then sessions that go on over
    midnight are joined.  So no task holds all the messages of a very active user,
    only the sessions of their days.
    """
    gap = gap_minutes * _MINUTE
    sent = valid_messages(messages).select("user_id", "seq", F.unix_micros("produced_at").alias("first")).distinct()
    sent = sent.select("user_id", F.floor(F.col("first") / _DAY).alias("day"), "first", F.col("first").alias("last"), F.lit(1).alias("messages"))
    sessions = _joined(_joined(sent, ["user_id", "day"], gap), ["user_id"], gap)
    return sessions.select(
        "user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "messages"
    )


# Reference SQL (DuckDB) over the table rating_messages.
_SENT_SQL = rating_log_sql(order="seq, produced_at")

RATERS_BY_PERIOD_SQL = f"""
WITH sent AS MATERIALIZED (SELECT item_id, user_id, CAST(CAST(produced_at AS DATE) AS VARCHAR) AS day FROM ({_SENT_SQL}) m)
SELECT item_id, period, count(DISTINCT user_id)::BIGINT AS raters
FROM (SELECT item_id, user_id, unnest([day, day[:7], 'all']) AS period FROM sent) p GROUP BY item_id, period
"""

RATING_SESSIONS_SQL = f"""
SELECT user_id, min(produced_at) AS session_start, max(produced_at) AS session_end, count(*)::BIGINT AS messages FROM (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY produced_at, seq) AS no FROM (
    SELECT *, CASE WHEN produced_at - lag(produced_at) OVER (PARTITION BY user_id ORDER BY produced_at, seq)
                        <= INTERVAL {SESSION_GAP_MINUTES} MINUTE THEN 0 ELSE 1 END AS starts
    FROM (SELECT DISTINCT user_id, seq, produced_at FROM ({_SENT_SQL}) m)))
GROUP BY user_id, no
"""
