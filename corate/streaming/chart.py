"""A chart of each day's most rated items, kept current while messages stream in.

Spark's streaming state remembers which users have rated which item on which day,
so each such triple is passed on once, however often and however late its messages
arrive.  Every trigger appends how many new raters each item has per day, and then
the new chart of the days it touched.  Nothing may be forgotten, as a message can be
late by any time: keep the state in RocksDB, as :func:`corate.session.build_session` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.operators.timeline import utc_day
from corate.sources.messages import decoded_messages, rating_log_sql

CHART_LENGTH = 10
CHART_SCHEMA = "day date, item_id string, raters bigint, rank int, version bigint"
_CHANGES_SCHEMA = "day date, item_id string, raters bigint, version bigint"


def first_ratings(messages: DataFrame) -> DataFrame:
    """``day, item_id, user_id`` once each, from a stream or table with ``value`` and ``produced_at``."""
    valid = decoded_messages(messages.select("value", "produced_at")).where(F.col("reason").isNull())
    return valid.select(utc_day(F.col("produced_at")).alias("day"), "item_id", "user_id").dropDuplicates()


def charted(raters: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """The ``length`` items of most ``raters`` of each day, ties by item id."""
    order = Window.partitionBy("day").orderBy(F.col("raters").desc(), "item_id")
    return raters.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)


def daily_chart(messages: DataFrame, path: str, checkpoint: str, length: int = CHART_LENGTH) -> None:
    """Drain a stream of messages with ``value`` and ``produced_at`` into the chart under ``path``.

    Read it with :func:`current_chart`.  A trigger that runs twice, as after a crash,
    writes the same changes under the same number, which then count once.  ``path``
    and ``checkpoint`` belong together: a new checkpoint needs a new path.
    """
    spark = messages.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        version = F.lit(batch_id).cast("bigint").alias("version")
        new = batch.groupBy("day", "item_id").agg(F.count("*").alias("raters")).select("*", version)
        new.write.mode("append").parquet(f"{path}/changes")
        changes = spark.read.schema(_CHANGES_SCHEMA).parquet(f"{path}/changes")
        touched = changes.where(F.col("version") == batch_id).select("day").distinct()
        totals = changes.join(touched, "day", "left_semi").distinct().groupBy("day", "item_id").agg(F.sum("raters").alias("raters"))
        charted(totals, length).select("day", "item_id", "raters", "rank", version).write.mode("append").parquet(f"{path}/charts")

    query = (
        first_ratings(messages).writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_chart(spark: SparkSession, path: str) -> DataFrame:
    """``day, item_id, raters, rank`` as of the last trigger that touched each day."""
    charts = spark.read.schema(CHART_SCHEMA).parquet(f"{path}/charts").distinct()
    last = charts.groupBy("day").agg(F.max("version").alias("version"))
    return charts.join(last, ["day", "version"]).select("day", "item_id", "raters", "rank")


# Reference SQL (DuckDB) over the table rating_messages.
DAILY_CHART_SQL = f"""
SELECT day, item_id, raters, rank FROM (
  SELECT CAST(produced_at AS DATE) AS day, item_id, count(DISTINCT user_id)::BIGINT AS raters,
         row_number() OVER (PARTITION BY day ORDER BY raters DESC, item_id)::INT AS rank
  FROM ({rating_log_sql(order="produced_at")}) log GROUP BY day, item_id
) WHERE rank <= {CHART_LENGTH}
"""
