"""Rating messages as a broker topic holds them.

Offsets order the records of one partition only, and a user's messages may lie in
several.  So the order is that of the broker's clock; records appended at the same
time go by partition and then offset.  This position is a struct, compared field by
field, so partitions and offsets may be as large as they like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.scores import score_sql
from corate.sources.messages import rating_log_sql

POSITION_FIELDS = ("appended_at", "partition_id", "record_offset")
#: The type of ``seq`` in stores of a topic's messages.
POSITION = "struct<appended_at:timestamp,partition_id:bigint,record_offset:bigint>"
RECORD_SCHEMA = "partition_id bigint, record_offset bigint, appended_at timestamp, record_key string, value string"


def topic_position() -> Column:
    """Where a record stands in the order of the whole topic."""
    return F.struct(*POSITION_FIELDS)


def topic_messages(records: DataFrame) -> DataFrame:
    """Records as messages, ``value`` and ``seq``. A record read again has the same ``seq`` and changes nothing."""
    return records.select("value", topic_position().alias("seq"))


# Reference SQL (DuckDB) over the table topic_records.
_LATEST_SQL = f"""
SELECT user_id, item_id, arg_max(score_text, row(appended_at, partition_id, record_offset)) AS score_text
FROM ({rating_log_sql("topic_records", ", ".join(POSITION_FIELDS))}) log GROUP BY user_id, item_id
"""

TOPIC_LATEST_RATINGS_SQL = f"""
SELECT user_id, item_id, {score_sql('score_text')} AS score FROM ({_LATEST_SQL}) l WHERE score IS NOT NULL
"""

TOPIC_STORE_SQL = f"""
SELECT user_id AS row_key, 'score' AS family, item_id AS qualifier, score_text AS value FROM ({_LATEST_SQL}) l
"""
