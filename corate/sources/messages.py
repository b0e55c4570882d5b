"""The rating message log and the rating log decoded from it.

The message log has one row per received message: ``value`` (the JSON text,
possibly null) and ``seq`` (arrival order; a larger ``seq`` arrived later).
The rating log has one row per valid message: ``user_id``, ``item_id``,
``score_text`` and ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.messages import decoded_fields, message_parts


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message log stored as Parquet at ``path``: ``value`` and ``seq``.

    Decoding JSON is the costly step per message.  A log stored in fewer
    splits than the cluster has cores (one small file, one row group) is
    spread round-robin first so every core decodes; a large log already
    scans in many splits and is left as it is.
    """
    return spread(spark.read.parquet(path).select("value", "seq"))


def spread(messages: DataFrame) -> DataFrame:
    """``messages`` split round-robin over all cores when it has fewer partitions than cores.

    JSON decoding is CPU-bound; a few large partitions would leave cores
    idle.  Inputs with enough partitions are returned unchanged, so large
    logs pay no extra shuffle.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Each message with ``user_id, item_id, score_text`` and a ``reason`` (null when valid).

    The JSON parse runs once per message: the fields are taken out through a
    generator, which later filters on ``reason`` cannot be pushed below (a
    pushed filter would repeat the parse).
    """
    cols = list(messages.columns)
    parsed = messages.select(*cols, *message_parts("value"))
    return parsed.select(*cols, F.inline(F.array(decoded_fields())))


def split_rating_log(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rating log, invalid messages)``.

    The invalid part keeps ``seq``, the ``value`` as received and a
    ``reason``: ``'malformed'`` or ``'missing_field'``.
    """
    decoded = decoded_messages(messages)
    log = decoded.where(F.col("reason").isNull()).select("user_id", "item_id", "score_text", "seq")
    bad = decoded.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return log, bad


def _raise_on_invalid(decoded: DataFrame) -> DataFrame:
    """Fail the job at the first invalid message, naming its seq and reason."""
    failing = F.raise_error(
        F.concat(F.lit("invalid rating message at seq "), F.col("seq").cast("string"),
                 F.lit(": "), F.col("reason"))
    )
    return decoded.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failing.cast("boolean"))
    )


def rating_log(messages: DataFrame, on_invalid: str = "raise") -> DataFrame:
    """The rating log: ``user_id, item_id, score_text, seq`` for every valid message.

    ``on_invalid='raise'`` (the default) fails the job on the first invalid
    message; ``'drop'`` leaves invalid messages out.  Use
    :func:`split_rating_log` to get them back separately.  Repeated rows stay
    repeated; resolution to the latest message happens later.
    """
    decoded = decoded_messages(messages)
    if on_invalid == "raise":
        decoded = _raise_on_invalid(decoded)
    elif on_invalid == "drop":
        decoded = decoded.where(F.col("reason").isNull())
    else:
        raise ValueError(f"on_invalid must be 'raise' or 'drop', not {on_invalid!r}")
    return decoded.select("user_id", "item_id", "score_text", "seq")


# Reference SQL (DuckDB) for the rating log over the table rating_messages.
_IS_OBJECT_SQL = "coalesce(try(json_valid(value)), false) AND coalesce(try(json_type(value)), '') = 'OBJECT'"
_COMPLETE_SQL = " AND ".join(
    f"try(json_extract_string(value, '$.{field}')) IS NOT NULL" for field in ("id", "cid", "score")
)


def rating_log_sql(table: str = "rating_messages", order: str = "seq") -> str:
    """The valid messages of ``table``, with its columns ``order``."""
    return f"""
SELECT json_extract_string(value, '$.id') AS user_id,
       json_extract_string(value, '$.cid') AS item_id,
       json_extract_string(value, '$.score') AS score_text,
       {order}
FROM (SELECT value, {order} FROM {table} WHERE {_IS_OBJECT_SQL}) m
WHERE {_COMPLETE_SQL}
"""


RATING_LOG_SQL = rating_log_sql()

# The least seq that at least half of all distinct ones do not exceed.
MIDDLE_SEQ_SQL = """
SELECT min(seq) FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS place, count(*) OVER () AS n
                      FROM (SELECT DISTINCT seq FROM rating_messages) d) WHERE 2 * place >= n
"""

# Reference SQL (DuckDB) for the invalid messages and their reasons.
QUARANTINE_SQL = f"""
SELECT DISTINCT seq, value,
       CASE WHEN {_IS_OBJECT_SQL} THEN 'missing_field' ELSE 'malformed' END AS reason
FROM rating_messages
WHERE NOT ({_IS_OBJECT_SQL} AND {_COMPLETE_SQL})
"""
