"""What the text operators share: words, stable splits and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
#: Most narrow rows (a few numbers each) that are ever broadcast.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def without_white_space(text: Column) -> Column:
    """``text`` less its ASCII white space, null read as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def split_number(doc_id: Column, parts: int) -> Column:
    """A stable part, 0 to ``parts - 1``, from the CRC-32 of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows.

    ``df`` must be narrow and already stored, since it is counted. Larger
    tables come back as they are and are joined through a shuffle.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
