"""Exact deduplication by distributed radix partitioning, most significant digit first.

Documents are split into groups by the leading bytes of their text, each group
by the bytes that follow, and so on, until a group holds one document or its
texts have ended. Texts that end together have had all their bytes compared,
so equality rests on the bytes alone. The byte length leads the first digit.

Only documents that still share a group are read again for the next digit, and
digits widen each time, so unique texts cost a few bytes of shuffle and copies
about their own size. Groups are never gathered: a digit is aggregated before
its shuffle, and members learn their group through a join that can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import small, table, without_white_space
from corate.session import checkpointed

FIRST_DIGIT = 64
WIDEST_DIGIT = 1 << 20


def exact_groups(docs: DataFrame, first_digit: int = FIRST_DIGIT) -> DataFrame:
    """Each document's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after all ASCII white space is deleted; a
    null text is an empty one. Of equal texts the one with the most code points
    stays, then the smallest id. Only ``doc_id`` and ``text`` are read, whatever
    other columns there are. Rows without an id are left out; rows repeated
    under one id are one document, the longest. An empty table gives no rows.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"), without_white_space(F.col("text")).cast("binary").alias("bare")
    )
    size = F.octet_length("bare").cast("bigint")
    documents = checkpointed(
        texts.select("doc_id", F.struct("n_chars", size.alias("size"), F.substring("bare", 1, first_digit).alias("digit"), F.sha2("bare", 256).alias("text_sha256")).alias("d"))
        .groupBy("doc_id").agg(F.max("d").alias("d")).select("doc_id", "d.*")
    )
    digits = documents.select("doc_id", "size", F.lit(0).cast("bigint").alias("group"), "digit")
    ended, offset, width = [], first_digit, first_digit * 64
    while True:
        key = ["group", "size", "digit"]
        shared = digits.groupBy(*key).agg(F.min("doc_id").alias("next"), F.max("doc_id").alias("last")).where("next < last").drop("last")
        members = checkpointed(digits.join(shared, key).select("doc_id", "size", F.col("next").alias("group")))
        ended.append(members.where(F.col("size") <= offset).select("doc_id", "group"))
        open_members = members.where(F.col("size") > offset)
        if open_members.isEmpty():
            break
        digits = texts.join(small(open_members), "doc_id").where(size == F.col("size")).select("doc_id", "size", "group", F.substring("bare", offset + 1, width).alias("digit"))
        offset, width = offset + width, min(width * 64, WIDEST_DIGIT)
    copies = reduce(DataFrame.union, ended).groupBy("doc_id").agg(F.min("group").alias("group"))
    copies = checkpointed(copies.join(documents.select("doc_id", "n_chars"), "doc_id"))
    first = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
    groups = copies.groupBy("group").agg(first.alias("keep_id"), F.count("*").alias("group_size"))
    known = copies.join(groups, "group").select("doc_id", "keep_id", "group_size")
    keep_id = F.coalesce("keep_id", "doc_id")
    return documents.join(known, "doc_id", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text another one keeps, all columns as they were."""
    dropped = checkpointed(exact_groups(docs).where(~F.col("kept")).select("doc_id"))
    return docs.join(small(dropped), "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_groups(table(spark, tables_dir, "documents"))


#: The same groups by a plain comparison of whole texts.
DOCUMENT_COPIES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER same AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       first_value(doc_id) OVER same = doc_id AS kept, sha256(bare) AS text_sha256
FROM bare
WINDOW same AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id)
"""
