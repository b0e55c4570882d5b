"""Removal of passages that repeat across documents, by hashing lines and their sentences.

Every line with enough words is a unit. So that a passage is also found where
it begins or ends within a line, lines are cut into sentences too: a sentence
with enough words is a unit, and a shorter one is with as many neighbours before
or after it as it takes. Units that are equal but for case and white space form
a group, of which the earliest stays: the one with the smallest document id, and
in a document the first. Where the others follow each other closely enough to
make a long passage, they are removed, and the offsets they had in the original
text are kept. A single sentence or short line that many texts have in common
stays everywhere.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.texts import table
from corate.session import checkpointed

#: Shorter units are common phrases, and stay.
LEAST_WORDS = 6
#: Characters in the shortest passage that is removed, about 25 words. A copied passage of 50 words
#: that begins and ends within sentences still has this many in whole ones.
LEAST_LENGTH = 150
#: Characters between two units of one passage at most: the line breaks between paragraphs.
BREAK = 2
#: A unit that makes up more than one part in this many of all units is joined by broadcast; there are fewer such units.
HOT_SHARE = 1000
UNIT = re.compile(r"[^\n.!?]*(?:[.!?](?![\s]|$)[^\n.!?]*)*[.!?]*")


def runs(sizes: list[int], least_words: int) -> set[tuple[int, int]]:
    """The shortest runs with enough words that begin or end with each sentence: its first one, and the one after it.

    ``sizes`` are the numbers of words in the sentences, none of them 0.
    """
    before, found = [0, *accumulate(sizes)], set()
    for i, size in enumerate(sizes):
        if size >= least_words:
            found.add((i, i + 1))
            continue
        if before[i] + least_words <= before[-1]:
            found.add((i, bisect_left(before, before[i] + least_words)))
        if before[i + 1] >= least_words:
            found.add((bisect_right(before, before[i + 1] - least_words) - 1, i + 1))
    return found


def lines(text: str, sentences: list[tuple[int, int, list[str]]]) -> Iterator[tuple[int, int]]:
    """The first sentence of every line, and the one after its last."""
    first = 0
    for i in range(1, len(sentences) + 1):
        if i == len(sentences) or "\n" in text[sentences[i - 1][1] : sentences[i][0]]:
            yield first, i
            first = i


def units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, start, end and a 128-bit digest (high, low) of every unit with enough words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            rows, digests = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sentences = [(*m.span(), words) for m in UNIT.finditer(text) if (words := m.group().lower().split())]
                bare = [" ".join(words) for _, _, words in sentences]
                sizes = [len(words) for _, _, words in sentences]
                whole = {(i, after) for i, after in lines(text, sentences) if sum(sizes[i:after]) >= least_words}
                for i, after in whole | runs(sizes, least_words):
                    rows.append((doc_id, sentences[i][0], sentences[after - 1][1]))
                    digests.append(xxhash.xxh3_128_digest(" ".join(bare[i:after])))
            ids = np.array(rows, np.int64).reshape(-1, 3)
            digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*ids.T, *digest.T)], names=["doc_id", "start", "end", "high", "low"])

    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    return docs.mapInArrow(cut, "doc_id bigint, start bigint, end bigint, high bigint, low bigint")


def later_units(found: DataFrame) -> DataFrame:
    """The units that an earlier one equals, and ``first``, that one's place."""
    groups = found.groupBy("high", "low").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"))
    groups = checkpointed(groups.where("n > 1"))
    hot = F.col("n") > found.count() / HOT_SHARE
    common = F.broadcast(groups.where(hot))
    rest = found.join(common, ["high", "low"], "left_anti").join(groups.where(~hot), ["high", "low"])
    # A unit that overlaps the first of its group stays, or text that repeats itself would lose part of that first one.
    return found.join(common, ["high", "low"]).unionByName(rest).where(F.struct("doc_id", "start") >= F.struct("first.doc_id", "first.end"))


def repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every span to remove, and the one that stays for it: doc_id, start, end, kept_doc_id, kept_start.

    Offsets are code points of the original text, and spans don't overlap. Of a
    unit that begins within another, the span is the rest, and ``kept_start`` is
    where the whole unit stays. Spans that follow each other make one passage,
    which has at least ``least_length`` characters. Null and empty texts have no
    spans, rows without an id are left out, and rows repeated under one id are
    one document. An empty table gives no rows. Only ``doc_id`` and ``text`` are
    read.
    """
    in_text = Window.partitionBy("doc_id").orderBy("start", F.desc("end"))
    covered = F.coalesce(F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = later_units(checkpointed(units(docs, least_words))).withColumn("covered", covered).where("end > covered")
    spans = spans.withColumn("start", F.greatest("start", "covered")).withColumn("passage", F.sum((F.col("start") > F.col("covered") + BREAK).cast("int")).over(in_text))
    passage = Window.partitionBy("doc_id", "passage")
    spans = spans.withColumn("length", F.max("end").over(passage) - F.min("start").over(passage)).where(F.col("length") >= least_length)
    return spans.select("doc_id", "start", "end", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.start").alias("kept_start"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the spans cut out of ``text``, and ``removed``, their (start, end) in the original."""

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        cut = []
        for text, gone in zip(texts, removed, strict=True):
            at, kept = 0, []
            for span in gone if text is not None and gone is not None else ():
                kept.append(text[at : span["start"]])
                at = span["end"]
            cut.append(text if text is None else "".join(kept) + text[at:])
        return pd.Series(cut)

    removed = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    return docs.drop("removed").join(removed, "doc_id", "left").withColumn("text", rest("text", "removed")).select(*(c for c in docs.columns if c != "removed"), "removed")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All repeated passages of the documents."""
    return repeated_spans(table(spark, tables_dir, "documents"))
