"""Draws the documents that most resemble a target set of texts.

Runs of one to three words are hashed into buckets, once for all documents and
once for the target texts. A bucket that is more frequent in the target than in
the documents has a positive gain, and a document weighs as much as the gains of
all its runs. Noise fixed by each document's id is added to the weight before the
highest are drawn: that makes the draw a random one without replacement, in
which a document's chance grows with its weight, and the same at each run.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from corate.llm.texts import table
from corate.operators.graph import counted_positions
from corate.session import checkpointed

#: What parts words: every ASCII character but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Words in the longest run.
LONGEST_RUN = 3
#: Documents with fewer words are never drawn, and of the others this percentage is.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Long texts are split into words, and runs hashed, so many characters or runs at a time.
PIECE = 1 << 18


def bucket_type(buckets: int) -> np.dtype:
    """The smallest integer type that holds a bucket's number."""
    return np.min_scalar_type(buckets - 1)


def pieces(text: str, gap: re.Pattern, size: int = PIECE) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that end between words."""
    at = 0
    while at < len(text):
        end = gap.search(text, at + size)
        yield text[at : end.start() if end else len(text)]
        at = end.end() if end else len(text)


class RunHasher:
    """Finds the buckets of a text's runs of words."""

    def __init__(self, buckets: int = BUCKETS, piece: int = PIECE):
        self.buckets, self.piece, self.gap = buckets, piece, re.compile(GAP)
        self.split = pre_tokenizers.Split(Regex(GAP), "removed")

    def __call__(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words and the buckets of all runs, repeats included."""
        lower = (text or "").encode("utf-8", "replace").lower().decode()
        parts = (" ".join([word for word, _ in self.split.pre_tokenize_str(p)]) for p in pieces(lower, self.gap, self.piece))
        words = " ".join(filter(None, parts)).encode()
        if not words:
            return 0, np.zeros(0, bucket_type(self.buckets))
        ends = np.append(np.flatnonzero(np.frombuffer(words, np.uint8) == 32), len(words))
        starts = np.append(0, ends[:-1] + 1)
        view = memoryview(words)
        runs = [self.hashed(view, starts[: len(starts) - more], ends[more:]) for more in range(min(LONGEST_RUN, len(starts)))]
        return len(starts), (np.concatenate(runs) % self.buckets).astype(bucket_type(self.buckets))

    def hashed(self, words: memoryview, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The CRC-32 of each run, given by the offsets of its first and last byte."""
        out = np.empty(len(starts), np.uint32)
        for at in range(0, len(starts), self.piece):
            part = slice(at, at + self.piece)
            out[part] = [zlib.crc32(words[i:j]) for i, j in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
        return out


def hashed_runs(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` with ``found``: ``n_words``, and ``runs``, the bucket of every run as packed integers."""

    @F.pandas_udf("n_words bigint, runs binary")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher(buckets)
        for batch in batches:
            yield pd.DataFrame([(n, runs.tobytes()) for n, runs in map(hasher, batch)], columns=["n_words", "runs"])

    return texts.withColumn("found", find("text")).drop("text")


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall in each bucket. Each task adds up its own first."""
    kind = bucket_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                counts += np.bincount(np.frombuffer(runs.as_buffer(), kind), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    summed = hashed.select("found.runs").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in summed.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    t_all, s_all, buckets = int(target.sum()), int(everything.sum()), len(target)
    gain = lambda t, s: floor(1000 * log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
    return np.array([gain(t, s) for t, s in zip(target.tolist(), everything.tolist(), strict=True)], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; drawn ones have a ``rank``, from 1.

    Both tables are read in their column ``text`` alone, whole, and ``docs`` also in
    ``doc_id``. A null or empty text has no words, weighs 0 and is never drawn; an
    empty ``target`` only makes all gains smaller. Repeated rows count and are drawn
    each. Equal scores go by ``doc_id``, null first.
    """
    hashed = checkpointed(hashed_runs(docs.select("doc_id", "text"), buckets))
    gains = bucket_gains(bucket_counts(hashed_runs(target.select("text"), buckets), buckets), bucket_counts(hashed, buckets))
    kind = bucket_type(buckets)

    @F.pandas_udf("n_features bigint, weight bigint")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [np.frombuffer(packed, kind) for packed in batch]
            yield pd.DataFrame({"n_features": [len(r) for r in runs], "weight": [gains[r].sum() for r in runs]}, dtype="int64")

    scored = hashed.select("doc_id", F.col("found.n_words").alias("n_words"), weigh("found.runs").alias("w")).select(
        "doc_id", "n_words", "w.n_features", "w.weight", (F.col("w.weight") + noise(F.col("doc_id"), seed)).alias("score")
    )
    scored = checkpointed(scored)
    placed, n = counted_positions(scored.where(F.col("n_words") >= least_words), [F.col("score").desc(), F.col("doc_id")], start=1)
    short = scored.where(F.col("n_words") < least_words).withColumn("_pos", F.lit(None).cast("bigint"))
    rank = F.when(F.col("_pos") <= percent * n // 100, F.col("_pos")).alias("rank")
    return placed.unionByName(short).select("doc_id", "n_features", "weight", "score", rank)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a twentieth of the documents, those most like the benchmark's texts preferred."""
    return draw_like(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
