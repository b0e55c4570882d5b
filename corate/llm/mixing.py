"""Mixing sources to target weights.

The words of each source are packed, document after document, into blocks of a
fixed length. The mix is a list of slots, dealt into shards: a multinomial draw
says how many of a shard's slots each source fills, and a pseudorandom
permutation of the source's blocks says which block fills which slot. A source
that gives more slots than it has blocks starts another pass, with another
permutation, so that no block comes twice before every other one has come.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.texts import WORD, table
from corate.session import checkpointed

BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 16
#: No source is used more often than this.
MOST_PASSES = 3
WEIGHTS = (1, 2, 3)


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float

    @property
    def blocks(self) -> int:
        return math.ceil(self.size / BLOCK_WORDS)

    @property
    def slots(self) -> int:
        """Blocks that come nearest to the target; one source's blocks are all of about one length."""
        return round(self.target * self.blocks / self.size) if self.size else 0


def target_sizes(sizes: list[int], weights: list[float], passes: float = MOST_PASSES) -> list[float]:
    """Shares of the total size by weight, none above ``passes`` times its own size.

    What a source can't take is shared among the others by weight, until all fit.
    """
    targets, open_ = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    left = float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > passes * sizes[i]}
        for i in full or open_:
            targets[i] = float(passes * sizes[i]) if full else share * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shard_counts(slots: list[int], shard: int = SHARD_BLOCKS, seed: int = 0) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws whose sums over all shards are ``slots``."""
    rng, left, rows = np.random.default_rng(seed), np.array(slots, dtype=np.int64), []
    while left.sum():
        need, row = min(shard, int(left.sum())), np.zeros(len(left), dtype=np.int64)
        while need:  # a source that runs out leaves slots for another draw
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            row, left, need = row + drawn, left - drawn, need - int(drawn.sum())
        rows.append(row)
    return np.array(rows, dtype=np.int64).reshape(-1, len(slots))


def permuted(slot: np.ndarray, blocks: np.ndarray, source: np.ndarray) -> np.ndarray:
    """The block for each slot of a source: a keyed permutation of its blocks for each pass.

    Four Feistel rounds permute the least square of a power of two that holds
    all blocks; a number that is no block is permuted again until it is one.
    """
    done, key = slot // blocks, source.astype(np.uint64) * np.uint64(1_000_003)
    half = np.ceil(np.log2(np.maximum(blocks, 2)) / 2).astype(np.uint64)
    mask, x = (np.uint64(1) << half) - np.uint64(1), (slot % blocks).astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        left, right, m = x[todo] >> half[todo], x[todo] & mask[todo], mask[todo]
        for r in range(4):
            mixed = (right + key[todo] + done[todo].astype(np.uint64) * np.uint64(97) + np.uint64(r + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        x[todo] = left << half[todo] | right
        todo = todo[x[todo] >= blocks[todo].astype(np.uint64)]
    return x.astype(np.int64)


def packed(docs: DataFrame) -> DataFrame:
    """``start``: each document's first word in the sequence of its source's words.

    Documents are dealt to parts by a hash of their id. A word count before each
    part and one within it give the position, so no source is ordered whole.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, math.isqrt(docs.count()))))
    docs = docs.withColumn("part", part)
    parts = docs.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part")) - F.col("part_size")
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return docs.join(parts.select("source_no", "part", before.alias("before")), ["source_no", "part"]).withColumn("start", F.col("before") + within).drop("part", "before")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces of documents that fill the mix.

    The first table has doc_id, source_no, size, source_size and target; the
    second shard, slot, pass, doc_id, first_word and n_words. Sources take
    ``weights`` in turn, by name in code-point order, a null source last; their
    number is taken to be small, as the targets are worked out in one place. A
    null or blank text has no words and fills no slot. ``doc_id`` names a
    document; rows without one, or repeated under one, count as they are.
    """
    spark = docs.sparkSession
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = checkpointed(docs.select("doc_id", "source", n_words.alias("size")))
    found = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    targets = target_sizes([found[s] for s in names], [weights[i % len(weights)] for i in range(len(names))])
    sources = [Source(s, found[s], t) for s, t in zip(names, targets, strict=True)]
    known = spark.createDataFrame(
        [(i, s.name, s.size, s.target, s.blocks) for i, s in enumerate(sources)], "source_no int, name string, source_size bigint, target double, blocks bigint"
    )
    sized = checkpointed(sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"))

    counts = shard_counts([s.slots for s in sources], seed=seed)
    before = np.cumsum(counts, axis=0) - counts
    runs = [(int(h), int(i), int(before[h, i]), int(counts[h, i]), sources[i].blocks) for h, i in zip(*np.nonzero(counts), strict=True)]
    runs = spark.createDataFrame(runs, "shard int, source_no int, first bigint, n bigint, blocks bigint")

    @F.pandas_udf("bigint")
    def block_of(slot: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        return pd.Series(permuted(slot.to_numpy(), blocks.to_numpy(), source_no.to_numpy() + seed))

    slots = (
        runs.repartition("shard", "source_no").select("shard", "source_no", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
        .select("shard", "source_no", "slot", F.expr("slot div blocks").alias("pass"), block_of("slot", "blocks", "source_no").alias("block"))
    )
    end, edge = F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS
    first = F.greatest(edge, "start")
    pieces = (
        packed(sized.select("doc_id", "source_no", "size")).where("size > 0")
        .select("*", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
        .select("source_no", "block", "doc_id", (first - F.col("start")).alias("first_word"), (F.least(edge + BLOCK_WORDS, end) - first).alias("n_words"))
    )
    # The few runs become many slots, which the planner can't foresee: without the hint it would broadcast them.
    filled = slots.hint("merge").join(pieces, ["source_no", "block"]).select("shard", "slot", "pass", "doc_id", "first_word", "n_words")
    return sized.drop("blocks"), filled


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each pass over a document, with the words taken in it.

    All columns of ``docs`` stay; ``text`` holds the words taken, in their order
    and with the white space that followed them, and ``n_chars``, where there is
    such a column, is counted anew. A document that gives no words goes.
    """
    _, pieces = mix(docs)
    taken = F.array_sort(F.collect_list(F.struct("first_word", "n_words")))
    taken = pieces.groupBy("doc_id", "pass").agg(taken.alias("_taken"), F.sum("n_words").alias("_n"))
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}\s*"), F.lit(0))
    cut = F.array_join(F.transform("_taken", lambda t: F.array_join(F.slice("_words", t["first_word"] + 1, t["n_words"]), "")), "")
    text = F.when(F.col("_n") == F.size("_words"), F.col("text")).otherwise(cut)
    rows = docs.join(taken, "doc_id").withColumn("_words", words).withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def mixed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each: doc_id, size, source_size, target, taken."""
    sized, pieces = mix(table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
