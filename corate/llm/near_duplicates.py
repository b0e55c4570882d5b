"""A similarity join of documents on the Jaccard index of their word n-grams.

Texts with equal n-gram sets are joined into one class first. MinHash values are
then compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance. What is left
is verified on the full n-gram sets.

Pairs are never written out. Documents that share a band of MinHash values meet
in tiles, squares of two blocks of documents, which grow in number and not in
size with a group; a tile returns the number of links of each document and
enough links to connect those it has found to be connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import WHITE_SPACE, small, table
from corate.operators.components import connected_components
from corate.session import checkpointed

WORDS = 5
THRESHOLD = 0.8
#: MinHash values of a document, and how many in a row form a band. At the threshold 3 pairs in
#: 10 million share no band, and fewer above it.
HASHES = 64
BAND = 3
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
#: MinHash values compared before each look at that probability.
LOOK = 16
#: Texts whose n-grams are worked out together.
TEXTS = 64
#: Documents on either side of a tile.
BLOCK = 256

FACTORS = np.random.default_rng(1).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for every word n-gram of all texts, small letters, and where each text's begin.

    A text shorter than an n-gram is one n-gram; an empty one has none.
    """
    texts = pc.utf8_trim(pc.utf8_lower(texts.fill_null("")), WHITE_SPACE)
    split = pc.split_pattern_regex(texts, f"[{WHITE_SPACE}]+")
    coded = split.flatten().dictionary_encode()
    codes = mixed(pd.util.hash_array(np.asarray(coded.dictionary.to_pandas(), dtype=object), categorize=False))
    values, ends = codes[coded.indices.to_numpy()], split.offsets.to_numpy()
    ends = ends - ends[0]
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    padded, total = np.concatenate([values, np.zeros(words, np.uint64)]), np.zeros(len(values), np.uint64)
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(values))
    for i in range(words):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, padded[i : i + len(values)], np.uint64(i))
    first = np.zeros(len(values), bool)
    first[ends[:-1][np.diff(ends) > 0]] = True
    keep = (left >= words) | first
    keep &= ~np.repeat(empty, np.diff(ends))
    starts = np.concatenate([[0], np.cumsum(keep)])[ends]
    return mixed(total[keep]), starts


def least_agreements(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest agreements with which a pair goes on.

    With a uniform prior, P(similarity >= t | m of n agree) is the probability
    that a binomial of n + 1 trials with success t gives at most m.
    """
    least = {}
    for n in range(LOOK, HASHES + 1, LOOK):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, size (distinct n-grams), digest of the n-gram set, and MinHash values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            grams, starts = shingles(batch.column(1))
            sizes, digests = [], []
            for a, b in zip(starts, starts[1:]):
                own = np.unique(grams[a:b])
                sizes.append(len(own))
                digests.append(own.sum(dtype=np.uint64).tobytes() + mixed(own * FACTORS[0]).sum(dtype=np.uint64).tobytes())
            full = np.flatnonzero(np.diff(starts))
            low = np.zeros((batch.num_rows, HASHES), np.uint32)
            for k in range(HASHES if len(full) else 0):
                low[full, k] = np.minimum.reduceat(((grams * FACTORS[k]) >> np.uint64(32)).astype(np.uint32), starts[:-1][full])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array([x.tobytes() for x in low], pa.binary())], names=["doc_id", "size", "digest", "low"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, "doc_id bigint, size bigint, digest binary, low binary")


def likely(a: np.ndarray, b: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of rows of ``a`` and ``b`` that may reach the threshold."""
    agree = sum((a[:, k, None] == b[None, :, k]).astype(np.int16) for k in range(LOOK))
    i, j = np.nonzero(agree >= least[LOOK])
    agree = agree[i, j]
    for n in range(2 * LOOK, HASHES + 1, LOOK):
        agree = agree + (a[i, n - LOOK : n] == b[j, n - LOOK : n]).sum(1)
        on = agree >= least[n]
        i, j, agree = i[on], j[on], agree[on]
    return i, j


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many numbers each set of ``a`` shares with each set of ``b``, exactly."""
    numbers, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in [*a, *b]])
    shared, total = np.bincount(column) > 1, np.zeros((len(a), len(b)), np.float32)
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    for start in range(0, int(shared.sum()), 8192):
        here = (column >= start) & (column < start + 8192)
        ones = np.zeros((len(a) + len(b), 8192), np.float32)
        ones[row[here], column[here] - start] = 1
        total += ones[: len(a)] @ ones[len(a) :].T
    return total


def spanning(i: np.ndarray, j: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Those of the links (i, j) among ``n`` nodes that first connect two parts."""
    parent, links = list(range(n)), []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in zip(i.tolist(), j.tolist()):
        if (x := top(a)) != (y := top(b)):
            parent[x] = y
            links.append((a, b))
    return links


def tiled(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows``, each sent to the tiles of its group: every two blocks of a group share one tile.

    Adds ``row_block`` and ``column_block``, and ``block`` for the row's own. A
    group of one row meets nobody and is left out.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1").withColumn("_blocks", F.ceil(F.col("_n") / BLOCK).cast("int"))
    dealt = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
    pairs = F.explode(F.transform(F.expr("sequence(0, _blocks - 1)"), lambda o: F.struct(F.least("block", o).alias("r"), F.greatest("block", o).alias("c"))))
    return dealt.withColumn("_pair", pairs).select(*rows.columns, "block", F.col("_pair.r").alias("row_block"), F.col("_pair.c").alias("column_block"))


def each_tile(rows: DataFrame, group: list[str], compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Applies ``compare`` to every tile. Tiles are read from sorted partitions, as most of them are tiny."""
    tile = [*group, "row_block", "column_block"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = np.zeros(len(batch), bool)
            for column in tile:
                new[1:] |= batch[column].to_numpy()[1:] != batch[column].to_numpy()[:-1]
            edges = [0, *np.flatnonzero(new)]
            done = [compare(batch.iloc[a:b]) for a, b in zip(edges, edges[1:])]
            rest = batch.iloc[edges[-1] :]
            if done:
                yield pd.concat(done)
        if rest is not None and len(rest):
            yield compare(rest)

    return rows.repartition(*tile).sortWithinPartitions(*tile).mapInPandas(compared, schema)


def matrix(low: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(low), np.uint32).reshape(-1, HASHES)


def candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all documents that may be similar; checked by MinHash values only."""
    least = least_agreements(threshold, TOLERANCE)
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda k: F.struct(k.alias("band"), F.substring("low", k * (4 * BAND) + 1, F.lit(4 * BAND)).alias("key")))
    tiles = tiled(classes.select("doc_id", F.explode(bands).alias("b")).select("doc_id", "b.band", "b.key"), ["band", "key"])

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        rows, columns = (tile[tile.block == tile[side].iloc[0]] for side in ("row_block", "column_block"))
        i, j = likely(matrix(rows.low), matrix(columns.low), least)
        ids = np.concatenate([rows.doc_id, columns.doc_id])
        names, place = np.unique(ids, return_inverse=True)
        links = spanning(place[i], place[len(rows) + j], len(names))
        return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    return each_tile(tiles.join(classes.select("doc_id", "low"), "doc_id"), ["band", "key"], compare, "a bigint, b bigint")


def verified(docs: DataFrame, classes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Each document's exact number of links in each tile, and links that connect the linked: a, b, links."""
    least = least_agreements(threshold, TOLERANCE)

    @F.pandas_udf("binary")
    def gram_set(texts: pd.Series) -> pd.Series:
        sets = []
        for i in range(0, len(texts), TEXTS):
            grams, starts = shingles(pa.array(texts.iloc[i : i + TEXTS], pa.string()))
            sets += [np.unique(grams[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
        return pd.Series(sets)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("doc_id")
        rows, columns = (tile[tile.block == tile[side].iloc[0]] for side in ("row_block", "column_block"))
        i, j = likely(matrix(rows.low), matrix(columns.low), least)
        if tile.row_block.iloc[0] == tile.column_block.iloc[0]:
            i, j = i[i < j], j[i < j]
        if not len(i):
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        sets = [[np.frombuffer(x, np.uint64) for x in side.grams] for side in (rows, columns)]
        some_i, at_i = np.unique(i, return_inverse=True)
        some_j, at_j = np.unique(j, return_inverse=True)
        both = overlaps([sets[0][k] for k in some_i], [sets[1][k] for k in some_j])[at_i, at_j]
        n = rows["size"].to_numpy()[i] + columns["size"].to_numpy()[j] - both
        i, j = i[both >= threshold * n], j[both >= threshold * n]
        a, b = rows.doc_id.to_numpy(), columns.doc_id.to_numpy()
        names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        ends = np.concatenate([place[i], place[len(a) + j]])
        counts = np.bincount(ends, minlength=len(names))
        found = [(names[x], names[y], 0) for x, y in spanning(place[i], place[len(a) + j], len(names))]
        return pd.DataFrame(found + [(names[k], names[k], counts[k]) for k in np.flatnonzero(counts)], columns=["a", "b", "links"], dtype="int64")

    tiles = tiled(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), ["group"])
    members = small(groups.select(F.col("node").alias("doc_id")))
    grams = docs.join(members, "doc_id").select("doc_id", gram_set("text").alias("grams"))
    full = grams.join(classes.select("doc_id", "size", "low"), "doc_id")
    return each_tile(tiles.join(full, "doc_id"), ["group"], compare, "a bigint, b bigint, links bigint")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's class of similar texts: doc_id, class_id, links, copies.

    Two documents are linked if the Jaccard index of their sets of five-word
    sequences is at least ``threshold``; a class holds all that are linked
    directly or through others, and is named by its smallest id. ``links`` counts
    the different texts that a document is linked to, and ``copies`` the documents
    with its own n-grams. A text without words is linked to nothing. Rows without an id are left out, and rows repeated under one id
    count once. An empty table gives no rows.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    known = checkpointed(sketches(docs).groupBy("doc_id").agg(F.max(F.struct("size", "digest", "low")).alias("s")).select("doc_id", "s.*"))
    worded = known.where("size > 0")
    classes = checkpointed(worded.groupBy("size", "digest", "low").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    maybe = connected_components(checkpointed(candidates(classes, threshold)))
    found = checkpointed(verified(docs, classes, checkpointed(maybe), threshold))
    joined = connected_components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    links = found.where("links > 0").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("linked_texts"))
    named = classes.select("size", "digest", F.col("doc_id").alias("first_id"), "copies").join(joined, "first_id", "left").join(links, "first_id", "left")
    named = named.select("size", "digest", "copies", F.coalesce("component", "first_id").alias("class_id"), F.coalesce("linked_texts", F.lit(0)).alias("links"))
    return known.join(named, ["size", "digest"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), F.coalesce("copies", F.lit(1)).alias("copies")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that of the smallest id, all columns as they were."""
    dropped = checkpointed(near_duplicates(docs).where("doc_id <> class_id").select("doc_id"))
    return docs.join(small(dropped), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of similar texts among all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))
