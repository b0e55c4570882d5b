"""Mines hard negatives: rows of other labels that score nearly as high as a positive.

Vectors are packed into trees of bounding boxes by sort-tile-recursive packing:
Spark cuts the table into slabs by one coordinate and the slabs into trees by the
next, and each tree goes on with the others. A box bounds the inner product of an
anchor with all vectors in it, coordinate by coordinate. The search opens the most
promising box first and leaves out those that lie outside the window of wanted
scores, or strictly below the worst result so far. Anchors visit a tree in blocks,
so a box is multiplied with all anchors that still need it at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.texts import table
from corate.session import checkpointed

#: Vectors in a lowest box, and boxes in one above it.
LEAF = 256
FANOUT = 8
#: Most vectors in a tree and most anchors that visit it at once; both bound a task's memory.
TREE_ROWS = 1 << 17
BLOCK_ANCHORS = 1 << 14
#: Anchors that search together.
TOGETHER = 256
#: Results for an anchor (positives), and for each positive (negatives).
POSITIVES = NEGATIVES = 5
#: A negative scores between these percentages of its positive.
WINDOW = (80, 100)
SCALE = 256
LOWEST, HIGHEST = -(1 << 53), 1 << 53
FOUND = "anchor_id bigint, window int, vec_id bigint, score bigint"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with components times ``scale``, rounded down; rows with a gap in them are left out."""
    usable = F.expr("vec_id is not null and label is not null and embedding is not null and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return rows.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector"),
    )


def packed_trees(vectors: DataFrame, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``vectors`` with ``tree``, its number: slabs by the first coordinate, cut by the second.

    There are enough trees to keep every core busy and none holds many more than
    ``tree_rows`` vectors. Equal vectors are parted by their id.
    """
    spark, n = vectors.sparkSession, vectors.count()
    trees = max(-(-n // tree_rows), min(spark.sparkContext.defaultParallelism, -(-n // LEAF)), 1)
    slabs = int(np.ceil(np.sqrt(trees)))
    first, second = (F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) for i in (0, 1))
    edges = vectors.select(first.alias("x")).approxQuantile("x", [i / slabs for i in range(1, slabs)], 0.01) if slabs > 1 and n else []
    slab = F.aggregate(F.lit(sorted(edges)).cast("array<double>"), F.lit(0), lambda s, e: s + (first > e).cast("int"))
    return checkpointed(vectors.repartitionByRange(trees, slab, second, "vec_id").select("*", F.spark_partition_id().alias("tree")))


class Tree:
    """Boxes around ``vectors``; those that are no leaf have boxes in them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.inside = [], [], []
        self.pack(np.arange(len(ids)), 0)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def pack(self, rows: np.ndarray, coordinate: int) -> int:
        """Adds the box of ``rows`` and those in it; returns its number."""
        box = len(self.low)
        self.low.append(self.vectors[rows].min(0))
        self.high.append(self.vectors[rows].max(0))
        self.inside.append(None)
        if len(rows) <= LEAF:
            self.inside[box] = rows[np.argsort(self.ids[rows])]
            return box
        rows = rows[np.argsort(self.vectors[rows, coordinate], kind="stable")]
        tiles = np.array_split(rows, min(FANOUT, -(-len(rows) // LEAF)))
        self.inside[box] = [self.pack(tile, (coordinate + 1) % self.vectors.shape[1]) for tile in tiles]
        return box

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``most`` best vectors for each anchor and window, ``low`` to ``high``."""
        scores, found = np.full((*low.shape, most), LOWEST), np.zeros((*low.shape, most), np.int64)
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        greatest, least = up @ self.high.T + down @ self.low.T, up @ self.low.T + down @ self.high.T

        def needed(box: int) -> np.ndarray:
            """The anchors for which the box may hold a result."""
            reach = (greatest[:, box, None] >= np.maximum(low, scores[:, :, -1])) & (least[:, box, None] <= high)
            return np.flatnonzero(reach.any(1))

        queue = [(0.0, 0)]
        while queue:
            box = heapq.heappop(queue)[1]
            who = needed(box)
            if not len(who):
                continue
            if isinstance(self.inside[box], list):
                for inner in self.inside[box]:
                    heapq.heappush(queue, (-greatest[who, inner].max(), inner))
                continue
            rows = self.inside[box]
            score = (anchors[who] @ self.vectors[rows].T).astype(np.int64)
            fits = (self.labels[rows] == labels[who, None]) == same_label
            fits &= self.ids[rows] != ids[who, None]
            # Rows are in the order of their ids, so their place breaks ties.
            place = np.arange(len(rows))[::-1]
            for w in range(low.shape[1]):
                key = np.where(fits & (score >= low[who, w, None]) & (score <= high[who, w, None]), score * LEAF + place, LOWEST * LEAF)
                key = np.partition(key, max(len(rows) - most, 0), 1)[:, -most:]
                both = np.hstack([scores[who, w], key // LEAF])
                names = np.hstack([found[who, w], self.ids[rows][len(rows) - 1 - np.where(key > LOWEST * LEAF, key % LEAF, 0)]])
                order = np.lexsort((names, -both))[:, :most]
                scores[who, w], found[who, w] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        return scores, found


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as a matrix; missing last components count as 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def best_in_trees(anchors: DataFrame, trees: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows in each tree for each anchor and each of its ``windows``."""
    spark = anchors.sparkSession
    numbers = [r.tree for r in trees.select("tree").distinct().collect()]
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    visits = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")).withColumn("tree", F.explode(F.lit(numbers).cast("array<int>")))
    visited = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(key: tuple, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["vec_id", "label"])
        if anchors.empty or rows.empty:
            return pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(1, anchors.vector.map(len).max(), rows.vector.map(len).max())
        tree = Tree(rows.vec_id.to_numpy(), rows.label.to_numpy(), stacked(rows.vector, width))
        results = []
        for at in range(0, len(anchors), TOGETHER):
            some = anchors.iloc[at : at + TOGETHER]
            windows = some.windows.map(len).max()
            low, high = np.full((len(some), windows), HIGHEST), np.full((len(some), windows), LOWEST)
            for i, own in enumerate(some.windows):
                low[i, : len(own)], high[i, : len(own)] = [w["low"] for w in own], [w["high"] for w in own]
            ids = some.anchor_id.to_numpy()
            scores, found = tree.search(ids, some.label.to_numpy(), stacked(some.vector, width), low, high, same_label, most)
            who, window, place = np.nonzero(scores > LOWEST)
            results.append(pd.DataFrame({"anchor_id": ids[who], "window": window, "vec_id": found[who, window, place], "score": scores[who, window, place]}))
        return pd.concat(results)

    return visits.groupBy("tree", "block").cogroup(visited.groupBy("tree", "block")).applyInPandas(search, FOUND)


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of all trees' results, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: str, window: tuple[int, int] = WINDOW, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; other columns aren't read. Anchors are
    the rows for which the SQL condition ``is_anchor`` holds. A row with a null in any
    of the three, or a component that is null or not finite, takes no part. Exact
    repeats count once. Ties go by ``vec_id``. An anchor without a positive, or a
    positive without a negative in its window, gives no rows; an empty table gives
    none. Scores are exact up to 2**53.
    """
    trees = packed_trees(whole_vectors(rows))
    anchors = trees.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.max(F.struct("label", "vector")).alias("own")).select("anchor_id", "own.*")
    anywhere = F.array(F.struct(F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    best = ranked(best_in_trees(anchors.withColumn("windows", anywhere), trees, True, positives), positives)
    best = checkpointed(best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = F.struct("window", F.ceil(window[0] * F.col("positive_score") / 100).alias("low"), F.floor(window[1] * F.col("positive_score") / 100).alias("high"))
    windows = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(limits)).alias("windows"))
    found = ranked(best_in_trees(anchors.join(windows, "anchor_id"), trees, False, negatives), negatives)
    return found.join(best, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh label is moved on by one, as if mislabelled."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, tables_dir, "embeddings").withColumn("label", moved), "vec_id % 100 = 0")
