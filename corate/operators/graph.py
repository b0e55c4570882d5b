"""The rating graph: users and items as vertices, ratings as edges.

Vertex ids are dense: users get ``0 .. N-1`` in byte order of their ids, id
``N`` is left unused, and items get ``N+1 .. N+M`` in byte order.  A user
and an item with the same text are different vertices.

A graph given from outside is a pair of DataFrames: vertices ``(vid,
name)`` and edges ``(src, dst, score)``.  Edges may repeat, and endpoints
missing from the vertex list take a default name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.operators.ratings import LATEST_RATINGS_SQL
from corate.session import checkpointed

# Name given to an edge endpoint that the vertex list does not name.
DEFAULT_VERTEX_NAME = "defaultUser"

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def ordered_positions(rows: DataFrame, order: list, start: int = 0, parts: int | None = None) -> DataFrame:
    """``rows`` with ``_pos``: their 0-based position in ``order``, plus ``start``."""
    return counted_positions(rows, order, start, parts)[0]


def counted_positions(
    rows: DataFrame, order: list, start: int = 0, parts: int | None = None
) -> tuple[DataFrame, int]:
    """``(rows with _pos, row count)``: positions in ``order`` from ``start``.

    No global window: the rows are range-partitioned on the order and
    sorted within partitions, each row takes its position inside its
    partition, and the partition sizes (one number per partition) give the
    offsets.  The range-partitioned rows are checkpointed first, because
    range bounds come from a sample and must not change between the count
    and the numbering.  ``order`` must be a total order on ``rows``.
    """
    spark = rows.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = rows.columns
    ranged = (
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(*cols, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    )
    ranged = checkpointed(ranged)
    sizes = dict((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets = []
    total = start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return ranged.select(*cols, F.lit(None).cast("bigint").alias("_pos")).limit(0), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return ranged.select(*cols, (offset + within).alias("_pos")), total - start


def dense_ids(keys: DataFrame, col: str, start: int = 0, parts: int | None = None) -> DataFrame:
    """``col, vid``: the distinct values of ``col`` numbered densely from ``start`` in byte order."""
    numbered = ordered_positions(keys.select(col).distinct(), [F.col(col)], start, parts)
    return numbered.withColumnRenamed("_pos", "vid")


def user_vertex_ids(ratings: DataFrame) -> DataFrame:
    """``user_id, vid``: users numbered ``0 .. N-1`` in byte order."""
    return dense_ids(ratings, "user_id", 0)


def item_vertex_ids(ratings: DataFrame, users: int | None = None) -> DataFrame:
    """``item_id, vid``: items numbered ``N+1 .. N+M`` in byte order; ``N`` stays unused."""
    if users is None:
        users = ratings.select("user_id").distinct().count()
    return dense_ids(ratings, "item_id", users + 1)


def graph_vertices(user_ids: DataFrame, item_ids: DataFrame) -> DataFrame:
    """``vid, kind, name``: every user and every item once, tagged by kind."""
    users = user_ids.select("vid", F.lit("user").alias("kind"), F.col("user_id").alias("name"))
    items = item_ids.select("vid", F.lit("item").alias("kind"), F.col("item_id").alias("name"))
    return users.unionByName(items)


def encoded_edges(ratings: DataFrame, user_ids: DataFrame, item_ids: DataFrame) -> DataFrame:
    """``src, dst, score``: each rating with its user's and its item's vertex id."""
    return (
        ratings.join(user_ids.withColumnRenamed("vid", "src"), "user_id")
        .join(item_ids.withColumnRenamed("vid", "dst"), "item_id")
        .select("src", "dst", "score")
    )


def _endpoints(edges: DataFrame) -> DataFrame:
    """Every endpoint occurrence: ``vid, as_src, as_dst`` (one of them 1)."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("vid"), F.lit(1).alias("as_src"), F.lit(0).alias("as_dst")),
                F.struct(F.col("dst").alias("vid"), F.lit(0).alias("as_src"), F.lit(1).alias("as_dst")),
            )
        ).alias("e")
    ).select("e.*")


def listed_vertices(vertices: DataFrame) -> DataFrame:
    """``vid, name`` once per vid; repeated rows of a vertex are copies."""
    return vertices.groupBy("vid").agg(F.min("name").alias("name"))


def property_graph(vertices: DataFrame, edges: DataFrame, default_name: str = DEFAULT_VERTEX_NAME) -> tuple[DataFrame, DataFrame]:
    """``(vertex set, edges)`` of the graph.

    The vertex set has every listed vid once, plus every edge endpoint that
    is not listed, named ``default_name``.  The edges are kept as given,
    repeated and parallel edges included.
    """
    listed = listed_vertices(vertices)
    ends = _endpoints(edges).select("vid").distinct()
    unnamed = ends.join(listed, "vid", "left_anti").select("vid", F.lit(default_name).alias("name"))
    return listed.unionByName(unnamed), edges


def missing_endpoints(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vid, as_src, as_dst`` for endpoints the vertex list does not name.

    The counts are edge rows (repeats count); the per-vid sums are partially
    aggregated before the shuffle, so a hub vertex does not load one task.
    """
    counts = _endpoints(edges).groupBy("vid").agg(
        F.sum("as_src").cast("bigint").alias("as_src"), F.sum("as_dst").cast("bigint").alias("as_dst")
    )
    listed = vertices.select("vid").distinct()
    return counts.join(listed, "vid", "left_anti")


def triplets(vertex_set: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst, score, src_name, dst_name`` for every edge row.

    ``vertex_set`` must have one row per vid (as :func:`property_graph`
    gives), so the joins keep the edge count.
    """
    src = vertex_set.select(F.col("vid").alias("src"), F.col("name").alias("src_name"))
    dst = vertex_set.select(F.col("vid").alias("dst"), F.col("name").alias("dst_name"))
    return edges.join(src, "src").join(dst, "dst").select("src", "dst", "score", "src_name", "dst_name")


def aggregate_messages(
    vertex_set: DataFrame,
    edges: DataFrame,
    messages: dict[str, Column],
    to: str = "src",
    merge=F.sum,
    default_name: str = DEFAULT_VERTEX_NAME,
) -> DataFrame:
    """Send one message per edge to its ``to`` endpoint and merge them per vertex.

    ``messages`` maps output names to message columns over the edge; each is
    merged with ``merge`` (an aggregate function, summing by default).  The
    result has ``vid, name`` and one column per message, for the vertices
    that receive at least one message.  Merging is partially done before the
    shuffle, like any aggregate.
    """
    merged = edges.groupBy(F.col(to).alias("vid")).agg(
        *[merge(c).alias(name) for name, c in messages.items()]
    )
    named = merged.join(vertex_set.select("vid", "name"), "vid", "left")
    return named.select(
        "vid", F.coalesce("name", F.lit(default_name)).alias("name"), *list(messages)
    )


# Reference SQL (DuckDB) over rating_messages, vertex_names and score_edges.
USER_VERTEX_IDS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS vid
FROM (SELECT DISTINCT user_id FROM ({LATEST_RATINGS_SQL}) r) u
"""

ITEM_VERTEX_IDS_SQL = f"""
SELECT item_id,
       CAST((SELECT count(DISTINCT user_id) FROM ({LATEST_RATINGS_SQL}) r0)
            + row_number() OVER (ORDER BY item_id) AS BIGINT) AS vid
FROM (SELECT DISTINCT item_id FROM ({LATEST_RATINGS_SQL}) r) i
"""

GRAPH_VERTICES_SQL = f"""
SELECT vid, 'user' AS kind, user_id AS name FROM ({USER_VERTEX_IDS_SQL}) u
UNION ALL
SELECT vid, 'item' AS kind, item_id AS name FROM ({ITEM_VERTEX_IDS_SQL}) i
"""

ENCODED_EDGES_SQL = f"""
SELECT u.vid AS src, i.vid AS dst, r.score
FROM ({LATEST_RATINGS_SQL}) r
JOIN ({USER_VERTEX_IDS_SQL}) u USING (user_id)
JOIN ({ITEM_VERTEX_IDS_SQL}) i USING (item_id)
"""

USER_ACTIVITY_BY_MESSAGES_SQL = f"""
SELECT u.vid, u.user_id AS name, count(*)::BIGINT AS activity
FROM ({LATEST_RATINGS_SQL}) r JOIN ({USER_VERTEX_IDS_SQL}) u USING (user_id)
GROUP BY u.vid, u.user_id
"""

_VERTEX_SET_SQL = f"""
SELECT vid, min(name) AS name FROM vertex_names GROUP BY vid
UNION ALL
SELECT vid, '{DEFAULT_VERTEX_NAME}' AS name FROM (
  SELECT src AS vid FROM score_edges UNION SELECT dst FROM score_edges
) e WHERE vid NOT IN (SELECT vid FROM vertex_names)
"""

PROPERTY_GRAPH_SQL = _VERTEX_SET_SQL

TRIPLETS_SQL = f"""
SELECT e.src, e.dst, e.score, s.name AS src_name, d.name AS dst_name
FROM score_edges e
JOIN ({_VERTEX_SET_SQL}) s ON e.src = s.vid
JOIN ({_VERTEX_SET_SQL}) d ON e.dst = d.vid
"""

AGGREGATE_MESSAGES_SQL = f"""
SELECT e.src AS vid, coalesce(any_value(v.name), '{DEFAULT_VERTEX_NAME}') AS name,
       count(*)::BIGINT AS edges, sum(e.score)::BIGINT AS score_sum
FROM score_edges e LEFT JOIN ({_VERTEX_SET_SQL}) v ON e.src = v.vid
GROUP BY e.src
"""

MISSING_ENDPOINTS_SQL = """
SELECT vid, sum(s)::BIGINT AS as_src, sum(d)::BIGINT AS as_dst FROM (
  SELECT src AS vid, 1 AS s, 0 AS d FROM score_edges
  UNION ALL SELECT dst, 0, 1 FROM score_edges
) e WHERE vid NOT IN (SELECT vid FROM vertex_names)
GROUP BY vid
"""
