"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the Parquet tables ``rating_messages``, ``score_cells``,
``lookup_keys``, ``vertex_names`` and ``score_edges``.  Jobs read whole
tables; results grow with them.  Jobs that write tables put them in a fresh
folder under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.similarity import MAX_RATING, TOP_K
from corate.operators import approx, audit, components, core, graph, ratings, recommend, similarity, timeline
from corate.operators.ratings import DROP
from corate.plans import analyse as analyse_plan
from corate.plans import erasure
from corate.session import fresh_dir, stored
from corate.sources import cells as cellstore
from corate.sources import sinks
from corate.sources.messages import read_messages, rating_log, split_rating_log, spread
from corate.sources.topics import topic_messages

# The user the single-target jobs ask about.
TARGET_USER = "1"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, f"{tables_dir.rstrip('/')}/rating_messages.parquet")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating log of every valid message (invalid messages left out)."""
    return rating_log(_messages(spark, tables_dir), on_invalid=DROP)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings: latest message per (user, item), invalid winning text dropped."""
    return ratings.latest_ratings(_log(spark, tables_dir), on_invalid=DROP)


def _ratings_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings, stored, for jobs that read them in several plans."""
    return stored(_ratings(spark, tables_dir))


# Messages and ratings.


def parse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating log: user_id, item_id, score_text, seq for every valid message; repeated rows stay."""
    return _log(spark, tables_dir)


def quarantine_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages with ``seq, value, reason``, one row per seq."""
    _, bad = split_rating_log(_messages(spark, tables_dir))
    return bad.dropDuplicates(["seq"])


def score_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating log row with its integer score (null where the text is not a usable number)."""
    return ratings.score_log(_log(spark, tables_dir))


def latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating per (user, item): latest message wins, then its text is converted; invalid winners dropped."""
    return _ratings(spark, tables_dir)


def topic_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating per (user, item) by the records of a broker topic, in the order of its clock."""
    records = topic_messages(spread(_table(spark, tables_dir, "topic_records")))
    return ratings.latest_ratings(rating_log(records, on_invalid=DROP), on_invalid=DROP)


def ratings_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: its current (item_id, score) list in byte order of item id."""
    return ratings.ratings_by_user(_ratings(spark, tables_dir))


def flatten_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user lists unnested again; equals the current ratings row for row."""
    return ratings.flatten_ratings(ratings.ratings_by_user(_ratings(spark, tables_dir)))


def user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target user's current (item_id, score) pairs."""
    return ratings.user_ratings(_ratings(spark, tables_dir), TARGET_USER)


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items with at least one current valid rating."""
    return ratings.distinct_items(_ratings(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, activity: the number of items each user currently rates."""
    return ratings.user_activity(_ratings(spark, tables_dir))


def item_rater_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, raters: the number of users currently rating each item (the pair-growth driver)."""
    return ratings.item_rater_counts(_ratings(spark, tables_dir))


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, copies, identical for every seq that occurs more than once in the message log."""
    return audit.replayed_messages(_table(spark, tables_dir, "rating_messages"))


def late_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user and item whose current rating was sent before another one that had already arrived."""
    return audit.late_overwrites(_table(spark, tables_dir, "rating_messages"))


def raters_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users rated each item on each day, in each month and in all."""
    return timeline.raters_by_period(spread(_table(spark, tables_dir, "rating_messages")))


def rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user's bursts of messages began and ended, and how many messages they had."""
    return timeline.rating_sessions(spread(_table(spark, tables_dir, "rating_messages")))


def rating_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ratings among users and items that all have five or more of them."""
    return core.rating_core(_ratings(spark, tables_dir))


# Similarity.


def corated_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ratings of the items the target user rates, the target's own included."""
    return similarity.corated_subgraph(_ratings(spark, tables_dir), TARGET_USER)


def corating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating of an item the target rates, with the target's score for it."""
    return similarity.corating_pairs(_ratings(spark, tables_dir), TARGET_USER)


def rating_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per other user and shared item: max_rating minus the score difference with the target."""
    return similarity.target_agreement(_ratings(spark, tables_dir), TARGET_USER, MAX_RATING)


def user_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevance to the target of every user sharing an item with it, the target included."""
    return similarity.user_relevance(_ratings(spark, tables_dir), TARGET_USER)


def ranked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target's candidates, itself included, ranked by relevance then id."""
    return similarity.ranked_users(_ratings(spark, tables_dir), TARGET_USER)


def similar_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target's five most similar other users with their rank."""
    return similarity.similar_users(_ratings(spark, tables_dir), TARGET_USER, TOP_K)


def similar_users_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's five most similar other users: the flagship analysis."""
    return similarity.similar_users_all(_ratings(spark, tables_dir), TOP_K)


def all_pairs_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevance of every ordered pair of distinct users who share an item."""
    return similarity.all_pairs_relevance(_ratings(spark, tables_dir))


def neighbors_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated user's ordered neighbor list as an array of (id, relevance), empty when none."""
    r = _ratings_once(spark, tables_dir)
    return similarity.neighbors_nested(r, similarity.similar_users_all(r, TOP_K))


def neighbors_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated user's ordered neighbor list as compact JSON text, '[]' when none."""
    r = _ratings_once(spark, tables_dir)
    return similarity.neighbors_json_lists(r, similarity.similar_users_all(r, TOP_K))


def similar_users_for_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbors of every user named in the lookup requests, computed in one job."""
    targets = _table(spark, tables_dir, "lookup_keys").select(F.col("row_key").alias("user_id"))
    return similarity.similar_users_for_keys(_ratings(spark, tables_dir), targets, TOP_K)


def approx_similar_users_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top-5 neighbors, sampling the raters of very popular items."""
    return approx.approx_similar_users_all(_ratings(spark, tables_dir), TOP_K)


def approx_item_rater_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of each item's current raters."""
    return approx.approx_item_rater_counts(_ratings(spark, tables_dir))


def approx_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct users, items and (user, item) pairs in the rating log."""
    return approx.approx_rating_counts(_log(spark, tables_dir))


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten items for every user that their most similar users rate highly and they haven't rated."""
    r = _ratings_once(spark, tables_dir)
    return recommend.recommend_items(r, similarity.similar_users_all(r, TOP_K))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recommendations from the first half of the log users went on to rate."""
    cut = recommend.middle_seq(_table(spark, tables_dir, "rating_messages"))
    return recommend.backtest(_log(spark, tables_dir), cut)


def user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's connected component through shared items, named by its smallest user id."""
    return components.user_components(_ratings(spark, tables_dir))


# The rating graph.


def _numbered(spark: SparkSession, tables_dir: str):
    r = _ratings_once(spark, tables_dir)
    users = graph.user_vertex_ids(r)
    items = graph.item_vertex_ids(r, users.count())
    return r, users, items


def user_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the rating graph numbered 0 .. N-1 in byte order."""
    return graph.user_vertex_ids(_ratings(spark, tables_dir))


def item_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the rating graph numbered N+1 .. N+M in byte order."""
    return graph.item_vertex_ids(_ratings(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user and item vertex once, with kind and dense id."""
    _, users, items = _numbered(spark, tables_dir)
    return graph.graph_vertices(users, items)


def encoded_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating graph's edges: user vid, item vid, score."""
    r, users, items = _numbered(spark, tables_dir)
    return graph.encoded_edges(r, users, items)


def user_activity_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity counted by sending one message per edge to its user vertex."""
    r, users, items = _numbered(spark, tables_dir)
    vertices = graph.graph_vertices(users, items)
    edges = graph.encoded_edges(r, users, items)
    return graph.aggregate_messages(vertices, edges, {"activity": F.lit(1)}, to="src", merge=F.count)


def _given_graph(spark: SparkSession, tables_dir: str):
    return graph.property_graph(_table(spark, tables_dir, "vertex_names"), _table(spark, tables_dir, "score_edges"))


def property_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex set of the given vertex and edge tables, unlisted endpoints named by default."""
    vertex_set, _ = _given_graph(spark, tables_dir)
    return vertex_set


def triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every given edge with the names of both endpoints."""
    vertex_set, edges = _given_graph(spark, tables_dir)
    return graph.triplets(vertex_set, edges)


def aggregate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source vertex of the given graph: edge count and score sum from one message per edge."""
    vertex_set, edges = _given_graph(spark, tables_dir)
    return graph.aggregate_messages(
        vertex_set,
        edges,
        {"edges": F.lit(1).cast("bigint"), "score_sum": F.col("score").cast("bigint")},
        to="src",
    )


def missing_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge endpoints the given vertex list does not name, with their edge counts."""
    return graph.missing_endpoints(_table(spark, tables_dir, "vertex_names"), _table(spark, tables_dir, "score_edges"))


# The cell store and result tables.


def _score_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "score_cells").select(*cellstore.CELL_COLUMNS)


def cell_family_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row key, the current cells of the score family, sorted by qualifier."""
    return cellstore.family_scan(_score_cells(spark, tables_dir), cellstore.SCORE_FAMILY)


def cell_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-cell requests answered from the stored score table, '' on a miss."""
    requests = _table(spark, tables_dir, "lookup_keys")
    return cellstore.lookup_cells(requests, _score_cells(spark, tables_dir), cellstore.SCORE_TABLE)


def cells_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score text that the store held for each message's user and item when it arrived."""
    log = cellstore.cells_from_log(_log(spark, tables_dir)).drop("value").distinct()
    cells = cellstore.family_cells(_score_cells(spark, tables_dir), cellstore.SCORE_FAMILY)
    found = cellstore.cells_as_of(log, cells)
    return found.select("seq", F.col("row_key").alias("user_id"), F.col("qualifier").alias("item_id"), "value", "version_seq")


def store_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from the stored score cells: current version per cell, invalid text dropped."""
    return analyse_plan.store_ratings(_score_cells(spark, tables_dir), on_invalid=DROP)


def invalid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score cells whose text is not a usable score."""
    return analyse_plan.invalid_scores(_score_cells(spark, tables_dir))


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rating log as cells into a new store, then read the current cells back."""
    store = cellstore.CellTable(spark, fresh_dir(spark, "cell-upsert")).create()
    store.append(cellstore.cells_from_log(_log(spark, tables_dir)))
    store.refresh()
    return store.current()


def ratings_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current version of every cell to a new table and read it back."""
    target = cellstore.CellTable(spark, fresh_dir(spark, "compacted"))
    target.overwrite(cellstore.current_cells(_score_cells(spark, tables_dir)))
    return target.read()


def activity_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the activity table (decimal text) and read it back."""
    path = f"{fresh_dir(spark, 'results')}/userActive"
    sinks.overwrite_result_table(sinks.activity_cells(ratings.user_activity(_ratings(spark, tables_dir))), path)
    return sinks.read_result_table(spark, path)


def _write_neighbors(spark: SparkSession, tables_dir: str) -> str:
    path = f"{fresh_dir(spark, 'results')}/relativeUsers"
    r = _ratings_once(spark, tables_dir)
    lists = similarity.neighbors_json_lists(r, similarity.similar_users_all(r, TOP_K))
    sinks.overwrite_result_table(sinks.neighbor_cells(lists), path)
    return path


def neighbors_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the similar-users table (JSON lists) and read it back."""
    return sinks.read_result_table(spark, _write_neighbors(spark, tables_dir))


def stored_neighbors_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored JSON neighbor lists read back into one row per user and neighbor."""
    return sinks.stored_neighbors_flat(sinks.read_result_table(spark, _write_neighbors(spark, tables_dir)))


def activity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity requests answered from a freshly written activity table, '' on a miss."""
    path = f"{fresh_dir(spark, 'results')}/userActive"
    sinks.overwrite_result_table(sinks.activity_cells(ratings.user_activity(_ratings(spark, tables_dir))), path)
    requests = _table(spark, tables_dir, "lookup_keys").where(F.col("table_name") == cellstore.ACTIVITY_TABLE)
    stored = sinks.read_result_table(spark, path).withColumn("seq", F.lit(0).cast("bigint"))
    return cellstore.lookup_cells(requests, stored, cellstore.ACTIVITY_TABLE)


def neighbor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbor-list requests answered from a freshly written similar-users table, '' on a miss."""
    path = _write_neighbors(spark, tables_dir)
    requests = _table(spark, tables_dir, "lookup_keys").where(F.col("table_name") == cellstore.NEIGHBORS_TABLE)
    stored = sinks.read_result_table(spark, path).withColumn("seq", F.lit(0).cast("bigint"))
    return cellstore.lookup_cells(requests, stored, cellstore.NEIGHBORS_TABLE)


def analyse_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis over the stored score cells, invalid current scores dropped."""
    tables = analyse_plan.ResultTables.under(fresh_dir(spark, "analyse"))
    return analyse_plan.analyse(_score_cells(spark, tables_dir), tables, on_invalid=DROP)


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three tables after the users named in ``lookup_keys`` were erased from the score cells."""
    users = _table(spark, tables_dir, "lookup_keys")
    return erasure.current_tables(*erasure.erase_users(_score_cells(spark, tables_dir), users, fresh_dir(spark, "erasure"), on_invalid=DROP))


def table_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a store table from the score cells, name it in the catalog, read it, then drop the name.

    One row per step: ``step, exists, current_cells``.  Creating an existing
    table does nothing; dropping removes only the catalog entry, so the
    files stay readable by path.
    """
    store = cellstore.CellTable(spark, fresh_dir(spark, "lifecycle"))
    name = f"cells_{abs(hash(store.path)) % (1 << 40):x}"
    store.create()
    store.append(_score_cells(spark, tables_dir))
    store.create()
    store.register(name)
    steps = [("created", cellstore.table_exists(spark, name), spark.table(name).groupBy(*cellstore.CELL_KEY).count().count())]
    cellstore.drop_table(spark, name)
    steps.append(("dropped", cellstore.table_exists(spark, name), store.current().count()))
    return spark.createDataFrame(steps, "step string, exists boolean, current_cells bigint")


# Reference SQL (DuckDB) over the table score_cells.
TABLE_LIFECYCLE_SQL = """
SELECT step, exists, (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM score_cells) c)::BIGINT
       AS current_cells
FROM (VALUES ('created', true), ('dropped', false)) s(step, exists)
"""
