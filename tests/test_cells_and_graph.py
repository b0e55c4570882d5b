from pyspark.sql import functions as F

from corate.operators import graph as G
from corate.operators.components import user_components
from corate.sources.cells import CellTable, drop_table, family_scan, table_exists


def _cells(spark, rows):
    return spark.createDataFrame(rows, CellTable(spark, "").schema)


def test_upsert_is_idempotent(spark, scratch):
    store = CellTable(spark, f"{scratch}/store").create()
    rows = [("u", "score", "m", "1", 1), ("u", "score", "m", "2", 2), ("u", "info", "nick", "x", 3)]
    store.append(_cells(spark, rows))
    first = sorted(store.current().collect())
    store.append(_cells(spark, rows[::-1]))
    store.refresh()
    assert sorted(store.current().collect()) == first
    assert {r.value for r in first if r.family == "score"} == {"2"}
    store.create()
    assert store.exists()


def test_catalog_lifecycle(spark, scratch):
    store = CellTable(spark, f"{scratch}/named").create()
    store.append(_cells(spark, [("u", "score", "m", "1", 1)]))
    store.register("cells_lifecycle")
    assert table_exists(spark, "cells_lifecycle")
    assert spark.table("cells_lifecycle").count() == 1
    drop_table(spark, "cells_lifecycle")
    assert not table_exists(spark, "cells_lifecycle")
    assert store.read().count() == 1


def test_dense_ids_ignore_partitioning(spark):
    keys = spark.createDataFrame([(str(i),) for i in range(200)] + [("10",)], "user_id string")
    expected = {k: i for i, k in enumerate(sorted(str(i) for i in range(200)))}
    for parts in (1, 3, 7):
        got = {r.user_id: r.vid for r in G.dense_ids(keys.repartition(parts), "user_id", 0, parts).collect()}
        assert got == expected


def test_small_graph(spark):
    vertices = spark.createDataFrame([(10, "ada"), (11, "bo"), (12, "cy"), (20, "tea"), (21, "jam"), (21, "jam")], "vid bigint, name string")
    edges = [(10, 20, 7), (10, 21, 2), (11, 21, 10), (12, 20, 0), (12, 30, 6), (12, 30, 6), (40, 20, 5)]
    edges = spark.createDataFrame(edges, "src bigint, dst bigint, score int")
    vset, e = G.property_graph(vertices, edges)
    named = {(10, "ada"), (11, "bo"), (12, "cy"), (20, "tea"), (21, "jam")}
    assert {(r.vid, r.name) for r in vset.collect()} == named | {(30, "defaultUser"), (40, "defaultUser")}
    assert G.triplets(vset, e).count() == 7
    agg = {r.vid: (r.edges, r.score_sum) for r in G.aggregate_messages(
        vset, e, {"edges": F.lit(1).cast("bigint"), "score_sum": F.col("score").cast("bigint")}).collect()}
    assert agg == {10: (2, 9), 11: (1, 10), 12: (3, 12), 40: (1, 5)}
    assert {(r.vid, r.as_src, r.as_dst) for r in G.missing_endpoints(vertices, edges).collect()} == {(30, 0, 2), (40, 1, 0)}


def test_numbering_of_ratings(spark):
    r = [("bo", "tea", 7), ("Bo", "tea", 2), ("ada", "jam", 10), ("ada", "Jam", 0), ("bo", "jam", 5)]
    r = spark.createDataFrame(r, "user_id string, item_id string, score int")
    users = G.user_vertex_ids(r)
    items = G.item_vertex_ids(r, 3)
    assert {(x.user_id, x.vid) for x in users.collect()} == {("Bo", 0), ("ada", 1), ("bo", 2)}
    assert {(x.item_id, x.vid) for x in items.collect()} == {("Jam", 4), ("jam", 5), ("tea", 6)}
    assert {(x[0], x[1]) for x in G.encoded_edges(r, users, items).select("src", "dst").collect()} == {(2, 6), (0, 6), (1, 5), (1, 4), (2, 5)}


def _components_by_hand(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_item = {}
    for u, i in pairs:
        find(u)
        by_item.setdefault(i, []).append(u)
    for users in by_item.values():
        for u in users[1:]:
            a, b = find(u), find(users[0])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: min(g) for g in groups.values() for u in g}


def test_components_match_union_find(spark):
    pairs = [("u%d" % (k % 37), "i%d" % (k * 7 % 23)) for k in range(60)] + [("lonely", "solo"), ("z", "i0"), ("10", "x"), ("2", "x")]
    r = spark.createDataFrame([(u, i, 1) for u, i in pairs], "user_id string, item_id string, score int")
    got = {x.user_id: x.component for x in user_components(r).collect()}
    assert got == _components_by_hand(pairs)


def test_long_chain_is_one_component(spark):
    ratings = spark.createDataFrame([(f"{u + d:04}", f"i{u}") for u in range(500) for d in (0, 1)], "user_id string, item_id string")
    found = user_components(ratings).collect()
    assert len(found) == 501 and {r.component for r in found} == {"0000"}
