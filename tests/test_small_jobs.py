"""Jobs over a few made-up messages and cells, with results worked out by hand."""

import json

import pytest

from corate import jobs

USER = jobs.TARGET_USER


@pytest.fixture()
def tables_dir(spark, scratch):
    ratings = [
        (1, USER, "m1", "2"), (2, USER, "m1", "8"), (3, USER, "m2", "5"), (4, "u1", "m1", "7"),
        (5, "u1", "m3", "4"), (6, "u2", "m4", "9"), (7, "u2", "m4", "bad"), (8, "u3", "m3", "1"), (8, "u3", "m3", "1"),
    ]
    messages = [(seq, json.dumps({"id": u, "cid": i, "score": s})) for seq, u, i, s in ratings] + [(9, None), (10, "{")]
    spark.createDataFrame(messages, "seq bigint, value string").write.parquet(f"{scratch}/rating_messages.parquet")
    cells = [
        ("u1", "score", "m1", "3", 1), ("u1", "score", "m1", " 4", 2), ("u1", "score", "m1", " 4", 2),
        ("u1", "info", "m1", "x", 1), ("u1", "score", "", "", 5), ("u1 ", "score", "m1", "6", 1),
    ]
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, seq bigint").write.parquet(
        f"{scratch}/score_cells.parquet"
    )
    return scratch


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_distinct_items(spark, tables_dir):
    assert rows(jobs.distinct_items(spark, tables_dir)) == [("m1",), ("m2",), ("m3",)]


def test_corated_subgraph(spark, tables_dir):
    found = jobs.corated_subgraph(spark, tables_dir).select("user_id", "item_id", "score")
    assert rows(found) == sorted([(USER, "m1", 8), (USER, "m2", 5), ("u1", "m1", 7)])


def test_activity_by_messages(spark, tables_dir):
    found = jobs.user_activity_by_messages(spark, tables_dir)
    assert sorted(r["activity"] for r in found.collect()) == [1, 2, 2]


def test_compaction_keeps_the_last_version_of_each_cell(spark, tables_dir):
    assert rows(jobs.ratings_compaction(spark, tables_dir)) == [
        ("u1", "info", "m1", "x", 1), ("u1", "score", "", "", 5), ("u1", "score", "m1", " 4", 2), ("u1 ", "score", "m1", "6", 1),
    ]


def test_stored_activity(spark, tables_dir):
    found = jobs.activity_sink(spark, tables_dir).select("row_key", "value")
    assert rows(found) == sorted([(USER, "2"), ("u1", "2"), ("u3", "1")])
