import json

import pytest
from pyspark.sql import functions as F

from corate.functions.similarity import neighbors_json
from corate.operators import ratings as R
from corate.operators import similarity as S

# Expected neighbors (id, relevance) and activity of the small log, k = 5.
EXPECTED = {
    "a": (2, [("b", 20), ("c", 18), ("d", 10), ("e", 10), ("f", 5)]),
    "b": (3, [("a", 20), ("c", 18), ("d", 10), ("e", 10), ("f", 5)]),
    "c": (2, [("a", 18), ("b", 18), ("d", 9), ("e", 9), ("f", 6)]),
    "d": (1, [("a", 10), ("b", 10), ("c", 9), ("f", 5)]),
    "e": (1, [("a", 10), ("b", 10), ("c", 9), ("g", 5)]),
    "f": (1, [("c", 6), ("a", 5), ("b", 5), ("d", 5)]),
    "g": (1, [("a", 5), ("b", 5), ("e", 5), ("c", 4)]),
    "h": (1, []),
    "i": (1, [("b", -14)]),
}


@pytest.fixture()
def small_ratings(small_log):
    return R.latest_ratings(small_log, on_invalid="drop")


def _lists(top):
    out = {}
    for r in top.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append((r["neighbor_id"], r["relevance"]))
    return out


def test_latest_ratings(small_ratings):
    got = {(r.user_id, r.item_id): r.score for r in small_ratings.collect()}
    assert got[("a", "m1")] == 8
    assert got[("c", "m1")] == 7
    assert got[("h", "a")] == 0
    assert got[("i", "m3")] == 25
    assert len(got) == 13


def test_activity(small_ratings):
    got = {r.user_id: r.activity for r in R.user_activity(small_ratings).collect()}
    assert got == {u: a for u, (a, _) in EXPECTED.items()}


@pytest.mark.parametrize(
    "blocks,split,hot",
    [(8, 50_000, 100_000), (3, 50_000, 100_000), (1, 50_000, 100_000), (4, 1, 100_000), (8, 2, 100_000),
     (8, 50_000, 1), (9, 50_000, 2), (4, 2, 3), (2, 1, 1), (16, 50_000, 4)],
)
def test_similar_users_all(small_ratings, blocks, split, hot):
    top = S.similar_users_all(small_ratings, blocks=blocks, split_ratings=split, hot_raters=hot)
    expected = {u: n for u, (_, n) in EXPECTED.items() if n}
    assert _lists(top) == expected


def test_ranks_have_no_gaps(small_ratings):
    top = S.similar_users_all(small_ratings)
    for user, rows in _lists(top).items():
        ranks = [r["rank"] for r in top.where(F.col("user_id") == user).orderBy("rank").collect()]
        assert ranks == list(range(1, len(rows) + 1))


def test_similar_users_for_one_and_for_keys(spark, small_ratings):
    one = S.similar_users(small_ratings, "a")
    assert [(r.neighbor_id, r.relevance) for r in one.orderBy("rank").collect()] == EXPECTED["a"][1]
    assert S.similar_users(small_ratings, "nobody").count() == 0
    targets = spark.createDataFrame([("e",), ("h",), ("zz",), (None,)], "user_id string")
    for split, hot in ((50_000, 100_000), (1, 100_000), (50_000, 1)):
        got = _lists(S.similar_users_for_keys(small_ratings, targets, split_ratings=split, hot_raters=hot))
        assert got == {"e": EXPECTED["e"][1]}


def test_ranked_users_includes_target(small_ratings):
    rows = S.ranked_users(small_ratings, "a").orderBy("rank").collect()
    assert rows[0]["relevance"] == 20
    assert [r["user_id"] for r in rows[:2]] == ["a", "b"]
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_user_relevance_and_agreement(small_ratings):
    rel = {r.user_id: r.relevance for r in S.user_relevance(small_ratings, "a").collect()}
    assert rel["a"] == 20
    assert rel["b"] == 20
    agreement = {(r.user_id, r.item_id): r.agreement for r in S.target_agreement(small_ratings, "i").collect()}
    assert agreement == {("b", "m3"): -14}


def test_all_pairs_are_symmetric(small_ratings):
    pairs = {(r.user_id, r.neighbor_id): r.relevance for r in S.all_pairs_relevance(small_ratings).collect()}
    assert all(pairs[(v, u)] == rel for (u, v), rel in pairs.items())
    split = {(r.user_id, r.neighbor_id): r.relevance for r in S.all_pairs_relevance(small_ratings, split_ratings=1).collect()}
    assert split == pairs
    hot = {(r.user_id, r.neighbor_id): r.relevance for r in S.all_pairs_relevance(small_ratings, hot_raters=2).collect()}
    assert hot == pairs


def test_neighbors_json_and_nested(small_ratings):
    top = S.similar_users_all(small_ratings)
    lists = {r.user_id: r.neighbors for r in S.neighbors_json_lists(small_ratings, top).collect()}
    assert lists["h"] == "[]"
    assert json.loads(lists["i"]) == [{"id": "b", "relevance": -14}]
    nested = {r.user_id: r.neighbors for r in S.neighbors_nested(small_ratings, top).collect()}
    assert nested["h"] == []
    assert [(n.id, n.relevance) for n in nested["a"]] == EXPECTED["a"][1]


def test_neighbor_list_keeps_given_order(spark):
    df = spark.createDataFrame([([("zoe", -3), ("ada", 12), ("7", 12)],), ([],)], "l array<struct<id:string,relevance:bigint>>")
    texts = {r["j"] for r in df.select(neighbors_json("l").alias("j")).collect()}
    assert texts == {'[{"id":"zoe","relevance":-3},{"id":"ada","relevance":12},{"id":"7","relevance":12}]', "[]"}


def test_relevance_adds_up_over_shared_items(spark):
    r = [("ada", "tea", 7), ("ada", "jam", 10), ("bo", "tea", 2), ("bo", "jam", 9), ("cy", "jam", 0), ("cy", "egg", 5)]
    r = spark.createDataFrame(r, "user_id string, item_id string, score int")
    for top, expected in ((10, {"ada bo": 14, "ada cy": 0, "bo cy": 1}), (5, {"ada bo": 4, "ada cy": -5, "bo cy": -4})):
        got = {(x.user_id, x.neighbor_id): x.relevance for x in S.all_pairs_relevance(r, max_rating=top).collect()}
        assert got == {pair: n for names, n in expected.items() for pair in (tuple(names.split()), tuple(names.split()[::-1]))}


def test_plan_is_declarative(small_ratings):
    plan = S.similar_users_all(small_ratings)._jdf.queryExecution().executedPlan().toString()
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def _brute_force_top(rows, k=5, max_rating=10):
    import pandas as pd

    df = pd.DataFrame(rows, columns=["user_id", "item_id", "score"])
    pairs = df.merge(df, on="item_id", suffixes=("", "_n"))
    pairs = pairs[pairs.user_id != pairs.user_id_n]
    pairs["agreement"] = max_rating - (pairs.score - pairs.score_n).abs()
    rel = pairs.groupby(["user_id", "user_id_n"], as_index=False).agreement.sum()
    out = {}
    for user, group in rel.groupby("user_id"):
        ranked = sorted(zip(group.user_id_n, group.agreement), key=lambda t: (-t[1], t[0].encode()))
        out[user] = [(v, int(r)) for v, r in ranked[:k]]
    return out


def test_skewed_user_and_item_match_brute_force(spark):
    # Made-up ratings: user "hot" rates 60 of 100 items, item "big" is rated by everyone.
    import random

    rng = random.Random(7)
    rows = set()
    for u in range(40):
        for i in rng.sample(range(100), 6):
            rows.add((f"u{u}", f"i{i}", rng.randint(-2, 12)))
        rows.add((f"u{u}", "big", rng.randint(0, 10)))
    for i in rng.sample(range(100), 60):
        rows.add(("hot", f"i{i}", rng.randint(0, 10)))
    rows.add(("hot", "big", 3))
    unique = {}
    for u, i, sc in sorted(rows):
        unique[(u, i)] = sc
    data = [(u, i, sc) for (u, i), sc in unique.items()]
    ratings = spark.createDataFrame(data, "user_id string, item_id string, score int")
    expected = _brute_force_top(data)
    for split, hot, blocks in ((20, 30, 8), (50_000, 10, 9), (5, 5, 4)):
        got = _lists(S.similar_users_all(ratings, blocks=blocks, split_ratings=split, hot_raters=hot))
        assert got == expected


def test_many_cells_and_targets_match_brute_force(spark, monkeypatch):
    # Made-up ratings. So few ratings fit a cell that the grid has more cells than were asked for.
    from corate.operators import pairs

    monkeypatch.setattr(pairs, "CELL_RATINGS", 60)
    monkeypatch.setattr(pairs, "_PAIRS_AT_ONCE", 7)
    data = [(f"u{u}", f"i{i}", (u * 5 + i * 3) % 14 - 1) for u in range(30) for i in range(12) if (u * i) % 3 != 1]
    ratings = spark.createDataFrame(data, "user_id string, item_id string, score int")
    expected = _brute_force_top(data)
    assert _lists(S.similar_users_all(ratings, blocks=1)) == expected
    targets = spark.createDataFrame([("u3",), ("u3",), ("u28",)], "user_id string")
    assert _lists(S.similar_users_for_keys(ratings, targets, blocks=4)) == {u: expected[u] for u in ("u3", "u28")}


def test_neighbors_beyond_the_most_active_match_brute_force(spark, monkeypatch):
    # Made-up ratings with many equal scores: few users rate much, and the best neighbors are often not among them.
    import random

    from corate.operators import pairs

    rng = random.Random(3)
    data = {}
    for u in range(150):
        for i in rng.sample(range(u % 4 * 5, 60), 40 if u < 6 else rng.choice((1, 2, 5, 9, 14))):
            data[f"u{u}", f"i{i}"] = rng.choice((0, 7, 8, 8, 8, 9, 10, 10, 25, -3))
    data = [(*key, score) for key, score in data.items()]
    ratings = spark.createDataFrame(data, "user_id string, item_id string, score int")
    expected = _brute_force_top(data)
    for most, at_once, blocks in ((6, 1 << 20, 4), (7, 40, 9), (3, 1 << 20, 1), (40, 700, 6)):
        monkeypatch.setattr(pairs, "MOST_ACTIVE", most)
        monkeypatch.setattr(pairs, "_PAIRS_AT_ONCE", at_once)
        assert _lists(S.similar_users_all(ratings, blocks=blocks)) == expected
