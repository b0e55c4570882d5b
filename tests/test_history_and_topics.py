"""Versioned results, topic order, as-of lookups and recommendations on small tables made up for the tests."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from corate.operators import audit, core, timeline
from corate.operators.ratings import latest_ratings
from corate.operators.similarity import similar_users_all
from corate.sources.cells import CellTable, cells_as_of

START = datetime(2026, 1, 5, 23, 40, tzinfo=UTC)
MESSAGES = "seq bigint, value string, produced_at timestamp"


def message(user, item, score):
    return json.dumps({"id": user, "cid": item, "score": score})


def sent(minutes, user="u", item="i", seq=None):
    return (minutes if seq is None else seq, message(user, item, "5"), START + timedelta(minutes=minutes))


RECORDS = [
    (0, 2**40, START, None, message("u", "a", "1")),
    (5000, 3, START, "u", message("u", "a", "2")),
    (5000, 2**41, START, "u", message("u", "a", "3")),
    (1, 2**50, START - timedelta(seconds=1), "u", message("u", "a", "4")),
    (0, 7, START, None, message("u", "b", "5")),
    (0, 8, START + timedelta(milliseconds=1), None, message("u", "b", "oops")),
    (0, 9, START, None, None),
]


def test_changed_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "k int, v string")
    before, after = table([(1, "a"), (2, None), (3, "c"), (4, "d")]), table([(1, "a"), (2, None), (3, "x"), (5, None)])
    assert sorted(r.k for r in audit.changed_rows(before, after, ["k"]).collect()) == [3, 4, 5]
    assert audit.changed_rows(before, before, ["k"]).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 64])
def test_cells_as_of(spark, parts):
    versions = [("u", "score", "i", f"v{s}", s) for s in (10, 20, 21, 90)] + [("u", "score", "i", "v20", 20), ("x", "score", "i", "", 1)]
    asked = [("u", "score", "i", s, s) for s in (1, 10, 11, 20, 21, 22, 90, 10**12)] + [("x", "score", "i", 2, 0), ("y", "score", "i", 2, -1)]
    requests = spark.createDataFrame(asked, "row_key string, family string, qualifier string, seq bigint, no bigint")
    cells = spark.createDataFrame(versions, CellTable(spark, "").schema)
    got = {r.no: (r.value, r.version_seq) for r in cells_as_of(requests, cells, parts).collect()}
    assert got == {1: ("", None), 10: ("", None), 11: ("v10", 10), 20: ("v10", 10), 21: ("v20", 20), 22: ("v21", 21),
                   90: ("v21", 21), 10**12: ("v90", 90), 0: ("", 1), -1: ("", None)}
    assert {r.value for r in cells_as_of(requests, cells.limit(0), parts).collect()} == {""}


def test_sessions_join_over_midnight(spark):
    rows = [sent(0), sent(30), sent(30), sent(30, seq=77), sent(61), sent(75), sent(15, seq=5, user="v"), (9, "{", START)]
    got = timeline.rating_sessions(spark.createDataFrame(rows, MESSAGES)).collect()
    minutes = lambda t: round((t.replace(tzinfo=UTC) - START).total_seconds() / 60)
    assert sorted((r.user_id, minutes(r.session_start), minutes(r.session_end), r.messages) for r in got) == [("u", 0, 30, 3), ("u", 61, 75, 2), ("v", 15, 15, 1)]


def test_periods_count_each_user_once(spark):
    day = 24 * 60
    rows = [sent(0), sent(30), sent(day), sent(0, user="v", seq=8), sent(40 * day, user="w")]
    got = {r.period: r.raters for r in timeline.raters_by_period(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {"2026-01-05": 2, "2026-01-06": 1, "2026-02-14": 1, "2026-01": 2, "2026-02": 1, "all": 3}


def test_core_falls_apart_step_by_step(spark):
    table = lambda pairs: spark.createDataFrame([(f"u{a}", f"i{b}", 1) for a, b in pairs], "user_id string, item_id string, score int")
    block = [(a, b) for a in range(3) for b in range(3)]
    chain = [(10 + i, 10 + i + d) for i in range(12) for d in (0, 1)]
    assert sorted((r.user_id, r.item_id) for r in core.rating_core(table(block + chain), 2).collect()) == [(f"u{a}", f"i{b}") for a, b in block]
    assert core.rating_core(table(chain), 2).count() == 0
