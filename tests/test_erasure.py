"""Erasure of users, on a small store made up for the tests."""

import json

import pytest
from pyspark.errors import PySparkException

from corate.plans.erasure import current_tables, erase_users
from corate.sources.cells import CELL_COLUMNS, CellTable

CELLS = [
    ("5", "score", "a", "9", 1), ("5", "score", "a", "2", 2), ("5", "info", "city", "x", 3),
    ("5 ", "score", "a", "9", 4), ("6", "score", "a", "8", 5), ("6", "score", "5", "7", 6), ("7", "score", "5", "7", 7),
]


def stored(spark, path, rows=CELLS):
    table = CellTable(spark, path).create()
    table.append(spark.createDataFrame(rows, table.schema))
    return table


def users(spark, *keys):
    return spark.createDataFrame([(k, "x") for k in keys], "row_key string, value string")


def rows(tables):
    return sorted(tuple(r) for r in current_tables(*tables).collect())


def test_no_trace_is_left(spark, scratch):
    before = stored(spark, f"{scratch}/store")
    store, results = erased = erase_users(before.read(), users(spark, "5", "5", None, "nobody"), f"{scratch}/new")
    # All versions are gone from the files, those of other families too; the item "5" and the user "5 " stay.
    assert sorted(tuple(r) for r in store.read().collect()) == sorted((k, f, q, v, s) for k, f, q, v, s in CELLS if k != "5")
    lists = {r[1]: json.loads(r[4]) for r in rows(erased) if r[0] == "relativeUsers"}
    assert {user: [n["id"] for n in found] for user, found in lists.items()} == {"5 ": ["6"], "6": ["7", "5 "], "7": ["6"]}
    assert len(results.versions(spark)) == 1 and before.read().count() == len(CELLS)


def test_erasing_again_and_unknown_users_change_nothing(spark, scratch):
    cells = stored(spark, f"{scratch}/store").read()
    once = erase_users(cells, users(spark, "5"), f"{scratch}/new")
    again = erase_users(once[0].read(), users(spark, "5"), f"{scratch}/new")
    assert rows(once) == rows(again)
    assert rows(erase_users(cells, users(spark, "nobody"), f"{scratch}/new")) == rows(erase_users(cells, users(spark), f"{scratch}/new"))


def test_everyone_can_be_erased(spark, scratch):
    assert rows(erase_users(stored(spark, f"{scratch}/store").read(), users(spark, "5", "5 ", "6", "7"), f"{scratch}/new")) == []


def test_stopped_erasure_can_be_run_again(spark, scratch):
    cells = stored(spark, f"{scratch}/store", [*CELLS, ("8", "score", "a", "none", 9)]).read().select(*CELL_COLUMNS)
    with pytest.raises(PySparkException):  # a stored text that is no score stops the analysis, after the store was written
        erase_users(cells, users(spark, "5"), f"{scratch}/new")
    assert cells.count() == len(CELLS) + 1
    assert {r[1] for r in rows(erase_users(cells, users(spark, "5", "8"), f"{scratch}/new"))} == {"5 ", "6", "7"}
