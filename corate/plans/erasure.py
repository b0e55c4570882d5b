"""Erasure of users from the store and both result tables.

Users who ask to be erased may leave no trace: no version of a cell of theirs,
no result, and no place in anyone's neighbor list. So the store is written anew
without them, and the results are worked out from what is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.ratings import RAISE
from corate.plans.analyse import STORE_RATINGS_SQL, ResultTables, analyse, analyse_sql
from corate.sources.cells import CURRENT_CELLS_SQL, SCORE_TABLE, CellTable


def without_users(cells: DataFrame, users: DataFrame) -> DataFrame:
    """``cells`` less every version whose row key equals a ``row_key`` of ``users`` exactly.

    Items are qualifiers and stay, whatever their id.
    """
    return cells.join(users.select("row_key").distinct(), "row_key", "left_anti").select(*cells.columns)


def erase_users(cells: DataFrame, users: DataFrame, root: str, on_invalid: str = RAISE) -> tuple[CellTable, ResultTables]:
    """A new store and new result tables under ``root``, in which nothing of ``users`` is left.

    ``cells`` are all stored versions. They are read only, and each call writes to a
    folder of its own, which is returned once all tables are complete. So an erasure
    that stopped midway has changed nothing and can be run again. The former tables,
    with the earlier versions of their results, still name the users: delete them, and
    what a stopped run has left under ``root``, when readers have moved to the new ones.
    """
    folder = f"{root}/{uuid.uuid4().hex}"
    store, results = CellTable(cells.sparkSession, f"{folder}/{SCORE_TABLE}"), ResultTables.under(f"{folder}/results")
    store.create().append(without_users(cells, users))
    analyse(store.read(), results, on_invalid)
    return store, results


def current_tables(store: CellTable, results: ResultTables) -> DataFrame:
    """The current cells of all three tables: table_name, row_key, family, qualifier, value."""
    stored = store.current().select(F.lit(SCORE_TABLE).alias("table_name"), "row_key", "family", "qualifier", "value")
    return stored.unionByName(results.read(store.spark))


# Reference SQL (DuckDB) over the tables score_cells and lookup_keys.
REMAINING_CELLS_SQL = "FROM (SELECT c.* FROM score_cells c ANTI JOIN lookup_keys k ON c.row_key = k.row_key) s"

ERASE_USERS_SQL = f"""
SELECT '{SCORE_TABLE}' AS table_name, row_key, family, qualifier, value
FROM ({CURRENT_CELLS_SQL.replace("FROM score_cells", REMAINING_CELLS_SQL)}) c
UNION ALL
{analyse_sql(STORE_RATINGS_SQL.replace("FROM score_cells", REMAINING_CELLS_SQL))}
"""
