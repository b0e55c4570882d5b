"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import json
import math
import os
from datetime import UTC, datetime

import duckdb

TABLES = ("rating_messages", "score_cells", "lookup_keys", "vertex_names", "score_edges", "topic_records")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return ("json", _norm(json.loads(v)))
        except ValueError:
            return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def normalised(rows, cols) -> list:
    out = [tuple(_norm(r[c] if hasattr(r, "asDict") else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalised(got, cols), normalised(expected, cols)
    if a != b:
        known, wanted = set(a), set(b)
        extra = [r for r in a if r not in wanted][:5]
        missing = [r for r in b if r not in known][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; extra {extra}; missing {missing}")
