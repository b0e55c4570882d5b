"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from compare import data_dir
from corate import jobs
from corate.operators import  ratings
from corate.sources import messages

T = jobs.TARGET_USER


def test_approximate_counts_within_bounds(spark):
    tables_dir = os.path.join(data_dir(), "sf0.01")
    exact = {r.item_id: r.raters for r in jobs.item_rater_counts(spark, tables_dir).collect()}
    approx = {r.item_id: r.raters_estimate for r in jobs.approx_item_rater_counts(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[i] - n) <= 0.1 * n for i, n in exact.items())
    log = jobs.parse_ratings(spark, tables_dir)
    sizes = jobs.approx_rating_counts(spark, tables_dir).first()
    truth = (log.select("user_id").distinct().count(), log.select("item_id").distinct().count(),
             log.select("user_id", "item_id").distinct().count())
    for est, n in zip((sizes.users, sizes.items, sizes.pairs), truth):
        assert abs(est - n) <= 0.05 * n
