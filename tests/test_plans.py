"""Physical plan checks: what is shuffled, what reaches the scan."""

import os
import re

from pyspark.sql import functions as F

from compare import data_dir
from corate import jobs


def _plan(df, adaptive=False):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", str(adaptive).lower())
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


def test_flagship_never_shuffles_pairs(spark):
    plan = _plan(jobs.similar_users_all(spark, os.path.join(data_dir(), "sf0.001")))
    lines = [line.strip(" :+-*()0123456789") for line in plan.splitlines()]
    made = [i for i, line in enumerate(lines) if line.startswith("MapInArrow")]
    assert len(made) == 1
    # Pairs are summed inside one step, from ratings dealt out by cell; above it, each
    # user's best neighbors are cut to the first few before any exchange.
    above = [line for line in reversed(lines[:made[0]]) if not line.startswith(("Project", "Filter", "Sort"))]
    assert above[0].startswith("WindowGroupLimit") and "Partial" in above[0]
    assert above[1].startswith("Exchange hashpartitioning(user_id")
    below = [line for line in lines[made[0] + 1:] if not line.startswith(("Project", "Filter"))]
    assert re.match(r"Exchange shufflepartitionidpassthrough\(direct_shuffle_partition_id\(cell#\d+\), \d+\)", below[0])
    assert not any("Join" in line for line in lines[:made[0]])
    assert "SinglePartition" not in plan
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_message_scan_reads_two_columns(spark):
    plan = _plan(jobs.latest_ratings(spark, os.path.join(data_dir(), "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s in ("struct<seq:bigint,value:string>", "struct<value:string,seq:bigint>") for s in schemas)


def test_score_family_filter_reaches_scan(spark):
    plan = _plan(jobs.store_ratings(spark, os.path.join(data_dir(), "sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(family,score\)", plan)
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,value:string,seq:bigint>" in plan
