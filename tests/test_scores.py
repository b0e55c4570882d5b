import pytest
from pyspark.sql import functions as F

from corate.functions.scores import score_value

CASES = [
    ("7.9", 7),
    ("-1.9", -1),
    ("7.99999999", 8),
    (" 8 ", 8),
    ("\t8\n", 8),
    ("1e1", 10),
    ("8f", 8),
    ("8D", 8),
    ("-0.5", 0),
    ("25", 25),
    ("+8", 8),
    (".5", 0),
    ("5.", 5),
    ("7.5e0", 7),
    ("2147483520", 2147483520),
    ("abc", None),
    ("", None),
    ("NaN", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("inf", None),
    ("1e20", None),
    ("2147483647", None),
    ("7,5", None),
    ("8\x85", None),
    ("٣", None),
    ("0x10", None),
    ("8ff", None),
    (" 8", None),
    ('{"a":1}', None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_score_value(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(score_value("t").alias("s")).first()["s"] == expected


def test_score_value_stays_in_codegen(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("t")).select(score_value("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
