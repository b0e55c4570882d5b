import pytest

from corate.sources.messages import decoded_messages, rating_log, split_rating_log

# Made-up messages covering each way a message can be valid or invalid.
CASES = [
    ('{"id":"u1","cid":"m1","score":"8.5"}', ("u1", "m1", "8.5", None)),
    ('{"id":1,"cid":2,"score":8.50}', ("1", "2", "8.5", None)),
    ('{"id":"u1","cid":"m1","score":"8","x":1}', ("u1", "m1", "8", None)),
    ('{"id":"用户","cid":"番剧","score":"9"}', ("用户", "番剧", "9", None)),
    ('{"id":"\\u0055x","cid":"m1","score":"9"}', ("Ux", "m1", "9", None)),
    ('{"id":"u1","cid":"m1","score":{"a": 1}}', ("u1", "m1", '{"a":1}', None)),
    ('{"id":"u1","cid":"m1","score":"8"}  \n', ("u1", "m1", "8", None)),
    ('{"id":"u1","cid":"m1"}', (None, None, None, "missing_field")),
    ('{"id":"u1","cid":"m1","score":null}', (None, None, None, "missing_field")),
    ('{"ID":"u1","cid":"m1","score":"8"}', (None, None, None, "missing_field")),
    ("{}", (None, None, None, "missing_field")),
    ('{"id":"u1",', (None, None, None, "malformed")),
    ("{'id':'u1','cid':'m1','score':'8'}", (None, None, None, "malformed")),
    ("", (None, None, None, "malformed")),
    ("   ", (None, None, None, "malformed")),
    (None, (None, None, None, "malformed")),
    ("null", (None, None, None, "malformed")),
    ('"text"', (None, None, None, "malformed")),
    ("12", (None, None, None, "malformed")),
    ('[{"id":"u1","cid":"m1","score":"8"}]', (None, None, None, "malformed")),
    ('{"id":"u1","cid":"m1","score":"8"} junk', (None, None, None, "malformed")),
    ('{"id":"u1","cid":"m1","score":"8"}]', (None, None, None, "malformed")),
    ('{"id":"u1","cid":"m1","score":"8"}}', (None, None, None, "malformed")),
    ('{"id":"u1","cid":"m1","score":"8"},{"a":1}', (None, None, None, "malformed")),
    ('{"id":"u1","cid":"m1","score":NaN}', (None, None, None, "malformed")),
]


def _decoded(spark, value):
    df = spark.createDataFrame([(value, 1)], "value string, seq bigint")
    return decoded_messages(df).first()


@pytest.mark.parametrize("value,expected", CASES)
def test_decode(spark, value, expected):
    row = _decoded(spark, value)
    user, item, text, reason = expected
    assert row["reason"] == reason
    if reason is None:
        assert (row["user_id"], row["item_id"], row["score_text"]) == (user, item, text)


def test_split_and_modes(spark):
    rows = [(v, i) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "value string, seq bigint")
    log, bad = split_rating_log(df)
    valid = sum(1 for _, e in CASES if e[3] is None)
    assert log.count() == valid
    assert bad.count() == len(CASES) - valid
    assert rating_log(df, on_invalid="drop").count() == valid
    with pytest.raises(Exception, match="invalid rating message"):
        rating_log(df).collect()


def test_repeated_rows_repeat(spark):
    df = spark.createDataFrame([('{"id":"a","cid":"b","score":"1"}', 5)] * 3, "value string, seq bigint")
    assert rating_log(df).count() == 3
