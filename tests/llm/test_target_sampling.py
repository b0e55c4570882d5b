"""Drawing documents like a target set, against a plain computation. All texts are made up for the test."""

import hashlib
import math
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from corate.llm import target_sampling

DOCS = "doc_id bigint, text string, score string, rank string"


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 100 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(texts, target):
    count = lambda ts: np.bincount(np.array([b for t in ts for b in runs(t)[1]], int), minlength=100)
    s, t = count(texts).tolist(), count(target).tolist()
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 100) / ((a + 1) * (sum(t) + 100)))) for a, b in zip(s, t)]
    rows = []
    for i, text in enumerate(texts):
        n, found = runs(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    drawn = sorted((r for r in rows if r[5] >= 5), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawn[: 30 * len(drawn) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def test_draw_equals_plain_computation(spark):
    rng = np.random.default_rng(1)
    words = ["Alpha", "beta", "ÉTÉ", "x1", "漢字", "the", "o'clock", "A"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 40, 40)] + [None, "", " .,\n", "long word, " * 2000, "same text five words here"] + ["same text five words here"]
    target = ["alpha beta the", None, "été; x1"]
    for wanted in (target, []):
        got = target_sampling.draw_like(
            spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS), spark.createDataFrame([(t,) for t in wanted], "text string"),
            percent=30, least_words=5, buckets=100,
        )
        assert sorted(tuple(r) for r in got.collect()) == expected(texts, wanted)


def test_empty_table_and_null_ids(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert target_sampling.draw_like(spark.createDataFrame([], DOCS), target).count() == 0
    rows = spark.createDataFrame([(None, "a b c", "", ""), (None, "a b c", "", ""), (1, "c", "", "")], DOCS)
    assert target_sampling.draw_like(rows, target, percent=100, least_words=2).where(F.col("rank").isNotNull()).count() == 2


def test_long_texts_are_hashed_in_pieces():
    text = "One two, three four. " * 30 + "x" * 100
    whole, cut = target_sampling.RunHasher(1000)(text), target_sampling.RunHasher(1000, piece=7)(text)
    assert whole[0] == cut[0] == 121 and (whole[1] == cut[1]).all()
