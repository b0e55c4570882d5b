"""All pipeline stages on a small corpus, and the verdict on documents. All texts are made up for the tests."""

import os

import numpy as np

import corpus_pipeline
from corate.llm import quality

DOCS = "doc_id bigint, text string, lang string, source string"
SPEECH = {lang: ["".join(np.random.default_rng([i, j]).choice(list("abcdefghij"), 5)) for j in range(80)] for i, lang in enumerate(("xx", "yy"))}


def prose(lang, seed, n=80):
    return " ".join(np.random.default_rng([7, seed]).choice(SPEECH[lang], n))


def corpus(spark, scratch, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_all_stages(spark, scratch):
    rows = [(i, prose(lang, i), lang if i % 3 else None, source) for i, (lang, source) in enumerate([("xx", "a"), ("yy", None)] * 30)]
    rows += [(100, rows[0][1], None, "a"), (101, rows[1][1] + " end", "yy", "b"), (102, None, "xx", "a"), (103, "", None, None), (104, "12 !", "xx", "a")]
    got = corpus_pipeline.run(spark, corpus(spark, scratch, rows)).collect()
    kept = {r.doc_id for r in got}
    assert kept <= set(range(60)) | {101} and len(kept & {1, 101}) <= 1
    assert len(kept) > 40


def test_corpus_without_languages_is_kept(spark, scratch):
    docs = spark.createDataFrame([(i, prose("xx", i), None, "a") for i in range(5)], DOCS)
    assert corpus_pipeline.known_language(spark, docs, scratch).count() == 5


def sentence(seed):
    return prose("xx", seed, 9).capitalize() + "."


def test_bad_documents_are_found_beside_failed_ones(spark):
    good = [" ".join(sentence(i + 1000 * k) for k in range(8)) for i in range(80)]
    bad = [" ".join(f"{w}{k} #" for k, w in enumerate(prose("yy", i, 60).split())) for i in range(8)]
    failed = ["Too short.", None, "", "same three words " * 40, "x " * 60] * 6
    texts = good + bad + failed + good[:2] + ["long " + good[0] * 300]
    rows = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert all(rows[i].good for i in range(80))
    assert not any(rows[i].good or rows[i].failed for i in range(80, 88))
    assert all(rows[i].failed and not rows[i].good for i in range(88, 118))
    assert rows[118].votes == rows[0].votes and rows[120].failed
