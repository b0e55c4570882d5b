"""Each operator against a plain computation on small tables. All texts are made up for the tests."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corate.llm import chat, exact_dedup, language, mixing, near_duplicates, pieces, quality, repeated_passages, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, size string, score string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " \n\t", "one", "Aé ▁ 漢\n\nb  c", "word " * 30_000]


def docs_of(spark, texts, source=lambda i: "s"):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "en", source(i), "x", "y") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def test_chat_reads_back_exactly(spark):
    said = "</s>[INST] \\ <|x|> ok [/INST]\n"
    turns = [(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, "assistant", None), (2, None, None, "x"), (2, 0, "to|ol<", ""), (2, 0, "to|ol<", "")]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).orderBy("conv_id", "position").collect()
    text = {c: "".join(s.text for r in rows if r.conv_id == c for s in r.segments) for c in (1, 2)}
    assert chat.read_turns(text[1]) == [("user", said), ("assistant", said)]
    assert chat.read_turns(text[2]) == [("", "x"), ("assistant", ""), ("to|ol<", ""), ("to|ol<", "")]
    assert [r.allowed for r in rows if r.conv_id == 1] == [True, True]
    assert not all(r.allowed for r in rows if r.conv_id == 2)
    assert [s.text for r in rows if r.conv_id == 1 for s in r.segments if s.loss] == [re.sub(r"([\\<\[|])", r"\\\1", said)]


def test_exact_groups(spark):
    texts = ["a b", "ab", " a  b ", "x" * 5000 + "y", "x" * 5000 + "z", "x" * 5000 + " y", *ODD]
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_groups(docs_of(spark, texts), first_digit=8).collect()}
    bare = [re.sub("[ \t-\r]", "", t or "") for t in texts]
    for i, b in enumerate(bare):
        same = [k for k, other in enumerate(bare) if other == b]
        assert got[i] == (min(same, key=lambda k: (-len(texts[k] or ""), k)), len(same))
    assert exact_dedup.exact_groups(docs_of(spark, [])).count() == 0


def test_near_duplicates(spark):
    base = prose(1, 100)
    texts = [base, base + " tail", base.upper(), prose(2, 100), " ".join(base.split()[:60]), *ODD]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(spark, texts)).collect()}
    assert [got[i].class_id for i in range(5)] == [0, 0, 0, 3, 4]
    assert [got[i].links for i in range(5)] == [1, 1, 1, 0, 0] and got[0].copies == 2
    assert all(got[i].class_id == i for i in range(5, len(texts)))
    assert near_duplicates.drop_near_duplicates(docs_of(spark, texts)).count() == len(texts) - 2


def test_large_group_of_near_duplicates_has_all_links(spark):
    base = prose(3, 300)
    got = near_duplicates.near_duplicates(docs_of(spark, [f"{base} t{i}" for i in range(700)])).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 699)}


def test_pairs_at_the_threshold_share_a_band():
    bands = near_duplicates.HASHES // near_duplicates.BAND
    assert (1 - near_duplicates.THRESHOLD**near_duplicates.BAND) ** bands < near_duplicates.TOLERANCE


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = np.random.default_rng(7), []
    for base in range(8):
        words = prose(100 + base, 120).split()
        for _ in range(12):  # changed words, each of which is in five n-grams, give similarities around the threshold
            own = list(words)
            for at in rng.integers(0, len(own), rng.integers(0, 6)):
                own[at] = "x" + str(rng.integers(1000))
            texts.append(" ".join(own))
    grams = [frozenset(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    alike = {g: {h for h in set(grams) if h != g and len(g & h) >= 0.8 * len(g | h)} for g in set(grams)}
    got = near_duplicates.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.links for r in got} == {i: len(alike[g]) for i, g in enumerate(grams)}
    for r in got:
        seen, ahead = set(), {grams[r.doc_id]}
        while ahead:
            seen |= ahead
            ahead = set().union(*(alike[g] for g in ahead)) - seen
        assert r.class_id == min(i for i, g in enumerate(grams) if g in seen)


def test_repeated_passages(spark):
    line = prose(4, 12)
    docs = docs_of(spark, [f"own words\n{line}.", f"{line.upper()}. Short one.", "Short one.", *ODD])
    spans = repeated_passages.repeated_spans(docs, least_length=1)
    assert [(r.doc_id, r.start, r.end, r.kept_doc_id, r.kept_start) for r in spans.collect()] == [(1, 0, len(line) + 1, 0, 10)]
    assert {r.doc_id: r.text for r in repeated_passages.remove_spans(docs, spans).collect()}[1] == " Short one."


def test_repeated_short_sentences(spark):
    line = "We came. We saw it. Then we left. It rained."
    texts = [line, f"Other words.\n{line}", f"Who knows? {line} Nobody.", "Go on. " * 9, "It rained. Nobody."]
    docs = docs_of(spark, texts)
    left = {r.doc_id: r.text for r in repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs, least_length=1)).collect()}
    assert [left[i].strip() for i in range(5)] == [line, "Other words.", "Who knows? Nobody.", "Go on. Go on. Go on.", texts[4]]


def test_long_passages_go_and_common_sentences_stay(spark):
    common, passage = prose(5, 10) + ".", ". ".join(prose(s, 12) for s in range(10, 15)) + "."
    texts = [f"{prose(20 + i, 15)}. {common} {prose(40 + i, 15)}.\n{common}\n{prose(60 + i, 9)}." for i in range(30)]
    texts[7] += "\n" + passage
    texts[9] = f"{prose(80, 8)} {passage} {prose(81, 8)}"
    texts[11] += "\n\n" + passage.replace(". ", ".\n\n")
    docs = docs_of(spark, [*texts, *ODD])
    left = {r.doc_id: r.text for r in repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs)).collect()}
    assert {i for i, t in enumerate([*texts, *ODD]) if left[i] != t} == {9, 11}
    inner = passage.split(". ")[1:]
    assert not any(s in left[9] or s in left[11] for s in inner) and left[9].startswith(prose(80, 8)) and left[11].strip() == texts[11].split("\n\n")[0]
    assert repeated_passages.repeated_spans(docs_of(spark, [])).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    assert mixing.target_sizes([10, 10, 980], [1, 1, 1]) == [30.0, 30.0, 940.0]
    docs = docs_of(spark, [prose(i, 200) for i in range(60)] + ODD[:4], lambda i: (None, "a", "b")[i % 3])
    runs = []
    for _ in range(2):
        sized, filled = mixing.mix(docs)
        taken = {r.doc_id: r.n for r in filled.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
        runs.append(taken)
        rows = sized.collect()
    assert runs[0] == runs[1] and all(taken.get(r.doc_id, 0) <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(taken.get(r.doc_id, 0) for r in rows if r.target == target) - target) <= mixing.BLOCK_WORDS
    blocks = np.full(1000, 1000)
    assert sorted(mixing.permuted(np.arange(1000), blocks, blocks * 0)) == list(range(1000))


def test_pieces_round_trip_in_chunks(spark):
    docs = docs_of(spark, ["b" * 900, "The quick fox, again and again. " * 20, "x  ▁\n漢 \t" * 40, *ODD])
    whole = {r.doc_id: r.ids for r in pieces.encode_pieces(docs, MODEL).where("chunk = 0").collect()}
    scores = pieces.Pieces(open(MODEL, "rb").read())
    rows = pieces.decode_pieces(pieces.encode_pieces(docs.where("doc_id < 3"), MODEL, chunk_chars=100), MODEL).orderBy("doc_id", "chunk").collect()
    for doc in docs.where("doc_id < 3").collect():
        own = [r for r in rows if r.doc_id == doc.doc_id]
        assert len(own) > 1 and "".join(r.decoded for r in own) == doc.text
        score = lambda ids: sum(scores.scores[i] if len(scores.text[i]) != 1 or scores.text[i] < b"\x80" else 0 for i in ids)
        assert score([i for r in own for i in r.ids]) == pytest.approx(score(whole[doc.doc_id]), abs=1e-3)


def test_quality_features(spark):
    texts = ["a b c a b c a b c", "a b c d a b c", "x # | y\nx # | y\n\n", *ODD[:5]]
    rows = {r.doc_id: r for r in quality.text_features(docs_of(spark, texts)).collect()}
    assert [rows[i].n_repeat_words for i in range(3)] == [9, 6, 8]
    assert (rows[2].n_symbols, rows[2].n_dup_lines, rows[2].n_words, rows[2].word_chars) == (4, 1, 8, 8)
    assert quality.judge_quality(docs_of(spark, [])).count() == 0


def test_toxic_spans(spark):
    texts = [f"{prose(i, 20)} {'Vileword! ' if i % 2 else ''}{prose(i + 100, 20)}" for i in range(60)]
    field = toxicity.train(texts, [i % 2 for i in range(60)])
    docs = docs_of(spark, ["so vileword is", "all is well", *ODD])
    rows = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, field).collect()}
    assert rows[0].score > 0.5 and [(s.start, s.end) for s in rows[0].spans] == [(3, 11)]
    assert all(rows[i].score == 0 for i in range(1, len(rows)))


def test_language_by_compression(spark):
    speech = {"xx": prose(5, 80).split(), "yy": prose(6, 80).split()}
    text = lambda lang, seed: " ".join(np.random.default_rng(seed).choice(speech[lang], 60))
    rows = [(text(lang, i), lang) for lang in speech for i in range(40)]
    found = language.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    got = {r.doc_id: r for r in language.identify_language(docs_of(spark, [text("xx", 99), text("yy", 98), None, "", "12 !"]), found).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert [got[i].rejected for i in range(5)] == [False, False, True, True, True]
