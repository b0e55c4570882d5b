"""Toxic spans by a linear-chain conditional random field.

The field tags each word of a text as clean or toxic from the word itself and
the tag before it. Its forward-backward marginals give every word a probability
of being toxic; the highest one scores the document, and runs of words above
one half are the offending spans.

Labels name documents, not words. Words are therefore labelled first: in a toxic
document, those that toxic documents use far more often. Copies of one document
count as one: how many documents use a word independently is judged by how many
different words it follows, less what a single document brings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import split_number, table

#: The field is trained on about this many labelled documents at most.
TRAINING_DOCS = 8_000
#: A word is a sign of toxicity if at least so many toxic documents, and such a share of them, use it independently ...
LEAST_DOCS = 3
LEAST_SHARE = 0.02
#: ... and is so many times (as a natural logarithm) more frequent there than in clean ones.
LEAST_LOG_RATIO = 2.5
#: Words on either side of a sign that a training sequence takes in.
AROUND = 8
STEPS = 150
WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """The words of ``text`` in small letters; none for a text without letters."""
    return " ".join(WORDS.findall(text)).lower().split()


@dataclass(frozen=True)
class Field:
    """Weights in favour of the toxic tag: of each sign (number 0: any other word) and, by tag before it, of a tag."""

    signs: dict[str, int]
    word: np.ndarray
    moves: np.ndarray


def signs_of(texts: list[str], toxic: list[int]) -> dict[str, int]:
    """The words that mark toxic documents, numbered from 1."""
    contexts: set[tuple[str, str]] = set()
    uses: Counter = Counter()
    holders: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        words = words_of(text)
        if label:
            contexts.update(zip(["", *words], words))
            uses.update(words)
        holders[label].update(set(words))
    n_toxic, signs = sum(toxic), []
    for word, n in Counter(word for _, word in contexts).items():
        independent = n * holders[1][word] / uses[word]
        ratio = log((independent + 0.5) / (n_toxic + 1)) - log((holders[0][word] + 0.5) / (len(toxic) - n_toxic + 1))
        if independent >= max(LEAST_DOCS, LEAST_SHARE * n_toxic) and ratio >= LEAST_LOG_RATIO:
            signs.append(word)
    return {w: i + 1 for i, w in enumerate(sorted(signs))}


def marginals(emit: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sequences (n, length, 2) of potentials: P(tag) at each word, P(tag, next tag) at each step."""
    n, length, _ = emit.shape
    forward, back = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(length):
        if t:
            forward[:, t] = forward[:, t - 1] @ moves * emit[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[:, t] = (back[:, t + 1] * emit[:, t + 1]) @ moves.T
        back[:, t] /= back[:, t].sum(1, keepdims=True)
    tags = forward * back
    pairs = forward[:, :-1, :, None] * moves * (emit * back)[:, 1:, None, :]
    return tags / tags.sum(2, keepdims=True), pairs / pairs.sum((2, 3), keepdims=True)


def train(texts: list[str], toxic: list[int]) -> Field:
    """Fits the weights to the labelled words around each sign, by gradient ascent on their likelihood."""
    signs = signs_of(texts, toxic)
    rows, tags = [], []
    for text, label in zip(texts, toxic, strict=True):
        ids = np.array([0] * AROUND + [signs.get(w, 0) for w in words_of(text)] + [0] * AROUND)
        for i in [AROUND, *np.flatnonzero(ids)]:
            rows.append(np.resize(ids[i - AROUND : i + AROUND + 1], 2 * AROUND + 1))
            tags.append((rows[-1] > 0) * label)
    word, moves = np.zeros(len(signs) + 1), np.zeros((2, 2))
    if not rows:
        return Field(signs, word - 5, moves)
    # Most sequences hold no sign or a single one: equal ones are worked out once and count as often as they occur.
    both, times = np.unique(np.hstack([rows, tags]), axis=0, return_counts=True)
    x, y = np.hsplit(both, 2)
    each = np.repeat(times, x.shape[1])
    seen = np.bincount(x.ravel(), weights=each, minlength=len(word))
    told = np.bincount(x.ravel(), weights=y.ravel() * each, minlength=len(word))
    steps = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b)).sum(1) @ times for b in (0, 1)] for a in (0, 1)])
    word = np.log((told + 0.5) / (seen - told + 0.5))
    for _ in range(STEPS):
        emit = np.stack([np.ones(x.shape), np.exp(word)[x]], axis=2)
        p, pairs = marginals(emit, np.exp(moves))
        word = np.clip(word + (told - np.bincount(x.ravel(), weights=p[:, :, 1].ravel() * each, minlength=len(word)) - 0.01 * word) / (seen + 1), -12, 12)
        moves = np.clip(moves + (steps - np.einsum("n,nlab->ab", times, pairs)) / (steps.sum() + 1), -4, 4)
    return Field(signs, word, moves)


class Tagger:
    """Applies a field to whole texts.

    Between two signs all words are alike, so the field's step over a run of n
    such words is the n-th power of one matrix, and only signs are visited.
    """

    LONGEST = 64  # after so many equal steps the power has settled

    def __init__(self, field: Field):
        self.field, moves = field, np.exp(field.moves)
        step, powers = moves * np.array([1.0, np.exp(field.word[0])]), [np.eye(2)]
        for _ in range(self.LONGEST):
            power = powers[-1] @ step
            powers.append(power / power.sum())
        self.moves, self.powers = moves, powers

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The highest marginal of a sign, 0 without signs, and the spans with their offsets."""
        words, signs = words_of(text), self.field.signs
        at = [i for i, w in enumerate(words) if w in signs]
        if not at:
            return 0.0, []
        gaps = [min(b - a - 1, self.LONGEST) for a, b in zip([-1, *at], [*at, len(words)])]
        emit = [np.array([1.0, np.exp(self.field.word[signs[words[i]]])]) for i in at]
        forward, message = [], np.ones(2) @ self.powers[gaps[0]]
        for i, e in enumerate(emit):
            message = (message if i == 0 and gaps[0] == 0 else message @ self.moves) * e
            forward.append(message := message / message.sum())
            message = message @ self.powers[gaps[i + 1]]
        p, message = [0.0] * len(at), np.ones(2)
        for i in range(len(at) - 1, -1, -1):
            message = self.powers[gaps[i + 1]] @ message
            both = forward[i] * message
            p[i] = float(both[1] / both.sum())
            message = self.moves @ (emit[i] * message)
            message /= message.sum()
        found, spans, last = dict(zip(at, p)), [], -2
        for i, m in enumerate(WORDS.finditer(text)):
            if found.get(i, 0.0) >= 0.5:
                if last == i - 1:
                    spans[-1]["end"] = m.end()
                else:
                    spans.append({"start": m.start(), "end": m.end()})
                last = i
        return max(p), spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Field:
    """A field from the labelled documents, or from an even sample if there are more than ``training_docs``."""
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, training_docs / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(labels), "doc_id").orderBy("doc_id").toPandas()
    return train(rows.text.tolist(), rows.toxic.astype(int).tolist())


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``toxicity``: a score from 0 to 1 and the toxic spans, as code-point offsets.

    Only ``text`` is read, whole. A null or empty text, or one without any sign
    of toxicity, scores 0 and has no spans.
    """

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(field)
        for texts in batches:
            yield pd.DataFrame([tagger.score(t or "") for t in texts], columns=["score", "spans"])

    return docs.withColumn("toxicity", tagged("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    field = fit_toxicity(docs, labels.where(split_number(F.col("doc_id"), 5) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), field)
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", (split_number(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "toxicity.spans"
    )
