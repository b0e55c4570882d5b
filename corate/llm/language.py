"""Language identification by compression.

Each language has a Zstandard dictionary of raw text in that language. A text
is encoded with every dictionary, and the language whose dictionary gives the
smallest result wins: text compresses best against text that shares its words.
When the two best sizes are close, the text is rejected as undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import split_number, table

UNKNOWN = "und"
#: A dictionary holds at most so many passages of so many characters for each language.
PASSAGES = 256
PASSAGE_CHARS = 400
#: Long texts are encoded in blocks of so many bytes, so that the dictionary counts throughout.
BLOCK = 2048
#: A few words give too few bytes to compare. Texts under SHORT bytes are therefore encoded
#: behind other text of the language, PRIMERS times with another PRIMER bytes.
SHORT = 200
PRIMER = 1000
PRIMERS = 12
LEVEL = 5
#: Least share by which the best size must lie below the second best.
MARGIN = 0.002

#: ASCII capitals become small letters; what is no letter becomes a blank.
LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain(text: str) -> bytes:
    """``text`` as small letters in UTF-8, with one blank for each run of other characters."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


def fit_dictionaries(labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``labelled``, from a bounded sample of its texts.

    Rows without a language or text teach nothing. The sample takes the text with
    the lowest hash in each of ``passages`` buckets, so it does not depend on how
    the rows are stored, and no language is gathered whole.
    """
    order = F.xxhash64("text")
    passage = F.struct(order.alias("order"), F.substring("text", 1, passage_chars).alias("text"))
    sample = (
        labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(order, F.lit(passages)).alias("bucket")).agg(F.min(passage).alias("passage"))
        .select("lang", "passage.*").orderBy("lang", "order").toPandas()
    )
    return {lang: b" ".join(map(plain, rows.text)) for lang, rows in sample.groupby("lang")}


class Coder:
    """Encodes texts with the dictionary of one language."""

    def __init__(self, sample: bytes):
        held = sample[-PRIMERS * PRIMER :] if len(sample) > 2 * PRIMERS * PRIMER else b""
        raw = zstandard.ZstdCompressionDict(sample[: len(sample) - len(held)], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        self.zstd = zstandard.ZstdCompressor(dict_data=raw, level=LEVEL, write_content_size=False, write_dict_id=False)
        self.primers = [held[i : i + PRIMER] for i in range(0, len(held), PRIMER)] or [b""]
        self.primed = sum(len(self.zstd.compress(p)) for p in self.primers)

    def size(self, data: bytes) -> float:
        """Bytes that ``data`` takes; for a short text, those it adds to other text of the language."""
        if len(data) < SHORT:
            return (sum(len(self.zstd.compress(p + b" " + data)) for p in self.primers) - self.primed) / len(self.primers)
        return sum(len(self.zstd.compress(data[i : i + BLOCK])) for i in range(0, len(data), BLOCK))


def classify(texts: pd.Series, coders: dict[str, Coder]) -> pd.DataFrame:
    """The best language of each text, and by what share its size is below the second best."""
    found = []
    for text in texts:
        data = plain(text)
        sizes = sorted((coder.size(data), lang) for lang, coder in coders.items())
        found.append((sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 and sizes[1][0] > 0 else float(len(sizes) == 1)))
    return pd.DataFrame(found, columns=["lang_pred", "score"])


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Only ``text`` is read, whole. A text that is null or has no letter gets
    ``und`` and score 0 and is rejected, as is every text if there are no
    dictionaries. Ties go to the language that sorts first and are rejected.
    Columns of ``docs`` named like the new ones are replaced.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = {name: Coder(dictionaries[name]) for name in names}
        for texts in batches:
            yield classify(texts.fillna(""), coders)

    # Spark would otherwise work it out once more for a later filter on the result.
    best = best.asNondeterministic()

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.drop("lang_pred", "score", "rejected")
    if not names:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    guess = docs.select("*", has_letter.alias("_has_letter"), best("text").alias("_best"))
    score = F.when(F.col("_has_letter"), F.least(F.greatest(F.lit(0.0), F.col("_best.score")), F.lit(1.0))).otherwise(0.0)
    return guess.select(
        *docs.columns,
        F.when(F.col("_has_letter"), F.col("_best.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"), (~F.col("_has_letter") | (score < margin)).alias("rejected"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = split_number(F.col("doc_id"), 4) == 2
    dictionaries = fit_dictionaries(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
