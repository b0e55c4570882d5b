"""SentencePiece encoding and decoding, with very long texts cut into chunks.

A text is split into the pieces of a SentencePiece vocabulary whose scores have
the highest sum. In max-plus algebra (maximum for sum, sum for product) the best
way through a chunk is a matrix: from how many characters the chunk before has
already covered to how many this one covers of the next. The matrices of a text
are combined associatively, which tells each chunk where it begins and ends, and
every chunk is then encoded by itself. Texts of one chunk skip all that.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.texts import table

CHUNK_CHARS = 1 << 16
SPACE = "▁"
#: Stands for the character that the vocabulary uses for a blank, where a text has it; no valid text holds this one.
PLAIN_SPACE = "\udfff"
WORST = -1e18


class Pieces:
    """A vocabulary whose pieces score the logarithm of their share by Zipf's law.

    A character without a piece is spelled in bytes, which scores less than any piece.
    """

    def __init__(self, model: bytes):
        own = sentencepiece_model_pb2.ModelProto.FromString(model)
        for i, piece in enumerate(own.pieces):
            piece.score = -math.log(i + 1) - math.log(math.log(len(own.pieces)))
        own.trainer_spec.model_type = own.trainer_spec.UNIGRAM
        spec = own.normalizer_spec
        spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces, spec.precompiled_charsmap = False, False, True, b""
        #: Finds the pieces of the highest total score.
        self.within = sentencepiece.SentencePieceProcessor(model_proto=own.SerializeToString())
        self.scores = [p.score for p in own.pieces]
        self.ids = {p.piece: i for i, p in enumerate(own.pieces) if p.type == p.NORMAL and SPACE not in p.piece.lstrip(SPACE)}
        self.spelled = min(self.scores[i] for i in self.ids.values()) - 10
        bytes_ = {int(p.piece[3:5], 16): i for i, p in enumerate(own.pieces) if p.type == p.BYTE}
        self.space = np.array([bytes_[b] for b in SPACE.encode()], np.int32)
        self.text = [p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b"" for p in own.pieces]
        for b, i in bytes_.items():
            self.text[i] = bytes([b])
        self.longest = max(map(len, self.ids))
        #: No piece reaches from one unit, mostly a word, into the next.
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def steps(self, text: str, at: int) -> Iterator[tuple[int, float]]:
        """Where the pieces that start at ``at`` end, and their scores."""
        yield at + 1, self.spelled
        for end in range(at + 1, min(len(text), at + self.longest) + 1):
            if (i := self.ids.get(text[at:end])) is not None:
                yield end, self.scores[i]

    def encode(self, text: str) -> np.ndarray:
        """The ids of the best way through ``text``."""
        if SPACE not in text:
            return np.array(self.within.encode(text), np.int32)
        parts = [np.array(self.within.encode(part), np.int32) for part in text.split(SPACE)]
        return np.concatenate([parts[0], *(x for part in parts[1:] for x in (self.space, part))])

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The max-plus matrix of a chunk of ``size`` characters; ``text`` also holds the start of the next."""
        text, n = marked(text), self.longest
        score = np.full((n, len(text) + n + 1), WORST)
        score[range(n), range(n)] = 0.0
        # All ways meet wherever a unit ends. What lies between the first and last such place adds the same to all of them
        # and is left out: it doesn't change which is best.
        cuts = [m.end() for m in self.units.finditer(text) if n <= m.end() <= size - n]
        skip = (cuts[0], cuts[-1]) if cuts else (size, size)
        at = 0
        while at < size:
            if at == skip[0]:
                score[:, skip[1]] = score[:, at]
                at = skip[1]
                skip = (size, size)
            for end, gain in self.steps(text, at):
                score[:, end] = np.maximum(score[:, end], score[:, at] + gain)
            at += 1
        return score[:, size : size + n]


def marked(text: str) -> str:
    return text.replace(SPACE, PLAIN_SPACE).replace(" ", SPACE)


def after(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: the best way through one chunk and then the next."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def chunk_edges(matrices: list[np.ndarray]) -> list[int]:
    """How many characters of each chunk the one before covers, on the best way through all."""
    upto, state, edges = list(accumulate(matrices, after)), 0, []
    for k in range(len(matrices) - 1, 0, -1):
        state = int(np.argmax(upto[k - 1][0] + matrices[k][:, state]))
        edges.append(state)
    return [0, *reversed(edges)]


@lru_cache(1)
def vocabulary(name: str) -> Pieces:
    """The vocabulary in a worker, read once from the file that Spark has sent along."""
    with open(SparkFiles.get(name), "rb") as f:
        return Pieces(f.read())


def shared_model(spark: SparkSession, path: str) -> str:
    """Sends the model file to all executors; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_pieces(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, chunk, text, ids, exact`` for every row of ``docs``: a row for each chunk of a text.

    ``model`` is a path to a SentencePiece model. ``text`` is the part of the text
    that ``ids`` encode; the parts in order are the whole text. White space counts
    as it is and characters without a piece are spelled in bytes, so decoding gives
    the exact text; ``exact`` says whether it did. A null or empty text is one chunk without ids. Repeated rows
    are encoded each. Other columns are not read.
    """
    name = shared_model(docs.sparkSession, model)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    short = docs.where(F.length("text") <= chunk_chars).select("doc_id", F.lit(0).alias("chunk"), "text")
    size = F.length("text")
    starts = F.posexplode(F.sequence(F.lit(0), size - 1, F.lit(chunk_chars)))
    long = docs.where(size > chunk_chars).select("doc_id", "text", F.xxhash64("text").alias("hash"), starts.alias("chunk", "start"))
    most = 64  # characters of the next chunk that come along; no piece is longer
    chunks = long.select("doc_id", "hash", "chunk", F.substring("text", F.col("start") + 1, F.lit(chunk_chars + most)).alias("text"))

    @F.pandas_udf("array<double>")
    def matrix(texts: pd.Series) -> pd.Series:
        pieces = vocabulary(name)
        return pd.Series([pieces.transfer(t, min(len(t), chunk_chars)).ravel() for t in texts])

    def edges(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("chunk").sort_values("chunk")
        begin = chunk_edges([np.array(m).reshape(math.isqrt(len(m)), -1) for m in rows.matrix])
        return pd.DataFrame({"doc_id": rows.doc_id, "hash": rows.hash, "chunk": rows.chunk, "begin": begin, "over": [*begin[1:], 0]})

    found = chunks.select("doc_id", "hash", "chunk", matrix("text").alias("matrix")).groupBy("doc_id", "hash").applyInPandas(
        edges, "doc_id bigint, hash bigint, chunk int, begin int, over int"
    )
    own = F.substring("text", F.col("begin") + 1, F.lit(chunk_chars) + F.col("over") - F.col("begin"))
    cut = chunks.join(found, ["doc_id", "hash", "chunk"]).select("doc_id", "chunk", own.alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(name)
        for batch in (b.slice(i, 128) for b in batches for i in range(0, b.num_rows, 128)):
            texts = batch.column(2).to_pylist()
            ids = [pieces.encode(t) for t in texts]
            exact = pa.array([pieces.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, exact], names=["doc_id", "chunk", "text", "ids", "exact"])

    return short.union(cut).mapInArrow(encode, "doc_id bigint, chunk int, text string, ids array<int>, exact boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` stand for; null ids give an empty one."""
    name = shared_model(encoded.sparkSession, model)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        pieces = vocabulary(name)
        return pd.Series([pieces.decode([] if x is None else x.tolist()) for x in ids])

    return encoded.withColumn("decoded", decode("ids"))


def encoded_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The ids of each text, and whether they decode to exactly that text.

    Without a path, the model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select("doc_id", "chunk", F.size("ids").alias("n_ids"), "ids", "exact")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of a SentencePiece vocabulary."""
    return encoded_documents(table(spark, tables_dir, "documents"))
