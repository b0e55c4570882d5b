"""From raw documents to encoded training text, stage by stage.

``run(spark, tables_dir)`` applies ``STAGES`` to the documents of a folder of
tables. Each stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.llm.exact_dedup import drop_copies
from corate.llm.language import fit_dictionaries, identify_language
from corate.llm.mixing import mixed_documents
from corate.llm.near_duplicates import drop_near_duplicates
from corate.llm.pieces import encoded_documents
from corate.llm.texts import table
from corate.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; the others get the one found.

    Where no document names its language there is nothing to learn from, and all stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    found = identify_language(docs, dictionaries)
    return found.where("not rejected").withColumn("lang", found.lang_pred).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each class of similar texts."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's share of the mix, some documents more than once."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the mix for training."""
    return encoded_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
