"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents or conversations,
and a job of ``(spark, tables_dir)`` that applies it to a folder of tables.
"""
