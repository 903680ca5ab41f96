"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

``STAGES`` are functions of ``(spark, docs, data_dir)``. Each is written as a table that the
next one reads, so a lost executor repeats at most one stage. ``data_dir`` holds the side
tables: ``labels`` for the quality model and ``benchmark`` for decontamination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.llm import contamination, mixing, near_copies, quality, tokens
from fleetrisk.llm.tables import read, saved


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_leaked(docs, read(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as a token table, described document by document."""
    return tokens.token_digests(tokens.write_tokens(docs))


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("decontamination", unseen_documents),
    ("mixing", mixed_documents),
    ("tokens", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last one."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
