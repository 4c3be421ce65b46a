"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all documents the one before it kept. What
it returns is written as a table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.llm.chunk_recipes import drop_exact_copies
from quaystar.llm.common import saved
from quaystar.llm.line_rules import apply_line_rules
from quaystar.llm.mixing import mixed_documents
from quaystar.llm.near_copies import drop_near_copies
from quaystar.llm.packing import pack_documents
from quaystar.llm.queries import vocabulary
from quaystar.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops repeated lines of a host, and documents that are short, repetitive or left depleted."""
    return apply_line_rules(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come to their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences of 4096 tokens, with the token ids of each piece."""
    return pack_documents(docs, vocabulary(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
