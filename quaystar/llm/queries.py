"""Ready-to-run reports of the corpus operators over a folder of tables.

Each function takes (spark, folder), where the folder holds the tables as ``{name}.parquet``.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quaystar.llm.chunk_recipes import exact_copies
from quaystar.llm.line_rules import line_verdicts
from quaystar.llm.main_text import extract_pages
from quaystar.llm.mixing import mix_sources
from quaystar.llm.near_copies import near_copies
from quaystar.llm.packing import pack_documents
from quaystar.llm.repeated_passages import drop_repeated_passages, passage_report
from quaystar.llm.token_counts import count_tokens
from quaystar.llm.token_files import read_token_files, write_token_files
from quaystar.llm.web_archives import archive_index, read_archives, write_archives
from quaystar.session import new_work_location
from quaystar.sources.tables import read_table


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word measures of every document and whether its host's repeated lines leave enough of it."""
    return line_verdicts(read_table(spark, folder, "documents")).drop("removed_lines", "row_key")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in compressed token files, as read back from them."""
    location = new_work_location(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), location, vocabulary())
    return read_token_files(spark, location)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its equal texts."""
    return exact_copies(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group by similar sets of four-word shingles."""
    return near_copies(read_table(spark, folder, "documents"), words=4)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that came before."""
    return passage_report(drop_repeated_passages(read_table(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def page_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in web archives, as read back from them."""
    location = new_work_location(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), location)
    return archive_index(read_archives(spark, location))
