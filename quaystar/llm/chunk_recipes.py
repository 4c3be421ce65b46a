"""Exact deduplication by content-defined chunks and ordered lists of their identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.llm.common import SPACES, kept_rows, row_key, saved, text_of

# Cuts are found in the UTF-16 form of a text, with one character for each byte, so that the pattern
# sees letters of any script as two bytes. A chunk ends where ten letters in a row have odd and even numbers in this
# order, which chance brings about every few hundred letters. It has 64 letters at least and 4096 at most, and
# never ends inside a letter of four bytes.
ODD, EVEN = (f"[{''.join(f'\\x{i:02X}' for i in range(first, 256, 2))}]" for first in (1, 0))
RARE = "".join("." + kind for kind in (ODD, ODD, EVEN, EVEN, ODD, EVEN, EVEN, ODD, ODD, EVEN))
WHOLE = r"(?![\xDC-\xDF])"
CHUNK = f"(?s)(?:..){{64,4096}}?(?<={RARE}){WHOLE}|(?:..){{1,4096}}{WHOLE}"


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(text, SPACES, " ")


def _identifier(chunk: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits) if bits < 64 else F.xxhash64(chunk)


def with_chunks(docs: DataFrame) -> DataFrame:
    """Adds the normalised text as ``_text`` and its chunks in order as ``_chunks``.

    Equal passages are cut alike wherever they stand, since the letters around a place decide whether a chunk ends
    there. What is put before or into a text changes only the chunks it touches.
    """
    df = docs.withColumn("_text", normal_text(text_of("text")))
    chunks = F.regexp_extract_all(F.decode(F.encode("_text", "UTF-16BE"), "ISO-8859-1"), F.lit(CHUNK), F.lit(0))
    return df.withColumn("_chunks", F.transform(chunks, lambda c: F.decode(F.encode(c, "ISO-8859-1"), "UTF-16BE")))


def cut_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, chunks, text_sha256) of every document, written once for the two steps that read it."""
    return saved(with_chunks(docs.select("doc_id", "text")).select("doc_id", F.col("_chunks").alias("chunks"), F.sha2("_text", 256).alias("text_sha256")), "chunks")


def chunk_store(cut: DataFrame, bits: int = 64) -> DataFrame:
    """(chunk_id, chunk): every different chunk once. Together with the recipes it rebuilds all texts."""
    chunks = cut.select(F.explode("chunks").alias("chunk"))
    return chunks.select(_identifier(F.col("chunk"), bits).alias("chunk_id"), "chunk").distinct()


def recipes(cut: DataFrame, bits: int = 64) -> DataFrame:
    """(doc_id, recipe, text_sha256): the identifiers of a document's chunks in order."""
    return cut.select("doc_id", F.transform("chunks", lambda c: _identifier(c, bits)).alias("recipe"), "text_sha256")


def exact_copies(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One row per document: the doc_id that stays for its text, the number of equal texts, and kept.

    Texts are equal when they are identical after each run of white space becomes one space. The
    chunk store moves each different chunk once and shows whether an identifier stands for two
    different chunks. Documents are then compared by their short recipes; only those that use
    such a disputed identifier are compared by the digest of their whole text as well.

    ``docs`` needs doc_id and text. A null text is empty, and all empty texts are equal. Exactly one
    row of each text is kept, also where rows repeat a doc_id; one without a doc_id only stays if
    all rows of its text have none. An empty table gives an empty result. ``bits`` is the length of
    the identifiers.
    """
    cut = cut_texts(docs)
    disputed = (chunk_store(cut, bits).groupBy("chunk_id").agg(F.count("*").alias("n")).filter("n > 1")
                .agg(F.collect_list("chunk_id").alias("ids")))
    listed = recipes(cut, bits).withColumn(
        "_whole", F.when(F.arrays_overlap("recipe", disputed.scalar()), F.col("text_sha256")).otherwise(F.lit("")))
    listed = saved(listed.withColumn("_row", F.monotonically_increasing_id()), "recipes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    groups = (listed.groupBy("recipe", "_whole").agg(first.alias("_keep"), F.count("*").alias("group_size"))
              .filter("group_size > 1"))
    groups = saved(groups, "copies").withColumnsRenamed({"recipe": "_recipe", "_whole": "_digest"})
    out = listed.join(groups, (F.col("recipe") == F.col("_recipe")) & (F.col("_whole") == F.col("_digest")), "left")
    return out.select("doc_id", F.coalesce("_keep.doc_id", "doc_id").alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                      F.coalesce(F.col("_row") == F.col("_keep._row"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One document of each text, with all its columns."""
    verdicts = exact_copies(docs, bits).select(row_key(F.col("text_sha256")).alias("row_key"), "kept")
    return kept_rows(docs, row_key(F.sha2(normal_text(text_of("text")), 256)), verdicts)
