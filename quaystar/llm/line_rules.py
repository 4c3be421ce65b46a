"""Quality rules from how often a host repeats a line across its documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.llm.common import as_rows, saved, text_of, with_text, words_of


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case, with single spaces and trimmed."""
    spaced = F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.split(spaced, " ?\n ?")


def _word_measures(df: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of column ``_text``.

    A three-word window is found again by sorting (hash, position) pairs and
    comparing the words of neighbours, so the work stays near-linear in very long texts.
    """
    df = df.withColumn("_words", words_of(F.col("_text")))
    df = df.withColumn("n_words", F.size("_words").cast("long"))

    def placed(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at"))

    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    df = df.withColumn("_windows", F.sort_array(F.transform(starts, placed)))

    def same_window(a: Column, b: Column) -> Column:
        same = a["hash"] == b["hash"]
        for k in range(3):
            same = same & (F.get("_words", a["at"] + k) == F.get("_words", b["at"] + k))
        return F.coalesce(same, F.lit(False))

    def repeated(x: Column, i: Column) -> Column:
        return same_window(x, F.get("_windows", i - 1)) | same_window(x, F.get("_windows", i + 1))

    df = df.withColumn(
        "_repeats",
        F.transform(F.filter("_windows", repeated), lambda x: x["at"]),
    )
    covered = F.array_distinct(F.concat(
        "_repeats", F.transform("_repeats", lambda x: x + 1), F.transform("_repeats", lambda x: x + 2)
    ))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return df.select(
        "*",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    ).drop("_words", "_windows", "_repeats", "_lines")


def measure_documents(docs: DataFrame) -> DataFrame:
    """One pass over the texts: the word measures and the hashed lines of every document.

    Columns: doc_id, host, row_key (equal for repeated rows), text_key (equal for
    equal texts), the measures, base_failed, and lines: an array of (line, words)
    for the lines that have a word.
    """
    df = docs.select("doc_id", F.col("source").alias("host"), text_of("text").alias("_text"))
    df = _word_measures(df)

    def hashed(line: Column) -> Column:
        return F.struct(F.xxhash64(line).alias("line"), F.size(F.split(line, " ")).alias("words"))

    lines = F.transform(F.array_remove(normal_lines(F.col("_text")), ""), hashed)
    return df.select(
        "doc_id", "host",
        row_hash().alias("row_key"), F.xxhash64("_text").alias("text_key"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        lines.alias("lines"),
    )


def row_hash() -> Column:
    """Equal for repeated rows of the columns doc_id, host and _text."""
    return F.xxhash64("doc_id", "host", "_text")


def frequent_lines(measured: DataFrame, min_documents: int, min_share: float, enough_documents: int, min_line_words: int) -> DataFrame:
    """(host, line, n_documents) of the lines over the limits.

    Equal texts count as one document, in the host's size too, so a document that is copied many
    times neither turns its own lines into boilerplate nor hides that of others. The first grouping spreads a line that
    most documents have over all tasks; the second only adds up partial counts.
    """
    once = (measured.select("host", "text_key", F.inline("lines"))
            .groupBy("host", "line", "words", "text_key").agg(F.lit(1).alias("one")))
    counts = once.groupBy("host", "line", "words").agg(F.count("*").alias("n_documents"))
    counts = counts.filter(F.col("n_documents") >= min_documents)
    texts = measured.select(F.col("host").alias("_host"), "text_key").distinct()
    hosts = texts.groupBy("_host").agg(F.count("*").alias("_size"))
    return (counts.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
            .filter((F.col("n_documents") >= min_share * F.col("_size"))
                    | ((F.col("n_documents") >= enough_documents) & (F.col("words") >= min_line_words)))
            .select("host", "line", "n_documents"))


def line_verdicts(docs: DataFrame, min_documents: int = 20, min_share: float = 0.1,
                  min_left: float = 0.5, min_words: int = 50, enough_documents: int = 40, min_line_words: int = 5) -> DataFrame:
    """One row per document: its measures, the lines its host repeats too often, and the verdict.

    A line is removed when at least ``min_documents`` different texts of its host and at
    least ``min_share`` of all its different texts have it. On a host of any size, ``enough_documents``
    texts are enough for a line of ``min_line_words`` words, which is no mere heading. A document is depleted, and not
    kept, when under ``min_words`` words or under ``min_left`` of its words are left.
    Documents that fail the base rules (under 50 words, or over half of the words in
    repeated three-word windows) are not kept either.

    ``docs`` needs doc_id, source and text; other columns are ignored. A null text is empty,
    a null source is a host of its own, repeated rows get one result each, and an empty
    table gives an empty result.
    """
    measured = saved(measure_documents(docs), "lines")
    frequent = frequent_lines(measured, min_documents, min_share, enough_documents, min_line_words).select(
        F.col("host").alias("_host"), F.col("line").alias("_line"))
    found = measured.select("row_key", "host", F.explode("lines.line").alias("line"))
    found = (found.join(frequent, (found.line == F.col("_line")) & found.host.eqNullSafe(F.col("_host")), "left_semi")
             .groupBy("row_key").agg(F.collect_set("line").alias("removed_lines")))
    out = measured.join(found, "row_key", "left")
    removed = F.coalesce("removed_lines", F.array().cast("array<bigint>"))
    out = out.withColumn("removed_lines", removed)
    gone = F.filter("lines", lambda x: F.array_contains("removed_lines", x["line"]))
    gone_words = F.aggregate(gone, F.lit(0).cast("long"), lambda total, x: total + x["words"])
    left = F.col("n_words") - F.when(F.size("removed_lines") > 0, gone_words).otherwise(F.lit(0))
    out = out.withColumn("n_words_left", left.cast("long"))
    depleted = (F.col("n_words_left") < min_words) | (F.col("n_words_left") < min_left * F.col("n_words"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"), "n_words_left", "removed_lines", "row_key",
    )


def apply_line_rules(docs: DataFrame, **limits: float) -> DataFrame:
    """The kept documents with all their columns, without the lines their host repeats too often.

    Takes the limits of ``line_verdicts``. Every row is judged by its own text, also where it has no
    doc_id or shares it with others.
    """
    verdicts = line_verdicts(docs, **limits).filter("kept").groupBy(F.col("row_key").alias("judged"), F.col("doc_id").alias("judged_id")).agg(
        F.first("removed_lines").alias("removed"))
    keyed = as_rows(docs).select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("host"), text_of("row.text").alias("_text"))
    keyed = keyed.select("row", row_hash().alias("row_key"))
    out = keyed.join(verdicts, (F.col("row_key") == F.col("judged")) & F.col("row.doc_id").eqNullSafe(F.col("judged_id")))

    def stays(line: Column) -> Column:
        return ~F.array_contains("removed", F.xxhash64(F.trim(F.element_at(normal_lines(line), 1))))

    text = F.col("row.text")
    cleaned = F.array_join(F.filter(F.split(text, "\n"), stays), "\n")
    return out.select(
        *with_text(docs, F.when(F.size("removed") > 0, cleaned).otherwise(text)))
