"""What the corpus operators share: the word rule, null text, and work tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.session import new_work_location

# Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, SPACES), "")


def as_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that no column name of its own can clash with a step's."""
    return docs.select(F.struct("*").alias("row"))


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` taken from ``row``, with another text."""
    return [(text if name == "text" else F.col("row").getField(name)).alias(name) for name in docs.columns]


def row_key(digest: Column) -> Column:
    """What tells rows apart: the doc_id, if there is one, and the digest of the text."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), digest)


def kept_rows(docs: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by ``verdicts``, which has a row_key and kept for each of them.

    Rows with the same key are alike, so where only one of them stays, it may be any.
    """
    judged = verdicts.groupBy("row_key").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
    judged = saved(judged.filter("n_kept < n"), "dropped")
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    whole = rows.join(judged, "row_key", "left_anti").select("row")
    single = rows.join(judged.filter("n_kept > 0"), "row_key", "left_semi").groupBy("row_key").agg(F.first("row").alias("row"))
    return whole.union(single.select("row")).select("row.*")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a table in the shared work folder and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor only costs its own tasks. The table stays until the folder's
    owner clears it, since results that are still lazy read it.
    """
    spark = df.sparkSession
    location = new_work_location(spark, purpose)
    df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)
