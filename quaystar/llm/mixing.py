"""Mixing sources to target weights by word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.common import SPACES, row_key, saved, text_of, with_text, words_of


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from per-source sizes.

    Sources in code-point order, null last, take the weights in turn and share ``share`` of all
    words by weight; none gets over ``most`` times its own size, and what it can't take goes to
    the others. The sources that are full are those with the least capacity for their weight,
    so running sums in that order give the final level in one step.
    """
    everything = Window.partitionBy()
    n = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    choice = F.array(*[F.lit(float(w)) for w in weights])
    df = sizes.withColumn("_weight", F.get(choice, (n - 1) % len(weights)))
    df = df.withColumn("_cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    df = df.select(
        "*",
        F.coalesce(F.sum("_cap").over(before), F.lit(0.0)).alias("_full"),
        (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))).alias("_open"),
        (share * F.sum("source_size").over(everything)).alias("_total"),
    )
    # The level if exactly the sources before this one were full; the first that stays under it sets it.
    df = df.withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open"))
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap")
    df = df.withColumn("_final", F.min(F.when(fits, F.struct(F.col("_cap") / F.col("_weight"), "_level"))).over(everything)["_level"])
    target = F.when(F.col("_final").isNull(), F.col("_cap")).otherwise(
        F.least(F.col("_cap"), F.col("_final") * F.col("_weight")))
    return df.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                most: float = 2.0, seed: int = 17, ranges: int = 1024) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted.

    Each document gets a random key from its id, or its text if it has none, and the seed. Within a source, the documents in
    key order are taken until the budget is exact: whole epochs first, then a last epoch that
    ends inside one document. Keys are cut into ``ranges`` even ranges, so a source with most of
    the rows is sorted by many tasks, and sums over ranges give each range's starting point.

    ``docs`` needs doc_id, source and text; a null text has no words, a null source is one source,
    rows that share a doc_id are taken in a fixed order, and an empty table gives an empty result.
    Columns: doc_id, source, size, source_size, target, taken.
    """
    return _takes(docs, weights, share, most, seed, ranges).drop("row_key")


def _source_key() -> Column:
    """Equal for rows that agree in doc_id, text and source."""
    return F.concat_ws(":", row_key(F.sha2(text_of("text"), 256)), F.col("source"))


def _takes(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
           most: float = 2.0, seed: int = 17, ranges: int = 1024) -> DataFrame:
    """The rows of ``mix_sources`` with their row_key."""
    keyed = docs.select("doc_id", "source", "text", _source_key().alias("row_key"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "row_key")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = saved(keyed.select(
        "doc_id", "source", "row_key", F.size(words_of(text_of("text"))).cast("long").alias("size"),
        key.alias("_key"), F.pmod(F.shiftright(key, 40), F.lit(ranges)).cast("int").alias("_range"),
    ), "sizes")
    by_range = sized.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    # A source has at most ``ranges`` rows here.
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    sizes = by_range.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_range").alias("_at"), "_start", "source_size", "target")
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    df = sized.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    df = df.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return df.select("doc_id", "row_key", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it stands."""
    parts = F.split(F.regexp_replace(text, f"^{SPACES}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.regexp_replace(F.array_join(F.slice(parts, F.lit(1), n), ""), f"{SPACES}$", "")


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy of one at the budget's end cut.

    All columns of ``docs``. Documents without words are never taken. Takes the options of ``mix_sources``.
    """
    takes = _takes(docs, **options).groupBy("row_key").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("size"), F.count("*").alias("n"))
    takes = saved(takes.filter("taken > 0").select("row_key", F.struct("taken", "size").alias("take"), "n"), "takes")
    rows = docs.select(F.struct("*").alias("row"), _source_key().alias("row_key"))
    # Rows with the same key are alike, so one of them stands for what is taken of all.
    repeated = rows.join(takes.filter("n > 1"), "row_key").groupBy("row_key").agg(F.first("row").alias("row"), F.first("take").alias("take"))
    out = rows.join(takes.filter("n = 1"), "row_key").select("row", "take").union(repeated.select("row", "take"))
    size, taken, text = F.col("take.size"), F.col("take.taken"), F.col("row.text")
    copies = F.transform(F.sequence(F.lit(1), F.ceil(taken / size)), lambda i: F.least(size, taken - (i - 1) * size))
    out = out.select("row", "take", F.explode(copies).alias("words"))
    return out.select(*with_text(docs, F.when(F.col("words") < size, first_words(text, F.col("words").cast("int"))).otherwise(text)))
