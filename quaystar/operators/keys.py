"""Key operators: first row per natural key, surrogate keys, insert-if-absent, lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART, ROW = "_part", "_row"


def first_per_key(df: DataFrame, key: str, order: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """The whole first row (lowest ``order``) of each ``key``, as (key, order..., attrs...).

    Written as a minimum over a struct that leads with the order columns, so
    every map task reduces its rows to one per key first: a key holding a
    large share of the rows never meets as a whole in one task.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(a) for a in attrs])).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *attrs)])


# Writes a result once where every executor can read it, and reads it back.
Keep = Callable[[DataFrame], DataFrame]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, where it stays as long as the cluster keeps it."""
    return df.checkpoint(eager=True)


def place_rows(df: DataFrame, order: Sequence[str], last: Column | None = None) -> DataFrame:
    """Add each row's place: its range of ``order`` and its number there. Rows for which ``last`` is true follow the others."""
    after = [] if last is None else [last]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*after, *order)
    # monotonically_increasing_id counts a partition's rows from 0 in its lower 33 bits.
    place = F.monotonically_increasing_id()
    return ranged.select("*", F.shiftright(place, 33).alias(PART), place.bitwiseAND(F.lit((1 << 33) - 1)).alias(ROW))


def number_rows(placed: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """Number written rows of ``place_rows``, less those that were to follow the others, by shifting each range by the sizes before it."""
    # One row per partition, so one task can add up their sizes.
    earlier = Window.orderBy("_sized").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(F.col(PART).alias("_sized")).agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select("_sized", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    key = F.lit(start + 1).cast("bigint") + F.col("_before") + F.col(ROW)
    return placed.join(sizes, F.col(PART) == F.col("_sized")).withColumn(key_col, key).drop(PART, ROW, "_sized", "_before")


def assign_keys(df: DataFrame, key_col: str, order: Sequence[str], start: int = 0, keep: Keep = checkpointed) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` into ``key_col``.

    The rows are range-partitioned and sorted, numbered within their partition as ``keep``
    writes them, and shifted by the sizes of the partitions before
    theirs. ``order`` must be unique; the numbers then depend on the rows alone, wherever the
    ranges are cut, so a replayed load gets the same keys.
    """
    return number_rows(keep(place_rows(df, order)), key_col, start)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest surrogate key in use, 0 for an empty table."""
    v = df.agg(F.max(key_col)).first()[0]
    return int(v) if v is not None else 0


def insert_if_absent(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` is not in ``existing``; existing members never change."""
    return new.join(existing.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def resolve_keys(
    df: DataFrame, dim: DataFrame, natural: str, dim_natural: str, dim_key: str, out: str
) -> DataFrame:
    """Add ``out``: the surrogate key of the member whose natural key equals ``df[natural]``.

    A NULL or unknown key gives NULL. Keys compare exactly.
    """
    lookup = dim.select(F.col(dim_natural).alias(f"_{out}_nk"), F.col(dim_key).alias(out))
    return df.join(lookup, F.col(natural) == F.col(f"_{out}_nk"), "left").drop(f"_{out}_nk")
