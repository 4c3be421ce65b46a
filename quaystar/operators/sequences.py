"""Rows next to each other in a long order, without any key's rows meeting in one task.

The rows are range-partitioned by the whole order, so a vessel with a large share of them spans several tasks.
What a task needs from the ranges before or after its own is one row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from quaystar.operators.keys import PART, ROW, Keep, checkpointed, place_rows


def _in_range() -> WindowSpec:
    return Window.partitionBy(PART).orderBy(ROW)


def _ranges() -> WindowSpec:
    """Over one row per range."""
    return Window.orderBy("_range")


def with_neighbours(df: DataFrame, order: Sequence[str], value: Column, keep: Keep = checkpointed) -> DataFrame:
    """Add ``before`` and ``after``: ``value`` of the rows before and after each one in ``order``, NULL at the ends."""
    placed = keep(place_rows(df.withColumn("_value", value), order))
    ends = placed.groupBy(F.col(PART).alias("_range")).agg(F.min_by("_value", ROW).alias("_first"), F.max_by("_value", ROW).alias("_last"))
    ends = ends.select("_range", F.lag("_last").over(_ranges()).alias("_earlier"), F.lead("_first").over(_ranges()).alias("_later"))
    placed = placed.withColumns({"before": F.lag("_value").over(_in_range()), "after": F.lead("_value").over(_in_range())})
    joined = placed.join(ends, F.col(PART) == F.col("_range"))
    return joined.select(*df.columns, F.coalesce("before", "_earlier").alias("before"), F.coalesce("after", "_later").alias("after"))


def with_latest(df: DataFrame, order: Sequence[str], value: str, keep: Keep = checkpointed) -> DataFrame:
    """Replace NULLs of the column ``value`` by its last value before them in ``order``."""
    placed = keep(place_rows(df, order))
    known = F.when(F.col(value).isNotNull(), F.col(ROW))
    ends = placed.groupBy(F.col(PART).alias("_range")).agg(F.max_by(value, known).alias("_last"))
    ends = ends.select("_range", F.last("_last", ignorenulls=True).over(_ranges().rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    placed = placed.withColumn("_latest", F.last(value, ignorenulls=True).over(_in_range().rowsBetween(Window.unboundedPreceding, 0)))
    latest = F.coalesce("_latest", "_earlier").alias(value)
    return placed.join(ends, F.col(PART) == F.col("_range")).select(*[latest if c == value else c for c in df.columns])
