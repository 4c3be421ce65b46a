"""Spans of time as whole microseconds: exact arithmetic on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
HOUR = 3_600_000_000


def micros(c: Column) -> Column:
    """Microseconds from 1970 to a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)


def timestamp_of(micros_column: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros_column}, {_EPOCH})")


def hours(micros_column: Column) -> Column:
    """Microseconds as hours, rounded half away from zero to 2 places."""
    # The quotient has more places than a microsecond needs, so it is rounded once only.
    return F.round(micros_column.cast("decimal(20,0)") / F.lit(HOUR).cast("decimal(10,0)"), 2).cast("decimal(38,2)")


def month_parts(stays: DataFrame, start: str, end: str, keys: list[str]) -> DataFrame:
    """Stays cut at month ends: keys, month (its first day), whole (its length), start and end, in microseconds."""
    first, last = F.trunc(F.col(start).cast("date"), "month"), F.trunc(F.col(end).cast("date"), "month")
    stays = stays.select(*keys, F.col(start).alias("_start"), F.col(end).alias("_end"),
                         F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    opens, closes = micros(F.col("month").cast("timestamp_ntz")), micros(F.add_months("month", 1).cast("timestamp_ntz"))
    return stays.select(*keys, "month", (closes - opens).alias("whole"), F.greatest(micros(F.col("_start")), opens).alias("start"),
                        F.least(micros(F.col("_end")), closes).alias("end")).filter("end > start")


def counted_once(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (start, end) of equal keys without the time that others of them cover already."""
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    alone = spans.distinct()
    return alone.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))).filter("end > start")
