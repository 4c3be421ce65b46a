"""Derived operation metrics, recomputed from their inputs.

Arithmetic is exact decimal arithmetic on the values as written (a
double such as 2.05 is taken as the decimal 2.05), because binary floating
point turns 2.05 × 60 into 122.99999. Any NULL input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def _exact(c: Column) -> Column:
    return c.try_cast("decimal(28,10)")


def _stored(c: Column, scale: int = 2) -> Column:
    return F.round(c, scale).try_cast(f"decimal(10,{scale})")


def per_hour(boxes: Column, hours: Column) -> Column:
    """boxes ÷ max(hours, 1), to 2 places; NULL when either is NULL."""
    h = _exact(hours)
    return F.when(
        boxes.isNotNull() & h.isNotNull(),
        _stored(F.try_divide(boxes.cast("decimal(10,0)"), F.greatest(h, F.lit(1).cast("decimal(28,10)")))),
    )


def derive_metrics(rec: DataFrame, key: str = "_seq") -> DataFrame:
    """Box total, duration, productivities, anchorage days, call and radio ids per record."""
    # A total or a duration out of the stored type's range is NULL, like any unreadable value.
    cells = [F.col(c).cast("bigint") for c in ("TE_TC20", "TE_TC40", "TE_DEBA", "TE_EMBA")]
    boxes = (cells[0] + cells[1] + cells[2] + cells[3]).try_cast("int")
    micros = F.timestamp_diff("MICROSECOND", F.col("Arvl_Dt"), F.col("Dptr_Dt"))
    hours = _stored(F.try_divide(micros.cast("decimal(20,0)"), F.lit(_MICROS_PER_HOUR).cast("decimal(20,0)")))
    owner = F.col("ShipOwnerName")
    return rec.select(
        key,
        boxes.alias("containers_handled"),
        hours.alias("duration_in_hours"),
        (hours * F.lit(60)).try_cast("int").alias("duration_in_minutes"),
        per_hour(boxes, F.col("Operation_Time")).alias("vessel_gross_prdvty"),
        per_hour(boxes, F.col("Net_Operation_Time")).alias("vessel_net_prdvty"),
        per_hour(boxes, F.col("Berth_Operation_Time")).alias("berth_prdvty"),
        _stored(F.try_divide(_exact(F.col("AnchorageTimeInHours")), F.lit(24).cast("decimal(2,0)")))
        .alias("anchorage_time_in_day"),
        F.concat(F.upper(F.substring(owner, 1, 3)), F.lit("_"), F.col("Call_Key").cast("string"))
        .alias("call_id"),
        F.concat(F.lit("RC"), F.substring(F.col("IMO"), -4, 4)).alias("radio_code"),
    )
