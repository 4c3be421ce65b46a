"""Occupied berths, call turnaround, unusual delays and facts that were loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.functions.periods import counted_once, month_parts


def berth_occupancy(records: DataFrame) -> DataFrame:
    """Per berth and month: calls, occupied hours and their share of the month.

    A record with a berth and a departure after its arrival is a stay. Stays are cut at month
    ends; within a berth's month, each one adds only the time after the latest departure before
    it, so overlapping and repeated stays count once.
    """
    stays = records.filter((F.col("Dptr_Dt") > F.col("Arvl_Dt")) & F.col("BerthID").isNotNull()).withColumn("berth_id", F.col("BerthID"))
    parts = month_parts(stays, "Arvl_Dt", "Dptr_Dt", ["berth_id", "Call_Key"])
    calls = parts.groupBy(F.col("berth_id").alias("_berth"), F.col("month").alias("_month")).agg(F.count_distinct("Call_Key").alias("calls"))
    covered = counted_once(parts.drop("Call_Key"), ["berth_id", "month"])
    covered = covered.groupBy("berth_id", "month", "whole").agg(F.sum(F.col("end") - F.col("start")).alias("micros"))
    covered = covered.join(calls, (F.col("berth_id") == F.col("_berth")) & (F.col("month") == F.col("_month")))
    # Whole-number arithmetic rounds the exact quotient once, half away from zero.
    hundredths = lambda top, bottom: F.expr(f"cast(({top} * 2 + {bottom}) div ({bottom} * 2) as decimal(36,0)) * 0.01bd").cast("decimal(38,2)")
    return covered.select("berth_id", F.year("month").alias("year"), F.month("month").alias("month"), "calls",
                          hundredths("micros * 100", "3600000000").alias("occupied_hours"),
                          hundredths("micros * 10000", "whole").alias("occupancy_percentage"))


def vessel_turnaround(tables: dict[str, DataFrame]) -> DataFrame:
    """Per port: calls and the mean, median, 90th percentile and maximum of their hours from arrival to departure.

    A call has several facts; the longest duration among them at a port counts.
    """
    facts = tables["fact_port_operations"].filter(F.col("duration_in_hours").isNotNull())
    ports = tables["dim_port"].filter(F.col("port_name").isNotNull()).select("port_key", "port_name")
    stays = facts.join(ports, "port_key").groupBy("port_name", "call_key").agg(F.max("duration_in_hours").alias("hours"))
    return stays.groupBy("port_name").agg(
        F.count("*").alias("calls"),
        (F.sum("hours").cast("double") / F.count("*")).alias("avg_hours"),
        F.percentile("hours", 0.5).alias("median_hours"),
        F.percentile("hours", 0.9).alias("p90_hours"),
        F.max("hours").alias("max_hours"),
    )


def duplicate_facts(facts: DataFrame) -> DataFrame:
    """Every fact that repeats another in all but its key, with the lowest key of those equal to it.

    Equal facts are first reduced to one row in each map task; only those found more than once
    are looked up again.
    """
    values = [c for c in facts.columns if c != "fact_key"]
    groups = facts.groupBy(*values).agg(F.min("fact_key").alias("original_fact_key"), F.count("*").alias("_n")).filter("_n > 1")
    groups = groups.select("original_fact_key", *[F.col(c).alias(f"_{c}") for c in values])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return facts.join(groups, same).filter("fact_key > original_fact_key").select("fact_key", "original_fact_key")


def delay_outliers(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts whose delay weight is further from the median of their berth than 3 times 1.4826 times the median distance.

    Each median is an exact aggregate of how often each weight occurs, counted in every map task first, so a busy berth
    needs no task of its own. The two medians of each berth then go to its facts.
    """
    median = lambda c, scale: F.percentile(c, 0.5).cast(f"decimal(38,{scale})")
    berths = tables["dim_berth"].select("berth_key", "berth_id")
    facts = tables["fact_port_operations"].filter("delay_weight is not null").select("fact_key", "berth_key", "delay_weight").join(berths, "berth_key")
    medians = facts.groupBy(F.col("berth_key").alias("_berth")).agg(median("delay_weight", 5).alias("berth_median"))
    facts = facts.join(medians, F.col("berth_key") == F.col("_berth")).drop("_berth")
    distance = F.abs(F.col("delay_weight") - F.col("berth_median"))
    spreads = facts.groupBy(F.col("berth_key").alias("_berth")).agg(median(distance, 6).alias("berth_spread"))
    facts = facts.join(spreads, F.col("berth_key") == F.col("_berth"))
    limit = F.col("berth_spread") * F.lit("4.4478").cast("decimal(5,4)")
    return facts.filter(distance.cast("decimal(20,10)") > limit.cast("decimal(20,10)")).select(
        "fact_key", "berth_id", "delay_weight", "berth_median", "berth_spread")
