"""Constraint checks the warehouse relies on but Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column) pairs that must be unique where not NULL.
UNIQUE = (
    ("dim_date", "date_key"), ("dim_ship_owner", "ship_owner_key"), ("dim_vessel", "vessel_key"),
    ("dim_port", "port_key"), ("dim_berth", "berth_key"), ("dim_service", "service_key"),
    ("dim_call", "call_key"), ("dim_equipment", "equipment_key"),
    ("fact_port_operations", "fact_key"),
    ("dim_date", "full_date"), ("dim_ship_owner", "ship_owner_id"), ("dim_vessel", "imo"),
    ("dim_port", "port_name"), ("dim_berth", "berth_id"), ("dim_service", "service_id"),
    ("dim_call", "call_id"), ("dim_equipment", "eqp_id"),
)
NOT_NULL = (("fact_port_operations", "call_key"),)
# (table, column, referenced table, referenced key).
REFERENCES = (
    ("fact_port_operations", "call_key", "dim_call", "call_key"),
    ("fact_port_operations", "equipment_key", "dim_equipment", "equipment_key"),
    ("fact_port_operations", "vessel_key", "dim_vessel", "vessel_key"),
    ("fact_port_operations", "berth_key", "dim_berth", "berth_key"),
    ("fact_port_operations", "service_key", "dim_service", "service_key"),
    ("fact_port_operations", "port_key", "dim_port", "port_key"),
    ("fact_port_operations", "arrival_date_key", "dim_date", "date_key"),
    ("fact_port_operations", "departure_date_key", "dim_date", "date_key"),
    ("fact_port_operations", "first_movement_date_key", "dim_date", "date_key"),
    ("fact_port_operations", "last_movement_date_key", "dim_date", "date_key"),
    ("dim_vessel", "ship_owner_key", "dim_ship_owner", "ship_owner_key"),
    ("dim_berth", "port_key", "dim_port", "port_key"),
)


def _row(table: str, column: str, check: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check"), F.col("violations").cast("bigint"),
    )


def _duplicates(df: DataFrame, column: str) -> DataFrame:
    # Rows whose value occurs more than once: count per value (map-side
    # combined), keep the repeated ones, add up their rows.
    per_value = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return per_value.filter(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))


def _references(t: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, missing, nulls) for every reference: rows that name no member, and rows without a key.

    Each table is read once. How often each key occurs is counted in every map task first, so what is
    compared with the members is one row per key and not per fact.
    """
    used, members = [], []
    for table in dict.fromkeys(r[0] for r in REFERENCES):
        keys = [F.struct(F.lit(c).alias("column_name"), F.lit(to).alias("to"), F.col(c).cast("bigint").alias("key")) for tb, c, to, _ in REFERENCES if tb == table]
        used.append(t[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*keys))))
    for to, key in dict.fromkeys(r[2:] for r in REFERENCES):
        members.append(t[to].select(F.lit(to).alias("_to"), F.col(key).cast("bigint").alias("_key")))
    counts = reduce(DataFrame.unionByName, used).groupBy("table_name", "column_name", "to", "key").agg(F.count("*").alias("n"))
    known = reduce(DataFrame.unionByName, members).filter("_key is not null").distinct()
    found = counts.join(known, (F.col("to") == F.col("_to")) & (F.col("key") == F.col("_key")), "left")
    return found.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("key").isNotNull() & F.col("_key").isNull(), F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("nulls"))


def warehouse_integrity(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: table_name, column_name, check, violations (0 means it holds)."""
    checks = [(tb, c, "not_null") for tb, c in NOT_NULL] + [(tb, c, "references") for tb, c, *_ in REFERENCES]
    wanted = t["dim_date"].sparkSession.createDataFrame(checks, "table_name string, column_name string, check string")
    violations = F.when(F.col("check") == "not_null", F.col("nulls")).otherwise(F.col("missing"))
    kept = wanted.join(_references(t), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "check", F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"))
    return reduce(DataFrame.unionByName, [_row(tb, c, "unique", _duplicates(t[tb], c)) for tb, c in UNIQUE], kept)
