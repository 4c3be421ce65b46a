"""Fact values, validation and the fact rows of the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.functions.schema import (
    DATE_COLUMNS,
    FACT_KEY_COLUMNS,
    FACT_VALUES,
    STATUS_MAX_CHARS,
    warehouse_schema,
)
from quaystar.operators.dimensions import stored_decimal
from quaystar.operators.keys import resolve_keys

REASONS = "reasons"


def _decimal_scale(kind: str) -> tuple[int, int]:
    p, s = kind[len("decimal("):-1].split(",")
    return int(p), int(s)


def fact_value(src: str, kind: str) -> Column:
    """Stored form of one conformed fact value; NULL where it does not fit."""
    if kind.startswith("decimal"):
        p, s = _decimal_scale(kind)
        return stored_decimal(F.col(src), s, p)
    if kind == "int":
        return F.col(src).cast("int")
    return F.col(src)


def project_facts(rec: DataFrame, keep: Sequence[str] = ("_seq",)) -> DataFrame:
    """The 38 fact values under their warehouse names, rounded to their stored scale."""
    return rec.select(*keep, *[fact_value(src, kind).alias(dst) for src, dst, kind in FACT_VALUES])


def value_problems(rec: DataFrame) -> list[Column]:
    """Reasons a fact value cannot be stored, one expression per value (NULL when fine)."""
    out = []
    for src, dst, kind in FACT_VALUES:
        if kind.startswith("decimal"):
            out.append(F.when(
                F.col(src).isNotNull() & fact_value(src, kind).isNull(),
                F.lit(f"{dst} does not fit {kind}"),
            ))
    out.append(F.when(
        F.char_length(F.col("status")) > F.lit(STATUS_MAX_CHARS),
        F.lit(f"status longer than {STATUS_MAX_CHARS} characters"),
    ))
    return out


def with_reasons(rec: DataFrame, calls: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Add ``reasons``: why the warehouse refuses each record's fact (empty when accepted).

    ``calls`` holds the call keys that are members of dim_call. The lookup
    is a left join on call_key; a call with a very large share of the rows
    is split by adaptive skew-join handling rather than landing in one task.
    """
    members = calls.select(F.col("call_key").alias("_member_call"), F.lit(True).alias("_is_member"))
    j = rec.join(members, F.col("Call_Key") == F.col("_member_call"), "left")
    checks = list(extra) + [
        F.when(F.col("Call_Key").isNull(), F.lit("call_key is NULL")),
        F.when(
            F.col("Call_Key").isNotNull() & F.col("_is_member").isNull(),
            F.lit("call_key is not a member of dim_call"),
        ),
        *value_problems(j),
    ]
    return j.withColumn(REASONS, F.array_compact(F.array(*checks))).drop("_member_call", "_is_member")


# Record cell, dimension, its natural key and surrogate key, fact column.
_LOOKUPS = (
    ("Eqp_ID", "dim_equipment", "eqp_id", "equipment_key"),
    ("IMO", "dim_vessel", "imo", "vessel_key"),
    ("BerthID", "dim_berth", "berth_id", "berth_key"),
    ("Service_ID", "dim_service", "service_id", "service_key"),
    ("port_name", "dim_port", "port_name", "port_key"),
)
_DATE_KEYS = ("arrival_date_key", "departure_date_key", "first_movement_date_key", "last_movement_date_key")


def resolve_fact_keys(rec: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add each record's surrogate keys, NULL where no member has its natural key.

    Adds equipment_key, vessel_key, berth_key, service_key, port_key and the
    four date keys. Dimensions are small beside the facts,
    so the planner broadcasts them when their size allows.
    """
    out = rec
    for cell, table, natural, key in _LOOKUPS:
        out = resolve_keys(out, dims[table], cell, natural, key, key)
    for date_col, key in zip(DATE_COLUMNS, _DATE_KEYS):
        out = resolve_keys(out, dims["dim_date"], date_col, "full_date", "date_key", key)
    return out


def fact_columns() -> list[Column]:
    """Warehouse fact columns (without fact_key) of a resolved record."""
    keys = [F.col("Call_Key").cast("bigint").alias("call_key")] + [
        F.col(k) for k in FACT_KEY_COLUMNS[1:]
    ]
    values = [fact_value(src, kind).alias(dst) for src, dst, kind in FACT_VALUES]
    return keys + values


def stored_fact(df: DataFrame) -> DataFrame:
    """Columns of fact_port_operations in order and type."""
    schema = warehouse_schema("fact_port_operations")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
