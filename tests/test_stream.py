import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from quaystar.functions.cleaning import conform
from quaystar.functions.schema import DIMENSION_TABLES, FACT_TABLE, warehouse_schema
from quaystar.operators.dimensions import named_members
from tests.conftest import sheet_rows

ROWS = [
    {}, {"Call_Key": "101", "Call_ID": "C101", "IMO": "9000002", "port_name": "PORT B"},
    {"Call_Key": "102", "Call_ID": "C101"},  # call id already taken: refused
    {"Call_Key": "103", "Call_ID": "C103", "BerthID": "B07", "Arvl_Dt": "2019-01-05 10:00:00"},
    {"Call_Key": "100"}, {"Call_Key": "104", "Call_ID": "C104", "Eqp_ID": "EQ9"},
]


def _natural(wh):
    out = {}
    for t in DIMENSION_TABLES:
        df = wh.table(t)
        key = {"dim_date": "full_date", "dim_call": "call_key"}.get(t, df.columns[1])
        out[t] = sorted(str(r[0]) for r in df.select(key).collect())
    f = wh.table(FACT_TABLE)
    out["facts"] = sorted(
        (r.call_key, str(r.operation_time)) for r in f.select("call_key", "operation_time").collect()
    )
    return out


def test_named_members_finds_calls_by_key_and_by_id(spark, scratch):
    path = os.path.join(scratch, "rec")
    conform(sheet_rows(spark, ROWS)).write.parquet(path)
    stored = {t: spark.createDataFrame([], warehouse_schema(t)) for t in DIMENSION_TABLES}
    calls = spark.range(200_000).select(
        F.col("id").alias("call_key"), F.concat(F.lit("C"), F.col("id") + 1).alias("call_id"),
        F.lit(True).alias("is_specific_call"), F.lit("Import").alias("call_type"))
    calls.write.parquet(os.path.join(scratch, "calls"))
    stored["dim_call"] = spark.read.parquet(os.path.join(scratch, "calls"))
    found = named_members(spark.read.parquet(path), stored)["dim_call"]
    # Calls 100 to 104 by key, and those that hold the call ids C101, C103 and C104.
    assert {r.call_key for r in found.collect()} == {100, 101, 102, 103, 104}


def _messages(rows):
    made = [("port_operations", p, o, datetime(2024, 3, 1, 8, m, tzinfo=timezone.utc), v) for p, o, m, v in rows]
    return made, "topic string, partition int, offset bigint, timestamp timestamp, value string"
