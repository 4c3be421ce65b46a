"""Reading the source tables a job starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quaystar.functions.schema import WAREHOUSE_TABLES, warehouse_schema


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``{folder}/{name}.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows as read from the first sheet: _seq, source_file, sheet_row, 66 text cells."""
    return read_table(spark, folder, "ops_sheet_rows")


def read_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the operations topic: topic, partition, offset, timestamp, value."""
    return read_table(spark, folder, "ops_events")


def read_stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine warehouse tables stored as ``{folder}/{table}.parquet``, in warehouse types."""
    out = {}
    for name in WAREHOUSE_TABLES:
        schema = warehouse_schema(name)
        df = read_table(spark, folder, name)
        out[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return out
