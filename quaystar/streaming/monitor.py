"""Live views that a running event stream keeps up to date: hourly port figures and messages sent again."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaystar.functions.aggregates import delayed
from quaystar.functions.schema import FACT_TABLE
from quaystar.plans.batch import FACT_SOURCES
from quaystar.sources.warehouse import Warehouse
from quaystar.streaming.decode import POSITION, decode_events

# What each load adds to an hour, one row per call, and the hours as they stood after each load.
HOUR_PARTS = "port_hour_parts"
PORT_HOURS = "port_hours"
HOUR = ["window_start", "port_name"]
HOURLY = ["operations", "calls", "containers", "delayed_operations", "avg_operation_hours"]
HOURS_SCHEMA = ("window_start timestamp, port_name string, operations bigint, calls bigint, containers bigint, "
                "delayed_operations bigint, avg_operation_hours decimal(38,2)")


def _hour_of(timestamp: Column) -> Column:
    """The start of the clock hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(timestamp) / 3600) * 3600)


def update_port_hours(wh: Warehouse, load_id: str) -> None:
    """Bring the hours up to date that the facts of one load fall in.

    A load keeps what it adds, by port, hour and call. Only the hours it touches are added up again,
    from these parts, so calls are counted exactly however the messages were split. Running it
    again for the same load writes the same rows.
    """
    facts = wh.rows_of_load(FACT_TABLE, load_id)
    sources = wh.spark.read.parquet(wh.side_path(FACT_SOURCES, load_id)).select("fact_key", "timestamp")
    ports = wh.table("dim_port").filter("port_name is not null").select("port_key", "port_name")
    parts = facts.join(sources, "fact_key").join(ports, "port_key")
    parts = parts.groupBy(_hour_of(F.col("timestamp")).alias("window_start"), "port_name", "call_key").agg(
        F.count("*").alias("operations"), F.sum("containers_handled").alias("containers"), delayed().column().alias("delayed_operations"),
        F.sum("operation_time").cast("decimal(38,2)").alias("hours"), F.count("operation_time").alias("timed"))
    wh.write_side_table(HOUR_PARTS, parts, load_id)
    own = wh.spark.read.schema(parts.schema).parquet(wh.side_path(HOUR_PARTS, load_id))
    first, last = own.agg(F.min("window_start"), F.max("window_start")).first()
    if first is None:
        return
    # Hours before and after are skipped by the statistics of the stored files.
    near = wh.side_table(HOUR_PARTS).filter(F.col("window_start").between(F.lit(first), F.lit(last)))
    touched = near.join(own.select(*HOUR).distinct(), HOUR, "left_semi")
    by_call = touched.groupBy(*HOUR, "call_key").agg(*[F.sum(c).alias(c) for c in ("operations", "containers", "delayed_operations", "hours", "timed")])
    hours = by_call.groupBy(*HOUR).agg(
        F.sum("operations").alias("operations"), F.count("call_key").alias("calls"), F.sum("containers").alias("containers"),
        F.sum("delayed_operations").alias("delayed_operations"),
        F.round(F.try_divide(F.sum("hours"), F.sum("timed")), 2).cast("decimal(38,2)").alias("avg_operation_hours"))
    wh.write_side_table(PORT_HOURS, hours, load_id)


def port_hours(wh: Warehouse) -> DataFrame:
    """Per port and clock hour in which messages came: operations, calls, containers, delayed operations and mean hours.

    Every update of an hour has more operations than the one before, so the largest is the latest.
    """
    hours = wh.side_table(PORT_HOURS)
    if hours is None:
        return wh.spark.createDataFrame([], HOURS_SCHEMA)
    latest = F.max_by(F.struct(*HOURLY), "operations").alias("latest")
    return hours.groupBy(*HOUR).agg(latest).select(*HOUR, "latest.*")


def watch_resends(events: DataFrame, location: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start watching a topic for messages with the payload of an earlier one; ``resent_events`` shows them.

    One query notes where each message with a JSON object stands. The other keeps, for every different
    payload, the earliest message as streaming state, and writes those seen more than once. Each
    micro-batch writes its own folder, so a replay repeats nothing.
    """
    place = F.struct("timestamp", *POSITION)
    records = decode_events(events).filter("is_record").select(
        F.sha2("payload", 256).alias("digest"), place.alias("place"), F.col("Call_Key").cast("bigint").alias("call_key"))
    firsts = records.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))

    def start(name: str, rows: DataFrame, mode: str) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(os.path.join(location, name, f"batch={batch_id}"))

        writer = rows.writeStream.queryName(f"resends-{name}").outputMode(mode).foreachBatch(write).option(
            "checkpointLocation", os.path.join(location, "_checkpoint", name))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def repeated(rows: DataFrame) -> DataFrame:
        return rows.filter("n > 1").select("digest", "first")

    return [start("messages", records, "append"), start("firsts", repeated(firsts), "update")]


def resent_events(spark: SparkSession, location: str) -> DataFrame:
    """Messages sent again so far, each with the earliest one of the same payload.

    Messages are ordered by timestamp, partition and offset. If one turns up later that is earlier than the first
    known, it becomes the first. Columns: partition, offset, first_partition, first_offset, call_key.
    """
    place = "struct<timestamp:timestamp,partition:int,offset:bigint>"
    read = lambda name, schema: spark.read.schema(schema).parquet(os.path.join(location, name))
    firsts = read("firsts", f"digest string, first {place}").groupBy("digest").agg(F.min("first").alias("first"))
    messages = read("messages", f"digest string, place {place}, call_key bigint")
    found = messages.join(firsts, "digest").filter("place != first")
    return found.select("place.partition", "place.offset", F.col("first.partition").alias("first_partition"),
                        F.col("first.offset").alias("first_offset"), "call_key").distinct()
