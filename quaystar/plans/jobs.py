"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder that holds the tables as
``{name}.parquet`` (the workbook rows ``ops_sheet_rows``, the event topic
``ops_events`` and the nine stored warehouse tables) and returns the job's
result as a DataFrame. Jobs that load data write under a new folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions import cleaning, metrics
from quaystar.functions.cleaning import conform
from quaystar.functions.schema import (
    DATE_COLUMNS,
    DIMENSION_TABLES,
    warehouse_schema,
)
from quaystar.operators import facts, lookups
from quaystar.operators.dimensions import added_members, new_members
from quaystar.plans import batch, integrity, operations, report_updates, reports, voyages
from quaystar.session import new_work_location
from quaystar.sources.events import encode_events, read_events
from quaystar.sources.events import publish_events as send_events
from quaystar.sources.tables import read_sheet_rows, read_stored_tables, read_table, table_path
from quaystar.sources.warehouse import Warehouse
from quaystar.sources.workbooks import workbook_rows
from quaystar.streaming import load as streaming_load
from quaystar.streaming import monitor
from quaystar.streaming.load import load_stream


def _stored(spark: SparkSession, folder: str):
    return read_stored_tables(spark, folder)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_row_counts(_stored(spark, folder))


def fact_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fact_null_counts(_stored(spark, folder))


def port_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.port_summary(_stored(spark, folder))


def operation_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operation_details(_stored(spark, folder))


def vessel_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vessel_productivity(_stored(spark, folder))


def most_active_vessels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_active_vessels(_stored(spark, folder))


def vessel_delays(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vessel_delays(_stored(spark, folder))


def berth_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return reports.berth_utilization(_stored(spark, folder))


def berth_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.berth_performance(_stored(spark, folder))


def service_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.service_performance(_stored(spark, folder))


def equipment_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.equipment_productivity(_stored(spark, folder))


def containers_by_equipment_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.containers_by_equipment_type(_stored(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(_stored(spark, folder))


def busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_days(_stored(spark, folder))


def delay_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_statistics(_stored(spark, folder))


def delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_distribution(_stored(spark, folder))


def port_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.port_idle_time(_stored(spark, folder))


def overall_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_productivity(_stored(spark, folder))


def port_productivity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.port_productivity_ranking(_stored(spark, folder))


def ship_owner_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ship_owner_statistics(_stored(spark, folder))


def container_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.container_type_mix(_stored(spark, folder))


def vessel_vs_port_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vessel_vs_port_average(_stored(spark, folder))


def efficiency_index(spark: SparkSession, folder: str) -> DataFrame:
    return reports.efficiency_index(_stored(spark, folder))


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.export_summary(_stored(spark, folder))


# -- star-schema construction ---------------------------------------------------------
def _records(spark: SparkSession, folder: str) -> DataFrame:
    return conform(read_sheet_rows(spark, folder))


def _empty_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame([], warehouse_schema(t)) for t in DIMENSION_TABLES}


def _built_dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return new_members(_records(spark, folder), _empty_dimensions(spark), only=[table])[table]


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_date")


def build_dim_ship_owner(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_ship_owner")


def build_dim_vessel(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_vessel")


def build_dim_port(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_port")


def build_dim_berth(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_berth")


def build_dim_service(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_service")


def build_dim_call(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_call")


def build_dim_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return _built_dimension(spark, folder, "dim_equipment")


def parse_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_event_dates(read_sheet_rows(spark, folder))


def project_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.project_facts(_records(spark, folder))


def validate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows whose fact the warehouse refuses, with reasons."""
    rec = _records(spark, folder)
    calls = new_members(rec, _empty_dimensions(spark), only=["dim_call"])["dim_call"]
    checked = facts.with_reasons(rec, calls)
    refused = checked.filter(F.size(facts.REASONS) > 0).select("_seq", facts.REASONS)
    wh = Warehouse(spark, new_work_location(spark, "warehouse"))
    wh.write_side_table(batch.REJECTS_TABLE, refused, "validation")
    return wh.side_table(batch.REJECTS_TABLE).select("_seq", facts.REASONS)


def _fresh_batch_load(spark: SparkSession, folder: str) -> tuple[Warehouse, batch.LoadResult]:
    wh = Warehouse(spark, new_work_location(spark, "warehouse"))
    return wh, batch.load_batch(wh, read_sheet_rows(spark, folder), partitions=spark.sparkContext.defaultParallelism)


def batch_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full batch load of the workbook rows into a new, empty warehouse."""
    _, result = _fresh_batch_load(spark, folder)
    return batch.load_status(spark, result)


def reload_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Forced reload: the stored warehouse is copied into a work warehouse, then dropped and rebuilt."""
    wh = Warehouse(spark, new_work_location(spark, "warehouse"))
    for name, df in read_stored_tables(spark, folder).items():
        wh.write_load(name, df, "restored")
    result = batch.load_batch(wh, read_sheet_rows(spark, folder), reload=True,
                              partitions=spark.sparkContext.defaultParallelism)
    return batch.load_status(spark, result)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _fresh_batch_load(spark, folder)
    return batch.load_summary(spark, result)


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of a full batch load, with the natural keys and dates they refer to."""
    wh, _ = _fresh_batch_load(spark, folder)
    return batch.described_facts(wh, ["_seq"])


def delay_statistics_after_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _fresh_batch_load(spark, folder)
    return reports.delay_statistics(wh.tables())


def merge_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the workbook rows' unseen members to the stored dimensions and list them."""
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    for name, members in new_members(_records(spark, folder), wh.tables()).items():
        wh.write_load(name, members, "merged")
    return added_members({name: wh.loaded_only(name) for name in DIMENSION_TABLES})


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored surrogate keys of every workbook row's members."""
    return lookups.resolve_record_keys(_records(spark, folder), read_stored_tables(spark, folder))


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.warehouse_integrity(read_stored_tables(spark, folder))


# -- streaming load ----------------------------------------------------------------------
def _stream_into(wh: Warehouse, topic: str, stream_name: str = "events", after_dimensions=None, after_facts=None) -> None:
    """Load all messages of a topic, which is a message file or a folder of them, that were not loaded before."""
    q = load_stream(read_events(wh.spark, {"path": topic}), wh, f"{wh.location}/_checkpoint/{stream_name}", stream_name,
                    after_dimensions=after_dimensions, after_facts=after_facts)
    q.awaitTermination()


def _streamed_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The stored warehouse extended by the whole event topic."""
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    _stream_into(wh, table_path(folder, "ops_events"))
    return wh


def _row_counts(wh: Warehouse) -> DataFrame:
    return reports.table_row_counts(wh.tables()).select("table_name", "row_count")


def stream_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after the whole event topic is streamed into the stored warehouse."""
    return _row_counts(_streamed_warehouse(spark, folder))


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the stored warehouse, one topic partition at a time, then merge the files of all loads.

    Returns per table its rows and the number of its data files before and after the merge.
    """
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    events = read_table(spark, folder, "ops_events")
    topic = new_work_location(spark, "topic")
    for row in events.select("partition").distinct().orderBy("partition").collect():
        events.filter(F.col("partition") == row.partition).write.mode("append").parquet(topic)
        _stream_into(wh, topic)
    before = wh.file_counts()
    wh.merge_loads()
    after = wh.file_counts()
    files = spark.createDataFrame([(t, before[t], after[t]) for t in before],
                                  "table_name string, files_before bigint, files_after bigint")
    return _row_counts(wh).join(files, "table_name")


def stream_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Members the event stream adds to the stored dimensions."""
    wh = _streamed_warehouse(spark, folder)
    return added_members({t: wh.loaded_only(t) for t in DIMENSION_TABLES})


def stream_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted event with the members and values of its fact."""
    wh = _streamed_warehouse(spark, folder)
    return batch.described_facts(wh, ["partition", "offset"]).drop("fact_key")


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_load.stream_rejects(_streamed_warehouse(spark, folder))


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_load.stream_progress(_streamed_warehouse(spark, folder))


class _StopOnce:
    """Stops the first micro-batch after its dimensions are written, as a crash would."""

    message = "stream stopped on purpose during micro-batch"

    def __init__(self) -> None:
        self.stopped = False

    def __call__(self, batch_id: int) -> None:
        if not self.stopped:
            self.stopped = True
            raise RuntimeError(f"{self.message} {batch_id}")


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the streaming load inside a micro-batch, restart it from its checkpoint, count rows.

    The restarted query replays the interrupted micro-batch; since a
    micro-batch only replaces its own partitions, the result equals one
    uninterrupted run.
    """
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    stop, topic = _StopOnce(), table_path(folder, "ops_events")
    try:
        _stream_into(wh, topic, after_dimensions=stop)
    except StreamingQueryException as error:
        if not stop.stopped or stop.message not in str(error):
            raise
    _stream_into(wh, topic)
    return _row_counts(wh)


def live_port_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly figures per port, kept up to date while the event topic is streamed into the stored warehouse."""
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    _stream_into(wh, table_path(folder, "ops_events"), after_facts=lambda load_id: monitor.update_port_hours(wh, load_id))
    return monitor.port_hours(wh)


def resent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the event topic that were sent again, each with the first one of its payload."""
    location = new_work_location(spark, "resends")
    for query in monitor.watch_resends(read_events(spark, {"path": table_path(folder, "ops_events")}), location):
        query.awaitTermination()
    return monitor.resent_events(spark, location)


def port_summary_after_stream(spark: SparkSession, folder: str) -> DataFrame:
    return reports.port_summary(_streamed_warehouse(spark, folder).tables())


def monthly_trend_after_stream(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(_streamed_warehouse(spark, folder).tables())


def batch_then_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-load the workbook rows into an empty warehouse, then stream the whole topic into it."""
    wh, _ = _fresh_batch_load(spark, folder)
    _stream_into(wh, table_path(folder, "ops_events"))
    return _row_counts(wh)


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Send every workbook row as a JSON event message to a message folder, and list what was sent."""
    topic = new_work_location(spark, "topic")
    send_events(encode_events(_records(spark, folder).drop(*DATE_COLUMNS)), {"path": topic})
    return spark.read.parquet(topic).select(F.col("offset").alias("_seq"), "value")


def derive_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Derived operation metrics recomputed from each workbook row's inputs."""
    return metrics.derive_metrics(_records(spark, folder))


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute all 24 reports over the stored warehouse and write each as a table.

    Returns one row per report: its name, the folder it was written to and
    its row count.
    """
    tables = read_stored_tables(spark, folder)
    out_root = new_work_location(spark, "reports")
    written = reports.write_reports(tables, out_root)
    return spark.createDataFrame(written, "report string, location string, row_count bigint")


def incremental_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all reports over the stored warehouse, stream the event topic into it, and update them from the new facts.

    Returns how far each report changed by the stream.
    """
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    location = new_work_location(spark, "reports")
    report_updates.update_reports(wh.tables(), location)
    _stream_into(wh, table_path(folder, "ops_events"))
    return report_updates.update_reports(wh.tables(), location)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the first sheet of every stored workbook file."""
    return workbook_rows(read_table(spark, folder, "ops_workbooks")).drop("file_id")


def load_new_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored workbook files into the stored warehouse and report what came of each file."""
    wh = Warehouse(spark, new_work_location(spark, "warehouse"), base=read_stored_tables(spark, folder))
    return batch.load_workbooks(wh, read_table(spark, folder, "ops_workbooks"))


def berth_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return operations.berth_occupancy(_records(spark, folder))


def vessel_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return operations.vessel_turnaround(_stored(spark, folder))


def duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    return operations.duplicate_facts(_stored(spark, folder)["fact_port_operations"])


def delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return operations.delay_outliers(_stored(spark, folder))


def vessel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's periods of equal attributes; a table of all calls with the attributes then valid is written on the way."""
    records = _records(spark, folder)
    location = new_work_location(spark, "vessel-history")
    written = {}
    for name, make in (("periods", lambda: voyages.vessel_periods(records)), ("calls", lambda: voyages.calls_with_vessels(records, written["periods"]))):
        make().write.parquet(f"{location}/{name}")
        written[name] = spark.read.parquet(f"{location}/{name}")
    return voyages.vessel_history(written["periods"], written["calls"])


def vessel_routes(spark: SparkSession, folder: str) -> DataFrame:
    return voyages.vessel_routes(_records(spark, folder))


def port_congestion(spark: SparkSession, folder: str) -> DataFrame:
    return voyages.port_congestion(_records(spark, folder))


def berth_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return voyages.berth_conflicts(_records(spark, folder))


def same_vessel_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return voyages.same_vessel_candidates(_records(spark, folder))
