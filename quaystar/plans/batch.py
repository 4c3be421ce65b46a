"""The batch load: workbook rows into the star schema, in one pass per table.

Order of work: conform the records; add new members to the eight
dimensions (owners before vessels, ports before berths) and write them;
resolve every record's keys against the written dimensions and validate
it; stage the result once, in source order; then quarantine the refused records with their
reasons, and number and write the accepted facts. Each table is written
as this load's own partition, the facts last, so a failed load can simply be run again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.cleaning import conform
from quaystar.functions.schema import DATE_COLUMNS, DIMENSION_TABLES, FACT_TABLE, FACT_VALUE_NAMES, RAW_NAMES, WAREHOUSE_TABLES
from quaystar.operators.dimensions import named_members, new_members
from quaystar.operators.facts import (
    REASONS,
    fact_columns,
    resolve_fact_keys,
    stored_fact,
    with_reasons,
)
from quaystar.operators.keys import number_rows, place_rows
from quaystar.operators.lookups import DATE_KEYS, RECORD_LOOKUPS
from quaystar.sources.warehouse import LOAD_COLUMN, Warehouse
from quaystar.sources.workbooks import workbook_rows

REJECTS_TABLE = "fact_rejects"
# The keys of loaded facts with the source positions they came from.
FACT_SOURCES = "fact_sources"
BATCH_SOURCE = ["_seq", "source_file", "sheet_row"]
# The workbook files that were loaded, with what came of their rows.
WORKBOOK_FILES = "workbook_files"
WORKBOOK_REPORT = ("file_id bigint, source_file string, rows_read bigint, facts_loaded bigint, facts_rejected bigint, "
                   "containers bigint, first_arrival date, last_arrival date")


@dataclass
class LoadResult:
    status: str  # loaded or skipped
    written: dict[str, int] = field(default_factory=dict)
    rows_read: int = 0
    facts_loaded: int = 0
    facts_rejected: int = 0
    rejects: DataFrame | None = None


def stage_records(rec: DataFrame, dims: dict[str, DataFrame], keep: list[str],
                  extra_reasons=()) -> DataFrame:
    """Every record with its resolved keys, stored fact values and refusal reasons."""
    resolved = with_reasons(resolve_fact_keys(rec, dims), dims["dim_call"], extra_reasons)
    return resolved.select(*keep, REASONS, *fact_columns())


def load_records(
    wh: Warehouse,
    rec: DataFrame,
    load_id: str,
    keep: list[str],
    order: list[str],
    extra_reasons=(),
    rejects_table: str = REJECTS_TABLE,
    after_dimensions: Callable[[], None] | None = None,
    after_facts: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load conformed records into ``wh`` as load ``load_id``.

    The warehouse is read without this load's own partitions, so running
    the same load again rewrites the same rows with the same keys.
    ``after_facts`` is called with the load's id before the load counts as finished.
    """
    with wh.staging(load_id) as staging:
        spark = rec.sparkSession

        def keep_staged(df: DataFrame) -> DataFrame:
            path = os.path.join(staging, uuid.uuid4().hex)
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        # The typed records are written once and read by every later step (eight
        # dimensions and the facts), instead of cleaning the raw cells nine times.
        rec = keep_staged(rec)
        highest = wh.highest_keys(exclude_load=load_id)
        named = named_members(rec, wh.tables(exclude_load=load_id), keep_staged)
        added = new_members(rec, named, order, highest=highest, keep=keep_staged)
        with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
            list(pool.map(lambda t: wh.write_load(t, added[t], load_id), DIMENSION_TABLES))
        if after_dimensions is not None:
            after_dimensions()
        added = {t: wh.rows_of_load(t, load_id) for t in DIMENSION_TABLES}
        dims = {t: named[t].unionByName(added[t]) for t in DIMENSION_TABLES}

        refused = F.size(REASONS) > 0
        staged = keep_staged(place_rows(stage_records(rec, dims, keep, extra_reasons), order, last=refused))
        metrics = staged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~refused).alias("facts_loaded"),
            F.count_if(refused).alias("facts_rejected"),
        ).first()
        wh.write_side_table(rejects_table, staged.filter(refused).select(*keep, REASONS), load_id)
        keyed = number_rows(staged.filter(~refused).drop(REASONS), "fact_key", highest[FACT_TABLE])
        wh.write_side_table(FACT_SOURCES, keyed.select("fact_key", *[c for c in keep if c != "payload"]), load_id)
        wh.write_load(FACT_TABLE, stored_fact(keyed), load_id)
        if after_facts is not None:
            after_facts(load_id)

        with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
            written = dict(zip(DIMENSION_TABLES, pool.map(lambda t: added[t].count(), DIMENSION_TABLES)))
        written[FACT_TABLE] = int(metrics["facts_loaded"])
        # Surrogate keys are dense, so the numbers of new rows give the keys in use now.
        wh.log_keys({t: highest[t] + written[t] for t in WAREHOUSE_TABLES if t != "dim_call"}, load_id)
        return LoadResult(
            status="loaded",
            written=written,
            rows_read=int(metrics["rows_read"]),
            facts_loaded=int(metrics["facts_loaded"]),
            facts_rejected=int(metrics["facts_rejected"]),
            rejects=spark.read.parquet(wh.side_path(rejects_table, load_id)),
        )


def described_facts(wh: Warehouse, source: list[str]) -> DataFrame:
    """Every loaded fact with the source position it came from, its natural keys, its dates and its values."""
    facts = wh.loaded_only(FACT_TABLE).join(wh.side_table(FACT_SOURCES).select("fact_key", *source), "fact_key")
    names = []
    for _, table, natural, key in RECORD_LOOKUPS:
        if key in facts.columns:
            facts = facts.join(wh.table(table).select(F.col(key), F.col(natural)), key, "left")
            names.append(natural)
    dates = wh.table("dim_date")
    for name, key in zip(DATE_COLUMNS, DATE_KEYS):
        facts = facts.join(dates.select(F.col("date_key").alias(key), F.col("full_date").alias(name)), key, "left")
    return facts.select(*source, "fact_key", "call_key", *names, *DATE_COLUMNS, *FACT_VALUE_NAMES)


def load_batch(wh: Warehouse, sheet_rows: DataFrame, reload: bool = False,
               partitions: int | None = None) -> LoadResult:
    """Full batch load of workbook rows (text cells) into ``wh``.

    Creates missing tables. Skips, writing nothing, when the warehouse
    already holds any fact, unless ``reload`` is set: then all nine tables
    are dropped, streamed rows included, and rebuilt from the rows alone.
    ``partitions`` deals the rows out anew before cleaning, for a source that
    arrives in fewer splits than the cluster has cores.
    """
    load_id = wh.next_load_id("batch")
    if reload:
        wh.drop_all()
        load_id = f"batch-{uuid.uuid4().hex}"
    wh.create_missing_tables()
    # Facts that a stopped attempt of this load left are written anew.
    if not reload and wh.has_facts(exclude_load=load_id):
        return LoadResult(status="skipped", written={t: 0 for t in WAREHOUSE_TABLES})
    rec = conform(sheet_rows.repartition(partitions) if partitions else sheet_rows)
    return load_records(wh, rec, load_id, keep=BATCH_SOURCE, order=["_seq"])


def load_workbooks(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Load the workbook files (file_id, source_file, content) that were not loaded yet; returns the report on all loaded ones.

    Their rows add members and facts to the stored ones, in the order of file_id and sheet row. Rows without any value are
    passed over, refused ones quarantined. Which files a load took is written with it, so a stopped load takes them again.
    """
    load_id = wh.next_load_id("workbooks")
    wh.create_missing_tables()
    loaded = wh.side_table(WORKBOOK_FILES)
    if loaded is not None:
        # What a stopped attempt of this load noted does not count.
        files = files.join(loaded.filter(F.col(LOAD_COLUMN) != load_id).select("file_id"), "file_id", "left_anti")
    if not files.select("file_id").isEmpty():
        has_value = F.coalesce(*[F.nullif(F.trim(F.col(c)), F.lit("")) for c in RAW_NAMES]).isNotNull()
        load_records(wh, conform(workbook_rows(files).filter(has_value)), load_id, keep=["file_id", *BATCH_SOURCE], order=["_seq"],
                     after_facts=lambda _: wh.write_side_table(WORKBOOK_FILES, _workbook_report(wh, files, load_id), load_id))
    report = wh.side_table(WORKBOOK_FILES)
    return wh.spark.createDataFrame([], WORKBOOK_REPORT) if report is None else report.drop(LOAD_COLUMN)


def _workbook_report(wh: Warehouse, files: DataFrame, load_id: str) -> DataFrame:
    """What one load took from each of its files."""
    of_load = lambda name: wh.spark.read.parquet(wh.side_path(name, load_id)).withColumnRenamed("file_id", "_file")
    facts = wh.rows_of_load(FACT_TABLE, load_id).select("fact_key", "containers_handled", F.col("arrival_date_key").alias("date_key"))
    facts = of_load(FACT_SOURCES).join(facts, "fact_key").join(wh.table("dim_date").select("date_key", "full_date"), "date_key", "left")
    taken = facts.groupBy("_file").agg(F.count("*").alias("loaded"), F.sum("containers_handled").alias("containers"),
                                       F.min("full_date").alias("first_arrival"), F.max("full_date").alias("last_arrival"))
    refused = of_load(REJECTS_TABLE).groupBy(F.col("_file").alias("_refused")).agg(F.count("*").alias("rejected"))
    out = files.select("file_id", "source_file").join(taken, F.col("file_id") == F.col("_file"), "left").join(refused, F.col("file_id") == F.col("_refused"), "left")
    n_loaded, n_rejected = F.coalesce("loaded", F.lit(0)), F.coalesce("rejected", F.lit(0))
    return out.select("file_id", "source_file", (n_loaded + n_rejected).alias("rows_read"), n_loaded.alias("facts_loaded"), n_rejected.alias("facts_rejected"),
                      F.col("containers").cast("bigint").alias("containers"), "first_arrival", "last_arrival")


def load_status(spark: SparkSession, result: LoadResult) -> DataFrame:
    """One row per warehouse table: table_name, row_count written, status."""
    rows = [(t, int(result.written.get(t, 0)), result.status) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


def load_summary(spark: SparkSession, result: LoadResult) -> DataFrame:
    """What a load read, created and refused, as (metric, value) rows."""
    rows = [("rows_read", result.rows_read)]
    rows += [(t, int(result.written.get(t, 0))) for t in DIMENSION_TABLES]
    rows += [("facts_loaded", result.facts_loaded), ("facts_rejected", result.facts_rejected)]
    return spark.createDataFrame(rows, "metric string, value bigint")
