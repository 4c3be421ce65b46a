"""Bringing all reports up to date after new loads, without reading the old facts again.

Each update has a folder of its own below the reports' location, numbered from 0:

* ``reports/{name}`` -- the updated reports, for the dashboard;
* ``totals/{name}``, ``seen/{name}`` -- what the next update needs (see ``quaystar.operators.totals``);
* ``changes`` -- how far each report changed;
* ``covered`` -- the highest fact_key that the reports cover. It is written last: an update without it was
  stopped and runs again from the start.

New facts are those above the covered fact_key, so merging the files of loads between two updates does no harm.
Dimension rows are counted from the footers of their files. The folders of former updates can be cleared but for
``seen`` and ``covered``. After a forced reload, which numbers the facts anew, start in a new location.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.schema import FACT_TABLE
from quaystar.operators.totals import KeptTotals
from quaystar.plans.reports import REPORTS

CHANGES_SCHEMA = "report_name string, row_count bigint, added_rows bigint, removed_rows bigint"
REPORTS_AT_ONCE = 8


def finished_updates(spark: SparkSession, location: str) -> list[str]:
    """Folders of the updates that ran to their end, from the oldest on."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(os.path.join(location, "update=*", "covered", "_SUCCESS"))
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path) or []
    return [os.path.join(location, name) for name in sorted(s.getPath().getParent().getParent().getName() for s in found)]


def updated_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The reports as the last update left them."""
    last = finished_updates(spark, location)[-1]
    return {name: spark.read.parquet(os.path.join(last, "reports", name)) for name in REPORTS}


def count_changes(updated: DataFrame, former: DataFrame | None) -> tuple[int, int, int]:
    """Rows of the updated report, and how many were added to and removed from the former one.

    Rows are equal when all columns are, NULLs too; of repeated rows each counts.
    """
    sides = updated.withColumn("_updated", F.lit(1)).withColumn("_former", F.lit(0))
    if former is not None:
        sides = sides.unionByName(former.withColumn("_updated", F.lit(0)).withColumn("_former", F.lit(1)))
    rows = sides.groupBy(*updated.columns).agg(F.sum("_updated").alias("_updated"), F.sum("_former").alias("_former"))
    more = F.col("_updated") - F.col("_former")
    counts = rows.agg(F.sum("_updated"), F.sum(F.greatest(more, F.lit(0))), F.sum(F.greatest(-more, F.lit(0)))).first()
    return tuple(n or 0 for n in counts)


def update_reports(tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Update all reports below ``location`` to the given warehouse tables; the first time, compute them whole.

    Returns per report its rows and how many were added and removed. Run it between loads.
    """
    facts = tables[FACT_TABLE]
    spark = facts.sparkSession
    earlier = finished_updates(spark, location)
    folder = os.path.join(location, f"update={len(earlier):06d}")
    covered = None
    if earlier:
        covered = spark.read.parquet(os.path.join(earlier[-1], "covered")).first().fact_key
    if covered is not None:
        facts = facts.filter(F.col("fact_key") > covered)
    kept = KeptTotals({**tables, FACT_TABLE: facts}, folder, earlier)

    def update(name: str) -> tuple[str, int, int, int]:
        path = os.path.join(folder, "reports", name)
        REPORTS[name](kept).write.mode("overwrite").parquet(path)
        former = spark.read.parquet(os.path.join(earlier[-1], "reports", name)) if earlier else None
        return name, *count_changes(spark.read.parquet(path), former)

    with ThreadPoolExecutor(max_workers=REPORTS_AT_ONCE) as pool:
        changes = list(pool.map(update, REPORTS))
    spark.createDataFrame(changes, CHANGES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "changes"))
    highest = facts.agg(F.coalesce(F.max("fact_key"), F.lit(covered).cast("bigint")).alias("fact_key"))
    highest.write.mode("overwrite").parquet(os.path.join(folder, "covered"))
    return spark.read.parquet(os.path.join(folder, "changes"))
