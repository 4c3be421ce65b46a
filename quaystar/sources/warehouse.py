"""The star-schema warehouse as a folder of Parquet tables.

Each table lives in ``{location}/{table}`` and is partitioned by
``load_id``: a batch load writes one partition, every streaming
micro-batch writes its own. A load only ever replaces its own partition,
so replaying a load after a failure rewrites the same rows and never
touches what other loads wrote. Tables that existed before (``base``) are
read beside the loaded partitions and are never rewritten.

A load is finished once its highest keys are logged, which is the last thing it writes. Its id is
never used again (``next_load_id``); a load that was stopped before its end runs again under the same id.

Many finished loads can be merged into one (``merge_loads``). A small file under
``_merges`` names the loads that the merged one replaces; the merge counts from the moment that
file appears, and readers then pass the replaced partitions by. Those stay on disk
until the folder's owner clears them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystar.functions.schema import FACT_TABLE, WAREHOUSE_TABLES, warehouse_schema

LOAD_COLUMN = "load_id"
# The load that holds no rows, only the empty tables.
CREATED = "created"
MERGED = "merged-"
# Per load the largest surrogate key of each table, so that a new load need not read all rows for it.
KEY_LOG = "highest_keys"
KEY_LOG_SCHEMA = "table_name string, highest_key bigint"


def surrogate_key(name: str) -> str:
    """The surrogate key column of a warehouse table, its first."""
    return warehouse_schema(name).fieldNames()[0]


class Warehouse:
    """Read and append access to the nine warehouse tables.

    ``location`` is where loads write; ``base`` optionally maps table names
    to DataFrames holding rows stored before (for example tables kept by an
    earlier system), which are read but never changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        base: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.base = dict(base or {})
        self._base_highest: dict[str, int] = {}

    # -- reading ---------------------------------------------------------
    def _hadoop_path(self, *parts: str):
        """(file system, path) of a place below the warehouse folder."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(os.path.join(self._require_location(), *parts))
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def _names(self, *parts: str) -> list[str]:
        """Names of what lies in a folder; none when it is absent."""
        fs, path = self._hadoop_path(*parts)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _path_exists(self, *parts: str) -> bool:
        fs, path = self._hadoop_path(*parts)
        return bool(fs.exists(path))

    def replaced_loads(self) -> set[str]:
        """Loads whose rows a merged load holds now."""
        found: set[str] = set()
        for name in self._names("_merges"):
            if name.startswith(MERGED):
                fs, path = self._hadoop_path("_merges", name)
                stream = fs.open(path)
                try:
                    text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                finally:
                    stream.close()
                found.update(text.splitlines())
        return found

    def finished_loads(self, name: str) -> list[str]:
        """The loads that make up a table: neither replaced by a merge nor left by one that was stopped."""
        ids = [n.removeprefix(f"{LOAD_COLUMN}=") for n in self._names(name) if n.startswith(f"{LOAD_COLUMN}=")]
        if not ids:
            return []
        merges, replaced = set(self._names("_merges")), self.replaced_loads()
        return sorted(i for i in ids if i not in replaced and (not i.startswith(MERGED) or i in merges))

    def logged_loads(self) -> set[str]:
        """Loads that ran to their end: their highest keys were logged whole."""
        fs, path = self._hadoop_path(KEY_LOG, f"{LOAD_COLUMN}=*", "_SUCCESS")
        found = fs.globStatus(path) or []
        return {s.getPath().getParent().getName().removeprefix(f"{LOAD_COLUMN}=") for s in found}

    def next_load_id(self, purpose: str) -> str:
        """An id that no finished load has had. A load that was stopped gets its own id again."""
        used = sum(i.startswith(f"{purpose}-") for i in self.logged_loads() | self.replaced_loads())
        return f"{purpose}-{used:06d}"

    def _read_loads(self, name: str, loads: list[str], schema: T.StructType) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.side_path(name, i) for i in loads])

    def rows_of_load(self, name: str, load_id: str) -> DataFrame:
        """What one load wrote to a table."""
        return self._read_loads(name, [load_id], warehouse_schema(name))

    def _loaded(self, name: str, exclude_load: str | None = None) -> DataFrame | None:
        if self.location is None or not self._path_exists(name):
            return None
        loads = [i for i in self.finished_loads(name) if i != exclude_load]
        return self._read_loads(name, loads, warehouse_schema(name))

    def highest_keys(self, exclude_load: str | None = None) -> dict[str, int]:
        """The largest surrogate key in use per table, 0 for an empty one.

        Comes from the key log; only rows of loads without an entry there are read.
        """
        def highest(rows: DataFrame, name: str) -> int:
            return rows.agg(F.max(surrogate_key(name))).first()[0] or 0

        for name in self.base.keys() - self._base_highest.keys():
            self._base_highest[name] = highest(self.base[name], name)
        found = {name: self._base_highest.get(name, 0) for name in WAREHOUSE_TABLES}
        if self.location is None:
            return found
        logged = sorted(self.logged_loads() - self.replaced_loads() - {exclude_load})
        present = {name: set(self.finished_loads(name)) - {exclude_load} for name in WAREHOUSE_TABLES}
        logged = [i for i in logged if i in present[FACT_TABLE]]
        log = self._read_loads(KEY_LOG, logged, T._parse_datatype_string(KEY_LOG_SCHEMA))
        for row in log.groupBy("table_name").agg(F.max("highest_key").alias("highest_key")).collect():
            found[row.table_name] = max(found[row.table_name], row.highest_key)
        for name, loads in present.items():
            others = sorted(loads - set(logged) - {CREATED})
            if others:
                found[name] = max(found[name], highest(self._read_loads(name, others, warehouse_schema(name)), name))
        return found

    def log_keys(self, highest: Mapping[str, int], load_id: str) -> None:
        """Keep the largest surrogate keys after a load."""
        self.write_side_table(KEY_LOG, self.spark.createDataFrame(list(highest.items()), KEY_LOG_SCHEMA).coalesce(1), load_id)

    def table(self, name: str, exclude_load: str | None = None) -> DataFrame:
        """All rows of one table, stored and loaded, without the load column.

        ``exclude_load`` leaves one load's partition out, so a load that is
        replayed sees the warehouse exactly as its first attempt saw it.
        """
        schema = warehouse_schema(name)
        parts: list[DataFrame] = []
        if name in self.base:
            parts.append(self.base[name].select(*schema.fieldNames()))
        loaded = self._loaded(name, exclude_load)
        if loaded is not None:
            parts.append(loaded)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def loaded_only(self, name: str) -> DataFrame:
        """Rows of one table written by loads into this location (not the stored base)."""
        loaded = self._loaded(name)
        if loaded is None:
            return self.spark.createDataFrame([], warehouse_schema(name))
        return loaded

    def tables(self, exclude_load: str | None = None) -> dict[str, DataFrame]:
        return {n: self.table(n, exclude_load) for n in WAREHOUSE_TABLES}

    def exists(self, name: str) -> bool:
        return name in self.base or self._loaded(name) is not None

    def has_facts(self, exclude_load: str | None = None) -> bool:
        """True when the fact table holds any row, stored or loaded."""
        return not self.table(FACT_TABLE, exclude_load).isEmpty()

    # -- writing ---------------------------------------------------------
    def _require_location(self) -> str:
        if self.location is None:
            raise ValueError("this warehouse has no location to write to")
        return self.location

    @contextmanager
    def staging(self, load_id: str) -> Iterator[str]:
        """A new folder for one load's intermediate tables, gone when the load is over."""
        fs, path = self._hadoop_path("_staging", f"{load_id}-{uuid.uuid4().hex}")
        try:
            yield path.toString()
        finally:
            fs.delete(path, True)

    def create_missing_tables(self) -> list[str]:
        """Create an empty table for each of the nine that does not exist yet."""
        missing = [name for name in WAREHOUSE_TABLES if not self.exists(name)]

        def create(name: str) -> None:
            self.write_load(name, self.spark.createDataFrame([], warehouse_schema(name)), CREATED)

        with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
            list(pool.map(create, missing))
        return missing

    def write_load(self, name: str, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as the partition of load ``load_id``, replacing only that partition."""
        loc = self._require_location()
        schema = warehouse_schema(name)
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("overwrite").parquet(
            os.path.join(loc, name, f"{LOAD_COLUMN}={load_id}")
        )

    def drop_all(self) -> None:
        """Drop every row of the nine tables, stored and loaded, leaving them empty.

        Loaded tables are overwritten by Spark with one empty load, and so are the tables
        kept beside them, such as rejects; rows stored before (``base``) are no longer read.
        """
        beside = [n for n in self._names() if n not in WAREHOUSE_TABLES and not n.startswith("_") and self._names(n)]
        for name in beside:
            empty = self.spark.createDataFrame([], self.side_table(name).schema)
            empty.write.mode("overwrite").partitionBy(LOAD_COLUMN).parquet(os.path.join(self.location, name))
        def drop(name: str) -> None:
            self.write_table(name, self.spark.createDataFrame([], warehouse_schema(name)), CREATED)

        with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
            list(pool.map(drop, WAREHOUSE_TABLES))
        self.base, self._base_highest = {}, {}

    def file_counts(self) -> dict[str, int]:
        """The number of data files that make up each table."""
        return {name: len(self.table(name).inputFiles()) for name in WAREHOUSE_TABLES}

    def merge_loads(self, file_bytes: int = 256_000_000) -> str | None:
        """Merge the files of all finished loads, table by table, into files of about ``file_bytes``.

        No row changes. Run it between micro-batches, not beside one. Returns the merged
        load's id, or None when there is nothing to merge. A merge that was stopped before its
        end changes nothing. Loads whose fact files have half that size on average are left as they are, so a
        fact is only written again while the files that hold it are small.
        """
        def is_large(load_id: str) -> bool:
            fs, path = self._hadoop_path(FACT_TABLE, f"{LOAD_COLUMN}={load_id}")
            files = [s.getLen() for s in fs.listStatus(path) if s.getPath().getName().endswith(".parquet")]
            return bool(files) and sum(files) >= len(files) * file_bytes / 2

        large = {i for i in self.finished_loads(FACT_TABLE) if is_large(i)}
        loads = {name: [i for i in self.finished_loads(name) if i not in large] for name in WAREHOUSE_TABLES}
        replaced = sorted(set().union(*loads.values()))
        if len(replaced) < 2:
            return None
        merged = MERGED + uuid.uuid4().hex

        def merge(name: str) -> None:
            if loads[name]:
                sizes = [fs.getContentSummary(path).getLength()
                         for fs, path in (self._hadoop_path(name, f"{LOAD_COLUMN}={i}") for i in loads[name])]
                rows = self._read_loads(name, loads[name], warehouse_schema(name))
                self.write_load(name, rows.coalesce(-(-sum(sizes) // file_bytes) or 1), merged)

        with ThreadPoolExecutor(max_workers=len(WAREHOUSE_TABLES)) as pool:
            list(pool.map(merge, WAREHOUSE_TABLES))
        self.log_keys(self.highest_keys(), merged)
        # The list is written under another name first, since a rename shows it whole or not at all.
        fs, draft = self._hadoop_path("_merges", f"draft-{merged}")
        stream = fs.create(draft)
        try:
            stream.write(bytearray("\n".join(replaced).encode()))
        finally:
            stream.close()
        if not fs.rename(draft, self._hadoop_path("_merges", merged)[1]):
            raise OSError(f"could not finish the merge {merged}")
        return merged

    def side_path(self, name: str, load_id: str) -> str:
        return os.path.join(self._require_location(), name, f"{LOAD_COLUMN}={load_id}")

    def write_side_table(self, name: str, df: DataFrame, load_id: str) -> None:
        """Write a table kept beside the nine (such as refused records) for one load."""
        df.write.mode("overwrite").parquet(self.side_path(name, load_id))

    def side_table(self, name: str) -> DataFrame | None:
        """All loads of a side table, with their load column; None when absent or never loaded."""
        if self.location is None or not any(n.startswith(LOAD_COLUMN) for n in self._names(name)):
            return None
        return self.spark.read.parquet(os.path.join(self.location, name))

    def write_table(self, name: str, df: DataFrame, load_id: str) -> None:
        """Replace the whole loaded table with ``df`` as one load (used by a forced reload)."""
        loc = self._require_location()
        schema = warehouse_schema(name)
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.withColumn(LOAD_COLUMN, F.lit(load_id)).write.mode("overwrite").partitionBy(
            LOAD_COLUMN
        ).parquet(os.path.join(loc, name))


def read_warehouse(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The nine tables of a warehouse folder, each registered as a temp view of its name."""
    wh = Warehouse(spark, location)
    out = wh.tables()
    for name, df in out.items():
        df.createOrReplaceTempView(name)
    return out


def write_warehouse_jdbc(tables: Mapping[str, DataFrame], url: str,
                         properties: Mapping[str, str], batch_size: int = 2000) -> None:
    """Append dimension and fact rows to a database over JDBC, parents first.

    Rows go in batches of ``batch_size`` per statement from every task;
    the database's own constraints then apply.
    """
    order = [t for t in WAREHOUSE_TABLES if t in tables]
    props = {**properties, "batchsize": str(batch_size)}
    for name in order:
        tables[name].write.jdbc(url, name, mode="append", properties=props)


def read_warehouse_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str]) -> dict[str, DataFrame]:
    """The nine tables read over JDBC, each registered as a temp view of its name."""
    out = {}
    for name in WAREHOUSE_TABLES:
        df = spark.read.jdbc(url, name, properties=dict(properties))
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
