"""Grouped figures that can be computed whole, or brought up to date from new rows.

Over plain tables, ``totals`` is one aggregation. Over ``KeptTotals`` the rows are only the new
ones: their parts (sums, counts, smallest and largest values) are merged with the kept parts of each
group. Distinct counts stay exact, since the values that each group has had are kept too: only values
new to a group add to its count. That list is added to, never written again.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.functions.aggregates import GATHER, Figure

MERGE = {"sum": F.sum, "count": F.sum, "distinct": F.sum, "min": F.min, "max": F.max}


def _matching_rows(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """A semi or anti join on all columns, NULL matching NULL."""
    a, b = left.alias("a"), right.alias("b")
    return a.join(b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in left.columns], how)


class KeptTotals(dict):
    """Tables with new facts only, and the folders where earlier updates kept what they gathered.

    ``earlier`` lists those folders from the oldest on; ``folder`` is where this update keeps its own.
    Writing an update again gives the same tables.
    """

    def __init__(self, tables: Mapping[str, DataFrame], folder: str, earlier: list[str]) -> None:
        super().__init__(tables)
        self.folder = folder
        self.earlier = earlier

    def _keep(self, kind: str, name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, kind, name)
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _kept(self, kind: str, name: str, like: DataFrame, folders: list[str]) -> DataFrame:
        if not folders:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(*[os.path.join(f, kind, name) for f in folders])

    def _first_seen(self, name: str, rows: DataFrame, keys: list[str], columns: dict) -> DataFrame:
        """(group, part, value) of the values that no earlier row of the group had.

        The kept values that occur again are picked first, so only as many of them move as there are new ones.
        """
        values = F.array(*[F.struct(F.lit(part).alias("_part"), c.cast("bigint").alias("_value")) for part, c in columns.items()])
        found = rows.select(*keys, F.inline(values)).filter(F.col("_value").isNotNull()).distinct()
        if self.earlier:
            kept = self._kept("seen", name, found, self.earlier)
            again = _matching_rows(kept, found, "left_semi")
            found = _matching_rows(found, again, "left_anti")
        return self._keep("seen", name, found)

    def parts(self, name: str, rows: DataFrame, keys: list[str], parts: dict) -> DataFrame:
        """The parts of every group over the kept and the new rows."""
        new = rows.groupBy(*keys).agg(*[
            (F.lit(0).cast("bigint") if how == "distinct" else GATHER[how](c)).alias(part) for part, (how, c) in parts.items()
        ])
        together = new.unionByName(self._kept("totals", name, new, self.earlier[-1:]))
        columns = {part: c for part, (how, c) in parts.items() if how == "distinct"}
        if columns:
            seen = self._first_seen(name, rows, keys, columns)
            counts = seen.groupBy(*keys).agg(*[F.count_if(F.col("_part") == part).alias(part) for part in columns])
            together = together.unionByName(counts, allowMissingColumns=True)
        types = {f.name: f.dataType for f in new.schema}
        merged = together.groupBy(*keys).agg(*[
            MERGE[how](part).cast(types[part]).alias(part) for part, (how, _) in parts.items()
        ])
        return self._keep("totals", name, merged)

    def first_rows(self, name: str, rows: DataFrame, order: str, n: int) -> DataFrame:
        """The first rows among the kept first ones and the new ones."""
        together = rows.unionByName(self._kept("totals", name, rows, self.earlier[-1:]))
        return self._keep("totals", name, together.orderBy(order).limit(n))


def totals(tables: Mapping[str, DataFrame], name: str, rows: DataFrame, keys: list[str], **figures: Figure) -> DataFrame:
    """The figures of each group of ``rows``, which come from ``tables``; one row if there are no keys.

    ``name`` is that of the kept totals, different for each use. Distinct counts take integer columns.
    """
    if not isinstance(tables, KeptTotals):
        return rows.groupBy(*keys).agg(*[f.column().alias(figure) for figure, f in figures.items()])
    parts = {f"{figure}_{i}": part for figure, f in figures.items() for i, part in enumerate(f.parts)}
    gathered = tables.parts(name, rows, keys, parts)
    return gathered.select(*keys, *[
        f.finish(*[F.col(f"{figure}_{i}") for i in range(len(f.parts))]).alias(figure) for figure, f in figures.items()
    ])


def first_rows(tables: Mapping[str, DataFrame], name: str, rows: DataFrame, order: str, n: int) -> DataFrame:
    """The first ``n`` rows by a unique column."""
    if isinstance(tables, KeptTotals):
        return tables.first_rows(name, rows, order, n)
    return rows.orderBy(order).limit(n)
