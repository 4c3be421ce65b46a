import os

import pytest
from pyspark.sql import functions as F

from quaystar.functions.schema import FACT_TABLE
from quaystar.plans.report_updates import count_changes, finished_updates, update_reports, updated_reports
from quaystar.plans.reports import REPORTS
from quaystar.sources.tables import read_stored_tables


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reports_updated_in_parts_equal_those_computed_anew(spark, data_dir, scratch, folder):
    tables = read_stored_tables(spark, os.path.join(data_dir, folder))
    facts = tables[FACT_TABLE]
    a, b = (int(x) for x in facts.approxQuantile("fact_key", [0.5, 0.8], 0))
    for highest in (a, b, None):
        part = facts if highest is None else facts.filter(F.col("fact_key") <= highest)
        changes = update_reports({**tables, FACT_TABLE: part}, scratch).collect()
        assert sorted(r.report_name for r in changes) == sorted(REPORTS)
    found = updated_reports(spark, scratch)
    for name, report in REPORTS.items():
        assert _rows(found[name]) == _rows(report(tables)), name
    for r in update_reports(tables, scratch).collect():
        assert (r.added_rows, r.removed_rows) == (0, 0), r
        assert r.row_count == found[r.report_name].count()


def test_a_stopped_update_runs_again(spark, data_dir, scratch, monkeypatch):
    tables = read_stored_tables(spark, os.path.join(data_dir, "sf0.001"))
    keep = {name: REPORTS[name] for name in ("port_summary", "export_summary")}

    def stop(_):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr("quaystar.plans.report_updates.REPORTS", {**keep, "last": stop})
    half = {**tables, FACT_TABLE: tables[FACT_TABLE].filter("fact_key % 2 = 1")}
    with pytest.raises(RuntimeError):
        update_reports(half, scratch)
    assert finished_updates(spark, scratch) == []
    monkeypatch.setattr("quaystar.plans.report_updates.REPORTS", keep)
    update_reports(tables, scratch)
    for name, df in updated_reports(spark, scratch).items():
        assert _rows(df) == _rows(keep[name](tables))


def test_changes_count_repeated_rows_and_nulls(spark):
    former = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "name string, n int")
    updated = spark.createDataFrame([("a", 1), ("b", None), ("c", 4), (None, None)], "name string, n int")
    assert count_changes(updated, former) == (4, 2, 2)
    assert count_changes(updated, None) == (4, 4, 0)
    assert count_changes(updated.limit(0), updated) == (0, 0, 4)
