import decimal
import os

import duckdb
import pytest

from quaystar.functions.schema import WAREHOUSE_TABLES, warehouse_schema
from quaystar.plans import reports
from quaystar.sources.tables import read_stored_tables


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return read_stored_tables(spark, folder), con


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_report_matches_reference_sql(warehouse, name):
    tables, con = warehouse
    got = [tuple(_norm(x) for x in r) for r in reports.REPORTS[name](tables).collect()]
    want = [tuple(_norm(x) for x in r) for r in con.execute(reports.report_sql(name)).fetchall()]
    assert got == want


def test_empty_warehouse_gives_one_row_reports(spark):
    empty = {t: spark.createDataFrame([], warehouse_schema(t)) for t in WAREHOUSE_TABLES}
    stats = reports.delay_statistics(empty).collect()
    assert [r.value for r in stats][0] == 0 and all(r.value is None for r in stats[1:])
    assert [r.value for r in reports.overall_productivity(empty).collect()] == [None] * 3
    assert reports.container_type_mix(empty).count() == 1
    summary = reports.export_summary(empty).first()
    assert (summary.total_calls, summary.unique_vessels, summary.avg_operation_hours) == (0, 0, None)
    assert [r.row_count for r in reports.table_row_counts(empty).collect()] == [0] * 9


def test_report_plans_stay_in_the_jvm(warehouse):
    tables, _ = warehouse
    for name, report in reports.REPORTS.items():
        plan = report(tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
