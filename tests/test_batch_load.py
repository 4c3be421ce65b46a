import os

import pytest
from pyspark.sql import functions as F

from quaystar.functions.schema import DIMENSION_TABLES, FACT_TABLE
from quaystar.plans import batch, integrity, reports
from quaystar.sources.warehouse import Warehouse, read_warehouse
from tests.conftest import sheet_rows


def _load(spark, scratch, rows):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    result = batch.load_batch(wh, sheet_rows(spark, rows))
    return wh, result


def _violations(wh):
    return [r for r in integrity.warehouse_integrity(wh.tables()).collect() if r.violations]


def test_first_row_wins_as_a_whole(spark, scratch):
    wh, _ = _load(spark, scratch, [{"VesselName": None, "LOA": "100"}, {"VesselName": "LATER", "LOA": "200"}])
    v = wh.table("dim_vessel").collect()
    assert len(v) == 1 and v[0].vessel_name is None and str(v[0].loa) == "100.00"


def test_berth_under_two_ports_is_one_member_of_the_first(spark, scratch):
    wh, _ = _load(spark, scratch, [{"port_name": "PORT A"}, {"port_name": "PORT B", "Call_Key": "101", "Call_ID": "C101"}])
    berths = wh.table("dim_berth").collect()
    ports = {r.port_key: r.port_name for r in wh.table("dim_port").collect()}
    assert len(berths) == 1 and ports[berths[0].port_key] == "PORT A"
    util = reports.berth_utilization(wh.tables()).collect()
    assert sorted(r.port_name for r in util) == ["PORT A", "PORT B"]


def test_shared_call_id_keeps_first_call_and_refuses_the_others(spark, scratch):
    wh, result = _load(spark, scratch, [
        {"Call_Key": "1", "Call_ID": "SAME"}, {"Call_Key": "2", "Call_ID": "SAME"},
        {"Call_Key": "3", "Call_ID": None}, {"Call_Key": "4", "Call_ID": ""},
    ])
    assert sorted(r.call_key for r in wh.table("dim_call").collect()) == [1, 3, 4]
    assert result.facts_loaded == 3 and result.facts_rejected == 1
    assert [r._seq for r in result.rejects.collect()] == [2]


def test_null_call_key_refuses_fact_but_members_load(spark, scratch):
    wh, result = _load(spark, scratch, [{"Call_Key": "TBD", "IMO": "9111111", "port_name": "ONLY HERE"}])
    assert result.facts_loaded == 0 and result.facts_rejected == 1
    assert wh.table("dim_vessel").count() == 1 and wh.table("dim_port").count() == 1


def test_blank_keys_give_no_member(spark, scratch):
    wh, _ = _load(spark, scratch, [{"IMO": v, "Call_Key": str(i), "Call_ID": f"C{i}"}
                                   for i, v in enumerate(["", "nan", "None", "NaT"])])
    assert wh.table("dim_vessel").count() == 0
    assert wh.table(FACT_TABLE).filter(F.col("vessel_key").isNotNull()).count() == 0


def test_long_country_code_drops_candidate_not_fact(spark, scratch):
    wh, result = _load(spark, scratch, [{"CountryCode": "XLONGC"}])
    assert wh.table("dim_vessel").count() == 0 and wh.table("dim_port").count() == 0
    assert result.facts_loaded == 1


def test_value_overflow_refuses_fact(spark, scratch):
    wh, result = _load(spark, scratch, [{"Operation_Time": "1.005"}, {"Operation_Time": "1e9"}])
    assert result.facts_loaded == 1
    assert str(wh.table(FACT_TABLE).first().operation_time) == "1.01"
    assert any("operation_time" in r for r in result.rejects.first().reasons)


def test_unreadable_timestamp_keeps_fact_with_null_date(spark, scratch):
    wh, _ = _load(spark, scratch, [{"Arvl_Dt": "soon"}])
    f = wh.table(FACT_TABLE).first()
    assert f.arrival_date_key is None and f.departure_date_key is not None


def test_dates_iso_week_and_day_name(spark, scratch):
    wh, _ = _load(spark, scratch, [{"Arvl_Dt": "2021-01-01 10:00:00"}])
    d = wh.table("dim_date").filter(F.col("full_date") == F.lit("2021-01-01").cast("date")).first()
    assert (d.year, d.week, d.day_name) == (2021, 53, "Friday")
    keys = [r.date_key for r in wh.table("dim_date").orderBy("full_date").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_three_delayed_rows_of_one_call(spark, scratch):
    wh, _ = _load(spark, scratch, [{}, {}, {}])
    assert str(reports.port_summary(wh.tables()).first().delay_percentage) == "300.00"


def test_rerun_skips_and_reload_rebuilds(spark, scratch):
    wh, first = _load(spark, scratch, [{}, {"Call_Key": "7", "Call_ID": "C7"}])
    again = batch.load_batch(wh, sheet_rows(spark, [{}]))
    assert again.status == "skipped" and set(again.written.values()) == {0}
    assert wh.table(FACT_TABLE).count() == 2
    reloaded = batch.load_batch(wh, sheet_rows(spark, [{}]), reload=True)
    assert reloaded.status == "loaded" and wh.table(FACT_TABLE).count() == 1


def test_sheet_load_laws(spark, scratch, data_dir):
    from quaystar.sources.tables import read_sheet_rows

    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    rows = read_sheet_rows(spark, os.path.join(data_dir, "odd"))
    result = batch.load_batch(wh, rows)
    n = rows.count()
    assert result.rows_read == n == result.facts_loaded + result.facts_rejected
    assert wh.table(FACT_TABLE).count() == result.facts_loaded
    assert _violations(wh) == []
    keys = [r.fact_key for r in wh.table(FACT_TABLE).orderBy("fact_key").collect()]
    assert keys == list(range(1, len(keys) + 1))
    for t in DIMENSION_TABLES:
        assert wh.table(t).count() == result.written[t]


def test_a_load_after_a_merge_is_visible(spark, scratch):
    wh, refused = _load(spark, scratch, [{"Call_Key": None}])
    assert refused.facts_loaded == 0
    wh.merge_loads()
    result = batch.load_batch(wh, sheet_rows(spark, [{}, {"Call_Key": "101", "Call_ID": "C101"}]))
    assert (result.status, result.facts_loaded, wh.table(FACT_TABLE).count()) == ("loaded", 2, 2)
    assert _violations(wh) == []


@pytest.mark.parametrize("stopped_at", [batch.REJECTS_TABLE, batch.FACT_SOURCES, FACT_TABLE, "highest_keys"])
def test_a_load_that_was_stopped_can_run_again(spark, scratch, monkeypatch, stopped_at):
    rows = [{}, {"Call_Key": None}, {"Call_Key": "101", "Call_ID": "C101"}]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))

    def stop_before(write):
        def stopping(self, name, *rest):
            if name == stopped_at and rest[-1] != "created":
                raise RuntimeError("stopped")
            return write(self, name, *rest)
        return stopping

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write_load", stop_before(Warehouse.write_load))
        patch.setattr(Warehouse, "write_side_table", stop_before(Warehouse.write_side_table))
        with pytest.raises(RuntimeError):
            batch.load_batch(wh, sheet_rows(spark, rows))
    assert batch.load_batch(wh, sheet_rows(spark, rows)).status == "loaded"
    assert sorted(r.fact_key for r in wh.table(FACT_TABLE).collect()) == [1, 2]
    assert wh.side_table(batch.REJECTS_TABLE).count() == 1 and _violations(wh) == []
    assert not os.listdir(os.path.join(scratch, "wh", "_staging"))


def test_large_files_are_not_merged_again(spark, scratch):
    wh, _ = _load(spark, scratch, [{}])
    assert wh.merge_loads(file_bytes=1) is None
    assert wh.merge_loads() is not None


def test_summary_counts_what_a_load_did(spark, scratch):
    rows = [{}, {"IMO": "9000002", "BerthID": None}, {"Call_Key": "TBD", "port_name": "PORT B"}]
    _, result = _load(spark, scratch, rows)
    assert {r.metric: r.value for r in batch.load_summary(spark, result).collect()} == {
        "rows_read": 3, "dim_date": 2, "dim_ship_owner": 1, "dim_vessel": 2, "dim_port": 2, "dim_berth": 1, "dim_service": 1,
        "dim_call": 1, "dim_equipment": 1, "facts_loaded": 2, "facts_rejected": 1}


def test_a_stored_warehouse_is_read_as_views(spark, scratch):
    wh, _ = _load(spark, scratch, [{}, {"port_name": "PORT B"}])
    read_warehouse(spark, wh.location)
    rows = spark.sql("select port_name, count(*) n from fact_port_operations join dim_port using (port_key) group by 1 order by 1").collect()
    assert [tuple(r) for r in rows] == [("PORT A", 1), ("PORT B", 1)]
