import datetime

from pyspark.sql import functions as F

from quaystar.functions.cleaning import conform, event_date
from quaystar.functions.metrics import derive_metrics
from quaystar.operators.facts import project_facts
from tests.conftest import sheet_rows


def _one(spark, **cells):
    return conform(sheet_rows(spark, [cells])).first()


def test_integers_truncate_through_double(spark):
    rows = conform(sheet_rows(spark, [{"TE_TC20": "12.7"}, {"TE_TC20": ""}, {"TE_TC20": "abc"},
                                      {"TE_TC20": "1e3"}, {"TE_TC20": "-3"}])).orderBy("_seq")
    assert [r.TE_TC20 for r in rows.collect()] == [12, None, None, 1000, -3]


def test_null_markers_any_case(spark):
    rows = conform(sheet_rows(spark, [{"IMO": v} for v in ["", "nan", "None", "NaT", "NONE"]]))
    assert [r.IMO for r in rows.collect()] == [None] * 5


def test_numeric_ids_lose_zero_fraction(spark):
    assert _one(spark, IMO="1234567.0").IMO == "1234567"
    assert _one(spark, IMO=" B03").IMO == " B03"


def test_descriptive_attributes_kept_as_written(spark):
    r = _one(spark, VesselName="  padded  ", ShipOwnerName="nan")
    assert r.VesselName == "  padded  " and r.ShipOwnerName == "nan"


def test_numbers_with_spaces_and_nan(spark):
    assert _one(spark, Operation_Time=" 2.5").Operation_Time == 2.5
    assert _one(spark, Operation_Time="NaN").Operation_Time is None


def test_booleans(spark):
    got = [conform(sheet_rows(spark, [{"IsSpecificCall": v}])).first().IsSpecificCall
           for v in ["True", "1", "yes", "maybe", "False"]]
    assert got == [True, True, True, None, False]


def test_event_dates_ignore_offset_and_reject_partial_dates(spark):
    texts = ["2024-01-01T23:30:00-05:00", "soon", "2024", "31/12/2023 10:00",
             "2023-02-30 10:00:00", "2022-12-02T11:11:49Z", None, "NaT"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(event_date(F.col("t")).alias("d")).collect()]
    assert got == [datetime.date(2024, 1, 1), None, None, None, None,
                   datetime.date(2022, 12, 2), None, None]


def test_timestamp_keeps_wall_clock(spark):
    r = _one(spark, Arvl_Dt="2024-01-01T23:30:00-05:00")
    assert r.Arvl_Dt == datetime.datetime(2024, 1, 1, 23, 30)
    assert r.arrival_date == datetime.date(2024, 1, 1)


def test_fact_values_round_half_away_and_overflow_to_null(spark):
    rows = project_facts(conform(sheet_rows(spark, [
        {"Operation_Time": "1.005"}, {"Operation_Time": "1e9"}, {"Delay_Weight": "0.12345"},
        {"Operation_Time": "-2.675"},
    ]))).orderBy("_seq").collect()
    assert str(rows[0].operation_time) == "1.01"
    assert rows[1].operation_time is None
    assert str(rows[2].delay_weight) == "0.1235"
    assert str(rows[3].operation_time) == "-2.68"


def test_derive_metrics_exact(spark):
    r = derive_metrics(conform(sheet_rows(spark, [{
        "Arvl_Dt": "2024-03-01 00:00:00", "Dptr_Dt": "2024-03-01 02:03:00",
        "TE_TC20": "100", "TE_TC40": "50", "TE_DEBA": "25", "TE_EMBA": "25",
        "Operation_Time": "0.5", "Net_Operation_Time": "8", "Berth_Operation_Time": None,
        "AnchorageTimeInHours": "12.5", "ShipOwnerName": "owner", "Call_Key": "42", "IMO": "9354001",
    }]))).first()
    assert r.containers_handled == 200
    assert str(r.duration_in_hours) == "2.05"
    assert r.duration_in_minutes == 123  # 2.05 × 60 exactly, not 122.99999 as a double
    assert str(r.vessel_gross_prdvty) == "200.00"  # hours below 1 count as 1
    assert str(r.vessel_net_prdvty) == "25.00"
    assert r.berth_prdvty is None
    assert str(r.anchorage_time_in_day) == "0.52"
    assert r.call_id == "OWN_42" and r.radio_code == "RC4001"
