"""Hand-written cases of reports and jobs, on values made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quaystar.functions.cleaning import conform
from quaystar.functions.metrics import derive_metrics
from quaystar.operators.keys import assign_keys
from quaystar.plans import jobs, operations, reports
from quaystar.sources.tables import read_stored_tables
from tests.conftest import sheet_rows


def test_difference_to_the_port_mean_is_rounded_once(spark):
    """A pair mean of 1.00499975 less a port mean of 0.63 is 0.37, not 0.375 rounded up."""
    n = F.col("id")
    facts = spark.range(63_810).select(
        F.when(n < 40_000, 1).cast("bigint").alias("vessel_key"), F.lit(1).cast("bigint").alias("port_key"), (n % 5).alias("call_key"),
        F.when(n < 19_999, 1.01).when(n < 40_000, 1.0).otherwise(0.0).cast("decimal(10,2)").alias("operation_time"))
    row = reports.vessel_vs_port_average({
        "fact_port_operations": facts, "dim_vessel": spark.createDataFrame([(1, "V", "1")], "vessel_key long, vessel_name string, imo string"),
        "dim_port": spark.createDataFrame([(1, "P")], "port_key long, port_name string")}).first()
    assert (row.port_avg_operation_time, row.difference) == (Decimal("0.63"), Decimal("0.37"))


def test_metrics_out_of_range_are_null_and_other_rows_stay(spark):
    rows = [{"TE_TC20": "1e9", "TE_TC40": "1e9", "TE_DEBA": "1e9"}, {"Arvl_Dt": "0001-01-01 00:00:00", "Dptr_Dt": "9999-12-31 00:00:00"}, {}]
    big, long, plain = derive_metrics(conform(sheet_rows(spark, rows))).orderBy("_seq").collect()
    assert big.containers_handled is None and big.vessel_gross_prdvty is None and big.duration_in_hours is not None
    assert long.duration_in_minutes is None and long.containers_handled == 180
    assert plain.containers_handled == 180 and plain.duration_in_minutes == 1590


def test_keys_follow_the_order_over_many_ranges(spark):
    df = spark.range(0, 300_000, 1, 7).select((F.col("id") * 7919 % 1_000_003).alias("_seq"))
    # Without this, so few rows would be joined into one range.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        keyed = assign_keys(df, "k", ["_seq"], start=5)
    finally:
        spark.conf.set(setting, before)
    assert keyed.groupBy(F.spark_partition_id()).count().count() > 1
    assert [r.k for r in keyed.orderBy("_seq").select("k").collect()] == list(range(6, 300_006))


def test_berth_time_counts_once_and_in_its_month(spark):
    stay = lambda key, start, end, berth="B1": {"Call_Key": key, "BerthID": berth, "Arvl_Dt": start, "Dptr_Dt": end}
    rows = [stay("1", "2024-01-31 20:00:00", "2024-02-01 06:00:00"), stay("1", "2024-01-31 20:00:00", "2024-02-01 06:00:00"),
            stay("2", "2024-02-01 04:00:00", "2024-02-01 08:00:00"), stay("3", "2024-02-01 05:00:00", "2024-02-01 05:30:00"),
            stay("4", "2024-02-02 00:00:00", "2024-02-01 00:00:00"), stay("5", "2024-02-01 00:00:00", "2024-03-01 00:00:00", " b")]
    got = {(r.berth_id, r.month): (r.calls, r.occupied_hours, r.occupancy_percentage)
           for r in operations.berth_occupancy(conform(sheet_rows(spark, rows))).collect()}
    assert got == {("B1", 1): (1, Decimal("4.00"), Decimal("0.54")), ("B1", 2): (3, Decimal("8.00"), Decimal("1.15")),
                   (" b", 2): (1, Decimal("696.00"), Decimal("100.00"))}


def test_turnaround_counts_each_call_once(spark):
    facts = spark.createDataFrame(
        [(1, 1, Decimal(10)), (1, 1, Decimal(12)), (1, 1, Decimal(12)), (2, 1, Decimal(20)), (3, 1, None), (4, None, Decimal(1))],
        "call_key long, port_key long, duration_in_hours decimal(10,2)")
    ports = spark.createDataFrame([(1, "P"), (2, "Q")], "port_key long, port_name string")
    row, = operations.vessel_turnaround({"fact_port_operations": facts, "dim_port": ports}).collect()
    assert (row.port_name, row.calls, row.avg_hours, row.median_hours, row.max_hours) == ("P", 2, 16.0, 16.0, 20)
    assert row.p90_hours == pytest.approx(19.2)


def test_duplicates_name_the_first_of_equal_facts(spark):
    facts = spark.createDataFrame([(5, 1, None), (2, 1, None), (9, 1, None), (3, 1, "a"), (4, 1, "A")], "fact_key long, call_key long, status string")
    assert sorted(map(tuple, operations.duplicate_facts(facts).collect())) == [(5, 2), (9, 2)]


@pytest.fixture(scope="module")
def made_folder(spark, data_dir, tmp_path_factory):
    """The smallest stored warehouse with two sheet rows of new members, one of which is refused."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, df in read_stored_tables(spark, f"{data_dir}/sf0.001").items():
        df.write.parquet(f"{folder}/{name}.parquet")
    rows = [{"Call_Key": "900000001", "Call_ID": "NEW_1", "port_name": "MADE UP PORT"}, {"Call_Key": None, "BerthID": "MADE UP BERTH"}]
    sheet_rows(spark, rows).write.parquet(f"{folder}/ops_sheet_rows.parquet")
    return folder


def test_merged_members_are_listed(spark, made_folder):
    added = {tuple(r) for r in jobs.merge_dimensions(spark, made_folder).collect()}
    assert {("dim_port", "MADE UP PORT"), ("dim_berth", "MADE UP BERTH"), ("dim_call", "900000001")} <= added


def test_refused_rows_and_sent_messages(spark, made_folder):
    assert [r._seq for r in jobs.validate_facts(spark, made_folder).collect()] == [2]
    sent = jobs.publish_events(spark, made_folder).orderBy("_seq").collect()
    assert [r._seq for r in sent] == [1, 2] and '"port_name":"MADE UP PORT"' in sent[0].value
