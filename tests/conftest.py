import os
import tempfile

import pytest

from quaystar.functions.schema import RAW_NAMES, raw_text_schema
from quaystar.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quaystar-tests-")
    s = build_session(
        "local[4]",
        app_name="quaystar-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder for one test's warehouse and checkpoints."""
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("spark.checkpoint.dir"))


# A valid operation record as workbook cell text. Values are made up for the tests.
BASE_RECORD = {
    "Call_Key": "100", "Call_ID": "CALL_100", "Arvl_Dt": "2024-03-01 08:00:00",
    "Dptr_Dt": "2024-03-02 10:30:00", "First_Movement_Dt": "2024-03-01 09:00:00",
    "Last_Movement_Dt": "2024-03-02 09:00:00", "Terminal_Site_Key": "1", "Type": "Import",
    "DurationInHours": "26.5", "DurationInMinutes": "1590", "IdleTimeBeforeOps": "1.25",
    "IdleTimeAfterOps": "0.5", "Service_ID": "SVC1", "Service_Nm": "Loop One", "BerthID": "B01",
    "BerthCustomGrouping": "North Quay", "VesselName": "TEST VESSEL", "IMO": "9000001",
    "RadioCode": "RC0001", "VesselClass": "Container", "LOA": "250.5", "CountryCode": "XA",
    "ShipOwner_Id": "OWN1", "ShipOwnerName": "Owner One", "ShipOwnerGroup": "Group One",
    "IsSpecificCall": "True", "AnchorageTimeInHours": "12", "AnchorageTimeInDay": "0.5",
    "TE_TC20": "100", "TE_TC40": "50", "TE_DEBA": "10", "TE_EMBA": "20", "TE_DEBA_OOG": "1",
    "TE_EMBA_OOG": "2", "TE_GearBox": "3", "TE_Hatch": "4", "TE_SBB": "5", "TE_SBTB": "6",
    "TE_Twin_Lift": "7", "Vessel_Gross_Prdvty": "40.5", "Vessel_Net_Prdvty": "45.5",
    "Berth_Prdvty": "42.25", "Eqp_Key": "1", "Operating_Time": "10", "Networking_Time": "2",
    "Eqp_ID": "EQ1", "Eqp_Type": "SSG", "Eqp_Type_Custom": "Shore Gantry",
    "Operating_Time_Avg": "9.5", "status": "delayed", "Delay_Weight": "0.55",
    "port_name": "PORT A", "Containers_Handled": "180", "Crane_Operating_Hours": "20",
    "Yard_Capacity": "10000", "Current_Container_Inventory": "5000",
    "Truck_Processing_Time": "15", "Damaged_Containers": "0", "Gate_Moves": "200",
    "Operating_Cycles": "100", "Equipment_Type": "STS", "Lean_Operation_Time": "8",
    "Net_Operation_Time": "9", "Operation_Time": "11", "Berth_Net_Operation_Time": "10",
    "Berth_Operation_Time": "12",
}


def sheet_rows(spark, overrides: list[dict]):
    """Workbook rows (text cells) from a base record and per-row changes, in list order."""
    rows = []
    for i, change in enumerate(overrides, start=1):
        rec = {**BASE_RECORD, **change}
        rows.append((i, "book.xlsx", i + 1, *[rec[n] for n in RAW_NAMES]))
    return spark.createDataFrame(rows, raw_text_schema())
