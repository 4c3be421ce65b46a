"""Column catalogue of the raw operation record and of the warehouse.

The raw record is one equipment operation during a vessel call: 66 cells.
Each cell has a raw type and a role that decides how it is cleaned:

* ``key``  -- a natural key or identifier; null markers become NULL and a
  whole number written as ``1234567.0`` loses its ``.0``.
* ``ts``   -- a timestamp; the wall-clock value is kept, any offset ignored.
* ``num``  -- a measure (int or double); null markers and junk become NULL.
* ``flag`` -- a boolean.
* ``attr`` -- a descriptive attribute, kept exactly as written.
* ``value``-- a text fact value (``status``): null markers become NULL,
  otherwise kept as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class RawColumn:
    name: str
    kind: str  # int, bigint, double, string, boolean, timestamp
    role: str  # key, ts, num, flag, attr, value


# The 66 cells of the source record, in source order.
RAW_COLUMNS: tuple[RawColumn, ...] = (
    RawColumn("Call_Key", "bigint", "key"),
    RawColumn("Call_ID", "string", "key"),
    RawColumn("Arvl_Dt", "timestamp", "ts"),
    RawColumn("Dptr_Dt", "timestamp", "ts"),
    RawColumn("First_Movement_Dt", "timestamp", "ts"),
    RawColumn("Last_Movement_Dt", "timestamp", "ts"),
    RawColumn("Terminal_Site_Key", "int", "num"),
    RawColumn("Type", "string", "attr"),
    RawColumn("DurationInHours", "double", "num"),
    RawColumn("DurationInMinutes", "int", "num"),
    RawColumn("IdleTimeBeforeOps", "double", "num"),
    RawColumn("IdleTimeAfterOps", "double", "num"),
    RawColumn("Service_ID", "string", "key"),
    RawColumn("Service_Nm", "string", "attr"),
    RawColumn("BerthID", "string", "key"),
    RawColumn("BerthCustomGrouping", "string", "attr"),
    RawColumn("VesselName", "string", "attr"),
    RawColumn("IMO", "string", "key"),
    RawColumn("RadioCode", "string", "attr"),
    RawColumn("VesselClass", "string", "attr"),
    RawColumn("LOA", "double", "num"),
    RawColumn("CountryCode", "string", "attr"),
    RawColumn("ShipOwner_Id", "string", "key"),
    RawColumn("ShipOwnerName", "string", "attr"),
    RawColumn("ShipOwnerGroup", "string", "attr"),
    RawColumn("IsSpecificCall", "boolean", "flag"),
    RawColumn("AnchorageTimeInHours", "double", "num"),
    RawColumn("AnchorageTimeInDay", "double", "num"),
    RawColumn("TE_TC20", "int", "num"),
    RawColumn("TE_TC40", "int", "num"),
    RawColumn("TE_DEBA", "int", "num"),
    RawColumn("TE_EMBA", "int", "num"),
    RawColumn("TE_DEBA_OOG", "int", "num"),
    RawColumn("TE_EMBA_OOG", "int", "num"),
    RawColumn("TE_GearBox", "int", "num"),
    RawColumn("TE_Hatch", "int", "num"),
    RawColumn("TE_SBB", "int", "num"),
    RawColumn("TE_SBTB", "int", "num"),
    RawColumn("TE_Twin_Lift", "int", "num"),
    RawColumn("Vessel_Gross_Prdvty", "double", "num"),
    RawColumn("Vessel_Net_Prdvty", "double", "num"),
    RawColumn("Berth_Prdvty", "double", "num"),
    RawColumn("Eqp_Key", "int", "num"),
    RawColumn("Operating_Time", "double", "num"),
    RawColumn("Networking_Time", "double", "num"),
    RawColumn("Eqp_ID", "string", "key"),
    RawColumn("Eqp_Type", "string", "attr"),
    RawColumn("Eqp_Type_Custom", "string", "attr"),
    RawColumn("Operating_Time_Avg", "double", "num"),
    RawColumn("status", "string", "value"),
    RawColumn("Delay_Weight", "double", "num"),
    RawColumn("port_name", "string", "key"),
    RawColumn("Containers_Handled", "int", "num"),
    RawColumn("Crane_Operating_Hours", "double", "num"),
    RawColumn("Yard_Capacity", "double", "num"),
    RawColumn("Current_Container_Inventory", "double", "num"),
    RawColumn("Truck_Processing_Time", "double", "num"),
    RawColumn("Damaged_Containers", "int", "num"),
    RawColumn("Gate_Moves", "int", "num"),
    RawColumn("Operating_Cycles", "int", "num"),
    RawColumn("Equipment_Type", "string", "attr"),
    RawColumn("Lean_Operation_Time", "double", "num"),
    RawColumn("Net_Operation_Time", "double", "num"),
    RawColumn("Operation_Time", "double", "num"),
    RawColumn("Berth_Net_Operation_Time", "double", "num"),
    RawColumn("Berth_Operation_Time", "double", "num"),
)

RAW_NAMES: tuple[str, ...] = tuple(c.name for c in RAW_COLUMNS)
RAW_BY_NAME: dict[str, RawColumn] = {c.name: c for c in RAW_COLUMNS}

# Events carry every cell but Eqp_Key.
EVENT_NAMES: tuple[str, ...] = tuple(n for n in RAW_NAMES if n != "Eqp_Key")

TIMESTAMP_COLUMNS = ("Arvl_Dt", "Dptr_Dt", "First_Movement_Dt", "Last_Movement_Dt")
DATE_COLUMNS = ("arrival_date", "departure_date", "first_movement_date", "last_movement_date")

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampNTZType(),
}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def raw_text_schema(with_source: bool = True) -> T.StructType:
    """Schema of workbook rows as read: source order columns plus 66 text cells."""
    fields = []
    if with_source:
        fields += [
            T.StructField("_seq", T.LongType(), False),
            T.StructField("source_file", T.StringType(), False),
            T.StructField("sheet_row", T.IntegerType(), False),
        ]
    fields += [T.StructField(n, T.StringType(), True) for n in RAW_NAMES]
    return T.StructType(fields)


def event_text_schema() -> T.StructType:
    """All-string schema used to decode an event payload."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in EVENT_NAMES])


# Fact values: (source cell, warehouse column, warehouse type), in the
# warehouse's column order.
FACT_VALUES: tuple[tuple[str, str, str], ...] = (
    ("Lean_Operation_Time", "lean_operation_time", "decimal(10,2)"),
    ("Net_Operation_Time", "net_operation_time", "decimal(10,2)"),
    ("Operation_Time", "operation_time", "decimal(10,2)"),
    ("Berth_Net_Operation_Time", "berth_net_operation_time", "decimal(10,2)"),
    ("Berth_Operation_Time", "berth_operation_time", "decimal(10,2)"),
    ("DurationInHours", "duration_in_hours", "decimal(10,2)"),
    ("DurationInMinutes", "duration_in_minutes", "int"),
    ("IdleTimeBeforeOps", "idle_time_before_ops", "decimal(10,2)"),
    ("IdleTimeAfterOps", "idle_time_after_ops", "decimal(10,2)"),
    ("AnchorageTimeInHours", "anchorage_time_in_hours", "decimal(10,2)"),
    ("AnchorageTimeInDay", "anchorage_time_in_day", "decimal(10,2)"),
    ("Containers_Handled", "containers_handled", "int"),
    ("TE_TC20", "te_tc20", "int"),
    ("TE_TC40", "te_tc40", "int"),
    ("TE_DEBA", "te_deba", "int"),
    ("TE_EMBA", "te_emba", "int"),
    ("TE_DEBA_OOG", "te_deba_oog", "int"),
    ("TE_EMBA_OOG", "te_emba_oog", "int"),
    ("Operating_Time", "eqp_operating_time", "decimal(10,2)"),
    ("Networking_Time", "eqp_networking_time", "decimal(10,2)"),
    ("Operating_Time_Avg", "operating_time_avg", "decimal(10,2)"),
    ("Vessel_Gross_Prdvty", "vessel_gross_prdvty", "decimal(10,2)"),
    ("Vessel_Net_Prdvty", "vessel_net_prdvty", "decimal(10,2)"),
    ("Berth_Prdvty", "berth_prdvty", "decimal(10,2)"),
    ("Crane_Operating_Hours", "crane_operating_hours", "decimal(10,2)"),
    ("Yard_Capacity", "yard_capacity", "decimal(10,2)"),
    ("Current_Container_Inventory", "current_container_inventory", "decimal(10,2)"),
    ("Truck_Processing_Time", "truck_processing_time", "decimal(10,2)"),
    ("Damaged_Containers", "damaged_containers", "int"),
    ("Gate_Moves", "gate_moves", "int"),
    ("Operating_Cycles", "operating_cycles", "int"),
    ("status", "status", "string"),
    ("Delay_Weight", "delay_weight", "decimal(10,4)"),
    ("TE_GearBox", "te_gearbox", "int"),
    ("TE_Hatch", "te_hatch", "int"),
    ("TE_SBB", "te_sbb", "int"),
    ("TE_SBTB", "te_sbtb", "int"),
    ("TE_Twin_Lift", "te_twin_lift", "int"),
)

FACT_VALUE_NAMES: tuple[str, ...] = tuple(w for _, w, _ in FACT_VALUES)

# Largest stored status, in characters.
STATUS_MAX_CHARS = 50

FACT_KEY_COLUMNS = (
    "call_key", "equipment_key", "vessel_key", "berth_key", "service_key", "port_key",
    "arrival_date_key", "departure_date_key", "first_movement_date_key", "last_movement_date_key",
)


def _ddl(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromJson({
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in fields
        ],
    })


_WAREHOUSE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "dim_date": [
        ("date_key", "long"), ("full_date", "date"), ("year", "integer"), ("month", "integer"),
        ("day", "integer"), ("week", "integer"), ("day_name", "string"),
    ],
    "dim_ship_owner": [
        ("ship_owner_key", "long"), ("ship_owner_id", "string"),
        ("ship_owner_name", "string"), ("ship_owner_group", "string"),
    ],
    "dim_vessel": [
        ("vessel_key", "long"), ("imo", "string"), ("vessel_name", "string"),
        ("radio_code", "string"), ("vessel_class", "string"), ("loa", "decimal(10,2)"),
        ("country_code", "string"), ("ship_owner_key", "long"),
    ],
    "dim_port": [("port_key", "long"), ("port_name", "string"), ("country_code", "string")],
    "dim_berth": [
        ("berth_key", "long"), ("berth_id", "string"),
        ("berth_custom_grouping", "string"), ("port_key", "long"),
    ],
    "dim_service": [("service_key", "long"), ("service_id", "string"), ("service_name", "string")],
    "dim_call": [
        ("call_key", "long"), ("call_id", "string"),
        ("is_specific_call", "boolean"), ("call_type", "string"),
    ],
    "dim_equipment": [
        ("equipment_key", "long"), ("eqp_id", "string"), ("eqp_type", "string"),
        ("eqp_type_custom", "string"), ("equipment_type", "string"),
    ],
    "fact_port_operations": (
        [("fact_key", "long")]
        + [(k, "long") for k in FACT_KEY_COLUMNS]
        + [(w, t.replace("int", "integer") if t == "int" else t) for _, w, t in FACT_VALUES]
    ),
}

DIMENSION_TABLES = (
    "dim_date", "dim_ship_owner", "dim_vessel", "dim_port",
    "dim_berth", "dim_service", "dim_call", "dim_equipment",
)
FACT_TABLE = "fact_port_operations"
WAREHOUSE_TABLES = DIMENSION_TABLES + (FACT_TABLE,)


def warehouse_schema(table: str) -> T.StructType:
    return _ddl(_WAREHOUSE_FIELDS[table])


# Surrogate key and natural key of each dimension.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_date": ("date_key", "full_date"),
    "dim_ship_owner": ("ship_owner_key", "ship_owner_id"),
    "dim_vessel": ("vessel_key", "imo"),
    "dim_port": ("port_key", "port_name"),
    "dim_berth": ("berth_key", "berth_id"),
    "dim_service": ("service_key", "service_id"),
    "dim_call": ("call_key", "call_id"),
    "dim_equipment": ("equipment_key", "eqp_id"),
}
