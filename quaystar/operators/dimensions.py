"""Building and extending the eight dimensions (insert if absent, first row wins).

One implementation serves the batch load and every streaming micro-batch:
candidates come from conformed records, a key already stored is left
alone, and a new key takes the attributes of its first valid candidate in
source order. A batch load into an empty warehouse is the same merge with
nothing stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.functions.schema import DATE_COLUMNS, DIMENSION_TABLES, warehouse_schema
from quaystar.operators.keys import Keep, assign_keys, checkpointed, first_per_key, insert_if_absent, max_key


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is drawn from the record.

    ``columns`` maps warehouse columns to record cells, natural key first;
    ``max_chars`` bounds stored strings (characters, not bytes): a row with
    a longer value is no candidate. ``carry`` names record cells kept with
    the first candidate for a parent lookup.
    """

    table: str
    surrogate: str
    columns: tuple[tuple[str, str], ...]
    max_chars: Mapping[str, int]
    carry: tuple[tuple[str, str], ...] = field(default=())

    @property
    def natural(self) -> str:
        return self.columns[0][0]


SPECS: dict[str, DimensionSpec] = {
    "dim_ship_owner": DimensionSpec(
        "dim_ship_owner", "ship_owner_key",
        (("ship_owner_id", "ShipOwner_Id"), ("ship_owner_name", "ShipOwnerName"),
         ("ship_owner_group", "ShipOwnerGroup")),
        {"ship_owner_id": 50, "ship_owner_name": 255, "ship_owner_group": 255},
    ),
    "dim_vessel": DimensionSpec(
        "dim_vessel", "vessel_key",
        (("imo", "IMO"), ("vessel_name", "VesselName"), ("radio_code", "RadioCode"),
         ("vessel_class", "VesselClass"), ("loa", "LOA"), ("country_code", "CountryCode")),
        {"imo": 20, "vessel_name": 255, "radio_code": 50, "vessel_class": 100, "country_code": 5},
        carry=(("_owner_id", "ShipOwner_Id"),),
    ),
    "dim_port": DimensionSpec(
        "dim_port", "port_key",
        (("port_name", "port_name"), ("country_code", "CountryCode")),
        {"port_name": 255, "country_code": 5},
    ),
    "dim_berth": DimensionSpec(
        "dim_berth", "berth_key",
        (("berth_id", "BerthID"), ("berth_custom_grouping", "BerthCustomGrouping")),
        {"berth_id": 50, "berth_custom_grouping": 100},
        carry=(("_port_name", "port_name"),),
    ),
    "dim_service": DimensionSpec(
        "dim_service", "service_key",
        (("service_id", "Service_ID"), ("service_name", "Service_Nm")),
        {"service_id": 100, "service_name": 255},
    ),
    "dim_call": DimensionSpec(
        "dim_call", "call_key",
        (("call_key", "Call_Key"), ("call_id", "Call_ID"), ("is_specific_call", "IsSpecificCall"),
         ("call_type", "Type")),
        {"call_id": 100, "call_type": 100},
    ),
    "dim_equipment": DimensionSpec(
        "dim_equipment", "equipment_key",
        (("eqp_id", "Eqp_ID"), ("eqp_type", "Eqp_Type"), ("eqp_type_custom", "Eqp_Type_Custom"),
         ("equipment_type", "Equipment_Type")),
        {"eqp_id": 50, "eqp_type": 100, "eqp_type_custom": 100, "equipment_type": 100},
    ),
}


def stored_decimal(c: Column, scale: int, precision: int = 10) -> Column:
    """A conformed double rounded half away from zero to ``scale`` places; NULL if it does not fit."""
    exact = c.try_cast("decimal(38,18)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def candidates(rec: DataFrame, spec: DimensionSpec, order: Sequence[str]) -> DataFrame:
    """Rows of ``rec`` that may define a member: key present, every value storable."""
    cols = []
    for dst, src in spec.columns:
        c = F.col(src)
        if dst == "loa":
            cols += [stored_decimal(c, 2).alias("loa"), c.isNotNull().alias("_loa_given")]
        else:
            cols.append(c.alias(dst))
    cols += [F.col(src).alias(dst) for dst, src in spec.carry]
    c = rec.select(*order, *cols)
    ok = F.col(spec.natural).isNotNull()
    for name, limit in spec.max_chars.items():
        ok = ok & (F.col(name).isNull() | (F.char_length(F.col(name)) <= F.lit(limit)))
    if "loa" in c.columns:
        ok = ok & (~F.col("_loa_given") | F.col("loa").isNotNull())
        c = c.drop("_loa_given")
    return c.filter(ok)


def _new_first_members(
    rec: DataFrame, spec: DimensionSpec, stored: DataFrame, order: Sequence[str]
) -> DataFrame:
    cand = candidates(rec, spec, order)
    attrs = [dst for dst, _ in spec.columns[1:]] + [dst for dst, _ in spec.carry]
    first = first_per_key(cand, spec.natural, order, attrs)
    return insert_if_absent(stored, first, spec.natural)


def _with_keys(df: DataFrame, spec: DimensionSpec, start: int, order: Sequence[str], keep: Keep) -> DataFrame:
    keyed = assign_keys(df, spec.surrogate, list(order), start=start, keep=keep)
    return keyed.select(*warehouse_schema(spec.table).fieldNames())


def _lookup(df: DataFrame, parent: DataFrame, carry: str, parent_natural: str, parent_key: str) -> DataFrame:
    p = parent.select(F.col(parent_natural).alias(carry), F.col(parent_key))
    return df.join(p, carry, "left").drop(carry)


def new_calls(rec: DataFrame, stored: DataFrame, order: Sequence[str]) -> DataFrame:
    """New members of dim_call: their key is the source call key.

    A call id is unique in the warehouse: a new call whose non-NULL call_id
    is already stored, or taken by a new call seen earlier, is not added.
    Calls with a NULL call_id are all kept.
    """
    spec = SPECS["dim_call"]
    first = _new_first_members(rec, spec, stored, order)
    taken = stored.select("call_id").filter(F.col("call_id").isNotNull()).distinct()
    first = first.join(taken, "call_id", "left_anti")
    # The earliest new call of each shared call_id wins; a hot call_id is
    # reduced map-side, and the winners join back on the unique call_key.
    winners = (
        first.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(F.min(F.struct(*[F.col(c) for c in order], F.col("call_key"))).alias("_w"))
        .select(F.col("_w.call_key").alias("call_key"), F.lit(True).alias("_winner"))
    )
    kept = first.join(winners, "call_key", "left").filter(
        F.col("call_id").isNull() | F.col("_winner")
    )
    return kept.select(*warehouse_schema("dim_call").fieldNames(), *order)


def new_dates(rec: DataFrame, stored: DataFrame, start: int, keep: Keep = checkpointed) -> DataFrame:
    """New members of dim_date: every date any of the four timestamps shows."""
    dates = (
        rec.select(F.explode(F.array(*[F.col(c) for c in DATE_COLUMNS])).alias("full_date"))
        .filter(F.col("full_date").isNotNull())
        .distinct()
    )
    new = insert_if_absent(stored, dates, "full_date")
    keyed = assign_keys(new, "date_key", ["full_date"], start=start, keep=keep)
    return keep(keyed.select(
        "date_key", "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.weekofyear("full_date").alias("week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
    ))


def named_members(rec: DataFrame, stored: Mapping[str, DataFrame], keep: Keep = checkpointed) -> dict[str, DataFrame]:
    """The stored members whose keys the records hold, per dimension; of dim_date, all.

    The distinct keys of the records are the small side, so the planner can send them to where
    the stored rows are read, and a few records never shuffle a long dimension. What follows
    looks members up in these few rows. A call is also found by its call id.
    """
    def named(table: str) -> DataFrame:
        members = stored[table]
        if table == "dim_date":
            return keep(members)
        found = F.lit(False)
        for column, cell in SPECS[table].columns[:2 if table == "dim_call" else 1]:
            keys = rec.select(F.col(cell).alias(f"_{column}")).filter(F.col(cell).isNotNull()).distinct()
            members = members.join(keys, F.col(column) == F.col(f"_{column}"), "left")
            found = found | F.col(f"_{column}").isNotNull()
        return keep(members.filter(found).select(*stored[table].columns))

    with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
        return dict(zip(DIMENSION_TABLES, pool.map(named, DIMENSION_TABLES)))


_PARENTS = {"dim_vessel": "dim_ship_owner", "dim_berth": "dim_port"}


def new_members(
    rec: DataFrame,
    stored: Mapping[str, DataFrame],
    order: Sequence[str] = ("_seq",),
    only: Sequence[str] | None = None,
    highest: Mapping[str, int] | None = None,
    keep: Keep = checkpointed,
) -> dict[str, DataFrame]:
    """Members the records add to each dimension, with new surrogate keys.

    ``rec`` is conformed (with its four dates); ``stored`` maps each
    dimension to its current rows. Owners come before vessels and ports
    before berths, so a child finds a parent added by the same records.
    ``only`` limits the work to some dimensions (and their parents).
    ``highest`` gives each table's largest surrogate key in use, for a
    caller whose ``stored`` holds only some members. ``keep`` writes each
    result once, so later steps do not recompute it.
    """
    order = list(order)
    wanted = list(DIMENSION_TABLES if only is None else only)
    for t in list(wanted):
        if t in _PARENTS and _PARENTS[t] not in wanted:
            wanted.append(_PARENTS[t])

    def start(table: str) -> int:
        return max_key(stored[table], stored[table].columns[0]) if highest is None else highest[table]

    def simple(table: str) -> DataFrame:
        return _new_first_members(rec, SPECS[table], stored[table], order)

    def keyed(table: str) -> DataFrame:
        return _with_keys(simple(table), SPECS[table], start(table), order, keep)

    def owners_then_vessels() -> dict[str, DataFrame]:
        out = {"dim_ship_owner": keyed("dim_ship_owner")}
        if "dim_vessel" in wanted:
            owners = stored["dim_ship_owner"].unionByName(out["dim_ship_owner"])
            vessels = _lookup(simple("dim_vessel"), owners, "_owner_id", "ship_owner_id", "ship_owner_key")
            out["dim_vessel"] = _with_keys(vessels, SPECS["dim_vessel"], start("dim_vessel"), order, keep)
        return out

    def ports_then_berths() -> dict[str, DataFrame]:
        out = {"dim_port": keyed("dim_port")}
        if "dim_berth" in wanted:
            ports = stored["dim_port"].unionByName(out["dim_port"])
            berths = _lookup(simple("dim_berth"), ports, "_port_name", "port_name", "port_key")
            out["dim_berth"] = _with_keys(berths, SPECS["dim_berth"], start("dim_berth"), order, keep)
        return out

    def calls() -> dict[str, DataFrame]:
        c = new_calls(rec, stored["dim_call"], order)
        return {"dim_call": keep(c.select(*warehouse_schema("dim_call").fieldNames()))}

    tasks = []
    if "dim_date" in wanted:
        tasks.append(lambda: {"dim_date": new_dates(rec, stored["dim_date"], start("dim_date"), keep)})
    if "dim_ship_owner" in wanted:
        tasks.append(owners_then_vessels)
    if "dim_port" in wanted:
        tasks.append(ports_then_berths)
    for table in ("dim_service", "dim_equipment"):
        if table in wanted:
            tasks.append(lambda table=table: {table: keyed(table)})
    if "dim_call" in wanted:
        tasks.append(calls)
    # The independent chains run as concurrent Spark jobs; each is small
    # next to the scan it starts from, so running them side by side keeps
    # the cluster busy instead of waiting on one small job at a time.
    out: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=len(tasks) or 1) as pool:
        for part in pool.map(lambda task: task(), tasks):
            out.update(part)
    return {t: out[t] for t in DIMENSION_TABLES if t in out}


def natural_key_text(table: str, df: DataFrame) -> DataFrame:
    """(dimension, natural_key) of members; dates as yyyy-MM-dd, call keys as digits."""
    if table == "dim_date":
        nk = F.date_format("full_date", "yyyy-MM-dd")
    elif table == "dim_call":
        nk = F.col("call_key").cast("string")
    else:
        nk = F.col(SPECS[table].natural)
    return df.select(F.lit(table).alias("dimension"), nk.alias("natural_key"))


def added_members(new: Mapping[str, DataFrame]) -> DataFrame:
    """All added members as (dimension, natural_key) rows."""
    parts = [natural_key_text(t, new[t]) for t in DIMENSION_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
