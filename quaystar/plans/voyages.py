"""Vessels over time: their histories, routes, ports and berths, from conformed operation records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.functions.cleaning import null_if_marker
from quaystar.functions.periods import HOUR, counted_once, hours, micros, month_parts, timestamp_of
from quaystar.operators.dimensions import SPECS, candidates
from quaystar.operators.sequences import with_latest, with_neighbours

VESSEL_ATTRIBUTES = ["vessel_name", "radio_code", "vessel_class", "loa", "country_code", "ship_owner_id"]


def vessel_periods(records: DataFrame) -> DataFrame:
    """(imo, valid_from, valid_to, attributes): each unbroken run of arrivals at which a vessel showed the same attributes.

    An arrival shows those of its first row that could define a vessel. The last period of a vessel has no end.
    """
    shown = candidates(records, SPECS["dim_vessel"], ["_seq", "Arvl_Dt"]).filter("Arvl_Dt is not null").withColumnRenamed("_owner_id", "ship_owner_id")
    shown = shown.groupBy("imo", F.col("Arvl_Dt").alias("valid_from")).agg(F.min(F.struct("_seq", F.struct(*VESSEL_ATTRIBUTES).alias("shown"))).alias("_row"))
    shown = shown.select("imo", "valid_from", F.col("_row.shown").alias("shown"))
    arrivals = with_neighbours(shown, ["imo", "valid_from"], F.struct("imo", "shown"))
    same = F.col("before").isNotNull() & F.col("before").eqNullSafe(F.struct("imo", "shown"))
    runs = with_neighbours(arrivals.filter(~same).select("imo", "valid_from", "shown"), ["imo", "valid_from"], F.struct("imo", "valid_from"))
    ends = F.when(F.col("after.imo") == F.col("imo"), F.col("after.valid_from"))
    return runs.select("imo", "valid_from", ends.alias("valid_to"), "shown.*")


def calls_with_vessels(records: DataFrame, periods: DataFrame) -> DataFrame:
    """Every call of a vessel with the attributes that were valid at its arrival: call_key, arrival, and the period's columns.

    The latest period that began by then is carried along the vessel's arrivals. Arrivals before its first period are left out.
    """
    calls = records.filter("IMO is not null and Arvl_Dt is not null and Call_Key is not null").select(
        F.col("IMO").alias("imo"), F.col("Arvl_Dt").alias("arrival"), F.lit(1).alias("kind"), F.col("Call_Key").alias("call_key")).distinct()
    period = F.struct("imo", "valid_from")
    starts = periods.select("imo", F.col("valid_from").alias("arrival"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("call_key"), period.alias("period"))
    both = starts.union(calls.withColumn("period", F.lit(None).cast(starts.schema["period"].dataType)))
    found = with_latest(both, ["imo", "arrival", "kind", "call_key"], "period").filter("kind = 1 and period.imo = imo")
    found = found.select("call_key", "arrival", F.col("imo").alias("_imo"), F.col("period.valid_from").alias("_from"))
    return found.join(periods, (F.col("_imo") == F.col("imo")) & (F.col("_from") == F.col("valid_from"))).drop("_imo", "_from")


def vessel_history(periods: DataFrame, calls: DataFrame) -> DataFrame:
    """The periods with the number of different calls in each."""
    counts = calls.groupBy(F.col("imo").alias("_imo"), F.col("valid_from").alias("_from")).agg(F.count_distinct("call_key").alias("calls"))
    out = periods.join(counts, (F.col("imo") == F.col("_imo")) & (F.col("valid_from") == F.col("_from")), "left")
    return out.select("imo", "valid_from", "valid_to", *VESSEL_ATTRIBUTES, F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"))


def vessel_routes(records: DataFrame) -> DataFrame:
    """Every leg of a vessel between two different ports, with its departure, arrival and sailing time.

    A call is one stop, as its first complete row tells. The sailing time is NULL where the next arrival is before the departure.
    """
    stops = records.filter("Call_Key is not null and IMO is not null and port_name is not null and Dptr_Dt > Arvl_Dt")
    stops = stops.groupBy(F.col("Call_Key").alias("call_key")).agg(F.min(F.struct(
        "_seq", F.col("IMO").alias("imo"), F.col("port_name").alias("port"), F.col("Arvl_Dt").alias("arrived_at"), F.col("Dptr_Dt").alias("departed_at"))).alias("_stop"))
    stops = stops.select("call_key", "_stop.imo", "_stop.port", "_stop.arrived_at", "_stop.departed_at")
    stops = with_neighbours(stops, ["imo", "arrived_at", "departed_at", "call_key"], F.struct("imo", "call_key", "port", "arrived_at"))
    legs = stops.filter("after.imo = imo and after.port != port")
    sailing = micros(F.col("after.arrived_at")) - micros(F.col("departed_at"))
    return legs.select("imo", F.col("call_key").alias("from_call_key"), F.col("port").alias("from_port"), "departed_at",
                       F.col("after.call_key").alias("to_call_key"), F.col("after.port").alias("to_port"), F.col("after.arrived_at").alias("arrived_at"),
                       F.when(sailing >= 0, hours(sailing)).alias("sailing_hours"))


def port_congestion(records: DataFrame) -> DataFrame:
    """Per port and month: the most vessels there at one moment, when that was first so, and for how many hours in all.

    Stays are cut at month ends, so each month of a port is counted by itself. A vessel with several rows at a time counts once.
    """
    stays = records.filter("IMO is not null and port_name is not null and Dptr_Dt > Arvl_Dt")
    keys = ["port_name", "month"]
    parts = counted_once(month_parts(stays, "Arvl_Dt", "Dptr_Dt", ["port_name", "IMO"]), ["port_name", "month", "IMO"])
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = parts.select(*keys, F.explode(F.array(change("start", 1), change("end", -1))).alias("c")).groupBy(*keys, F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
    in_time = Window.partitionBy(*keys).orderBy("at")
    levels = changes.select(*keys, "at", F.sum("by").over(in_time).alias("vessels"), (F.lead("at").over(in_time) - F.col("at")).alias("lasted"))
    levels = levels.filter("vessels > 0").groupBy(*keys, "vessels").agg(F.min("at").alias("at"), F.sum("lasted").alias("lasted"))
    peaks = levels.groupBy(*keys).agg(F.max(F.struct("vessels", "at", "lasted")).alias("peak")).select(*keys, "peak.*")
    return peaks.select("port_name", F.year("month").alias("year"), F.month("month").alias("month"), F.col("vessels").cast("bigint").alias("peak_vessels"),
                        timestamp_of("at").alias("peak_from"), hours(F.col("lasted")).alias("peak_hours"))


def _slot(at: str, level: str) -> Column:
    """The number of the slot of 2^level hours that a moment falls in."""
    width = f"shiftleft({HOUR}L, {level})"
    return F.expr(f"({at} - pmod({at}, {width})) div {width}")


def berth_conflicts(records: DataFrame) -> DataFrame:
    """Pairs of calls that were at one berth at the same time, with the first such moment and the hours they share.

    A stay belongs to the level whose slots are just as long as itself, so it touches two of them at most. It looks for others
    in the slots of its own level and of the longer ones: the work follows the conflicts, and neither a busy berth nor
    a stay of years is compared with everything.
    """
    stays = records.filter("BerthID is not null and Call_Key is not null and Dptr_Dt > Arvl_Dt").select(
        F.col("BerthID").alias("berth_id"), F.col("Call_Key").alias("call_key"), micros(F.col("Arvl_Dt")).alias("start"), micros(F.col("Dptr_Dt")).alias("end"))
    stays = counted_once(stays, ["berth_id", "call_key"])
    length = F.col("end") - F.col("start")
    stays = stays.withColumn("level", F.greatest(F.lit(0), F.ceil(F.log2(length / HOUR))).cast("int"))
    # A length just over a power of two may have been rounded down to it.
    stays = stays.withColumn("level", F.col("level") + F.when(length > F.expr(f"shiftleft({HOUR}L, level)"), 1).otherwise(0))
    longest = stays.agg(F.max("level")).first()[0] or 0
    slots = lambda at: F.explode(F.sequence(_slot("start", at), _slot("`end` - 1", at))).alias("slot")
    there = stays.select("*", slots("level")).select(*[F.col(c).alias(f"b_{c}") for c in ("berth_id", "call_key", "start", "end", "level", "slot")])
    looking = stays.select("*", F.explode(F.sequence(F.col("level"), F.lit(longest))).alias("at")).select("*", slots("at"))
    start, end = F.greatest("start", "b_start"), F.least("end", "b_end")
    pairs = looking.join(there, (F.col("berth_id") == F.col("b_berth_id")) & (F.col("at") == F.col("b_level")) & (F.col("slot") == F.col("b_slot"))
                         & (F.col("start") < F.col("b_end")) & (F.col("b_start") < F.col("end")))
    once = (F.col("level") < F.col("b_level")) | (F.col("call_key") < F.col("b_call_key"))
    pairs = pairs.filter((F.col("call_key") != F.col("b_call_key")) & once).withColumns({"_from": start, "_to": end})
    # Both may touch two slots; the one with the moment when the conflict begins counts.
    pairs = pairs.filter(F.col("slot") == _slot("_from", "at"))
    found = pairs.groupBy("berth_id", F.least("call_key", "b_call_key").alias("call_key"), F.greatest("call_key", "b_call_key").alias("other_call_key")).agg(
        F.min("_from").alias("_from"), F.sum(F.col("_to") - F.col("_from")).alias("shared"))
    return found.select("berth_id", "call_key", "other_call_key", timestamp_of("_from").alias("conflict_from"), hours(F.col("shared")).alias("conflict_hours"))


def _swapped(a: str, b: str, differ: str) -> Column:
    """Whether two texts of one length differ in two neighbours that changed places; ``differ`` has the places that differ."""
    first = F.get(differ, 0)
    neighbours = (F.size(differ) == 2) & (F.get(differ, 1) == first + 1)
    return F.coalesce(neighbours & (F.substring(a, first, F.lit(2)) == F.reverse(F.substring(b, first, F.lit(2)))), F.lit(False))


def same_vessel_candidates(records: DataFrame) -> DataFrame:
    """Pairs of IMO numbers one typing error apart that share a vessel name, the one with more calls as the likely one.

    Two such numbers become equal when one character is left out of each, or of the longer one. So only numbers
    with a name and such a shortened form in common are compared, also where very many vessels have one name.
    """
    rows = records.filter("IMO is not null")
    calls = rows.groupBy(F.col("IMO").alias("imo")).agg(F.count_distinct("Call_Key").alias("calls"))
    name = null_if_marker(F.lower(F.regexp_replace("VesselName", r"(?U)^\s+|\s+$", "")))
    named = rows.select(F.col("IMO").alias("imo"), name.alias("name")).filter("name is not null").distinct()
    # With the 0th character left out, the number itself is among them.
    shortened = F.transform(F.sequence(F.lit(0), F.length("imo")), lambda i: F.concat(F.substring("imo", F.lit(1), i - 1), F.substring("imo", i + 1, F.length("imo"))))
    forms = named.select("imo", "name", F.explode(F.array_distinct(shortened)).alias("form"))
    others = forms.select(F.col("imo").alias("other"), F.col("name").alias("_name"), F.col("form").alias("_form"))
    pairs = forms.join(others, (F.col("name") == F.col("_name")) & (F.col("form") == F.col("_form")) & (F.col("imo") < F.col("other"))).select("imo", "other").distinct()
    differ = F.filter(F.sequence(F.lit(1), F.length("imo")), lambda i: F.substring("imo", i, F.lit(1)) != F.substring("other", i, F.lit(1)))
    pairs = pairs.withColumn("differ", differ).filter(
        (F.levenshtein("imo", "other") == 1) | ((F.length("imo") == F.length("other")) & _swapped("imo", "other", "differ")))
    pairs = pairs.join(calls, "imo").join(calls.select(F.col("imo").alias("other"), F.col("calls").alias("other_calls")), "other")
    # imo sorts before other, so it is the likely one of two with equal calls.
    likely = F.col("calls") >= F.col("other_calls")
    pick = lambda a, b: F.when(likely, F.col(a)).otherwise(F.col(b))
    return pairs.select(pick("imo", "other").alias("likely_imo"), pick("other", "imo").alias("mistyped_imo"),
                        pick("calls", "other_calls").alias("likely_calls"), pick("other_calls", "calls").alias("mistyped_calls"))
