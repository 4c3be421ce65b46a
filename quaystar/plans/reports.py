"""The 24 warehouse reports, as DataFrame plans over the nine tables.

Every report takes a mapping from table name to DataFrame (see
``quaystar.sources.warehouse``) and returns a DataFrame in the report's
column order, sorted. Shared terms:

* calls   -- distinct non-NULL ``call_key``;
* boxes   -- sum of ``containers_handled``;
* delayed -- rows whose status is exactly ``delayed``; the delay
  percentage divides those rows by calls, so it may pass 100;
* means are exact and rounded half away from zero (see ``aggregates``).

Descending sorts put NULL first. Ties at a cut go to the natural key in
ascending order. Dimensions are joined to facts by surrogate key; the
planner broadcasts a dimension when its size allows, else sort-merges.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.functions.aggregates import (
    boxes,
    calls,
    count_where,
    delayed,
    deviation,
    distinct,
    exact_mean,
    largest,
    matching,
    percentage,
    row_count,
    smallest,
    unrounded_mean,
)
from quaystar.functions.schema import DIMENSION_TABLES, FACT_TABLE, WAREHOUSE_TABLES
from quaystar.operators.totals import first_rows, totals

Tables = Mapping[str, DataFrame]


def _facts(t: Tables) -> DataFrame:
    return t["fact_port_operations"]


def _ordered(df: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    return df.orderBy(*order).select(*cols)


# -- data quality -------------------------------------------------------------
def table_row_counts(t: Tables) -> DataFrame:
    """Rows in each of the nine tables, repeated rows included."""
    counts = {name: t[name].agg(F.count(F.lit(1)).alias("row_count")) for name in DIMENSION_TABLES}
    counts[FACT_TABLE] = totals(t, "table_row_counts", _facts(t), [], row_count=row_count())
    parts = [counts[name].select(F.lit(name).alias("table_name"), "row_count") for name in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def fact_null_counts(t: Tables) -> DataFrame:
    """Facts lacking a call, vessel, berth or container count: one scan, four rows."""
    cols = ["call_key", "vessel_key", "berth_key", "containers_handled"]
    wide = totals(t, "fact_null_counts", _facts(t), [], **{c: matching(F.col(c).isNull()) for c in cols})
    return (
        wide.unpivot([], cols, "column_name", "null_count")
        .orderBy(F.col("null_count").desc_nulls_first(), "column_name")
    )


# -- ports and berths -----------------------------------------------------------
def port_summary(t: Tables) -> DataFrame:
    """Per port: calls, vessels, boxes, mean berth and total hours, delays."""
    j = _facts(t).join(t["dim_port"].select("port_key", "port_name"), "port_key")
    g = totals(
        t, "port_summary", j, ["port_name"],
        total_calls=calls(),
        unique_vessels=distinct("vessel_key"),
        total_containers=boxes(),
        avg_berth_operation_hours=exact_mean("berth_operation_time"),
        avg_total_operation_hours=exact_mean("operation_time"),
        delayed_calls=delayed(),
    )
    g = g.withColumn("delay_percentage", percentage(F.col("delayed_calls"), F.col("total_calls")))
    return _ordered(
        g,
        [F.col("total_containers").desc_nulls_first(), F.col("port_name").asc_nulls_last()],
        ["port_name", "total_calls", "unique_vessels", "total_containers",
         "avg_berth_operation_hours", "avg_total_operation_hours", "delayed_calls",
         "delay_percentage"],
    )


def berth_utilization(t: Tables) -> DataFrame:
    """Per port and berth as operated, the port being the fact's own."""
    j = (
        _facts(t)
        .join(t["dim_berth"].select("berth_key", "berth_id", "berth_custom_grouping"), "berth_key")
        .join(t["dim_port"].select("port_key", "port_name"), "port_key")
    )
    g = totals(
        t, "berth_utilization", j, ["port_name", "berth_id", "berth_custom_grouping"],
        calls=calls(),
        containers=boxes(),
        avg_berth_hours=exact_mean("berth_operation_time"),
        avg_berth_productivity=exact_mean("berth_prdvty"),
    )
    return _ordered(
        g,
        [F.col("containers").desc_nulls_first(), F.col("port_name").asc_nulls_last(),
         F.col("berth_id").asc_nulls_last(), F.col("berth_custom_grouping").asc_nulls_last()],
        ["port_name", "berth_id", "berth_custom_grouping", "calls", "containers",
         "avg_berth_hours", "avg_berth_productivity"],
    )


def berth_performance(t: Tables) -> DataFrame:
    """Per berth: calls and the spread of berth operation hours."""
    j = _facts(t).join(t["dim_berth"].select("berth_key", "berth_id"), "berth_key")
    g = totals(
        t, "berth_performance", j, ["berth_key", "berth_id"],
        calls=calls(),
        avg_operation_hours=exact_mean("berth_operation_time"),
        min_operation_hours=smallest("berth_operation_time"),
        max_operation_hours=largest("berth_operation_time"),
        stddev_operation_hours=deviation("berth_operation_time"),
    )
    return _ordered(
        g,
        [F.col("calls").desc_nulls_first(), F.col("berth_id").asc_nulls_last()],
        ["berth_id", "calls", "avg_operation_hours", "min_operation_hours",
         "max_operation_hours", "stddev_operation_hours"],
    )


def port_idle_time(t: Tables) -> DataFrame:
    """Per port: mean idle time before and after operations, anchorage hours, calls."""
    j = _facts(t).join(t["dim_port"].select("port_key", "port_name"), "port_key")
    g = totals(
        t, "port_idle_time", j, ["port_name"],
        avg_idle_before=exact_mean("idle_time_before_ops"),
        avg_idle_after=exact_mean("idle_time_after_ops"),
        avg_anchorage_hours=exact_mean("anchorage_time_in_hours"),
        calls=calls(),
    )
    return _ordered(
        g,
        [F.col("avg_idle_before").desc_nulls_first(), F.col("port_name").asc_nulls_last()],
        ["port_name", "avg_idle_before", "avg_idle_after", "avg_anchorage_hours", "calls"],
    )


def port_productivity_ranking(t: Tables) -> DataFrame:
    """Ports ranked by their rounded mean berth productivity, NULL ranking first.

    The rank window runs over one row per port, after aggregation.
    """
    j = _facts(t).join(t["dim_port"].select("port_key", "port_name"), "port_key")
    g = totals(
        t, "port_productivity_ranking", j, ["port_name"],
        calls=calls(),
        avg_berth_productivity=exact_mean("berth_prdvty"),
        avg_vessel_productivity=exact_mean("vessel_gross_prdvty"),
    )
    ranked = g.withColumn(
        "rank",
        F.rank().over(Window.orderBy(F.col("avg_berth_productivity").desc_nulls_first())).cast("int"),
    )
    return _ordered(
        ranked,
        [F.col("rank"), F.col("port_name").asc_nulls_last()],
        ["rank", "port_name", "calls", "avg_berth_productivity", "avg_vessel_productivity"],
    )


# -- vessels and owners --------------------------------------------------------
def _vessel_facts(t: Tables, cols: list[str]) -> DataFrame:
    return _facts(t).join(t["dim_vessel"].select("vessel_key", *cols), "vessel_key")


def operation_details(t: Tables) -> DataFrame:
    """The 20 facts with the lowest fact_key, with their members' labels."""
    first = first_rows(t, "operation_details", _facts(t), "fact_key", 20)
    j = (
        first.join(t["dim_vessel"].select("vessel_key", "vessel_name", "imo"), "vessel_key", "left")
        .join(t["dim_port"].select("port_key", "port_name"), "port_key", "left")
        .join(t["dim_berth"].select("berth_key", "berth_id"), "berth_key", "left")
        .join(t["dim_service"].select("service_key", "service_name"), "service_key", "left")
        .join(
            t["dim_date"].select(F.col("date_key").alias("arrival_date_key"),
                                 F.col("full_date").alias("arrival_date")),
            "arrival_date_key", "left",
        )
    )
    return j.orderBy("fact_key").select(
        "fact_key", "call_key", "vessel_name", "imo", "port_name", "berth_id", "service_name",
        "containers_handled", F.col("operation_time").alias("operation_hours"),
        F.col("berth_operation_time").alias("berth_operation_hours"), "status",
        "delay_weight", "arrival_date",
    )


def vessel_productivity(t: Tables) -> DataFrame:
    """Per vessel with its owner: calls, boxes, productivity and hours."""
    vessels = t["dim_vessel"].select("vessel_key", "vessel_name", "imo", "ship_owner_key").join(
        t["dim_ship_owner"].select("ship_owner_key", "ship_owner_name"), "ship_owner_key", "left"
    )
    j = _facts(t).join(vessels, "vessel_key")
    g = totals(
        t, "vessel_productivity", j, ["vessel_key", "vessel_name", "imo", "ship_owner_name"],
        calls_count=calls(),
        total_containers=boxes(),
        avg_gross_productivity=exact_mean("vessel_gross_prdvty"),
        avg_net_productivity=exact_mean("vessel_net_prdvty"),
        avg_operation_hours=exact_mean("operation_time"),
        avg_berth_hours=exact_mean("berth_operation_time"),
    )
    return _ordered(
        g,
        [F.col("total_containers").desc_nulls_first(), F.col("imo").asc_nulls_last()],
        ["vessel_name", "imo", "ship_owner_name", "calls_count", "total_containers",
         "avg_gross_productivity", "avg_net_productivity", "avg_operation_hours",
         "avg_berth_hours"],
    )


def most_active_vessels(t: Tables) -> DataFrame:
    """The ten vessels with the most calls, with competition ranks.

    The top ten are taken first (a distributed top-k); ranking those ten
    gives the same ranks as ranking every vessel.
    """
    g = totals(
        t, "most_active_vessels", _vessel_facts(t, ["vessel_name", "vessel_class", "imo"]),
        ["vessel_key", "vessel_name", "vessel_class", "imo"],
        port_calls=calls(),
        containers_handled=boxes(),
        avg_operation_hours=exact_mean("operation_time"),
    )
    top = g.orderBy(F.col("port_calls").desc(), F.col("imo").asc_nulls_last(), F.col("vessel_key")).limit(10)
    ranked = top.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("port_calls").desc())).cast("int")
    )
    return _ordered(
        ranked,
        [F.col("rank"), F.col("imo").asc_nulls_last(), F.col("vessel_key")],
        ["rank", "vessel_name", "vessel_class", "port_calls", "containers_handled",
         "avg_operation_hours"],
    )


def vessel_delays(t: Tables) -> DataFrame:
    """The 15 vessels with at least five calls and the highest delay percentage."""
    g = totals(
        t, "vessel_delays", _vessel_facts(t, ["vessel_name", "imo"]), ["vessel_key", "vessel_name", "imo"],
        total_calls=calls(),
        delayed_calls=delayed(),
        avg_delay_weight=exact_mean("delay_weight", 4),
    )
    g = g.filter(F.col("total_calls") >= 5).withColumn(
        "delay_percentage", percentage(F.col("delayed_calls"), F.col("total_calls"))
    )
    order = [F.col("delay_percentage").desc_nulls_first(), F.col("imo").asc_nulls_last(), F.col("vessel_key")]
    return _ordered(
        g.orderBy(*order).limit(15),
        order,
        ["vessel_name", "total_calls", "delayed_calls", "delay_percentage", "avg_delay_weight"],
    )


def ship_owner_statistics(t: Tables) -> DataFrame:
    """Per ship owner with a name: fleet seen, calls, boxes, hours and delay weight."""
    owners = t["dim_ship_owner"].filter(F.col("ship_owner_name").isNotNull())
    vessels = t["dim_vessel"].select("vessel_key", "ship_owner_key").join(
        owners.select("ship_owner_key", "ship_owner_id", "ship_owner_name", "ship_owner_group"),
        "ship_owner_key",
    )
    j = _facts(t).join(vessels, "vessel_key")
    g = totals(
        t, "ship_owner_statistics", j, ["ship_owner_key", "ship_owner_id", "ship_owner_name", "ship_owner_group"],
        fleet_size=distinct("vessel_key"),
        total_calls=calls(),
        total_containers=boxes(),
        avg_operation_hours=exact_mean("operation_time"),
        avg_delay_weight=exact_mean("delay_weight", 4),
    )
    return _ordered(
        g,
        [F.col("total_containers").desc_nulls_first(), F.col("ship_owner_id").asc_nulls_last()],
        ["ship_owner_name", "ship_owner_group", "fleet_size", "total_calls",
         "total_containers", "avg_operation_hours", "avg_delay_weight"],
    )


def vessel_vs_port_average(t: Tables) -> DataFrame:
    """The 20 vessel-port pairs (3+ calls) whose mean operation time most exceeds the port's.

    The port mean covers all of a port's facts; it is one row per port and
    joins back to the pair aggregate.
    """
    facts = _facts(t)
    port_avg = totals(t, "port_means", facts, ["port_key"], port_avg_operation_time=exact_mean("operation_time"))
    named = (
        facts.join(t["dim_vessel"].select("vessel_key", "vessel_name", "imo"), "vessel_key")
        .join(t["dim_port"].select("port_key", "port_name"), "port_key")
    )
    pairs = totals(
        t, "vessel_vs_port_average", named, ["vessel_key", "port_key", "vessel_name", "imo", "port_name"],
        calls=calls(),
        _pair_mean=unrounded_mean("operation_time"),
    ).filter(F.col("calls") >= 3)
    j = pairs.join(port_avg, "port_key").select(
        "vessel_key", "port_key", "vessel_name", "imo", "port_name", "calls",
        F.round(F.col("_pair_mean"), 2).cast("decimal(38,2)").alias("vessel_avg_operation_time"),
        "port_avg_operation_time",
        # Both sides at one scale: Spark would round the difference of unlike decimals to 6 places first.
        F.round(F.col("_pair_mean").cast("decimal(30,18)") - F.col("port_avg_operation_time").cast("decimal(30,18)"), 2)
        .cast("decimal(38,2)").alias("difference"),
    )
    order = [F.col("difference").desc_nulls_first(), F.col("imo").asc_nulls_last(),
             F.col("port_name").asc_nulls_last(), F.col("vessel_key"), F.col("port_key")]
    return _ordered(
        j.orderBy(*order).limit(20),
        order,
        ["vessel_name", "port_name", "calls", "vessel_avg_operation_time",
         "port_avg_operation_time", "difference"],
    )


def efficiency_index(t: Tables) -> DataFrame:
    """The 20 most efficient vessel-port pairs (3+ calls), ranked.

    index = (mean operation time + 10 × mean delay weight + mean idle time
    before operations) ÷ 3 over facts with positive operation time, each
    mean exact, rounded once.
    """
    j = (
        _facts(t).filter(F.col("operation_time") > 0)
        .join(t["dim_vessel"].select("vessel_key", "vessel_name", "imo"), "vessel_key")
        .join(t["dim_port"].select("port_key", "port_name"), "port_key")
    )
    g = totals(
        t, "efficiency_index", j, ["vessel_key", "port_key", "vessel_name", "imo", "port_name"],
        calls=calls(),
        _m_op=unrounded_mean("operation_time"),
        _m_dw=unrounded_mean("delay_weight"),
        _m_idle=unrounded_mean("idle_time_before_ops"),
    ).filter(F.col("calls") >= 3)
    g = g.withColumn(
        "efficiency_index",
        F.round((F.col("_m_op") + F.col("_m_dw") * F.lit(10) + F.col("_m_idle")) / F.lit(3), 2)
        .cast("decimal(38,2)"),
    )
    order = [F.col("efficiency_index").asc_nulls_last(), F.col("imo").asc_nulls_last(),
             F.col("port_name").asc_nulls_last(), F.col("vessel_key"), F.col("port_key")]
    top = g.orderBy(*order).limit(20)
    ranked = top.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("efficiency_index").asc_nulls_last())).cast("int")
    )
    return _ordered(
        ranked,
        [F.col("rank")] + order[1:],
        ["rank", "vessel_name", "port_name", "efficiency_index"],
    )


# -- services and equipment ------------------------------------------------------
def service_performance(t: Tables) -> DataFrame:
    """Per liner service, facts without a known service forming one NULL group."""
    j = _facts(t).join(
        t["dim_service"].select(F.col("service_key").alias("_svc_key"), "service_id", "service_name"),
        F.col("service_key") == F.col("_svc_key"),
        "left",
    )
    g = totals(
        t, "service_performance", j, ["_svc_key", "service_id", "service_name"],
        total_calls=calls(),
        unique_vessels=distinct("vessel_key"),
        total_containers=boxes(),
        avg_operation_hours=exact_mean("operation_time"),
        avg_berth_productivity=exact_mean("berth_prdvty"),
        delayed_calls=delayed(),
    )
    return _ordered(
        g,
        [F.col("total_containers").desc_nulls_first(), F.col("service_id").asc_nulls_last()],
        ["service_name", "total_calls", "unique_vessels", "total_containers",
         "avg_operation_hours", "avg_berth_productivity", "delayed_calls"],
    )


def equipment_productivity(t: Tables) -> DataFrame:
    """Per equipment unit, facts without a known unit forming one group."""
    j = _facts(t).join(
        t["dim_equipment"].select(
            F.col("equipment_key").alias("_eqp_key"), "eqp_id", "eqp_type", "eqp_type_custom"
        ),
        F.col("equipment_key") == F.col("_eqp_key"),
        "left",
    )
    g = totals(
        t, "equipment_productivity", j, ["_eqp_key", "eqp_id", "eqp_type", "eqp_type_custom"],
        equipment_units=distinct("_eqp_key"),
        operations=calls(),
        avg_operating_hours=exact_mean("operating_time_avg"),
        total_containers_handled=boxes(),
    )
    return _ordered(
        g,
        [F.col("operations").desc_nulls_first(), F.col("eqp_id").asc_nulls_last(), F.col("_eqp_key").asc_nulls_last()],
        ["eqp_type", "eqp_type_custom", "equipment_units", "operations",
         "avg_operating_hours", "total_containers_handled"],
    )


def containers_by_equipment_type(t: Tables) -> DataFrame:
    """Per equipment class: boxes by type and operations."""
    j = _facts(t).join(
        t["dim_equipment"].filter(F.col("equipment_type").isNotNull())
        .select("equipment_key", "equipment_type"),
        "equipment_key",
    )
    g = totals(
        t, "containers_by_equipment_type", j, ["equipment_type"],
        tc20_containers=boxes("te_tc20"),
        tc40_containers=boxes("te_tc40"),
        deba_containers=boxes("te_deba"),
        emba_containers=boxes("te_emba"),
        deba_oog=boxes("te_deba_oog"),
        emba_oog=boxes("te_emba_oog"),
        operations=calls(),
    )
    return _ordered(
        g,
        [F.col("operations").desc_nulls_first(), F.col("equipment_type").asc_nulls_last()],
        ["equipment_type", "tc20_containers", "tc40_containers", "deba_containers",
         "emba_containers", "deba_oog", "emba_oog", "operations"],
    )


# -- time ------------------------------------------------------------------------
def _arrival_dates(t: Tables) -> DataFrame:
    return t["dim_date"].select(
        F.col("date_key").alias("arrival_date_key"), "full_date", "year", "month"
    )


def monthly_trend(t: Tables) -> DataFrame:
    """Per arrival year and month: calls, boxes, hours and delays."""
    j = _facts(t).join(_arrival_dates(t), "arrival_date_key")
    g = totals(
        t, "monthly_trend", j, ["year", "month"],
        calls=calls(),
        containers=boxes(),
        avg_operation_hours=exact_mean("operation_time"),
        delayed_calls=delayed(),
    )
    return _ordered(
        g,
        [F.col("year").desc_nulls_first(), F.col("month").desc_nulls_first()],
        ["year", "month", "calls", "containers", "avg_operation_hours", "delayed_calls"],
    )


def busiest_days(t: Tables) -> DataFrame:
    """The 20 arrival dates with the most calls."""
    j = _facts(t).join(_arrival_dates(t), "arrival_date_key")
    g = totals(
        t, "busiest_days", j, ["full_date"],
        calls=calls(),
        containers=boxes(),
        avg_operation_hours=exact_mean("operation_time"),
    )
    order = [F.col("calls").desc_nulls_first(), F.col("full_date").asc_nulls_last()]
    return _ordered(g.orderBy(*order).limit(20), order,
                    ["full_date", "calls", "containers", "avg_operation_hours"])


# -- delays ------------------------------------------------------------------------
def _metric_rows(wide: DataFrame, metrics: list[tuple[str, str]], value_type: str) -> DataFrame:
    """Turn one wide row into (metric, value) rows in the given order."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(label).alias("metric"),
                 F.col(col).cast(value_type).alias("value"))
        for i, (label, col) in enumerate(metrics)
    ])
    return (
        wide.select(F.inline(rows))
        .orderBy("_pos")
        .select("metric", "value")
    )


def delay_statistics(t: Tables) -> DataFrame:
    """Five headline delay figures from one scan of the facts."""
    wide = totals(
        t, "delay_statistics", _facts(t), [],
        total=calls(),
        delayed=count_where(F.col("status") == F.lit("delayed")),
        non_delayed=count_where(F.col("status") == F.lit("non delayed")),
        avg_dw=exact_mean("delay_weight", 4),
        boxes=boxes(),
    )
    return _metric_rows(
        wide,
        [("Total Operations", "total"), ("Delayed Operations", "delayed"),
         ("Non-Delayed Operations", "non_delayed"), ("Avg Delay Weight", "avg_dw"),
         ("Total Containers", "boxes")],
        "decimal(24,4)",
    )


# Delay-weight bands, from the lowest: (upper bound, label).
DELAY_BANDS = (
    (0.3, "Very Low (0.0-0.3)"),
    (0.6, "Low (0.3-0.6)"),
    (0.8, "Medium (0.6-0.8)"),
    (None, "High (0.8+)"),
)


def delay_distribution(t: Tables) -> DataFrame:
    """Facts per delay-weight band, High first, with each band's share."""
    w = F.col("delay_weight")
    band = None
    pos = None
    for i, (upper, label) in enumerate(DELAY_BANDS):
        order = len(DELAY_BANDS) - i
        if upper is None:
            band = band.otherwise(F.lit(label))
            pos = pos.otherwise(F.lit(order))
        elif band is None:
            band = F.when(w < F.lit(upper), F.lit(label))
            pos = F.when(w < F.lit(upper), F.lit(order))
        else:
            band = band.when(w < F.lit(upper), F.lit(label))
            pos = pos.when(w < F.lit(upper), F.lit(order))
    banded = _facts(t).filter(w.isNotNull()).select(band.alias("delay_category"), pos.alias("_pos"))
    g = totals(t, "delay_distribution", banded, ["delay_category", "_pos"], operation_count=row_count())
    # One row per band (at most four): the share's denominator is a window over them.
    g = g.withColumn(
        "percentage",
        percentage(F.col("operation_count"), F.sum("operation_count").over(Window.partitionBy())),
    )
    return g.orderBy("_pos").select("delay_category", "operation_count", "percentage")


# -- terminal-wide ------------------------------------------------------------------
def overall_productivity(t: Tables) -> DataFrame:
    """Mean vessel gross, vessel net and berth productivity over positive values only."""
    def positive(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c))

    wide = totals(
        t, "overall_productivity", _facts(t), [],
        gross=exact_mean(positive("vessel_gross_prdvty")),
        net=exact_mean(positive("vessel_net_prdvty")),
        berth=exact_mean(positive("berth_prdvty")),
    )
    return _metric_rows(
        wide,
        [("Avg Vessel Gross Productivity", "gross"), ("Avg Vessel Net Productivity", "net"),
         ("Avg Berth Productivity", "berth")],
        "decimal(38,2)",
    )


def container_type_mix(t: Tables) -> DataFrame:
    """Box totals by type over facts with boxes, and the 20 and 40 foot shares."""
    g = totals(
        t, "container_type_mix", _facts(t).filter(F.col("containers_handled") > 0), [],
        tc20_total=boxes("te_tc20"),
        tc40_total=boxes("te_tc40"),
        deba_total=boxes("te_deba"),
        emba_total=boxes("te_emba"),
        deba_oog_total=boxes("te_deba_oog"),
        emba_oog_total=boxes("te_emba_oog"),
        total_containers=boxes(),
    )
    return g.select(
        "tc20_total", "tc40_total", "deba_total", "emba_total", "deba_oog_total", "emba_oog_total",
        percentage(F.col("tc20_total"), F.col("total_containers")).alias("tc20_percentage"),
        percentage(F.col("tc40_total"), F.col("total_containers")).alias("tc40_percentage"),
        "total_containers",
    )


def export_summary(t: Tables) -> DataFrame:
    """One summary row over all facts."""
    return totals(
        t, "export_summary", _facts(t), [],
        total_calls=calls(),
        total_containers=boxes(),
        unique_vessels=distinct("vessel_key"),
        ports=distinct("port_key"),
        avg_operation_hours=exact_mean("operation_time"),
    ).select(
        F.lit("Summary").alias("report_type"), "total_calls", "total_containers",
        "unique_vessels", "ports", "avg_operation_hours",
    )


REPORTS = {
    "table_row_counts": table_row_counts,
    "fact_null_counts": fact_null_counts,
    "port_summary": port_summary,
    "operation_details": operation_details,
    "vessel_productivity": vessel_productivity,
    "most_active_vessels": most_active_vessels,
    "vessel_delays": vessel_delays,
    "berth_utilization": berth_utilization,
    "berth_performance": berth_performance,
    "service_performance": service_performance,
    "equipment_productivity": equipment_productivity,
    "containers_by_equipment_type": containers_by_equipment_type,
    "monthly_trend": monthly_trend,
    "busiest_days": busiest_days,
    "delay_statistics": delay_statistics,
    "delay_distribution": delay_distribution,
    "port_idle_time": port_idle_time,
    "overall_productivity": overall_productivity,
    "port_productivity_ranking": port_productivity_ranking,
    "ship_owner_statistics": ship_owner_statistics,
    "container_type_mix": container_type_mix,
    "vessel_vs_port_average": vessel_vs_port_average,
    "efficiency_index": efficiency_index,
    "export_summary": export_summary,
}


def write_reports(t: Tables, folder: str) -> list[tuple[str, str, int]]:
    """Write every report as a Parquet table ``{folder}/{name}`` for the dashboard.

    Each report scans only the columns it needs. Returns (name, location, rows).
    """
    out = []
    for name, report in REPORTS.items():
        path = os.path.join(folder, name)
        report(t).write.mode("overwrite").parquet(path)
        rows = t[next(iter(t))].sparkSession.read.parquet(path).count()
        out.append((name, path, rows))
    return out


REPORT_SQL_FOLDER = os.path.join(os.path.dirname(__file__), "report_sql")


def report_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what report ``name`` returns, exactly.

    Means are computed in integer hundredths (or ten-thousandths) and
    rounded half away from zero, since DuckDB averages decimals as doubles.
    """
    with open(os.path.join(REPORT_SQL_FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
