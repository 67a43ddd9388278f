"""Builders of the 22 star tables from cleaned extracts.

Dimensions come from the fixed location, code and provider extracts and from the
patient feed; transaction facts from the current versions of the change feeds;
periodic facts (census, device days, revenue, receivables, access) are derived.
Every builder is a lazy DataFrame plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions import canonical, rtrim
from wardstar.model import DEVICE_TYPES
from wardstar.operators.current import filled_net_revenue, is_discharged
from wardstar.operators.readmission import flag_readmissions


# ---------------------------------------------------------------- calendar


def date_bounds(*date_cols: DataFrame) -> DataFrame:
    """One row (lo, hi): the earliest and latest date over every column of the given DataFrames.

    Each input is scanned once and reduced by a global min/max (partial
    aggregates per task), so the result is one row however large the facts are.
    """
    def earliest(cols: list) -> Column:
        return cols[0] if len(cols) == 1 else F.least(*cols)

    def latest(cols: list) -> Column:
        return cols[0] if len(cols) == 1 else F.greatest(*cols)

    mins = [df.agg(earliest([F.min(F.col(c).cast("date")) for c in df.columns]).alias("lo"),
                   latest([F.max(F.col(c).cast("date")) for c in df.columns]).alias("hi"))
            for df in date_cols]
    out = mins[0]
    for m in mins[1:]:
        out = out.unionByName(m)
    return out.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar(bounds: DataFrame, fiscal_start_month: int = 7) -> DataFrame:
    """One row per day between ``lo`` and ``hi`` of a one-row DataFrame (both included).

    Fiscal years start on the first of ``fiscal_start_month`` and are named for
    the calendar year in which they end.
    """
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("date"))
    fiscal_period = F.pmod(F.month("date") - F.lit(fiscal_start_month), F.lit(12)) + 1
    fy_shift = F.when(F.month("date") >= fiscal_start_month, 1).otherwise(0) if fiscal_start_month > 1 else F.lit(0)
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        (F.year("date") + fy_shift).cast("int").alias("fiscal_year"),
        (F.floor((fiscal_period - 1) / 3) + 1).cast("int").alias("fiscal_quarter"),
        fiscal_period.cast("int").alias("fiscal_period"),
    )


def calendar_between(spark, start: str, end: str, fiscal_start_month: int = 7) -> DataFrame:
    """The calendar for an explicit date range (both ends included)."""
    bounds = spark.range(1).select(F.to_date(F.lit(start)).alias("lo"), F.to_date(F.lit(end)).alias("hi"))
    return calendar(bounds, fiscal_start_month)


def date_spine(start: str, end: str, name: str = "day") -> Column:
    """Generator column of every date from ``start`` to ``end``."""
    return F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name)


# ---------------------------------------------------------------- locations and codes


def _len_ok(c: str, n: int) -> Column:
    return F.col(c).isNotNull() & (F.char_length(F.col(c)) <= n)


def _reasons(*checks: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]))


def dim_locations(care_site: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facilities, units and clinics: (accepted, rejected with reasons).

    Text is right-trimmed. A unit or clinic is accepted only when its parent is
    an accepted facility. Columns that do not apply to a level are null.
    """
    text_cols = ["site_id", "site_level", "facility_id", "site_name", "site_type", "city", "state"]
    sites = care_site.select(*[rtrim(c).alias(c) for c in text_cols], "staffed_beds")
    level = F.col("site_level")

    fac = sites.filter(level == "facility").withColumn("reasons", _reasons(
        ("site_name", _len_ok("site_name", 100)),
        ("site_type", _len_ok("site_type", 50)),
        ("city", _len_ok("city", 50)),
        ("state", F.col("state").isNotNull() & (F.char_length("state") == 2)),
    ))
    fac_ok = fac.filter(F.size("reasons") == 0).select(
        "site_id", "site_level", F.col("site_id").alias("facility_id"), "site_name", "site_type", "city", "state",
        F.lit(None).cast("int").alias("staffed_beds"),
    )
    parents = fac_ok.select(F.col("site_id").alias("_parent"), F.lit(True).alias("_parent_ok"))

    children = sites.filter(level.isin("unit", "clinic")).join(
        parents, F.col("facility_id") == F.col("_parent"), "left"
    )
    is_unit = level == "unit"
    child = children.withColumn("reasons", _reasons(
        ("facility_id", F.col("_parent_ok").isNotNull()),
        ("site_name", F.when(is_unit, _len_ok("site_name", 50)).otherwise(_len_ok("site_name", 100))),
        ("site_type", F.when(is_unit, _len_ok("site_type", 50)).otherwise(F.lit(True))),
        ("staffed_beds", F.when(is_unit, F.col("staffed_beds").isNotNull()).otherwise(F.lit(True))),
        ("city", F.when(is_unit, F.lit(True)).otherwise(_len_ok("city", 50))),
    ))
    child_ok = child.filter(F.size("reasons") == 0).select(
        "site_id", "site_level", "facility_id", "site_name",
        F.when(is_unit, F.col("site_type")).alias("site_type"),
        F.when(~is_unit, F.col("city")).alias("city"),
        F.lit(None).cast("string").alias("state"),
        F.when(is_unit, F.col("staffed_beds")).alias("staffed_beds"),
    )
    other = sites.filter(~level.isin("facility", "unit", "clinic") | level.isNull()).withColumn(
        "reasons", F.array(F.lit("site_level"))
    )
    rejected = (
        fac.filter(F.size("reasons") > 0).select("site_id", "site_level", "reasons")
        .unionByName(child.filter(F.size("reasons") > 0).select("site_id", "site_level", "reasons"))
        .unionByName(other.select("site_id", "site_level", "reasons"))
    )
    return fac_ok.unionByName(child_ok), rejected


def facilities(locations: DataFrame) -> DataFrame:
    return locations.filter(F.col("site_level") == "facility")


def units(locations: DataFrame) -> DataFrame:
    return locations.filter(F.col("site_level") == "unit")


def clinics(locations: DataFrame) -> DataFrame:
    return locations.filter(F.col("site_level") == "clinic")


def dim_lookups(code_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The six code dimensions: (accepted codes, conflicting codes).

    A (list_name, code) with more than one distinct right-trimmed label, or for
    DRGs more than one weight, is rejected.
    """
    codes = code_list.select("list_name", "code", rtrim("label").alias("label"), "weight").distinct()
    grouped = codes.groupBy("list_name", "code").agg(
        F.count_distinct("label").alias("labels"),
        F.count_distinct(F.when(F.col("list_name") == "drg", F.col("weight"))).alias("weights"),
        F.min("label").alias("label"),
        F.min(F.when(F.col("list_name") == "drg", F.col("weight"))).alias("weight"),
    )
    bad = (F.col("labels") > 1) | (F.col("weights") > 1)
    accepted = grouped.filter(~bad).select("list_name", "code", "label", F.col("weight").cast("decimal(10,3)"))
    rejected = grouped.filter(bad).select(
        "list_name", "code",
        F.array_compact(F.array(F.when(F.col("labels") > 1, F.lit("label")),
                                F.when(F.col("weights") > 1, F.lit("weight")))).alias("reasons"),
    )
    return accepted, rejected


def lookup(lookups: DataFrame, list_name: str) -> DataFrame:
    return lookups.filter(F.col("list_name") == list_name).select("code", "label", "weight")


def dim_provider(provider: DataFrame, locations: DataFrame, lookups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Providers whose name and specialty fit and whose primary facility is accepted.

    The service line is kept as given; ``service_line_known`` is false when it is
    set but not a service-line code (a warning, not a rejection).
    """
    fac = facilities(locations).select(F.col("site_id").alias("_fac"))
    lines = lookup(lookups, "service_line").select(F.col("code").alias("_line"))
    prov = (
        provider.select(
            rtrim("provider_id").alias("provider_id"), rtrim("provider_name").alias("provider_name"),
            rtrim("specialty").alias("specialty"), rtrim("primary_facility_id").alias("primary_facility_id"),
            rtrim("service_line_id").alias("service_line_id"), "npi",
        )
        .join(fac, F.col("primary_facility_id") == F.col("_fac"), "left")
        .join(lines, F.col("service_line_id") == F.col("_line"), "left")
    )
    prov = prov.withColumn("reasons", _reasons(
        ("provider_name", _len_ok("provider_name", 100)),
        ("specialty", _len_ok("specialty", 50)),
        ("primary_facility_id", F.col("_fac").isNotNull()),
    )).withColumn("service_line_known", F.col("service_line_id").isNull() | F.col("_line").isNotNull())
    cols = ["provider_id", "provider_name", "specialty", "primary_facility_id", "service_line_id", "npi",
            "service_line_known"]
    return prov.filter(F.size("reasons") == 0).select(*cols), prov.filter(F.size("reasons") > 0).select(
        "provider_id", "reasons")


def dim_patient(current_patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patients from their current demographic version: (accepted, rejected with reasons).

    Sex is trimmed and upper-cased; ZIP is the first five digits (ZIP+4 cut) as
    an integer, null unless the value begins with five digits.
    """
    zip5 = F.when(F.col("zip_code").rlike("^[0-9]{5}"), F.substring("zip_code", 1, 5).cast("int"))
    pats = current_patients.select(
        "patient_id",
        F.upper(F.trim("sex")).alias("sex"),
        "birth_date",
        zip5.alias("zip"),
    ).withColumn("reasons", _reasons(
        ("sex", F.col("sex").isNotNull()),
        ("birth_date", F.col("birth_date").isNotNull()),
        ("zip", F.col("zip").isNotNull()),
    ))
    return (
        pats.filter(F.size("reasons") == 0).select("patient_id", "sex", "birth_date", "zip"),
        pats.filter(F.size("reasons") > 0).select("patient_id", "reasons"),
    )


# ---------------------------------------------------------------- transaction facts


def fill_drg_weight(enc: DataFrame, lookups: DataFrame) -> DataFrame:
    """drg_weight: the row's value, else the weight of its DRG code in the code list."""
    drg = lookup(lookups, "drg").select(F.col("code").try_cast("int").alias("_drg"), F.col("weight").alias("_w"))
    return (
        enc.join(drg, F.col("drg_code") == F.col("_drg"), "left")
        .withColumn("drg_weight", F.coalesce(F.col("drg_weight"), F.col("_w")).cast("decimal(10,3)"))
        .drop("_drg", "_w")
    )


def fact_encounter(enc: DataFrame, lookups: DataFrame, days: int = 30) -> DataFrame:
    """Current stays with derived dates, filled DRG weight and net revenue, and the readmission flag."""
    flags = flag_readmissions(enc, days).select("encounter_id", F.col("readmitted").alias("_flag"))
    filled = fill_drg_weight(enc, lookups).withColumn("net_revenue", filled_net_revenue())
    return filled.join(flags, "encounter_id", "left").select(
        "encounter_id", "patient_id", "facility_id", "service_line_id", "provider_id", "payer_id", "encounter_type",
        "admit_dt", "discharge_dt", "admit_date", "discharge_date", "drg_code", "drg_weight", "expected_los_days",
        "is_index_eligible", "is_planned_readmit", "total_charges", "total_payments", "total_adjustments", "net_revenue",
        F.coalesce(F.col("_flag"), F.lit(False)).alias("readmitted_within_30d"),
    )


def fact_ed_visit(accepted_visits: DataFrame) -> DataFrame:
    return accepted_visits.select(
        "ed_encounter_id", "patient_id", "facility_id", "unit_id", "payer_id", "arrival_dt", "arrival_date",
        "departure_dt", "disposition", "esi_acuity",
    )


def fact_appointment(current_appts: DataFrame) -> DataFrame:
    return current_appts.select(
        "appt_id", "patient_id", "clinic_id", "facility_id", "provider_id", "payer_id", "appt_type_id", "scheduled_dt",
        "appt_dt", "appt_date", "status", "cancel_dt", "planned_duration_min", "check_in_delay_min",
    )


def fact_infection_event(infection_event: DataFrame) -> DataFrame:
    return infection_event.dropDuplicates(["infection_event_id"]).select(
        "infection_event_id", "event_dt", F.to_date("event_dt").alias("event_date"), "facility_id", "unit_id",
        "infection_type_id", "patient_id",
    )


def fact_survey_response(responses: DataFrame) -> DataFrame:
    """Scored responses with response date and top-box flag (score 5); out-of-range scores kept."""
    return responses.filter(F.col("score").isNotNull()).select(
        "response_id", "response_dt", F.to_date("response_dt").alias("response_date"), "instrument", "survey_domain_id",
        "score", (F.col("score") == 5).alias("top_box_flag"), "facility_id", "linked_encounter_id",
        "linked_appt_id",
    )


# ---------------------------------------------------------------- periodic facts


def unit_parents(care_site: DataFrame) -> DataFrame:
    """Every unit of the location extract with its parent facility and staffed beds."""
    return care_site.filter(rtrim("site_level") == "unit").select(
        rtrim("site_id").alias("unit_id"), rtrim("facility_id").alias("facility_id"), "staffed_beds"
    )


def fact_census_daily(unit_stay: DataFrame, care_site: DataFrame, start: str, as_of: str) -> DataFrame:
    """Occupied beds at midnight and patient days per unit and day, empty days included.

    Each stay becomes at most a +1 on its first counted day and a -1 on its
    out date; deltas are summed per unit and day (combined map-side), laid on a
    unit-by-day spine generated from the unit list, and accumulated with a
    running sum per unit. Work grows with stays plus units x days, never with
    stay length. Stays that began before ``start`` are folded into ``start``.
    """
    start_d, end_d = F.to_date(F.lit(start)), F.to_date(F.lit(as_of))
    unit_rows = unit_parents(care_site).filter(F.col("staffed_beds").isNotNull())
    stays = unit_stay.select(
        rtrim("unit_id").alias("unit_id"), F.to_date("in_dt").alias("in_date"), F.to_date("out_dt").alias("out_date"),
        (F.col("out_dt").isNotNull() & (F.col("out_dt") < F.col("in_dt"))).alias("backwards"),
    ).filter(~F.col("backwards"))
    eff_in = F.greatest(F.col("in_date"), start_d)
    spans = stays.filter(F.col("out_date").isNull() | (F.col("out_date") > eff_in)).filter(eff_in <= end_d)
    deltas = spans.select("unit_id", eff_in.alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.filter(F.col("out_date").isNotNull() & (F.col("out_date") <= end_d)).select(
            "unit_id", F.col("out_date").alias("day"), F.lit(-1).alias("delta"))
    ).unionByName(
        stays.filter((F.col("in_date") == F.col("out_date")) & F.col("in_date").between(start_d, end_d)).select(
            "unit_id", F.col("in_date").alias("day"), F.lit(0).alias("delta"))
    )
    per_day = deltas.groupBy("unit_id", "day").agg(
        F.sum("delta").alias("delta"), F.count_if(F.col("delta") == 0).alias("same_day")
    )
    spine = unit_rows.select("unit_id", "facility_id", "staffed_beds", date_spine(start, as_of))
    running = Window.partitionBy("unit_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    census = spine.join(per_day, ["unit_id", "day"], "left").withColumn(
        "occupied_beds", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("int")
    )
    return census.select(
        F.col("day").alias("census_date"), "facility_id", "unit_id", "occupied_beds", "staffed_beds",
        (F.col("occupied_beds") + F.coalesce(F.col("same_day"), F.lit(0))).cast("int").alias("patient_days"),
    )


def fact_device_days(unit_stay: DataFrame, care_site: DataFrame, as_of: str) -> DataFrame:
    """Stays with a device in place at any time of a day, per day, unit and device type.

    Each device element covers the calendar days from its start to its end (or
    ``as_of`` while in place); two devices of one type in one stay count once.

    Each element is cut to the days that no earlier one of its stay covers, and becomes a +1 and a
    -1. These are summed per unit, type and day and accumulated over the days on which the count
    changes, so no device is shuffled once per day; only the result is laid out by day.
    """
    parents = unit_parents(care_site).select("unit_id", "facility_id")
    dev = unit_stay.select(
        rtrim("encounter_id").alias("encounter_id"), rtrim("unit_id").alias("unit_id"),
        F.explode("devices").alias("d"),
    ).select(
        "encounter_id", "unit_id",
        canonical("d.device_type", DEVICE_TYPES).alias("device_type"),
        F.to_date("d.start_dt").alias("s"),
        F.coalesce(F.to_date("d.end_dt"), F.to_date(F.lit(as_of))).alias("e"),
    ).filter(F.col("device_type").isNotNull() & F.col("s").isNotNull() & (F.col("s") <= F.col("e")))
    before = Window.partitionBy("encounter_id", "unit_id", "device_type").orderBy("s", "e").rowsBetween(
        Window.unboundedPreceding, -1)
    own_days = dev.withColumn("s", F.greatest("s", F.date_add(F.max("e").over(before), 1))).filter("s <= e")
    changes = own_days.select("unit_id", "device_type", F.explode(F.array(
        F.struct(F.col("s").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta")))).alias("c")).groupBy(
        "unit_id", "device_type", F.col("c.day").alias("day")).agg(F.sum("c.delta").alias("delta"))
    line = Window.partitionBy("unit_id", "device_type").orderBy("day")
    counted = changes.select(
        "unit_id", "device_type", "day", F.sum("delta").over(line).cast("int").alias("device_days"),
        F.date_sub(F.lead("day").over(line), 1).alias("last_day"),
    ).filter("device_days > 0").withColumn("device_date", F.explode(F.sequence("day", "last_day")))
    return counted.join(parents, "unit_id", "left").select(
        "device_date", "facility_id", "unit_id", "device_type", "device_days"
    )


def fact_revenue_daily(enc: DataFrame) -> DataFrame:
    """Net revenue of discharged stays per discharge date and facility (null revenue skipped)."""
    return (
        enc.filter(is_discharged())
        .withColumn("net_revenue", filled_net_revenue())
        .filter(F.col("net_revenue").isNotNull())
        .groupBy(F.col("discharge_date").alias("revenue_date"), "facility_id")
        .agg(F.sum("net_revenue").cast("decimal(18,2)").alias("net_patient_revenue"))
    )


AGING_BUCKETS = (("ar_0_30", None, 30), ("ar_31_60", 31, 60), ("ar_61_90", 61, 90), ("ar_91_120", 91, 120),
                 ("ar_120_plus", 121, None))


def fact_ar_snapshot(postings: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Month-end receivables per facility and payer, aged from bill date.

    Postings are first summed per facility, payer, bill date and the first
    month end that sees them, so the rows fanned out to later month ends are
    bounded by the calendar, not by the number of postings.
    """
    first_s = F.last_day("post_date")
    last_s = F.last_day(F.to_date(F.lit(last_month)))
    pre = (
        postings.filter(first_s <= last_s)
        .groupBy("facility_id", "payer_id", "bill_date", F.greatest(first_s, F.last_day(F.to_date(F.lit(first_month))))
                 .alias("first_s"))
        .agg(F.sum("amount").alias("amount"))
    )
    fanned = pre.select(
        "facility_id", "payer_id", "bill_date", "amount",
        F.explode(F.sequence(F.trunc("first_s", "month"), F.to_date(F.lit(last_month)),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    ).withColumn("snapshot_date", F.last_day("month_start")).withColumn(
        "age", F.datediff("snapshot_date", "bill_date"))
    aggs = [F.sum("amount").alias("ar_balance")]
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("age") >= lo)
        if hi is not None:
            cond = cond & (F.col("age") <= hi)
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).alias(name))
    snap = fanned.groupBy("snapshot_date", "facility_id", "payer_id").agg(*aggs)
    return snap.select(
        "snapshot_date", "facility_id", "payer_id",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ["ar_balance"] + [b[0] for b in AGING_BUCKETS]],
    )


def fact_tna_snapshot(slots: DataFrame, first_monday: str, last_monday: str, horizon: int = 90) -> DataFrame:
    """Third next available slot per weekly snapshot, clinic and appointment type.

    A slot can be open on at most ``horizon / 7 + 1`` snapshot Mondays, so each
    slot is fanned out only to those. The third slot per group is found with a
    ``row_number() <= 3`` filter, which Spark turns into a partial group limit
    before the shuffle: a clinic with a huge share of slots sends at most three
    rows per group and task.
    """
    first_d, last_d = F.to_date(F.lit(first_monday)), F.to_date(F.lit(last_monday))
    slot_date, released, booked = F.to_date("slot_dt"), F.to_date("released_dt"), F.to_date("booked_dt")
    lo = F.greatest(released, F.date_sub(slot_date, horizon), first_d)
    hi = F.least(slot_date, F.coalesce(booked, slot_date), last_d)
    # first Monday on or after lo: Monday is weekday 0
    first_mon = F.date_add(lo, F.pmod(7 - F.weekday(lo), F.lit(7)).cast("int"))
    candidates = slots.select(
        "slot_id", "clinic_id", "appt_type_id", "slot_dt", slot_date.alias("slot_date"),
        first_mon.alias("m0"), hi.alias("m1"),
    ).filter(F.col("m0") <= F.col("m1"))
    fanned = candidates.select(
        "slot_id", "clinic_id", "appt_type_id", "slot_dt", "slot_date",
        F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 7 DAYS"))).alias("snapshot_date"),
    )
    order = Window.partitionBy("snapshot_date", "clinic_id", "appt_type_id").orderBy("slot_dt", "slot_id")
    third = fanned.withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= 3).filter(F.col("rn") == 3)
    return third.select(
        "snapshot_date", "clinic_id", "appt_type_id",
        F.col("slot_date").alias("third_next_available_date"),
        F.datediff("slot_date", "snapshot_date").cast("int").alias("tna_days"),
    )
