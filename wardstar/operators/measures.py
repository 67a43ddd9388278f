"""Measures over the star tables: stays, money, emergency care, clinics, beds, devices,
infections, surveys, receivables and access.

Every measure aggregates first (partial aggregation map-side, then one shuffle on
the grouping keys) and computes ratios from the summed numerator and denominator.
Shares within a group use a window over the already aggregated rows, so the
window sees a handful of rows per group, never the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions import age_years, minutes_between, month_str, ratio, rtrim
from wardstar.model import DEVICE_TYPES
from wardstar.operators.current import filled_net_revenue, is_discharged
from wardstar.operators.sketches import approx_quantiles, exact_quantiles


def los_days() -> Column:
    """Midnights between admit and discharge dates, at least 1."""
    return F.greatest(F.datediff("discharge_date", "admit_date"), F.lit(1))


def length_of_stay(enc: DataFrame) -> DataFrame:
    d = enc.filter(is_discharged()).withColumn("los", los_days())
    has_exp = F.col("expected_los_days").isNotNull()
    out = d.groupBy("facility_id", month_str("discharge_date").alias("discharge_month")).agg(
        F.count("*").alias("stays"),
        F.avg("los").alias("avg_los"),
        F.sum(F.when(has_exp, F.col("los"))).cast("long").alias("observed_days"),
        F.sum("expected_los_days").cast("decimal(20,2)").alias("expected_days"),
    )
    return out.withColumn("oe_ratio", ratio("observed_days", "expected_days"))


def case_mix_index(enc_with_weight: DataFrame) -> DataFrame:
    d = enc_with_weight.filter(is_discharged() & F.col("drg_weight").isNotNull())
    out = d.groupBy("facility_id", month_str("discharge_date").alias("discharge_month")).agg(
        F.count("*").alias("weighted_stays"),
        F.sum("drg_weight").cast("decimal(20,3)").alias("weight_sum"),
    )
    return out.withColumn("cmi", ratio("weight_sum", "weighted_stays"))


def encounter_financials(enc: DataFrame) -> DataFrame:
    d = enc.filter(is_discharged()).withColumn("net_revenue", filled_net_revenue())
    out = d.groupBy("facility_id", "payer_id").agg(
        F.count("*").alias("cases"),
        F.sum("total_charges").alias("total_charges"),
        F.sum("total_payments").alias("total_payments"),
        F.sum("total_adjustments").alias("total_adjustments"),
        F.sum("net_revenue").alias("net_revenue"),
        F.count("net_revenue").alias("_rev_cases"),
    )
    return out.withColumn("revenue_per_case", ratio("net_revenue", "_rev_cases")).withColumn(
        "payment_ratio", ratio("total_payments", "net_revenue")
    ).drop("_rev_cases")


def payer_mix(enc: DataFrame) -> DataFrame:
    d = enc.filter(is_discharged()).withColumn("net_revenue", filled_net_revenue())
    per_payer = d.groupBy("facility_id", "payer_id").agg(
        F.count("*").alias("stays"), F.sum("net_revenue").alias("net_revenue")
    )
    fac = Window.partitionBy("facility_id")
    return per_payer.withColumn("stay_share", ratio("stays", F.sum("stays").over(fac))).withColumn(
        "revenue_share", ratio("net_revenue", F.sum("net_revenue").over(fac))
    )


def closed_minutes(visits: DataFrame) -> DataFrame:
    closed = F.col("departure_dt").isNotNull() & (F.col("departure_dt") >= F.col("arrival_dt"))
    return visits.withColumn("minutes", F.when(closed, minutes_between("arrival_dt", "departure_dt")))


def ed_throughput(accepted_visits: DataFrame) -> DataFrame:
    """Visits and exact mean, median and 90th-percentile minutes of closed visits.

    Minutes are near-continuous, so the percentiles use the two-pass bucketed
    selection instead of an aggregate that holds every distinct value of a group.
    """
    v = closed_minutes(accepted_visits)
    counts = v.groupBy("facility_id", "esi_acuity").agg(
        F.count("*").alias("visits"),
        F.count("minutes").alias("closed_visits"),
        F.avg("minutes").alias("mean_minutes"),
    )
    q = exact_quantiles(v, ["facility_id", "esi_acuity"], "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9})
    return counts.join(q, ["facility_id", "esi_acuity"], "left").select(
        "facility_id", "esi_acuity", "visits", "closed_visits", "mean_minutes", "median_minutes", "p90_minutes")


def ed_throughput_approx(accepted_visits: DataFrame, rel_err: float = 0.01) -> DataFrame:
    """Counts are exact; median and 90th percentile come from a bounded log histogram."""
    v = closed_minutes(accepted_visits)
    counts = v.groupBy("facility_id", "esi_acuity").agg(
        F.count("*").alias("visits"), F.count("minutes").alias("closed_visits")
    )
    q = approx_quantiles(v, ["facility_id", "esi_acuity"], "minutes",
                         {"approx_median_minutes": 0.5, "approx_p90_minutes": 0.9}, rel_err)
    return counts.join(q, ["facility_id", "esi_acuity"], "left")


def ed_disposition(visits: DataFrame) -> DataFrame:
    out = visits.groupBy("facility_id", month_str("arrival_dt").alias("arrival_month")).agg(
        F.count("*").alias("visits"),
        *[F.count_if(F.col("disposition") == d).alias(f"_{d}") for d in ("Admitted", "Discharged", "Transferred",
                                                                           "LWBS")],
    )
    return out.select(
        "facility_id", "arrival_month", "visits",
        ratio("_Admitted", "visits").alias("admitted_share"),
        ratio("_Discharged", "visits").alias("discharged_share"),
        ratio("_Transferred", "visits").alias("transferred_share"),
        ratio("_LWBS", "visits").alias("lwbs_share"),
    )


def outcome_counts(appts: DataFrame, by: list[Column | str]) -> DataFrame:
    status = F.col("status")
    late = (status == "Cancelled") & (F.col("cancel_dt") >= F.col("appt_dt") - F.expr("INTERVAL 24 HOURS"))
    return appts.groupBy(*by).agg(
        F.count("*").alias("bookings"),
        F.count_if(status == "Completed").alias("_completed"),
        F.count_if(status == "Cancelled").alias("_cancelled"),
        F.count_if(late).alias("_late"),
        F.count_if(status == "NoShow").alias("_noshow"),
    )


def appointment_outcomes(appts: DataFrame) -> DataFrame:
    c = outcome_counts(appts, ["clinic_id", month_str("appt_dt").alias("appt_month")])
    return c.select(
        "clinic_id", "appt_month", "bookings",
        ratio("_completed", "bookings").alias("completed_share"),
        ratio("_cancelled", "bookings").alias("cancelled_share"),
        ratio("_late", "bookings").alias("late_cancel_share"),
        ratio("_noshow", F.col("bookings") - F.col("_cancelled")).alias("no_show_rate"),
    )


def wait_days() -> Column:
    return F.datediff(F.to_date("appt_dt"), F.to_date("scheduled_dt"))


def appointment_waits(appts: DataFrame) -> DataFrame:
    """Completed visits per clinic and type with mean and median booking-to-visit days and check-in delay.

    Waits are whole days, so the exact median's buffer holds one count per
    distinct day value (a few hundred at most), however many visits a group has.
    """
    done = appts.filter(F.col("status") == "Completed").withColumn("wait", wait_days())
    return done.groupBy("clinic_id", "appt_type_id").agg(
        F.count("*").alias("visits"),
        F.avg("wait").alias("mean_wait_days"),
        F.percentile("wait", 0.5).alias("median_wait_days"),
        F.avg("check_in_delay_min").alias("mean_delay_min"),
    )


def provider_workload(appts: DataFrame, provider: DataFrame) -> DataFrame:
    done = appts.filter(F.col("status") == "Completed")
    per = done.groupBy("provider_id").agg(
        F.count("*").alias("completed_visits"),
        F.sum("planned_duration_min").cast("long").alias("planned_minutes"),
        F.count_distinct("patient_id").alias("distinct_patients"),
    )
    spec = provider.select(F.rtrim("provider_id").alias("provider_id"), F.rtrim("specialty").alias("specialty"))
    spec = spec.dropDuplicates(["provider_id"])
    return per.join(spec, "provider_id", "left").select(
        "provider_id", "specialty", "completed_visits", "planned_minutes", "distinct_patients"
    )


def bed_occupancy(census: DataFrame) -> DataFrame:
    out = census.groupBy("unit_id", month_str("census_date").alias("census_month")).agg(
        F.count("*").alias("days"),
        F.sum("occupied_beds").cast("long").alias("occupied_bed_days"),
        F.sum("staffed_beds").cast("long").alias("staffed_bed_days"),
        F.count_if(F.col("occupied_beds") > F.col("staffed_beds")).alias("days_over_capacity"),
    )
    return out.select(
        "unit_id", "census_month", "days", "occupied_bed_days", "staffed_bed_days",
        ratio("occupied_bed_days", "staffed_bed_days").alias("occupancy"),
        ratio("occupied_bed_days", "days").alias("average_daily_census"),
        "days_over_capacity",
    )


def device_utilization(census: DataFrame, device_days: DataFrame) -> DataFrame:
    """Device days over patient days, each summed per unit and month before combining."""
    pdays = census.groupBy("unit_id", month_str("census_date").alias("month")).agg(
        F.sum("patient_days").cast("long").alias("patient_days")
    )
    ddays = device_days.groupBy("unit_id", month_str("device_date").alias("month"), "device_type").agg(
        F.sum("device_days").cast("long").alias("device_days")
    )
    grid = pdays.select("unit_id", "month", "patient_days",
                        F.explode(F.array(*[F.lit(t) for t in DEVICE_TYPES])).alias("device_type"))
    out = grid.join(ddays, ["unit_id", "month", "device_type"], "left").withColumn(
        "device_days", F.coalesce(F.col("device_days"), F.lit(0)).cast("long")
    )
    return out.select("unit_id", "month", "device_type", "device_days", "patient_days",
                      ratio("device_days", "patient_days").alias("utilization"))


def survey_scores(survey: DataFrame) -> DataFrame:
    s = survey.filter(F.col("score").between(1, 5))
    out = s.groupBy("instrument", "survey_domain_id").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("score") == 5).alias("_top"),
        F.avg("score").alias("mean_score"),
        *[F.count_if(F.col("score") == i).alias(f"n{i}") for i in range(1, 6)],
    )
    return out.select("instrument", "survey_domain_id", "responses", ratio("_top", "responses").alias("top_box_rate"),
                      "mean_score", "n1", "n2", "n3", "n4", "n5")


AR_BUCKETS = (("0-30", "ar_0_30"), ("31-60", "ar_31_60"), ("61-90", "ar_61_90"), ("91-120", "ar_91_120"),
              ("120+", "ar_120_plus"))


def facility_balances(ar: DataFrame) -> DataFrame:
    """Receivables summed over payers per facility and snapshot date (never across dates)."""
    return ar.groupBy("snapshot_date", "facility_id").agg(
        F.sum("ar_balance").alias("ar_balance"),
        *[F.sum(c).alias(c) for _, c in AR_BUCKETS],
    )


def ar_aging(ar: DataFrame, snapshot_date: str) -> DataFrame:
    fac = facility_balances(ar.filter(F.col("snapshot_date") == F.to_date(F.lit(snapshot_date))))
    stack = ", ".join(f"'{label}', {col}" for label, col in AR_BUCKETS)
    long = fac.select(
        "facility_id", "ar_balance",
        ratio(F.col("ar_91_120") + F.col("ar_120_plus"), "ar_balance").alias("over_90_share"),
        F.expr(f"stack({len(AR_BUCKETS)}, {stack}) AS (bucket, amount)"),
    )
    return long.select("facility_id", "bucket", F.col("amount").cast("decimal(28,2)").alias("amount"),
                       ratio("amount", "ar_balance").alias("share"), "over_90_share")


def trailing_revenue(revenue: DataFrame, snapshot_dates: DataFrame, days: int = 90) -> DataFrame:
    """Revenue of the ``days`` days ending on each month-end date, per facility.

    Each revenue day is sent only to the month ends whose window contains it
    (at most ``days / 28 + 1`` of them), so no pairs of rows are formed.
    """
    ends = revenue.select(
        "facility_id", "net_patient_revenue", "revenue_date",
        F.explode(F.sequence(F.trunc("revenue_date", "month"),
                             F.trunc(F.date_add("revenue_date", days - 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    ).withColumn("snapshot_date", F.last_day("_m")).filter(
        F.col("snapshot_date") <= F.date_add("revenue_date", days - 1)
    )
    summed = ends.groupBy("facility_id", "snapshot_date").agg(F.sum("net_patient_revenue").alias("revenue_90"))
    return snapshot_dates.join(summed, ["facility_id", "snapshot_date"], "left")


def days_in_ar(ar: DataFrame, revenue: DataFrame, days: int = 90) -> DataFrame:
    bal = facility_balances(ar).select("snapshot_date", "facility_id", F.col("ar_balance").alias("balance"))
    out = trailing_revenue(revenue, bal, days)
    return out.select(
        "snapshot_date", "facility_id", "balance", "revenue_90",
        ratio("balance", ratio("revenue_90", F.lit(days))).alias("days_in_ar"),
    )


def access_summary(tna: DataFrame, year: int, target_days: int = 14) -> DataFrame:
    """Third-next-available days per clinic in one year: mean, exact median, maximum, share within target.

    Days lie between 0 and the 90-day horizon, so the median keeps at most 91
    counts per clinic.
    """
    t = tna.filter(F.year("snapshot_date") == year)
    out = t.groupBy("clinic_id").agg(
        F.count("*").alias("snapshots"),
        F.avg("tna_days").alias("mean_tna_days"),
        F.percentile("tna_days", 0.5).alias("median_tna_days"),
        F.max("tna_days").alias("max_tna_days"),
        F.count_if(F.col("tna_days") <= target_days).alias("_within"),
    )
    return out.select("clinic_id", "snapshots", "mean_tna_days", "median_tna_days", "max_tna_days",
                      ratio("_within", "snapshots").alias("within_target_share"))


def visit_rows(enc: DataFrame, visits: DataFrame, appts: DataFrame) -> DataFrame:
    """Stays (admit date), ED visits (arrival date) and completed clinic visits (appt date) as one list."""
    return (
        enc.select("patient_id", "facility_id", F.col("admit_date").alias("visit_date"))
        .unionByName(visits.select("patient_id", "facility_id", F.col("arrival_date").alias("visit_date")))
        .unionByName(appts.filter(F.col("status") == "Completed").select(
            "patient_id", "facility_id", F.col("appt_date").alias("visit_date")))
    )


def ten_year_band(age: Column) -> Column:
    return (
        F.when(age < 0, F.lit("invalid"))
        .when(age >= 90, F.lit("90+"))
        .otherwise(F.concat((F.floor(age / 10) * 10).cast("int").cast("string"), F.lit("-"),
                            (F.floor(age / 10) * 10 + 9).cast("int").cast("string")))
    )


def patient_volume(visit_list: DataFrame, patients: DataFrame) -> DataFrame:
    v = visit_list.join(patients.select("patient_id", "sex", "birth_date"), "patient_id", "inner")
    v = v.withColumn("age_band", ten_year_band(age_years("birth_date", "visit_date")))
    return v.groupBy("sex", "age_band").agg(
        F.count("*").alias("visits"), F.count_distinct("patient_id").alias("distinct_patients")
    )


def patient_volume_approx(visit_list: DataFrame, rsd: float = 0.01) -> DataFrame:
    return visit_list.groupBy("facility_id", month_str("visit_date").alias("month")).agg(
        F.count("*").alias("visits"),
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients"),
    )


def subtotals(df: DataFrame, levels: list[str], measures: dict[str, Column], mode: str = "rollup") -> DataFrame:
    """Subtotals over a hierarchy with a ``level`` marker.

    ``rollup``: level 0 groups all ``levels``, level k rolls up the last k of
    them, the last level is the grand total. ``cube``: every combination, with
    ``level`` the grouping id (bit i set when ``levels[-1-i]`` is rolled up).
    Rolled-up columns are null.
    """
    grouped = df.rollup(*levels) if mode == "rollup" else df.cube(*levels)
    out = grouped.agg(F.grouping_id().alias("_gid"), *[m.alias(name) for name, m in measures.items()])
    if mode == "rollup":
        level = F.lit(0)
        for k in range(1, len(levels) + 1):
            level = F.when(F.col("_gid") == (1 << k) - 1, F.lit(k)).otherwise(level)
    else:
        level = F.col("_gid")
    return out.select(level.cast("int").alias("level"), *levels, *measures)


def hierarchy_totals(revenue: DataFrame) -> DataFrame:
    """Net revenue subtotals over facility and the calendar hierarchy year, quarter, month."""
    r = revenue.select("facility_id", F.year("revenue_date").alias("year"), F.quarter("revenue_date").alias("quarter"),
                       F.month("revenue_date").alias("month"), "net_patient_revenue")
    return subtotals(r, ["facility_id", "year", "quarter", "month"],
                     {"net_revenue": F.sum("net_patient_revenue").cast("decimal(28,2)")})


def top_n(df: DataFrame, by: list[str], measure: str, n: int, order_ties: list[str],
          min_volume: int | None = None) -> DataFrame:
    """The ``n`` rows with the largest ``measure`` per group of ``by`` (ties by ``order_ties``),
    ignoring rows under ``min_volume``; ``rank`` is 1..n. The input is already aggregated,
    and ``row_number() <= n`` becomes a group limit applied before the shuffle."""
    rows = df if min_volume is None else df.filter(F.col(measure) >= min_volume)
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in order_ties])
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def top_drgs(enc: DataFrame, n: int = 5, min_volume: int = 10) -> DataFrame:
    """Top ``n`` DRGs by discharged stays per facility; codes under ``min_volume`` ignored."""
    counts = enc.filter(is_discharged() & F.col("drg_code").isNotNull()).groupBy("facility_id", "drg_code").agg(
        F.count("*").alias("stays"))
    return top_n(counts, ["facility_id"], "stays", n, ["drg_code"], min_volume).select(
        "facility_id", "rank", "drg_code", "stays")


# Device that exposes a patient to each device-associated infection type, by label.
INFECTION_DEVICE = {"CLABSI": "Central Line", "CAUTI": "Urinary Catheter", "VAE": "Ventilator"}


def infection_rate(infections: DataFrame, census: DataFrame, device_days: DataFrame, lookups: DataFrame,
                   care_site: DataFrame) -> DataFrame:
    """Infections per exposure per facility and type, each side summed per facility before combining.

    Device-associated types are rated per 1,000 days of their device, others per
    10,000 patient days. The facility x type grid comes from the two fixed
    dimension lists (one row of types attached to each facility).
    """
    device_of = F.create_map(*[x for k, v in INFECTION_DEVICE.items() for x in (F.lit(k), F.lit(v))])
    types = lookups.filter(F.col("list_name") == "infection_type").select(
        F.col("code").alias("infection_type_id"), device_of[F.col("label")].alias("device_type"))
    type_list = types.agg(F.collect_list(F.struct("infection_type_id", "device_type")).alias("_types"))
    facilities = care_site.filter(F.rtrim("site_level") == "facility").select(F.rtrim("site_id").alias("facility_id"))
    grid = facilities.join(F.broadcast(type_list)).select("facility_id", F.explode("_types").alias("_t")).select(
        "facility_id", "_t.infection_type_id", "_t.device_type")
    events = infections.groupBy("facility_id", "infection_type_id").agg(F.count("*").alias("infections"))
    pdays = census.groupBy("facility_id").agg(F.sum("patient_days").cast("long").alias("_pdays"))
    ddays = device_days.groupBy("facility_id", "device_type").agg(F.sum("device_days").cast("long").alias("_ddays"))
    out = (
        grid.join(events, ["facility_id", "infection_type_id"], "left")
        .join(pdays, "facility_id", "left")
        .join(ddays, ["facility_id", "device_type"], "left")
    )
    is_device = F.col("device_type").isNotNull()
    exposure = F.when(is_device, F.col("_ddays")).otherwise(F.col("_pdays"))
    per_unit = F.when(is_device, F.lit(1000)).otherwise(F.lit(10000))
    infections_n = F.coalesce(F.col("infections"), F.lit(0)).cast("long")
    return out.select(
        "facility_id", "infection_type_id", infections_n.alias("infections"), exposure.alias("exposure_days"),
        per_unit.alias("per_unit"),
        ratio(infections_n * per_unit, exposure).alias("rate"),
    )


def ed_boarding_time(visits: DataFrame, decisions: DataFrame) -> DataFrame:
    """Minutes that admitted patients wait in the department from the decision to admit until they leave.

    The decision with the greatest sequence counts, even if it was withdrawn (no time). Visits without a
    decision time between arrival and departure count as admitted but are not timed.
    """
    latest = decisions.groupBy(rtrim("ed_encounter_id").alias("ed_encounter_id")).agg(
        F.max_by(F.struct("decision_dt"), "decision_seq").alias("_last")
    ).select("ed_encounter_id", F.col("_last.decision_dt").alias("decided"))
    timed = F.col("decided").between(F.col("arrival_dt"), F.col("departure_dt"))
    waits = visits.filter(F.col("disposition") == "Admitted").select(
        rtrim("ed_encounter_id").alias("ed_encounter_id"), "facility_id", "arrival_dt", "departure_dt",
        month_str("arrival_dt").alias("arrival_month"),
    ).join(latest, "ed_encounter_id", "left").select(
        "facility_id", "arrival_month", F.when(timed, minutes_between("decided", "departure_dt")).alias("minutes"))
    by = ["facility_id", "arrival_month"]
    counts = waits.groupBy(*by).agg(F.count("*").alias("admitted_visits"), F.count("minutes").alias("timed_visits"),
                                    F.avg("minutes").alias("mean_minutes"))
    return counts.join(exact_quantiles(waits, by, "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9}), by, "left")
