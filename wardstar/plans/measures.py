"""Measure, period and join jobs over the raw extracts under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import month_str
from wardstar.operators import joins as J
from wardstar.operators import los_model
from wardstar.operators import measures as M
from wardstar.operators import periods as P
from wardstar.operators import readmission as R
from wardstar.operators.builders import fill_drg_weight
from wardstar.operators.current import current_encounters
from wardstar.plans.builders import (
    DIM_DATE_SQL, FACT_AR_SNAPSHOT_SQL, FACT_CENSUS_DAILY_SQL, FACT_DEVICE_DAYS_SQL, FACT_REVENUE_DAILY_SQL,
    FACT_SURVEY_RESPONSE_SQL, FACT_TNA_SNAPSHOT_SQL,
)
from wardstar.plans.sql_common import (
    ACCEPTED_PATIENTS, CURRENT_BOOKINGS, CURRENT_STAYS, DISTINCT_VISITS, LOOKUPS, READMISSION_FLAGS,
    with_ctes,
)
from wardstar.plans.warehouse import Period, Warehouse
from wardstar.sources import Extracts


# ---------------------------------------------------------------- readmissions


def readmission_rate(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """30-day unplanned readmission rate per facility over index stays with full follow-up."""
    enc = current_encounters(Extracts(spark, root)["encounter"])
    return R.readmission_rate(enc, period.as_of).select(
        "facility_id", "index_stays", "readmissions", "readmission_rate"
    )


def flag_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """One row per index stay with its 30-day unplanned readmission flag."""
    enc = current_encounters(Extracts(spark, root)["encounter"])
    return R.flag_readmissions(enc).select("encounter_id", "patient_id", "discharge_date", "readmitted")


# ---------------------------------------------------------------- stays and money


def length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Average stay in midnights per facility and discharge month, with observed over expected days."""
    return M.length_of_stay(Warehouse(spark, root).enc)


def case_mix_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean DRG weight of discharged stays per facility and discharge month."""
    wh = Warehouse(spark, root)
    return M.case_mix_index(fill_drg_weight(wh.enc, wh.lookups))


def encounter_financials(spark: SparkSession, root: str) -> DataFrame:
    """Charges, payments, adjustments and net revenue per facility and payer."""
    return M.encounter_financials(Warehouse(spark, root).enc)


def payer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each payer's share of a facility's discharged stays and net revenue."""
    return M.payer_mix(Warehouse(spark, root).enc)


def top_drgs(spark: SparkSession, root: str) -> DataFrame:
    """Top five DRGs by discharged stays per facility, codes with at least ten stays."""
    return M.top_drgs(Warehouse(spark, root).enc, 5, 10)


def hierarchy_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue subtotals over facility, year, quarter and month with a level marker."""
    return M.hierarchy_totals(Warehouse(spark, root).revenue)


# ---------------------------------------------------------------- emergency department


def ed_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Visits and exact mean, median and 90th-percentile minutes per facility and acuity."""
    return M.ed_throughput(Warehouse(spark, root).accepted_ed_visits)


def ed_throughput_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile minutes from a bounded mergeable histogram (within 0.5%)."""
    return M.ed_throughput_approx(Warehouse(spark, root).accepted_ed_visits, 0.01)


def ed_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Disposition shares per facility and arrival month."""
    return M.ed_disposition(Warehouse(spark, root).ed_visits)


def rolling_ed_arrivals(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Trailing seven-day arrivals per facility over every calendar day, empty days as zero."""
    visits = Warehouse(spark, root).ed_visits
    per_day = visits.groupBy("facility_id", F.col("arrival_date").alias("day")).agg(F.count("*").alias("arrivals"))
    spine = visits.select("facility_id").distinct().select(
        "facility_id", F.explode(F.sequence(F.to_date(F.lit(period.start)), F.to_date(F.lit(period.as_of)))).alias(
            "day"))
    daily = spine.join(per_day, ["facility_id", "day"], "left").withColumn(
        "arrivals", F.coalesce(F.col("arrivals"), F.lit(0)).cast("long"))
    return P.rolling_window(daily, "facility_id", "day", "arrivals", 7).select(
        "facility_id", "day", "arrivals", "arrivals_7d", "mean_7d")


# ---------------------------------------------------------------- clinics


def appointment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Completed, cancelled and late-cancelled shares and no-show rate per clinic and month."""
    return M.appointment_outcomes(Warehouse(spark, root).appts)


def appointment_waits(spark: SparkSession, root: str) -> DataFrame:
    """Booking-to-visit days and check-in delay of completed visits per clinic and type."""
    return M.appointment_waits(Warehouse(spark, root).appts)


def provider_workload(spark: SparkSession, root: str) -> DataFrame:
    """Completed visits, planned minutes and distinct patients per provider."""
    wh = Warehouse(spark, root)
    return M.provider_workload(wh.appts, wh.raw["provider"])


def access_summary(spark: SparkSession, root: str) -> DataFrame:
    """Third-next-available days per clinic in 2025 and the share within 14 days."""
    return M.access_summary(Warehouse(spark, root).tna, 2025, 14)


# ---------------------------------------------------------------- beds, devices, infections, surveys


def bed_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Occupied over staffed bed-days, average census and days over capacity per unit and month."""
    return M.bed_occupancy(Warehouse(spark, root).census)


def device_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Device days over patient days per unit, month and device type."""
    wh = Warehouse(spark, root)
    return M.device_utilization(wh.census, wh.device_days)


def infection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Device-associated infections per 1,000 device days and others per 10,000 patient days."""
    wh = Warehouse(spark, root)
    return M.infection_rate(wh.infections, wh.census, wh.device_days, wh.lookups, wh.raw["care_site"])


def survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """Responses, top-box rate, mean score and score counts per instrument and domain."""
    return M.survey_scores(Warehouse(spark, root).survey)


# ---------------------------------------------------------------- receivables and revenue periods


def ar_aging(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Receivables per aging bucket and facility at the last month end of the period."""
    return M.ar_aging(Warehouse(spark, root, period).ar, period.last_month_end)


def days_in_ar(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balance over average daily net revenue of the trailing 90 days."""
    wh = Warehouse(spark, root)
    return M.days_in_ar(wh.ar, wh.revenue, 90)


def period_to_date_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Month-, quarter-, year- and fiscal-year-to-date net revenue per facility and day."""
    rev = Warehouse(spark, root).revenue
    return P.period_to_date(rev, "facility_id", "revenue_date", "net_patient_revenue", 7)


def prior_period_growth(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Monthly revenue against the prior month and the same month last year."""
    rev = Warehouse(spark, root).revenue
    monthly = rev.groupBy("facility_id", month_str("revenue_date").alias("month")).agg(
        F.sum("net_patient_revenue").cast("decimal(28,2)").alias("revenue"))
    spine = P.month_spine(rev.select("facility_id").distinct(), period.first_month, period.last_month)
    dense = spine.join(monthly, ["facility_id", "month"], "left")
    return P.prior_period(dense, "facility_id", "revenue").withColumn(
        "prior_month", F.col("prior_month").cast("decimal(28,2)")).withColumn(
        "prior_year", F.col("prior_year").cast("decimal(28,2)"))


def period_end_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing receivables per facility and quarter: the quarter's last snapshot, summed over payers."""
    return P.period_end_value(Warehouse(spark, root).ar, "facility_id", "snapshot_date", "ar_balance")


# ---------------------------------------------------------------- patients


def patient_volume(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct patients by sex and ten-year age band at the visit."""
    wh = Warehouse(spark, root)
    return M.patient_volume(M.visit_rows(wh.enc, wh.ed_visits, wh.appts), wh.patients)


def patient_volume_approx(spark: SparkSession, root: str) -> DataFrame:
    """Visits and approximate distinct patients per facility and month (HyperLogLog++)."""
    wh = Warehouse(spark, root)
    return M.patient_volume_approx(M.visit_rows(wh.enc, wh.ed_visits, wh.appts), 0.01)


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One timeline of stays, emergency visits, bookings and infections per patient."""
    wh = Warehouse(spark, root)
    return J.patient_timeline(wh.enc, wh.ed_visits, wh.appts, wh.infections)


def setting_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Patients seen in 2025 as inpatients, in the emergency department, or both."""
    wh = Warehouse(spark, root)
    inp = wh.enc.filter(F.year("admit_dt") == 2025)
    ed = wh.ed_visits.filter(F.year("arrival_dt") == 2025)
    return J.setting_overlap(inp, ed, "inpatient", "ed").select("patient_id", "in_inpatient", "in_ed", "setting")


def patient_cohort(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Stays of female patients aged 65 to 79 at the end of the period living in ZIP 85000 to 85999."""
    wh = Warehouse(spark, root)
    cohort = J.patient_cohort(wh.patients, period.as_of, "F", 65, 79, 85000, 85999).select("patient_id", "age")
    return wh.enc.join(cohort, "patient_id", "inner").select("encounter_id", "patient_id", "age")


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable integer keys for patients: those known before 2025 first, then the rest after them."""
    wh = Warehouse(spark, root)
    first_seen = wh.raw["patient"].groupBy(F.rtrim("patient_id").alias("patient_id")).agg(
        F.min("updated_at").alias("first_seen"))
    members = wh.patients.select("patient_id")
    earlier = members.join(first_seen.filter(F.col("first_seen") < F.lit("2025-01-01").cast("timestamp_ntz")),
                           "patient_id", "left_semi")
    existing = J.number_in_order(earlier, "patient_id", name="patient_key")
    return J.assign_surrogate_keys(members, existing)


# ---------------------------------------------------------------- slices and joins


def slice_period(spark: SparkSession, root: str) -> DataFrame:
    """Current stays discharged in the third quarter of 2025."""
    enc = Warehouse(spark, root).enc
    return J.slice_period(enc, "discharge_date", "2025-07-01", "2025-09-30").select(
        "encounter_id", "facility_id", "discharge_date")


def slice_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Completed visits at facility F01's clinics with family medicine providers."""
    wh = Warehouse(spark, root)
    return J.slice_attributes(wh.appts, wh.raw["care_site"], wh.raw["provider"], "F01", "Family Medicine").select(
        "appt_id", "clinic_id", "provider_id", "appt_date")


def star_join_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Stays with facility, payer and provider attributes (required) and service line and DRG (optional)."""
    wh = Warehouse(spark, root)
    return J.star_join_encounters(wh.enc, wh.raw["care_site"], wh.lookups, wh.raw["provider"]).select(
        "encounter_id", "facility_name", "payer", "specialty", "service_line", "drg_name")


def snowflake_tna_facility(spark: SparkSession, root: str) -> DataFrame:
    """Access snapshot rows with the facility reached through their clinic."""
    wh = Warehouse(spark, root)
    return J.snowflake_facility(wh.tna, wh.raw["care_site"], "clinic_id").select(
        "snapshot_date", "clinic_id", "appt_type_id", "facility_id", "facility_name", "tna_days")


def calendar_roles(spark: SparkSession, root: str) -> DataFrame:
    """Stays with calendar attributes of their admit date and of their discharge date."""
    wh = Warehouse(spark, root)
    return J.calendar_roles(wh.enc, wh.calendar, {"admit": "admit_date", "discharge": "discharge_date"}).select(
        "encounter_id", "admit_year", "admit_month_name", "admit_is_weekend", "discharge_year",
        "discharge_month_name", "discharge_is_weekend")


def survey_context(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses with patient, provider and payer of the linked stay, else the linked booking."""
    wh = Warehouse(spark, root)
    return J.survey_context(wh.responses, wh.enc, wh.appts)


def drill_across_facility_day(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, ED arrivals, completed visits and infections per facility and day."""
    wh = Warehouse(spark, root)
    by = ["facility_id", "activity_date"]
    measures = {
        "admissions": wh.enc.groupBy("facility_id", F.col("admit_date").alias("activity_date")).agg(
            F.count("*").alias("admissions")),
        "ed_arrivals": wh.ed_visits.groupBy("facility_id", F.col("arrival_date").alias("activity_date")).agg(
            F.count("*").alias("ed_arrivals")),
        "completed_visits": wh.appts.filter(F.col("status") == "Completed").groupBy(
            "facility_id", F.col("appt_date").alias("activity_date")).agg(F.count("*").alias("completed_visits")),
        "infections": wh.infections.groupBy("facility_id", F.col("event_date").alias("activity_date")).agg(
            F.count("*").alias("infections")),
    }
    return J.drill_across(measures, by)


def snapshot_as_of(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Each completed booking with the access snapshot of its clinic and type in force on its date."""
    wh = Warehouse(spark, root, period)
    probes = wh.appts.filter(F.col("status") == "Completed").select("appt_id", "clinic_id", "appt_type_id",
                                                                     "appt_date")
    out = J.snapshot_as_of(probes, "appt_date", wh.tna, ["clinic_id", "appt_type_id"], ["tna_days"],
                           period.first_monday, period.last_monday)
    return out.select("appt_id", "appt_date", "snapshot_date", "tna_days")


def attribute_infections(spark: SparkSession, root: str) -> DataFrame:
    """Each infection event with the stay that contains it (latest admission wins), or null."""
    wh = Warehouse(spark, root)
    return J.attribute_infections(wh.raw["infection_event"].dropDuplicates(["infection_event_id"]), wh.enc)


def expected_los_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected stay per current stay from DRG, age band and sex, fitted on stays discharged before
    2025-07-01 (later discharges are held out to measure the error)."""
    wh = Warehouse(spark, root)
    return los_model.expected_los(wh.enc, wh.patients, "2025-07-01")


def expected_los_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out mean absolute error of the stay-length model next to that of the training mean."""
    wh = Warehouse(spark, root)
    return los_model.held_out_error(los_model.expected_los(wh.enc, wh.patients, "2025-07-01"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


READMISSION_RATE_SQL = with_ctes(CURRENT_STAYS, READMISSION_FLAGS) + """
SELECT facility_id, count(*) AS index_stays, count(*) FILTER (WHERE readmitted) AS readmissions,
       CAST(count(*) FILTER (WHERE readmitted) AS DOUBLE) / nullif(count(*), 0) AS readmission_rate
FROM flags WHERE discharge_date + INTERVAL 30 DAY <= DATE '2025-12-31' GROUP BY facility_id
"""

FLAG_READMISSIONS_SQL = with_ctes(CURRENT_STAYS, READMISSION_FLAGS) + """
SELECT encounter_id, patient_id, discharge_date, readmitted FROM flags
"""


def _sub(sql: str) -> str:
    """A reference query used as a derived table."""
    return "(" + sql.strip() + "\n)"


LOS = "greatest(date_diff('day', admit_date, discharge_date), 1)"

LENGTH_OF_STAY_SQL = with_ctes(CURRENT_STAYS) + f"""
SELECT facility_id, strftime(discharge_date, '%Y-%m') AS discharge_month, count(*) AS stays, avg({LOS}) AS avg_los,
       sum({LOS}) FILTER (WHERE expected_los_days IS NOT NULL) AS observed_days,
       CAST(sum(expected_los_days) AS DECIMAL(20,2)) AS expected_days,
       CAST(sum({LOS}) FILTER (WHERE expected_los_days IS NOT NULL) AS DOUBLE)
         / nullif(CAST(sum(expected_los_days) AS DOUBLE), 0) AS oe_ratio
FROM disch GROUP BY ALL
"""

CASE_MIX_INDEX_SQL = with_ctes(CURRENT_STAYS, LOOKUPS) + """,
w AS (SELECT d.*, coalesce(d.drg_weight, l.weight) AS wgt FROM disch d
      LEFT JOIN (SELECT TRY_CAST(code AS INTEGER) AS c, weight FROM lk WHERE list_name = 'drg') l ON l.c = d.drg_code)
SELECT facility_id, strftime(discharge_date, '%Y-%m') AS discharge_month, count(*) AS weighted_stays,
       CAST(sum(wgt) AS DECIMAL(20,3)) AS weight_sum, CAST(sum(wgt) AS DOUBLE) / count(*) AS cmi
FROM w WHERE wgt IS NOT NULL GROUP BY ALL
"""

ENCOUNTER_FINANCIALS_SQL = with_ctes(CURRENT_STAYS) + """
SELECT facility_id, payer_id, count(*) AS cases, sum(total_charges) AS total_charges,
       sum(total_payments) AS total_payments, sum(total_adjustments) AS total_adjustments, sum(net_rev) AS net_revenue,
       CAST(sum(net_rev) AS DOUBLE) / nullif(count(net_rev), 0) AS revenue_per_case,
       CAST(sum(total_payments) AS DOUBLE) / nullif(CAST(sum(net_rev) AS DOUBLE), 0) AS payment_ratio
FROM disch GROUP BY ALL
"""

PAYER_MIX_SQL = with_ctes(CURRENT_STAYS) + """,
pp AS (SELECT facility_id, payer_id, count(*) AS stays, sum(net_rev) AS net_revenue FROM disch GROUP BY ALL)
SELECT facility_id, payer_id, stays, net_revenue,
       CAST(stays AS DOUBLE) / nullif(sum(stays) OVER (PARTITION BY facility_id), 0) AS stay_share,
       CAST(net_revenue AS DOUBLE) / nullif(CAST(sum(net_revenue) OVER (PARTITION BY facility_id) AS DOUBLE), 0)
         AS revenue_share
FROM pp
"""

TOP_DRGS_SQL = with_ctes(CURRENT_STAYS) + """,
c AS (SELECT facility_id, drg_code, count(*) AS stays FROM disch WHERE drg_code IS NOT NULL GROUP BY ALL
      HAVING count(*) >= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY stays DESC, drg_code) AS rk FROM c)
SELECT facility_id, CAST(rk AS INTEGER) AS rank, drg_code, stays FROM r WHERE rk <= 5
"""

HIERARCHY_TOTALS_SQL = f"""
WITH rev AS {_sub(FACT_REVENUE_DAILY_SQL)},
r AS (SELECT facility_id, year(revenue_date) AS y, quarter(revenue_date) AS q, month(revenue_date) AS m,
             net_patient_revenue AS v FROM rev)
SELECT 0 AS level, facility_id, y AS year, q AS quarter, m AS month, sum(v) AS net_revenue FROM r GROUP BY 2, 3, 4, 5
UNION ALL SELECT 1, facility_id, y, q, NULL, sum(v) FROM r GROUP BY 2, 3, 4
UNION ALL SELECT 2, facility_id, y, NULL, NULL, sum(v) FROM r GROUP BY 2, 3
UNION ALL SELECT 3, facility_id, NULL, NULL, NULL, sum(v) FROM r GROUP BY 2
UNION ALL SELECT 4, NULL, NULL, NULL, NULL, sum(v) FROM r
"""

MINUTES = "CAST(date_diff('microsecond', arrival_dt, departure_dt) AS DOUBLE) / 60000000.0"

ED_THROUGHPUT_SQL = with_ctes(DISTINCT_VISITS) + f""",
v AS (SELECT facility_id, acuity AS esi_acuity,
             CASE WHEN departure_dt IS NOT NULL AND departure_dt >= arrival_dt THEN {MINUTES} END AS m
      FROM visits WHERE acuity IS NOT NULL)
SELECT facility_id, esi_acuity, count(*) AS visits, count(m) AS closed_visits, avg(m) AS mean_minutes,
       quantile_cont(m, 0.5) AS median_minutes, quantile_cont(m, 0.9) AS p90_minutes
FROM v GROUP BY ALL
"""

ED_DISPOSITION_SQL = with_ctes(DISTINCT_VISITS) + """
SELECT facility_id, strftime(arrival_dt, '%Y-%m') AS arrival_month, count(*) AS visits,
       CAST(count(*) FILTER (WHERE disposition = 'Admitted') AS DOUBLE) / count(*) AS admitted_share,
       CAST(count(*) FILTER (WHERE disposition = 'Discharged') AS DOUBLE) / count(*) AS discharged_share,
       CAST(count(*) FILTER (WHERE disposition = 'Transferred') AS DOUBLE) / count(*) AS transferred_share,
       CAST(count(*) FILTER (WHERE disposition = 'LWBS') AS DOUBLE) / count(*) AS lwbs_share
FROM visits GROUP BY ALL
"""

ROLLING_ED_ARRIVALS_SQL = with_ctes(DISTINCT_VISITS) + """,
f AS (SELECT DISTINCT facility_id FROM visits),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
a AS (SELECT facility_id, arrival_date AS day, count(*) AS n FROM visits GROUP BY ALL)
SELECT f.facility_id, d.day, coalesce(max(a.n) FILTER (WHERE a.day = d.day), 0) AS arrivals,
       coalesce(sum(a.n), 0) AS arrivals_7d, coalesce(sum(a.n), 0) / 7.0 AS mean_7d
FROM f CROSS JOIN days d
LEFT JOIN a ON a.facility_id = f.facility_id AND a.day BETWEEN d.day - 6 AND d.day AND a.day >= DATE '2024-01-01'
GROUP BY ALL
"""

APPOINTMENT_OUTCOMES_SQL = with_ctes(CURRENT_BOOKINGS) + """
SELECT clinic_id, strftime(appt_dt, '%Y-%m') AS appt_month, count(*) AS bookings,
       CAST(count(*) FILTER (WHERE status = 'Completed') AS DOUBLE) / count(*) AS completed_share,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE) / count(*) AS cancelled_share,
       CAST(count(*) FILTER (WHERE status = 'Cancelled' AND cancel_dt >= appt_dt - INTERVAL 24 HOUR) AS DOUBLE)
         / count(*) AS late_cancel_share,
       CAST(count(*) FILTER (WHERE status = 'NoShow') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status IS DISTINCT FROM 'Cancelled'), 0) AS no_show_rate
FROM cur_appt GROUP BY ALL
"""

APPOINTMENT_WAITS_SQL = with_ctes(CURRENT_BOOKINGS) + """
SELECT clinic_id, appt_type_id, count(*) AS visits, avg(w) AS mean_wait_days, quantile_cont(w, 0.5) AS median_wait_days,
       avg(check_in_delay_min) AS mean_delay_min
FROM (SELECT *, date_diff('day', CAST(scheduled_dt AS DATE), CAST(appt_dt AS DATE)) AS w FROM cur_appt
      WHERE status = 'Completed')
GROUP BY ALL
"""

PROVIDER_WORKLOAD_SQL = with_ctes(CURRENT_BOOKINGS) + """
SELECT a.provider_id, p.specialty, count(*) AS completed_visits, sum(planned_duration_min) AS planned_minutes,
       count(DISTINCT a.patient_id) AS distinct_patients
FROM cur_appt a
LEFT JOIN (SELECT rtrim(provider_id) AS provider_id, rtrim(specialty) AS specialty FROM provider) p
  ON p.provider_id = a.provider_id
WHERE status = 'Completed' GROUP BY ALL
"""

ACCESS_SUMMARY_SQL = f"""
SELECT clinic_id, count(*) AS snapshots, avg(tna_days) AS mean_tna_days, quantile_cont(tna_days, 0.5) AS median_tna_days,
       max(tna_days) AS max_tna_days,
       CAST(count(*) FILTER (WHERE tna_days <= 14) AS DOUBLE) / count(*) AS within_target_share
FROM {_sub(FACT_TNA_SNAPSHOT_SQL)} t WHERE year(snapshot_date) = 2025 GROUP BY ALL
"""

BED_OCCUPANCY_SQL = f"""
SELECT unit_id, strftime(census_date, '%Y-%m') AS census_month, count(*) AS days,
       sum(occupied_beds) AS occupied_bed_days, sum(staffed_beds) AS staffed_bed_days,
       CAST(sum(occupied_beds) AS DOUBLE) / nullif(sum(staffed_beds), 0) AS occupancy,
       CAST(sum(occupied_beds) AS DOUBLE) / count(*) AS average_daily_census,
       count(*) FILTER (WHERE occupied_beds > staffed_beds) AS days_over_capacity
FROM {_sub(FACT_CENSUS_DAILY_SQL)} c GROUP BY ALL
"""

DEVICE_UTILIZATION_SQL = f"""
WITH p AS (SELECT unit_id, strftime(census_date, '%Y-%m') AS month, sum(patient_days) AS patient_days
           FROM {_sub(FACT_CENSUS_DAILY_SQL)} c GROUP BY ALL),
d AS (SELECT unit_id, strftime(device_date, '%Y-%m') AS month, device_type, sum(device_days) AS device_days
      FROM {_sub(FACT_DEVICE_DAYS_SQL)} x GROUP BY ALL),
t AS (SELECT unnest(['Central Line', 'Urinary Catheter', 'Ventilator']) AS device_type)
SELECT p.unit_id, p.month, t.device_type, coalesce(d.device_days, 0) AS device_days, p.patient_days,
       CAST(coalesce(d.device_days, 0) AS DOUBLE) / nullif(p.patient_days, 0) AS utilization
FROM p CROSS JOIN t LEFT JOIN d ON d.unit_id = p.unit_id AND d.month = p.month AND d.device_type = t.device_type
"""

INFECTION_RATE_SQL = with_ctes(LOOKUPS) + f""",
fac AS (SELECT rtrim(site_id) AS facility_id FROM care_site WHERE rtrim(site_level) = 'facility'),
types AS (SELECT code AS infection_type_id,
                 CASE label WHEN 'CLABSI' THEN 'Central Line' WHEN 'CAUTI' THEN 'Urinary Catheter'
                            WHEN 'VAE' THEN 'Ventilator' END AS device_type
          FROM lk WHERE list_name = 'infection_type'),
ev AS (SELECT facility_id, infection_type_id, count(*) AS n
       FROM (SELECT DISTINCT * FROM infection_event) GROUP BY ALL),
pd AS (SELECT facility_id, sum(patient_days) AS v FROM {_sub(FACT_CENSUS_DAILY_SQL)} c GROUP BY ALL),
dd AS (SELECT facility_id, device_type, sum(device_days) AS v FROM {_sub(FACT_DEVICE_DAYS_SQL)} x GROUP BY ALL),
g AS (SELECT fac.facility_id, types.infection_type_id, types.device_type, coalesce(ev.n, 0) AS infections,
             CASE WHEN types.device_type IS NULL THEN pd.v ELSE dd.v END AS exposure_days,
             CASE WHEN types.device_type IS NULL THEN 10000 ELSE 1000 END AS per_unit
      FROM fac CROSS JOIN types
      LEFT JOIN ev ON ev.facility_id = fac.facility_id AND ev.infection_type_id = types.infection_type_id
      LEFT JOIN pd ON pd.facility_id = fac.facility_id
      LEFT JOIN dd ON dd.facility_id = fac.facility_id AND dd.device_type = types.device_type)
SELECT facility_id, infection_type_id, infections, exposure_days, per_unit,
       CAST(infections * per_unit AS DOUBLE) / nullif(exposure_days, 0) AS rate
FROM g
"""

SURVEY_SCORES_SQL = f"""
SELECT instrument, survey_domain_id, count(*) AS responses,
       CAST(count(*) FILTER (WHERE score = 5) AS DOUBLE) / count(*) AS top_box_rate, avg(score) AS mean_score,
       count(*) FILTER (WHERE score = 1) AS n1, count(*) FILTER (WHERE score = 2) AS n2,
       count(*) FILTER (WHERE score = 3) AS n3, count(*) FILTER (WHERE score = 4) AS n4,
       count(*) FILTER (WHERE score = 5) AS n5
FROM {_sub(FACT_SURVEY_RESPONSE_SQL)} s WHERE score BETWEEN 1 AND 5 GROUP BY ALL
"""

AR_AGING_SQL = f"""
WITH f AS (SELECT facility_id, sum(ar_balance) AS bal, sum(ar_0_30) AS b1, sum(ar_31_60) AS b2, sum(ar_61_90) AS b3,
                  sum(ar_91_120) AS b4, sum(ar_120_plus) AS b5
           FROM {_sub(FACT_AR_SNAPSHOT_SQL)} a WHERE snapshot_date = DATE '2025-12-31' GROUP BY ALL),
l AS (SELECT facility_id, bal, b4 + b5 AS over90, '0-30' AS bucket, b1 AS amount FROM f
      UNION ALL SELECT facility_id, bal, b4 + b5, '31-60', b2 FROM f
      UNION ALL SELECT facility_id, bal, b4 + b5, '61-90', b3 FROM f
      UNION ALL SELECT facility_id, bal, b4 + b5, '91-120', b4 FROM f
      UNION ALL SELECT facility_id, bal, b4 + b5, '120+', b5 FROM f)
SELECT facility_id, bucket, amount, CAST(amount AS DOUBLE) / nullif(CAST(bal AS DOUBLE), 0) AS share,
       CAST(over90 AS DOUBLE) / nullif(CAST(bal AS DOUBLE), 0) AS over_90_share
FROM l
"""

DAYS_IN_AR_SQL = f"""
WITH b AS (SELECT snapshot_date, facility_id, sum(ar_balance) AS balance
           FROM {_sub(FACT_AR_SNAPSHOT_SQL)} a GROUP BY ALL),
r AS {_sub(FACT_REVENUE_DAILY_SQL)},
x AS (SELECT b.snapshot_date, b.facility_id, b.balance, sum(r.net_patient_revenue) AS revenue_90
      FROM b LEFT JOIN r ON r.facility_id = b.facility_id
        AND r.revenue_date BETWEEN b.snapshot_date - 89 AND b.snapshot_date
      GROUP BY ALL)
SELECT snapshot_date, facility_id, balance, revenue_90,
       CAST(balance AS DOUBLE) / nullif(CAST(revenue_90 AS DOUBLE) / 90.0, 0) AS days_in_ar
FROM x
"""

PERIOD_TO_DATE_REVENUE_SQL = f"""
WITH r AS {_sub(FACT_REVENUE_DAILY_SQL)},
k AS (SELECT *, make_date(year(revenue_date), 1, 1) AS ys,
             make_date(year(revenue_date) - CASE WHEN month(revenue_date) >= 7 THEN 0 ELSE 1 END, 7, 1) AS fs,
             make_date(year(revenue_date), month(revenue_date), 1) AS ms,
             make_date(year(revenue_date), 3 * (quarter(revenue_date) - 1) + 1, 1) AS qs
      FROM r)
SELECT k.facility_id, k.revenue_date, k.net_patient_revenue,
       sum(x.net_patient_revenue) FILTER (WHERE x.revenue_date >= k.ms) AS mtd,
       sum(x.net_patient_revenue) FILTER (WHERE x.revenue_date >= k.qs) AS qtd,
       sum(x.net_patient_revenue) FILTER (WHERE x.revenue_date >= k.ys) AS ytd,
       sum(x.net_patient_revenue) FILTER (WHERE x.revenue_date >= k.fs) AS fiscal_ytd
FROM k JOIN r x ON x.facility_id = k.facility_id AND x.revenue_date <= k.revenue_date
  AND x.revenue_date >= least(k.ys, k.fs)
GROUP BY ALL
"""

PRIOR_PERIOD_GROWTH_SQL = f"""
WITH r AS {_sub(FACT_REVENUE_DAILY_SQL)},
m AS (SELECT facility_id, strftime(revenue_date, '%Y-%m') AS month, sum(net_patient_revenue) AS revenue
      FROM r GROUP BY ALL),
f AS (SELECT DISTINCT facility_id FROM r),
months AS (SELECT strftime(CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
                                AS DATE), '%Y-%m') AS month),
g AS (SELECT f.facility_id, months.month, m.revenue FROM f CROSS JOIN months LEFT JOIN m USING (facility_id, month))
SELECT g.facility_id, g.month, g.revenue, p.revenue AS prior_month, y.revenue AS prior_year,
       g.revenue - p.revenue AS mom_change, g.revenue - y.revenue AS yoy_change,
       CAST(g.revenue - p.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS mom_growth,
       CAST(g.revenue - y.revenue AS DOUBLE) / nullif(CAST(y.revenue AS DOUBLE), 0) AS yoy_growth
FROM g
LEFT JOIN g p ON p.facility_id = g.facility_id
  AND p.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
LEFT JOIN g y ON y.facility_id = g.facility_id
  AND y.month = strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')
"""

PERIOD_END_BALANCE_SQL = f"""
WITH b AS (SELECT facility_id, snapshot_date, sum(ar_balance) AS v FROM {_sub(FACT_AR_SNAPSHOT_SQL)} a GROUP BY ALL),
q AS (SELECT facility_id, year(snapshot_date) AS y, quarter(snapshot_date) AS q, max(snapshot_date) AS d
      FROM b GROUP BY ALL)
SELECT q.facility_id, q.y AS year, q.q AS quarter, q.d AS closing_date, b.v AS closing_balance
FROM q JOIN b ON b.facility_id = q.facility_id AND b.snapshot_date = q.d
"""

AGE = ("(year({d}) - year({b}) - CASE WHEN strftime({d}, '%m%d') < strftime({b}, '%m%d') THEN 1 ELSE 0 END)")

PATIENT_VOLUME_SQL = with_ctes(CURRENT_STAYS, DISTINCT_VISITS, CURRENT_BOOKINGS, ACCEPTED_PATIENTS) + f""",
v AS (SELECT patient_id, admit_date AS d FROM cur_enc
      UNION ALL SELECT patient_id, arrival_date FROM visits
      UNION ALL SELECT patient_id, appt_date FROM cur_appt WHERE status = 'Completed'),
a AS (SELECT v.patient_id, p.sex, {AGE.format(d="v.d", b="p.birth_date")} AS age
      FROM v JOIN acc_pat p USING (patient_id))
SELECT sex, CASE WHEN age < 0 THEN 'invalid' WHEN age >= 90 THEN '90+'
                 ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       count(*) AS visits, count(DISTINCT patient_id) AS distinct_patients
FROM a GROUP BY ALL
"""

PATIENT_TIMELINE_SQL = with_ctes(CURRENT_STAYS, DISTINCT_VISITS, CURRENT_BOOKINGS) + """
SELECT patient_id, 'stay' AS event_type, encounter_id AS event_id, admit_dt AS event_dt, facility_id FROM cur_enc
UNION ALL SELECT patient_id, 'ed', ed_encounter_id, arrival_dt, facility_id FROM visits
UNION ALL SELECT patient_id, 'appointment', appt_id, appt_dt, facility_id FROM cur_appt
UNION ALL SELECT rtrim(patient_id), 'infection', infection_event_id, event_dt, facility_id
          FROM (SELECT DISTINCT * FROM infection_event)
"""

SETTING_OVERLAP_SQL = with_ctes(CURRENT_STAYS, DISTINCT_VISITS) + """,
i AS (SELECT DISTINCT patient_id FROM cur_enc WHERE year(admit_dt) = 2025),
e AS (SELECT DISTINCT patient_id FROM visits WHERE year(arrival_dt) = 2025)
SELECT coalesce(i.patient_id, e.patient_id) AS patient_id, i.patient_id IS NOT NULL AS in_inpatient,
       e.patient_id IS NOT NULL AS in_ed,
       CASE WHEN i.patient_id IS NOT NULL AND e.patient_id IS NOT NULL THEN 'both'
            WHEN i.patient_id IS NOT NULL THEN 'inpatient_only' ELSE 'ed_only' END AS setting
FROM i FULL OUTER JOIN e ON i.patient_id = e.patient_id
"""

PATIENT_COHORT_SQL = with_ctes(CURRENT_STAYS, ACCEPTED_PATIENTS) + f""",
c AS (SELECT patient_id, {AGE.format(d="DATE '2025-12-31'", b="birth_date")} AS age FROM acc_pat
      WHERE sex = 'F' AND zip BETWEEN 85000 AND 85999)
SELECT e.encounter_id, e.patient_id, CAST(c.age AS INTEGER) AS age
FROM cur_enc e JOIN c USING (patient_id) WHERE c.age BETWEEN 65 AND 79
"""

ASSIGN_SURROGATE_KEYS_SQL = with_ctes(ACCEPTED_PATIENTS) + """,
fs AS (SELECT rtrim(patient_id) AS patient_id, min(updated_at) AS first_seen FROM patient GROUP BY 1),
old AS (SELECT a.patient_id FROM acc_pat a JOIN fs USING (patient_id) WHERE fs.first_seen < TIMESTAMP '2025-01-01'),
old_k AS (SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS k FROM old),
new_k AS (SELECT patient_id, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY patient_id) AS k
          FROM acc_pat WHERE patient_id NOT IN (SELECT patient_id FROM old))
SELECT patient_id, k AS patient_key FROM old_k UNION ALL SELECT patient_id, k FROM new_k
"""

SLICE_PERIOD_SQL = with_ctes(CURRENT_STAYS) + """
SELECT encounter_id, facility_id, discharge_date FROM cur_enc
WHERE discharge_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
"""

SLICE_ATTRIBUTES_SQL = with_ctes(CURRENT_BOOKINGS) + """
SELECT appt_id, clinic_id, provider_id, appt_date FROM cur_appt
WHERE status = 'Completed'
  AND clinic_id IN (SELECT rtrim(site_id) FROM care_site WHERE rtrim(site_level) = 'clinic'
                    AND rtrim(facility_id) = 'F01')
  AND provider_id IN (SELECT rtrim(provider_id) FROM provider WHERE specialty = 'Family Medicine')
"""

STAR_JOIN_ENCOUNTERS_SQL = with_ctes(CURRENT_STAYS, LOOKUPS) + """
SELECT e.encounter_id, rtrim(f.site_name) AS facility_name, py.label AS payer, p.specialty,
       sl.label AS service_line, dg.label AS drg_name
FROM cur_enc e
JOIN care_site f ON rtrim(f.site_id) = e.facility_id AND rtrim(f.site_level) = 'facility'
JOIN lk py ON py.list_name = 'payer' AND py.code = e.payer_id
JOIN provider p ON rtrim(p.provider_id) = e.provider_id
LEFT JOIN lk sl ON sl.list_name = 'service_line' AND sl.code = e.service_line_id
LEFT JOIN lk dg ON dg.list_name = 'drg' AND TRY_CAST(dg.code AS INTEGER) = e.drg_code
"""

SNOWFLAKE_TNA_FACILITY_SQL = f"""
SELECT t.snapshot_date, t.clinic_id, t.appt_type_id, rtrim(f.site_id) AS facility_id,
       rtrim(f.site_name) AS facility_name, t.tna_days
FROM {_sub(FACT_TNA_SNAPSHOT_SQL)} t
LEFT JOIN care_site c ON rtrim(c.site_id) = t.clinic_id AND rtrim(c.site_level) IN ('clinic', 'unit')
LEFT JOIN care_site f ON rtrim(f.site_id) = rtrim(c.facility_id) AND rtrim(f.site_level) = 'facility'
"""

CALENDAR_ROLES_SQL = with_ctes(CURRENT_STAYS) + f""",
cal AS {_sub(DIM_DATE_SQL)}
SELECT e.encounter_id, a.year AS admit_year, a.month_name AS admit_month_name, a.is_weekend AS admit_is_weekend,
       d.year AS discharge_year, d.month_name AS discharge_month_name, d.is_weekend AS discharge_is_weekend
FROM cur_enc e LEFT JOIN cal a ON a.date = e.admit_date LEFT JOIN cal d ON d.date = e.discharge_date
"""

SURVEY_CONTEXT_SQL = with_ctes(CURRENT_STAYS, CURRENT_BOOKINGS) + """,
r AS (SELECT DISTINCT ON (response_id) * FROM survey_response)
SELECT r.response_id,
       CASE WHEN e.encounter_id IS NOT NULL THEN e.patient_id ELSE a.patient_id END AS patient_id,
       CASE WHEN e.encounter_id IS NOT NULL THEN e.provider_id ELSE rtrim(a.provider_id) END AS provider_id,
       CASE WHEN e.encounter_id IS NOT NULL THEN e.payer_id ELSE rtrim(a.payer_id) END AS payer_id
FROM r LEFT JOIN cur_enc e ON e.encounter_id = rtrim(r.linked_encounter_id)
LEFT JOIN cur_appt a ON a.appt_id = rtrim(r.linked_appt_id)
"""

DRILL_ACROSS_FACILITY_DAY_SQL = with_ctes(CURRENT_STAYS, DISTINCT_VISITS, CURRENT_BOOKINGS) + """,
ad AS (SELECT facility_id, admit_date AS d, count(*) AS n FROM cur_enc GROUP BY ALL),
ea AS (SELECT facility_id, arrival_date AS d, count(*) AS n FROM visits GROUP BY ALL),
cv AS (SELECT facility_id, appt_date AS d, count(*) AS n FROM cur_appt WHERE status = 'Completed' GROUP BY ALL),
inf AS (SELECT facility_id, CAST(event_dt AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT * FROM infection_event)
        GROUP BY ALL),
k AS (SELECT facility_id, d FROM ad UNION SELECT facility_id, d FROM ea UNION SELECT facility_id, d FROM cv
      UNION SELECT facility_id, d FROM inf)
SELECT k.facility_id, k.d AS activity_date, coalesce(ad.n, 0) AS admissions, coalesce(ea.n, 0) AS ed_arrivals,
       coalesce(cv.n, 0) AS completed_visits, coalesce(inf.n, 0) AS infections
FROM k LEFT JOIN ad USING (facility_id, d) LEFT JOIN ea USING (facility_id, d) LEFT JOIN cv USING (facility_id, d)
LEFT JOIN inf USING (facility_id, d)
"""

SNAPSHOT_AS_OF_SQL = with_ctes(CURRENT_BOOKINGS) + f""",
t AS {_sub(FACT_TNA_SNAPSHOT_SQL)},
p AS (SELECT appt_id, clinic_id, appt_type_id, appt_date FROM cur_appt WHERE status = 'Completed')
SELECT p.appt_id, p.appt_date, t.snapshot_date, t.tna_days
FROM p ASOF LEFT JOIN t ON p.clinic_id = t.clinic_id AND p.appt_type_id = t.appt_type_id
  AND p.appt_date >= t.snapshot_date
"""

ATTRIBUTE_INFECTIONS_SQL = with_ctes(CURRENT_STAYS) + """,
ev AS (SELECT DISTINCT * FROM infection_event),
m AS (SELECT ev.infection_event_id, e.encounter_id,
             row_number() OVER (PARTITION BY ev.infection_event_id ORDER BY e.admit_dt DESC, e.encounter_id DESC) AS rn
      FROM ev JOIN cur_enc e ON e.patient_id = rtrim(ev.patient_id) AND e.facility_id = rtrim(ev.facility_id)
        AND e.admit_dt <= ev.event_dt AND (e.discharge_dt IS NULL OR ev.event_dt < e.discharge_dt))
SELECT ev.infection_event_id, m.encounter_id FROM ev LEFT JOIN m ON m.infection_event_id = ev.infection_event_id
  AND m.rn = 1
"""
