"""Data-quality, quarantine and de-identification jobs over the raw extracts under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import rtrim, trimmed_int
from wardstar.operators import quality as Q
from wardstar.operators.current import current_patients
from wardstar.operators.histories import linked_histories
from wardstar.plans.sql_common import (
    ACCEPTED_PATIENTS, CURRENT_BOOKINGS, CURRENT_STAYS, LOCATIONS, LOOKUPS, with_ctes)
from wardstar.plans.warehouse import Period, Warehouse
from wardstar.session import fresh_dir
from wardstar.sources.extracts import flag_malformed_acuity
from wardstar.sources.writers import read_table, write_plain


def check_types(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Acuity, ZIP and DRG code values held as text that do not fit their declared types."""
    raw = (wh or Warehouse(spark, root)).raw
    return Q.check_types(raw["ed_visit"], raw["patient"], raw["code_list"]).select(
        "table_name", "rule", "row_key", "column_name")


def check_lengths(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Text values over their declared character limits after right-trimming."""
    raw = (wh or Warehouse(spark, root)).raw
    tables = ["care_site", "provider", "patient", "encounter", "ed_visit", "appointment", "survey_response",
              "code_list"]
    return Q.check_lengths({t: raw[t] for t in tables}).select("table_name", "rule", "row_key", "column_name")


def check_not_null(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Nulls in required columns, over current versions of each record."""
    raw = (wh or Warehouse(spark, root)).raw
    return Q.check_not_null(raw["care_site"], current_patients(raw["patient"]), raw["ed_visit"],
                            raw["survey_response"])


def check_primary_keys(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Key values with more than one distinct row in tables whose key allows one."""
    raw = (wh or Warehouse(spark, root)).raw
    codes = raw["code_list"].select("list_name", "code", rtrim("label").alias("label"), "weight")
    keyed = {
        "code_list": (codes, F.concat_ws(":", "list_name", "code")),
        "ar_ledger": (raw["ar_ledger"], F.col("posting_id")),
        "appt_slot": (raw["appt_slot"], F.col("slot_id")),
        "survey_response": (raw["survey_response"], F.col("response_id")),
        "ed_visit": (raw["ed_visit"], F.col("ed_encounter_id")),
        "care_site": (raw["care_site"], F.col("site_id")),
        "provider": (raw["provider"], F.col("provider_id")),
        "infection_event": (raw["infection_event"], F.col("infection_event_id")),
    }
    return Q.check_primary_keys(keyed)


def check_unique_natural(spark: SparkSession, root: str) -> DataFrame:
    """Provider NPI numbers shared by more than one provider."""
    return Q.check_unique_natural(Warehouse(spark, root).raw["provider"]).select(
        "npi", "provider_count", "provider_ids")


def check_foreign_keys(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Orphan references across the raw extracts (null references pass)."""
    wh = wh or Warehouse(spark, root, reuse_stays=True)
    raw = wh.raw
    sites = raw["care_site"].select(rtrim("site_id").alias("k"), rtrim("site_level").alias("level"))
    fac = sites.filter(F.col("level") == "facility").select("k")
    unit = sites.filter(F.col("level") == "unit").select("k")
    clinic = sites.filter(F.col("level") == "clinic").select("k")

    def codes(name: str, as_int: bool = False):
        c = raw["code_list"].filter(F.col("list_name") == name)
        return c.select((trimmed_int("code") if as_int else rtrim("code")).alias("k"))

    patients = raw["patient"].select(rtrim("patient_id").alias("k"))
    providers = raw["provider"].select(rtrim("provider_id").alias("k"))
    encounters = raw["encounter"].select(rtrim("encounter_id").alias("k"))
    bookings = raw["appointment"].select(rtrim("appt_id").alias("k"))
    enc, ed, inf = wh.enc, raw["ed_visit"], raw["infection_event"]
    appt, svy = raw["appointment"], raw["survey_response"]
    stays = raw["unit_stay"]
    care = raw["care_site"].filter(rtrim("site_level").isin("unit", "clinic"))

    # each parent key list with the columns that refer to it
    by_parent = [
        (patients, [(enc, "encounter", "encounter_id", "patient_id"),
                    (ed, "ed_visit", "ed_encounter_id", "patient_id"),
                    (inf, "infection_event", "infection_event_id", "patient_id"),
                    (appt, "appointment", "appt_id", "patient_id")]),
        (providers, [(enc, "encounter", "encounter_id", "provider_id"),
                     (appt, "appointment", "appt_id", "provider_id")]),
        (fac, [(enc, "encounter", "encounter_id", "facility_id"),
               (ed, "ed_visit", "ed_encounter_id", "facility_id"),
               (inf, "infection_event", "infection_event_id", "facility_id"),
               (care, "care_site", "site_id", "facility_id"),
               (raw["provider"], "provider", "provider_id", "primary_facility_id")]),
        (unit, [(ed, "ed_visit", "ed_encounter_id", "unit_id"),
                (inf, "infection_event", "infection_event_id", "unit_id")]),
        (clinic, [(appt, "appointment", "appt_id", "clinic_id")]),
        (codes("payer"), [(enc, "encounter", "encounter_id", "payer_id")]),
        (codes("service_line"), [(enc, "encounter", "encounter_id", "service_line_id")]),
        (codes("drg", True), [(enc, "encounter", "encounter_id", "drg_code")]),
        (codes("appointment_type"), [(appt, "appointment", "appt_id", "appt_type_id")]),
        (codes("survey_domain"), [(svy, "survey_response", "response_id", "survey_domain_id")]),
        (encounters, [(svy, "survey_response", "response_id", "linked_encounter_id"),
                      (stays, "unit_stay", "encounter_id", "encounter_id")]),
        (bookings, [(svy, "survey_response", "response_id", "linked_appt_id")]),
    ]
    out = None
    for parent, refs in by_parent:
        found = Q.orphans_of(parent, [(df, table, F.col(key), col, F.col(col) if col == "drg_code" else rtrim(col))
                                      for df, table, key, col in refs])
        out = found if out is None else out.unionByName(found)
    # versions of one record can have different orphans: the smallest stands for them on every run
    return out.groupBy("table_name", "rule", "row_key", "column_name").agg(F.min("bad_value").alias("bad_value")).select(
        *out.columns)


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Scores, acuity and durations out of range, and intervals that end before they start."""
    wh = Warehouse(spark, root)
    raw = wh.raw
    return Q.check_ranges(raw["survey_response"], raw["ed_visit"], raw["appointment"], wh.enc, raw["unit_stay"])


def check_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Facilities that disagree with their unit's or clinic's parent; unknown provider service lines."""
    wh = Warehouse(spark, root)
    raw = wh.raw
    return Q.check_consistency(raw["ed_visit"], wh.appts, raw["unit_stay"], raw["infection_event"], raw["care_site"],
                               raw["provider"], wh.lookups)


def check_delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Child rows per facility that would block deleting it."""
    wh = Warehouse(spark, root)
    raw = wh.raw
    sites = raw["care_site"].select(rtrim("site_id").alias("site_id"), rtrim("site_level").alias("level"),
                                    rtrim("facility_id").alias("facility_id"))
    facility_ids = sites.filter(F.col("level") == "facility").select(F.col("site_id").alias("facility_id"))
    children = {
        "unit": sites.filter(F.col("level") == "unit"),
        "clinic": sites.filter(F.col("level") == "clinic"),
        "provider": raw["provider"].select(rtrim("primary_facility_id").alias("facility_id")),
        "encounter": wh.enc,
        "ed_visit": wh.ed_visits.withColumn("facility_id", rtrim("facility_id")),
        "appointment": wh.appts.withColumn("facility_id", rtrim("facility_id")),
        "infection_event": raw["infection_event"].dropDuplicates(["infection_event_id"]).withColumn(
            "facility_id", rtrim("facility_id")),
        "survey_response": wh.responses.withColumn("facility_id", rtrim("facility_id")),
    }
    return Q.check_delete_blockers(facility_ids, children)


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses loaded from an extract that has no top-box column: the declared default applies.

    The raw survey extract carries no top_box_flag, so the declared default
    (false) is added; scores are untouched.
    """
    responses = Warehouse(spark, root).responses.select(
        "response_id", F.to_date("response_dt").alias("response_date"), "instrument", "survey_domain_id", "score",
        "facility_id", "linked_encounter_id", "linked_appt_id")
    return Q.apply_defaults(responses, Q.STAR_DEFAULTS["FactSurveyResponse"])


# Session setting that holds the pseudonymisation secret; the fallback is the published
# demonstration value and must be replaced by a managed secret in production.
PSEUDONYM_SECRET_CONF = "wardstar.pseudonym.secret"
DEMO_SECRET = "s3cret"


def generalize_patients(spark: SparkSession, root: str) -> DataFrame:
    """De-identified patients with groups smaller than five suppressed."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET)
    return Q.generalize_patients(Warehouse(spark, root).patients, Period().as_of, secret, 5)


# Stands for all unidentified emergency patients.
PLACEHOLDER_PATIENT = "P000000000"


def release_linked_histories(spark: SparkSession, root: str) -> DataFrame:
    """Write the care histories of released patients for research, and return what was written."""
    secret, wh = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMO_SECRET), Warehouse(spark, root)
    hide = lambda patient_id: Q.pseudonym(patient_id, secret)
    released = Q.generalize_patients(wh.patients, Period().as_of, secret, 5).filter(
        F.col("pseudo_id") != hide(F.lit(PLACEHOLDER_PATIENT)))
    histories = linked_histories(released, hide, wh.enc, wh.ed_visits, wh.appts, wh.infections)
    return read_table(spark, write_plain(histories, f"{fresh_dir(spark, 'histories')}/release"), histories.schema)


def read_extract(spark: SparkSession, root: str) -> DataFrame:
    """The emergency visit extract with malformed acuity values flagged, every row kept."""
    return flag_malformed_acuity(Warehouse(spark, root).raw["ed_visit"])


def quarantine_batch(spark: SparkSession, root: str) -> DataFrame:
    """Current stays split into accepted and rejected with reasons; writes both, and the surveys
    linked to rejected stays as rejected too."""
    wh = Warehouse(spark, root, reuse_stays=True)
    verdicts = Q.quarantine_stays(wh.enc, wh.patients, wh.providers_split[0], wh.locations, wh.lookups)
    out = fresh_dir(spark, "quarantine-stays")
    accepted = wh.enc.join(verdicts.filter("accepted").select("encounter_id"), "encounter_id", "left_semi")
    rejected = verdicts.filter(~F.col("accepted"))
    write_plain(accepted, f"{out}/accepted")
    write_plain(rejected, f"{out}/rejected")
    stays_back = read_table(spark, f"{out}/rejected", rejected.schema)
    write_plain(Q.reject_linked(wh.responses, stays_back, "linked_encounter_id"), f"{out}/rejected_surveys")
    accepted_back = read_table(spark, f"{out}/accepted").select("encounter_id").withColumn(
        "accepted", F.lit(True)).withColumn("reasons", F.array().cast("array<string>"))
    return accepted_back.unionByName(stays_back)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_TYPES_SQL = """
SELECT DISTINCT 'ed_visit' AS table_name, 'type' AS rule, ed_encounter_id AS row_key, 'esi_acuity' AS column_name
FROM ed_visit WHERE esi_acuity IS NOT NULL AND NOT regexp_matches(trim(esi_acuity), '^[+-]?[0-9]+$')
UNION SELECT 'patient', 'type', patient_id, 'zip_code' FROM patient
WHERE zip_code IS NOT NULL AND NOT regexp_matches(zip_code, '^[0-9]{5}(-[0-9]{4})?$')
UNION SELECT 'code_list', 'type', code, 'code' FROM code_list
WHERE list_name = 'drg' AND code IS NOT NULL AND NOT regexp_matches(trim(code), '^[+-]?[0-9]+$')
"""


def _length_sql() -> str:
    parts = []
    for table, limits in Q.LENGTH_LIMITS.items():
        key = {"care_site": "site_id", "provider": "provider_id", "patient": "patient_id",
               "encounter": "encounter_id", "ed_visit": "ed_encounter_id", "appointment": "appt_id",
               "survey_response": "response_id", "code_list": "list_name || ':' || code"}[table]
        for col, n in limits.items():
            parts.append(f"SELECT '{table}' AS table_name, 'length' AS rule, CAST({key} AS VARCHAR) AS row_key, "
                         f"'{col}' AS column_name FROM {table} WHERE length(rtrim({col})) > {n}")
    parts.append("SELECT 'care_site', 'length', site_id, 'site_name' FROM care_site WHERE length(rtrim(site_name)) > "
                 "CASE WHEN rtrim(site_level) = 'unit' THEN 50 ELSE 100 END")
    parts.append("SELECT 'code_list', 'length', list_name || ':' || code, 'label' FROM code_list WHERE length(rtrim(label)) > "
                 "CASE WHEN list_name IN ('drg', 'survey_domain') THEN 100 ELSE 50 END")
    return "\nUNION ".join(parts)


CHECK_LENGTHS_SQL = _length_sql()

CHECK_NOT_NULL_SQL = """
WITH cp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rtrim(patient_id) ORDER BY updated_at DESC) AS rn
                           FROM patient) WHERE rn = 1)
SELECT 'care_site' AS table_name, 'not_null' AS rule, site_id AS row_key, 'city' AS column_name FROM care_site
WHERE rtrim(site_level) IN ('facility', 'clinic') AND city IS NULL
UNION SELECT 'care_site', 'not_null', site_id, 'state' FROM care_site WHERE rtrim(site_level) = 'facility' AND state IS NULL
UNION SELECT 'care_site', 'not_null', site_id, 'site_type' FROM care_site
WHERE rtrim(site_level) = 'unit' AND site_type IS NULL
UNION SELECT 'care_site', 'not_null', site_id, 'staffed_beds' FROM care_site
WHERE rtrim(site_level) = 'unit' AND staffed_beds IS NULL
UNION SELECT 'patient', 'not_null', rtrim(patient_id), 'sex' FROM cp WHERE sex IS NULL
UNION SELECT 'patient', 'not_null', rtrim(patient_id), 'birth_date' FROM cp WHERE birth_date IS NULL
UNION SELECT 'patient', 'not_null', rtrim(patient_id), 'zip_code' FROM cp WHERE zip_code IS NULL
UNION SELECT 'ed_visit', 'not_null', ed_encounter_id, 'esi_acuity' FROM ed_visit WHERE esi_acuity IS NULL
UNION SELECT 'survey_response', 'not_null', response_id, 'score' FROM survey_response WHERE score IS NULL
"""

CHECK_PRIMARY_KEYS_SQL = """
WITH k AS (
  SELECT 'code_list' AS t, list_name || ':' || code AS k, count(*) AS c
    FROM (SELECT DISTINCT list_name, code, rtrim(label), weight FROM code_list) GROUP BY 1, 2
  UNION ALL SELECT 'ar_ledger', CAST(posting_id AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM ar_ledger) GROUP BY 1, 2
  UNION ALL SELECT 'appt_slot', CAST(slot_id AS VARCHAR), count(*) FROM (SELECT DISTINCT * FROM appt_slot) GROUP BY 1, 2
  UNION ALL SELECT 'survey_response', response_id, count(*) FROM (SELECT DISTINCT * FROM survey_response) GROUP BY 1, 2
  UNION ALL SELECT 'ed_visit', ed_encounter_id, count(*) FROM (SELECT DISTINCT * FROM ed_visit) GROUP BY 1, 2
  UNION ALL SELECT 'care_site', site_id, count(*) FROM (SELECT DISTINCT * FROM care_site) GROUP BY 1, 2
  UNION ALL SELECT 'provider', provider_id, count(*) FROM (SELECT DISTINCT * FROM provider) GROUP BY 1, 2
  UNION ALL SELECT 'infection_event', infection_event_id, count(*) FROM (SELECT DISTINCT * FROM infection_event)
    GROUP BY 1, 2)
SELECT t AS table_name, k AS key_value, c AS copies FROM k WHERE c > 1
"""

CHECK_UNIQUE_NATURAL_SQL = """
SELECT npi, count(*) AS provider_count, list_sort(list(provider_id)) AS provider_ids
FROM (SELECT DISTINCT npi, rtrim(provider_id) AS provider_id FROM provider) GROUP BY npi HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = with_ctes(CURRENT_STAYS) + """,
site AS (SELECT rtrim(site_id) AS k, rtrim(site_level) AS level FROM care_site),
pat AS (SELECT DISTINCT rtrim(patient_id) AS k FROM patient),
prov AS (SELECT DISTINCT rtrim(provider_id) AS k FROM provider),
encs AS (SELECT DISTINCT rtrim(encounter_id) AS k FROM encounter),
apps AS (SELECT DISTINCT rtrim(appt_id) AS k FROM appointment),
code AS (SELECT DISTINCT list_name, rtrim(code) AS k FROM code_list),
v AS (
  SELECT 'encounter' AS t, encounter_id AS rk, 'patient_id' AS c, patient_id AS v FROM cur_enc
    WHERE patient_id NOT IN (SELECT k FROM pat)
  UNION ALL SELECT 'encounter', encounter_id, 'provider_id', provider_id FROM cur_enc
    WHERE provider_id NOT IN (SELECT k FROM prov)
  UNION ALL SELECT 'encounter', encounter_id, 'facility_id', facility_id FROM cur_enc
    WHERE facility_id NOT IN (SELECT k FROM site WHERE level = 'facility')
  UNION ALL SELECT 'encounter', encounter_id, 'payer_id', payer_id FROM cur_enc
    WHERE payer_id NOT IN (SELECT k FROM code WHERE list_name = 'payer')
  UNION ALL SELECT 'encounter', encounter_id, 'service_line_id', service_line_id FROM cur_enc
    WHERE service_line_id NOT IN (SELECT k FROM code WHERE list_name = 'service_line')
  UNION ALL SELECT 'encounter', encounter_id, 'drg_code', CAST(drg_code AS VARCHAR) FROM cur_enc
    WHERE drg_code NOT IN (SELECT TRY_CAST(k AS INTEGER) FROM code WHERE list_name = 'drg'
                           AND TRY_CAST(k AS INTEGER) IS NOT NULL)
  UNION ALL SELECT 'ed_visit', ed_encounter_id, 'patient_id', rtrim(patient_id) FROM ed_visit
    WHERE rtrim(patient_id) NOT IN (SELECT k FROM pat)
  UNION ALL SELECT 'ed_visit', ed_encounter_id, 'facility_id', rtrim(facility_id) FROM ed_visit
    WHERE rtrim(facility_id) NOT IN (SELECT k FROM site WHERE level = 'facility')
  UNION ALL SELECT 'ed_visit', ed_encounter_id, 'unit_id', rtrim(unit_id) FROM ed_visit
    WHERE rtrim(unit_id) NOT IN (SELECT k FROM site WHERE level = 'unit')
  UNION ALL SELECT 'infection_event', infection_event_id, 'patient_id', rtrim(patient_id) FROM infection_event
    WHERE rtrim(patient_id) NOT IN (SELECT k FROM pat)
  UNION ALL SELECT 'infection_event', infection_event_id, 'facility_id', rtrim(facility_id) FROM infection_event
    WHERE rtrim(facility_id) NOT IN (SELECT k FROM site WHERE level = 'facility')
  UNION ALL SELECT 'infection_event', infection_event_id, 'unit_id', rtrim(unit_id) FROM infection_event
    WHERE rtrim(unit_id) NOT IN (SELECT k FROM site WHERE level = 'unit')
  UNION ALL SELECT 'appointment', appt_id, 'clinic_id', rtrim(clinic_id) FROM appointment
    WHERE rtrim(clinic_id) NOT IN (SELECT k FROM site WHERE level = 'clinic')
  UNION ALL SELECT 'appointment', appt_id, 'provider_id', rtrim(provider_id) FROM appointment
    WHERE rtrim(provider_id) NOT IN (SELECT k FROM prov)
  UNION ALL SELECT 'appointment', appt_id, 'patient_id', rtrim(patient_id) FROM appointment
    WHERE rtrim(patient_id) NOT IN (SELECT k FROM pat)
  UNION ALL SELECT 'appointment', appt_id, 'appt_type_id', rtrim(appt_type_id) FROM appointment
    WHERE rtrim(appt_type_id) NOT IN (SELECT k FROM code WHERE list_name = 'appointment_type')
  UNION ALL SELECT 'survey_response', response_id, 'linked_encounter_id', rtrim(linked_encounter_id)
    FROM survey_response WHERE rtrim(linked_encounter_id) NOT IN (SELECT k FROM encs)
  UNION ALL SELECT 'survey_response', response_id, 'linked_appt_id', rtrim(linked_appt_id) FROM survey_response
    WHERE rtrim(linked_appt_id) NOT IN (SELECT k FROM apps)
  UNION ALL SELECT 'survey_response', response_id, 'survey_domain_id', rtrim(survey_domain_id) FROM survey_response
    WHERE rtrim(survey_domain_id) NOT IN (SELECT k FROM code WHERE list_name = 'survey_domain')
  UNION ALL SELECT 'care_site', site_id, 'facility_id', rtrim(facility_id) FROM care_site
    WHERE rtrim(site_level) IN ('unit', 'clinic') AND rtrim(facility_id) NOT IN (SELECT k FROM site WHERE level = 'facility')
  UNION ALL SELECT 'provider', provider_id, 'primary_facility_id', rtrim(primary_facility_id) FROM provider
    WHERE rtrim(primary_facility_id) NOT IN (SELECT k FROM site WHERE level = 'facility')
  UNION ALL SELECT 'unit_stay', encounter_id, 'encounter_id', rtrim(encounter_id) FROM unit_stay
    WHERE rtrim(encounter_id) NOT IN (SELECT k FROM encs))
SELECT t AS table_name, 'foreign_key' AS rule, rk AS row_key, c AS column_name, min(v) AS bad_value
FROM v WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CHECK_RANGES_SQL = with_ctes(CURRENT_STAYS, CURRENT_BOOKINGS) + """,
acu AS (SELECT ed_encounter_id, CASE WHEN regexp_matches(trim(esi_acuity), '^[+-]?[0-9]+$')
                                     THEN TRY_CAST(trim(esi_acuity) AS INTEGER) END AS a FROM ed_visit),
dev AS (SELECT encounter_id, unit_id, unnest(devices) AS d FROM unit_stay)
SELECT DISTINCT 'survey_response' AS table_name, 'score_range' AS rule, response_id AS row_key FROM survey_response
WHERE score NOT BETWEEN 1 AND 5
UNION SELECT 'ed_visit', 'acuity_range', ed_encounter_id FROM acu WHERE a NOT BETWEEN 1 AND 5
UNION SELECT 'appointment', 'duration', appt_id FROM appointment WHERE planned_duration_min < 0
UNION SELECT 'encounter', 'stay_order', encounter_id FROM cur_enc WHERE discharge_dt < admit_dt
UNION SELECT 'ed_visit', 'visit_order', ed_encounter_id FROM ed_visit WHERE departure_dt < arrival_dt
UNION SELECT 'unit_stay', 'device_order', encounter_id || '|' || unit_id || '|' || strftime(d.start_dt, '%Y-%m-%dT%H:%M:%S.%f')
FROM dev WHERE d.end_dt < d.start_dt
"""

CHECK_CONSISTENCY_SQL = with_ctes(CURRENT_BOOKINGS) + """,
cs AS (SELECT rtrim(site_id) AS s, rtrim(facility_id) AS p, rtrim(site_level) AS l FROM care_site)
SELECT DISTINCT 'ed_visit' AS table_name, 'unit_facility' AS rule, ed_encounter_id AS row_key FROM ed_visit
JOIN cs ON cs.s = rtrim(unit_id) AND cs.l = 'unit' WHERE rtrim(facility_id) <> cs.p
UNION SELECT 'unit_stay', 'unit_facility', encounter_id || '|' || unit_id FROM unit_stay
JOIN cs ON cs.s = rtrim(unit_id) AND cs.l = 'unit' WHERE rtrim(facility_id) <> cs.p
UNION SELECT 'infection_event', 'unit_facility', infection_event_id FROM infection_event
JOIN cs ON cs.s = rtrim(unit_id) AND cs.l = 'unit' WHERE rtrim(facility_id) <> cs.p
UNION SELECT 'appointment', 'clinic_facility', appt_id FROM cur_appt
JOIN cs ON cs.s = rtrim(clinic_id) AND cs.l = 'clinic' WHERE rtrim(facility_id) <> cs.p
UNION SELECT 'provider', 'provider_service_line', rtrim(provider_id) FROM provider
WHERE service_line_id IS NOT NULL AND rtrim(service_line_id) NOT IN (
  SELECT code FROM (SELECT list_name, code FROM code_list WHERE list_name = 'service_line'
                    GROUP BY ALL HAVING count(DISTINCT rtrim(label)) = 1))
"""

CHECK_DELETE_BLOCKERS_SQL = with_ctes(CURRENT_STAYS, CURRENT_BOOKINGS) + """,
f AS (SELECT rtrim(site_id) AS facility_id FROM care_site WHERE rtrim(site_level) = 'facility'),
c AS (
  SELECT rtrim(facility_id) AS facility_id, 'unit' AS child_table FROM care_site WHERE rtrim(site_level) = 'unit'
  UNION ALL SELECT rtrim(facility_id), 'clinic' FROM care_site WHERE rtrim(site_level) = 'clinic'
  UNION ALL SELECT rtrim(primary_facility_id), 'provider' FROM provider
  UNION ALL SELECT facility_id, 'encounter' FROM cur_enc
  UNION ALL SELECT rtrim(facility_id), 'ed_visit' FROM (SELECT DISTINCT ON (ed_encounter_id) * FROM ed_visit)
  UNION ALL SELECT rtrim(facility_id), 'appointment' FROM cur_appt
  UNION ALL SELECT rtrim(facility_id), 'infection_event' FROM (SELECT DISTINCT * FROM infection_event)
  UNION ALL SELECT rtrim(facility_id), 'survey_response' FROM (SELECT DISTINCT ON (response_id) * FROM survey_response))
SELECT facility_id, child_table, count(*) AS child_rows FROM c WHERE facility_id IN (SELECT facility_id FROM f)
GROUP BY ALL
"""

GENERALIZE_PATIENTS_SQL = with_ctes(ACCEPTED_PATIENTS) + """,
a AS (SELECT *, year(DATE '2025-12-31') - year(birth_date)
                - CASE WHEN strftime(DATE '2025-12-31', '%m%d') < strftime(birth_date, '%m%d') THEN 1 ELSE 0 END AS age
      FROM acc_pat),
g AS (SELECT sha256('s3cret' || patient_id) AS pseudo_id,
             CASE WHEN age >= 90 THEN '90+' ELSE CAST(age // 5 * 5 AS VARCHAR) || '-' || CAST(age // 5 * 5 + 4 AS VARCHAR)
             END AS age_band, sex, substr(lpad(CAST(zip AS VARCHAR), 5, '0'), 1, 3) AS zip3
      FROM a WHERE age >= 0)
SELECT pseudo_id, age_band, sex, zip3 FROM g
WHERE (age_band, sex, zip3) IN (SELECT (age_band, sex, zip3) FROM g GROUP BY ALL HAVING count(*) >= 5)
"""

RELEASE_LINKED_HISTORIES_SQL = GENERALIZE_PATIENTS_SQL.split("SELECT pseudo_id, age_band")[0].rstrip() + """,
rel AS (SELECT * FROM g WHERE (age_band, sex, zip3) IN (SELECT (age_band, sex, zip3) FROM g GROUP BY ALL HAVING count(*) >= 5)
        AND pseudo_id <> sha256('s3cretP000000000')),
""" + CURRENT_STAYS.strip() + ",\n" + CURRENT_BOOKINGS.strip() + """,
ev AS (
  SELECT patient_id AS p, 'stay' AS event_type, admit_date AS d, drg_code,
         CASE WHEN discharge_dt >= admit_dt THEN greatest(discharge_date - admit_date, 1) END AS los_days FROM cur_enc
  UNION ALL SELECT rtrim(patient_id), 'ed', CAST(arrival_dt AS DATE), NULL, NULL FROM (SELECT DISTINCT ON (ed_encounter_id) * FROM ed_visit)
  UNION ALL SELECT patient_id, 'appointment', appt_date, NULL, NULL FROM cur_appt
  UNION ALL SELECT rtrim(patient_id), 'infection', CAST(event_dt AS DATE), NULL, NULL FROM (SELECT DISTINCT * FROM infection_event))
SELECT pseudo_id, age_band, sex, zip3, event_type, CAST(year(d) AS INTEGER) AS event_year,
       CAST(d - min(d) OVER (PARTITION BY p) AS INTEGER) AS days_since_first, drg_code, CAST(los_days AS INTEGER) AS los_days
FROM ev JOIN rel ON pseudo_id = sha256('s3cret' || p)
"""

READ_EXTRACT_SQL = """
SELECT ed_encounter_id, arrival_dt, esi_acuity AS esi_acuity_raw,
       CASE WHEN regexp_matches(trim(esi_acuity), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(esi_acuity) AS INTEGER) END
         AS esi_acuity,
       esi_acuity IS NOT NULL AND NOT regexp_matches(trim(esi_acuity), '^[+-]?[0-9]+$') AS malformed
FROM ed_visit
"""

QUARANTINE_BATCH_SQL = with_ctes(CURRENT_STAYS, ACCEPTED_PATIENTS, LOCATIONS, LOOKUPS) + """,
prov AS (SELECT rtrim(provider_id) AS k FROM provider
         WHERE length(rtrim(provider_name)) <= 100 AND length(rtrim(specialty)) <= 50
           AND rtrim(primary_facility_id) IN (SELECT site_id FROM fac)),
r AS (SELECT encounter_id, list_sort(list_filter([
        CASE WHEN patient_id NOT IN (SELECT patient_id FROM acc_pat) THEN 'patient' END,
        CASE WHEN provider_id NOT IN (SELECT k FROM prov) THEN 'provider' END,
        CASE WHEN facility_id NOT IN (SELECT site_id FROM fac) THEN 'facility' END,
        CASE WHEN payer_id NOT IN (SELECT rtrim(code) FROM lk WHERE list_name = 'payer') THEN 'payer' END,
        CASE WHEN service_line_id IS NOT NULL AND service_line_id NOT IN
             (SELECT rtrim(code) FROM lk WHERE list_name = 'service_line') THEN 'service_line' END,
        CASE WHEN drg_code IS NOT NULL AND drg_code NOT IN
             (SELECT TRY_CAST(code AS INTEGER) FROM lk WHERE list_name = 'drg'
              AND TRY_CAST(code AS INTEGER) IS NOT NULL) THEN 'drg' END,
        CASE WHEN discharge_dt < admit_dt THEN 'order' END], lambda x: x IS NOT NULL)) AS reasons
      FROM cur_enc)
SELECT encounter_id, len(reasons) = 0 AS accepted, reasons FROM r
"""
