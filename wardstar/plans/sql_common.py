"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states what each job returns, over the raw extracts registered
as views under their table names. It is written by a different method where
possible (row expansion instead of running sums, EXISTS instead of window
carries) so that it checks the Spark plans rather than mirroring them.
"""

CURRENT_STAYS = """
cur_enc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (rtrim(encounter_id) AS encounter_id, rtrim(patient_id) AS patient_id,
                      rtrim(facility_id) AS facility_id, rtrim(provider_id) AS provider_id,
                      rtrim(payer_id) AS payer_id, rtrim(service_line_id) AS service_line_id,
                      CASE lower(trim(encounter_type)) WHEN 'inpatient' THEN 'Inpatient'
                           WHEN 'observation' THEN 'Observation' END AS encounter_type),
           CAST(admit_dt AS DATE) AS admit_date, CAST(discharge_dt AS DATE) AS discharge_date,
           row_number() OVER (PARTITION BY rtrim(encounter_id) ORDER BY record_seq DESC) AS rn
    FROM encounter) WHERE rn = 1),
disch AS (
  SELECT *, coalesce(net_revenue, total_charges - total_adjustments) AS net_rev
  FROM cur_enc WHERE discharge_dt IS NOT NULL AND discharge_dt >= admit_dt)
"""

READMISSION_FLAGS = """
inp AS (SELECT * FROM cur_enc WHERE encounter_type = 'Inpatient'),
flags AS (
  SELECT i.encounter_id, i.patient_id, i.facility_id, i.discharge_date,
         EXISTS (SELECT 1 FROM inp r WHERE r.patient_id = i.patient_id
                   AND NOT coalesce(r.is_planned_readmit, false)
                   AND r.admit_dt > i.discharge_dt
                   AND r.admit_date <= i.discharge_date + INTERVAL 30 DAY) AS readmitted
  FROM inp i
  WHERE i.is_index_eligible AND i.discharge_dt IS NOT NULL AND i.discharge_dt >= i.admit_dt)
"""

CURRENT_BOOKINGS = """
cur_appt AS (
  SELECT * EXCLUDE (rn) REPLACE (
           CASE lower(replace(status, ' ', '')) WHEN 'scheduled' THEN 'Scheduled'
                WHEN 'completed' THEN 'Completed' WHEN 'noshow' THEN 'NoShow'
                WHEN 'cancelled' THEN 'Cancelled' END AS status,
           rtrim(patient_id) AS patient_id),
         CAST(appt_dt AS DATE) AS appt_date
  FROM (SELECT *, row_number() OVER (PARTITION BY appt_id ORDER BY change_seq DESC) AS rn FROM appointment)
  WHERE rn = 1)
"""

DISTINCT_VISITS = """
visits AS (
  SELECT * EXCLUDE (rn) REPLACE (
           CASE lower(trim(disposition)) WHEN 'admitted' THEN 'Admitted' WHEN 'discharged' THEN 'Discharged'
                WHEN 'transferred' THEN 'Transferred' WHEN 'lwbs' THEN 'LWBS' END AS disposition,
           rtrim(patient_id) AS patient_id),
         CAST(arrival_dt AS DATE) AS arrival_date,
         CASE WHEN regexp_matches(trim(esi_acuity), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(esi_acuity) AS INTEGER) END
           AS acuity
  FROM (SELECT *, row_number() OVER (PARTITION BY ed_encounter_id ORDER BY extracted_at) AS rn FROM ed_visit)
  WHERE rn = 1)
"""

LOOKUPS = """
lk AS (
  SELECT list_name, code, min(label) AS label, min(CASE WHEN list_name = 'drg' THEN weight END) AS weight
  FROM (SELECT DISTINCT list_name, code, rtrim(label) AS label, weight FROM code_list)
  GROUP BY list_name, code
  HAVING count(DISTINCT label) = 1 AND count(DISTINCT CASE WHEN list_name = 'drg' THEN weight END) <= 1)
"""

LOCATIONS = """
sites AS (
  SELECT rtrim(site_id) AS site_id, rtrim(site_level) AS site_level, rtrim(facility_id) AS facility_id,
         rtrim(site_name) AS site_name, rtrim(site_type) AS site_type, rtrim(city) AS city,
         rtrim(state) AS state, staffed_beds
  FROM care_site),
fac AS (
  SELECT * FROM sites WHERE site_level = 'facility' AND length(site_name) <= 100 AND length(site_type) <= 50
    AND length(city) <= 50 AND length(state) = 2),
loc AS (
  SELECT site_id, site_level, site_id AS facility_id, site_name, site_type, city, state,
         CAST(NULL AS INTEGER) AS staffed_beds FROM fac
  UNION ALL
  SELECT site_id, site_level, facility_id, site_name, site_type, NULL, NULL, staffed_beds FROM sites
  WHERE site_level = 'unit' AND facility_id IN (SELECT site_id FROM fac) AND length(site_name) <= 50
    AND length(site_type) <= 50 AND staffed_beds IS NOT NULL
  UNION ALL
  SELECT site_id, site_level, facility_id, site_name, NULL, city, NULL, NULL FROM sites
  WHERE site_level = 'clinic' AND facility_id IN (SELECT site_id FROM fac) AND length(site_name) <= 100
    AND length(city) <= 50)
"""

ACCEPTED_PATIENTS = """
pat AS (
  SELECT patient_id, upper(trim(sex)) AS sex, birth_date,
         CASE WHEN regexp_matches(zip_code, '^[0-9]{5}') THEN CAST(substr(zip_code, 1, 5) AS INTEGER) END AS zip
  FROM (SELECT *, row_number() OVER (PARTITION BY rtrim(patient_id) ORDER BY updated_at DESC) AS rn
        FROM (SELECT * REPLACE (rtrim(patient_id) AS patient_id) FROM patient))
  WHERE rn = 1),
acc_pat AS (SELECT * FROM pat WHERE sex IS NOT NULL AND birth_date IS NOT NULL AND zip IS NOT NULL)
"""


def with_ctes(*fragments: str) -> str:
    """A WITH clause joining the given CTE fragments."""
    return "WITH " + ",\n".join(f.strip() for f in fragments)
