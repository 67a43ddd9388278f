"""DuckDB reference SQL of the jobs over the published warehouse.

``BUILT`` fills every table from the raw extracts; ``PUBLISHED`` keeps the rows that fit all rules, parents first.
"""

from wardstar.model import LOOKUP_LISTS, STAR_TABLES
from wardstar.plans import builders as PB
from wardstar.plans.sql_common import (
    ACCEPTED_PATIENTS, CURRENT_BOOKINGS, CURRENT_STAYS, DISTINCT_VISITS, LOCATIONS, LOOKUPS, READMISSION_FLAGS, with_ctes)

ROWS = {
    "DimDate": f"({PB.DIM_DATE_SQL})",
    "DimFacility": "(SELECT * FROM loc WHERE site_level = 'facility')",
    "DimUnit": "(SELECT * FROM loc WHERE site_level = 'unit')",
    "DimClinic": "(SELECT * FROM loc WHERE site_level = 'clinic')",
    "DimProvider": f"({PB.DIM_PROVIDER_SQL})",
    "DimPatient": "acc_pat",
    "FactEncounter": """(
      SELECT e.* REPLACE (coalesce(e.drg_weight, d.weight) AS drg_weight,
                          coalesce(e.net_revenue, e.total_charges - e.total_adjustments) AS net_revenue),
             coalesce(f.readmitted, false) AS readmitted_within_30d
      FROM cur_enc e LEFT JOIN flags f USING (encounter_id)
      LEFT JOIN (SELECT TRY_CAST(code AS INTEGER) AS c, weight FROM lk WHERE list_name = 'drg') d ON d.c = e.drg_code)""",
    "FactEDVisit": "(SELECT * REPLACE (acuity AS esi_acuity) FROM visits WHERE acuity IS NOT NULL)",
    "FactAppointment": "cur_appt",
    "FactCensusDaily": f"({PB.FACT_CENSUS_DAILY_SQL})",
    "FactDeviceDays": f"({PB.FACT_DEVICE_DAYS_SQL})",
    "FactInfectionEvent": f"({PB.FACT_INFECTION_EVENT_SQL})",
    "FactSurveyResponse": f"""(
      SELECT r.*, s.response_dt FROM ({PB.FACT_SURVEY_RESPONSE_SQL}) r
      JOIN (SELECT DISTINCT response_id, response_dt FROM survey_response) s USING (response_id))""",
    "FactRevenueDaily": f"({PB.FACT_REVENUE_DAILY_SQL})",
    "FactARSnapshot": f"({PB.FACT_AR_SNAPSHOT_SQL})",
    "FactTNA_Snapshot": f"({PB.FACT_TNA_SNAPSHOT_SQL})",
} | {table: f"(SELECT * FROM lk WHERE list_name = '{name}')" for name, table in LOOKUP_LISTS.items()}


def _built(name: str) -> str:
    columns = ", ".join(
        (f"rtrim({c.source})" if c.type == "string" else f"TRY_CAST({c.source} AS {c.type.removesuffix('_ntz')})") + f' AS "{c.name}"'
        for c in STAR_TABLES[name].columns)
    return f"built_{name} AS MATERIALIZED (SELECT {columns} FROM {ROWS[name]} AS t)"


def _published(name: str) -> str:
    table, key = STAR_TABLES[name], ", ".join(STAR_TABLES[name].key)
    rules = [f'"{c.name}" IS NOT NULL' for c in table.columns if not c.nullable]
    rules += [f'("{c.name}" IS NULL OR length("{c.name}") <= {c.length})' for c in table.columns if c.length]
    rules += [f"({c} IS NULL OR {c} IN (SELECT {STAR_TABLES[p].key[0]} FROM {p}))" for c, p in table.parents.items()]
    return (f"{name} AS MATERIALIZED (SELECT * EXCLUDE (copies) FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies "
            f"FROM built_{name}) WHERE copies = 1 AND {' AND '.join(rules)})")


BUILT = with_ctes(CURRENT_STAYS, READMISSION_FLAGS, CURRENT_BOOKINGS, DISTINCT_VISITS, LOCATIONS, LOOKUPS, ACCEPTED_PATIENTS,
                  *map(_built, STAR_TABLES))
PUBLISHED = ",\n".join([BUILT, *map(_published, STAR_TABLES)])

LOAD_WAREHOUSE_FULL_SQL = PUBLISHED + "\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM {name}" for name in STAR_TABLES)


def _audit(name: str) -> list[str]:
    table, counts = STAR_TABLES[name], []
    for rule, keys in (("primary_key", [table.key]), ("unique", [(c,) for c in table.unique])):
        for key in keys:
            listed, whole = ", ".join(key), " AND ".join(f"{c} IS NOT NULL" for c in key)
            counts.append((rule, ",".join(key), f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM built_{name} "
                                                f"WHERE {whole} GROUP BY {listed} HAVING count(*) > 1))"))
    for column, parent in table.parents.items():
        counts.append(("foreign_key", column, f"(SELECT count(*) FROM built_{name} c WHERE {column} IS NOT NULL AND NOT EXISTS "
                       f"(SELECT 1 FROM built_{parent} p WHERE p.{STAR_TABLES[parent].key[0]} = c.{column}))"))
    counts += [("not_null", c.name, f'(SELECT count(*) - count("{c.name}") FROM built_{name})') for c in table.columns if not c.nullable]
    counts += [("length", c.name, f'(SELECT count(*) FROM built_{name} WHERE length("{c.name}") > {c.length})')
               for c in table.columns if c.length]
    return [f"SELECT '{name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"(SELECT count(*) FROM built_{name}) AS rows_checked, CAST({count} AS BIGINT) AS violations" for rule, column, count in counts]


AUDIT_STAR_CONSTRAINTS_SQL = BUILT + "\n" + "\nUNION ALL ".join(q for name in STAR_TABLES for q in _audit(name))

REKEY_STAR_SCHEMA_SQL = PUBLISHED + """
SELECT e.EncounterID AS encounter_id, pa.k AS patient_key, fa.k AS facility_key, sl.k AS service_line_key,
       pr.k AS provider_key, py.k AS payer_key, dr.k AS drg_key,
       CAST(strftime(e.AdmitDate, '%Y%m%d') AS INTEGER) AS admit_date_key,
       CAST(strftime(e.DischargeDate, '%Y%m%d') AS INTEGER) AS discharge_date_key
FROM FactEncounter e
LEFT JOIN (SELECT PatientID, row_number() OVER (ORDER BY PatientID) AS k FROM DimPatient) pa USING (PatientID)
LEFT JOIN (SELECT FacilityID, row_number() OVER (ORDER BY FacilityID) AS k FROM DimFacility) fa USING (FacilityID)
LEFT JOIN (SELECT ServiceLineID, row_number() OVER (ORDER BY ServiceLineID) AS k FROM DimServiceLine) sl USING (ServiceLineID)
LEFT JOIN (SELECT ProviderID, row_number() OVER (ORDER BY ProviderID) AS k FROM DimProvider) pr USING (ProviderID)
LEFT JOIN (SELECT PayerID, row_number() OVER (ORDER BY PayerID) AS k FROM DimPayer) py USING (PayerID)
LEFT JOIN (SELECT DRGCode, row_number() OVER (ORDER BY DRGCode) AS k FROM DimDRG) dr USING (DRGCode)
"""

INDEX_FACT_FILES_SQL = PUBLISHED + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, (SELECT CAST(v AS VARCHAR) FROM ({counts}) ORDER BY n, v LIMIT 1)
    AS probe_value, (SELECT coalesce(min(n), 0) FROM ({counts})) AS rows_matched, (SELECT count(*) FROM {name}) AS rows_total"""
    for name, table in STAR_TABLES.items() if table.leading_date for column in table.indexes
    for counts in [f'SELECT "{column}" AS v, count(*) AS n FROM {name} WHERE "{column}" IS NOT NULL GROUP BY 1'])

SERVICE_LINE_REVIEW_SQL = PUBLISHED + """,
s AS (
  SELECT e.*, l.ServiceLine, year(DischargeDate) + CASE WHEN month(DischargeDate) >= 7 THEN 1 ELSE 0 END AS fy,
         CASE WHEN month(DischargeDate) BETWEEN 7 AND 9 THEN 1 WHEN month(DischargeDate) >= 10 THEN 2
              WHEN month(DischargeDate) <= 3 THEN 3 ELSE 4 END AS fq,
         greatest(DischargeDate - AdmitDate, 1) AS los, EncounterType = 'Inpatient' AND IsIndexEligible AS idx
  FROM FactEncounter e LEFT JOIN DimServiceLine l USING (ServiceLineID)
  WHERE DischargeDate BETWEEN DATE '2024-07-01' AND DATE '2025-06-30' AND DischargeDT >= AdmitDT)
SELECT ServiceLineID AS service_line_id, ServiceLine AS service_line, CAST(fy AS INTEGER) AS fiscal_year,
       CAST(fq AS INTEGER) AS fiscal_quarter, count(*) AS discharges, avg(los) AS avg_los_days,
       CAST(sum(los) FILTER (WHERE ExpectedLOS_Days IS NOT NULL) AS DOUBLE) / nullif(sum(ExpectedLOS_Days), 0) AS oe_ratio,
       avg(DRGWeight) AS case_mix_index, sum(NetRevenue) AS net_revenue,
       CAST(count(*) FILTER (WHERE idx AND ReadmittedWithin30D) AS DOUBLE) / nullif(count(*) FILTER (WHERE idx), 0) AS readmission_rate
FROM s GROUP BY ALL
"""
