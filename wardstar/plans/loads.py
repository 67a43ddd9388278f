"""Load jobs: full refresh, incremental append, upserts, restatement, clustered layout and BI export.

Each job writes to a fresh folder under the shared root (``spark.checkpoint.dir``)
and returns what it reads back, so the result is what a later reader would see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import canonical_nospace, month_str, rtrim
from wardstar.model import APPT_STATUSES, RAW_SCHEMAS, RAW_TABLES
from wardstar.operators import builders as B
from wardstar.operators.current import filled_net_revenue, is_discharged
from wardstar.operators.joins import facility_sites
from wardstar.operators.measures import los_days
from wardstar.operators.readmission import flag_readmissions
from wardstar.plans.sql_common import CURRENT_BOOKINGS, CURRENT_STAYS, LOOKUPS, READMISSION_FLAGS, with_ctes
from wardstar.plans.warehouse import Warehouse
from wardstar.session import fresh_dir
from wardstar.sources import tables as TB
from wardstar.sources.indexed import IndexedTable, apply_logged
from wardstar.sources.maintenance import maintain, versions
from wardstar.sources.writers import read_table, schema_with_month, write_clustered, write_plain


def _dealt(batch: DataFrame, seq: str) -> DataFrame:
    """The rows of a batch often lie together in one file: dealt out by sequence, all tasks look for the newest."""
    return batch.repartition(F.col(seq))


def _batches(df: DataFrame, ts: str, period: str) -> dict[str, DataFrame]:
    """The feed split by the quarter or month of ``ts``, oldest first, by the first month of each.

    The feed is dealt into one folder per period first, so that it is read once and not for every batch.
    """
    spark, staged = df.sparkSession, fresh_dir(df.sparkSession, "feed")
    df.filter(F.col(ts).isNotNull()).withColumn("feed_period", month_str(F.date_trunc(period, ts))).write.partitionBy(
        "feed_period").parquet(staged)
    return {p: read_table(spark, f"{staged}/feed_period={p}", df.schema)
            for p in sorted(TB.written_months(spark, staged, df.schema, "feed_period"))}


# ---------------------------------------------------------------- change feeds


ENCOUNTER_UPSERT_COLUMNS = ["encounter_id", "record_seq", "patient_id", "facility_id", "admit_dt", "discharge_dt",
                            "drg_code", "total_charges", "net_revenue"]


def upsert_encounter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stay change feed quarter by quarter; the greatest record_seq per stay wins."""
    feed = Warehouse(spark, root).raw["encounter"]
    target = f"{fresh_dir(spark, 'stays')}/stays"
    for batch in _batches(feed, "extracted_at", "quarter").values():
        TB.upsert(spark, target, _dealt(batch, "record_seq"), rtrim("encounter_id"), "encounter_id", "record_seq",
                  lambda: month_str("admit_dt"), "admit_month", "admit_dt", ("facility_id",))
    schema = feed.withColumn("admit_month", F.lit("")).schema
    return TB.read_current(spark, target, schema).select(*ENCOUNTER_UPSERT_COLUMNS)


def log_stay_changes(spark: SparkSession, root: str) -> DataFrame:
    """Store the stays known before 2025-12-31, apply the rows extracted since, and return which values changed."""
    feed = Warehouse(spark, root).raw["encounter"]
    table = IndexedTable(f"{fresh_dir(spark, 'stays')}/stays", feed.schema, "encounter_id", "record_seq", "admit_dt",
                         ("facility_id",), unlogged=("extracted_at",))
    late = F.col("extracted_at") >= F.lit("2025-12-31 00:00:00").cast("timestamp_ntz")
    apply_logged(table, feed.filter(~late))
    return apply_logged(table, feed.filter(late)).withColumnsRenamed({"old_seq": "old_record_seq", "new_seq": "new_record_seq"})


APPOINTMENT_UPSERT_COLUMNS = ["appt_id", "change_seq", "clinic_id", "appt_dt", "status", "cancel_dt",
                              "check_in_delay_min"]


def canonical_bookings(appointment: DataFrame) -> DataFrame:
    return appointment.withColumn("status", canonical_nospace("status", APPT_STATUSES))


def upsert_appointment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the booking change feed quarter by quarter; reschedules move a booking to its new month."""
    feed = canonical_bookings(Warehouse(spark, root).raw["appointment"])
    target = f"{fresh_dir(spark, 'bookings')}/bookings"
    for batch in _batches(feed, "changed_at", "quarter").values():
        TB.upsert(spark, target, _dealt(batch, "change_seq"), F.col("appt_id"), "appt_id", "change_seq",
                  lambda: month_str("appt_dt"), "appt_month", "appt_dt", ("clinic_id",))
    schema = feed.withColumn("appt_month", F.lit("")).schema
    return TB.read_current(spark, target, schema).select(*APPOINTMENT_UPSERT_COLUMNS)


def compact_and_expire_versions(spark: SparkSession, root: str) -> DataFrame:
    """Apply the booking feed month by month, keep the last three versions in merged files, and count each one's bookings."""
    feed = canonical_bookings(Warehouse(spark, root).raw["appointment"])
    schema = feed.withColumn("appt_month", F.lit("")).schema
    target, batch_of = f"{fresh_dir(spark, 'bookings')}/bookings", {}
    for month, batch in _batches(feed, "changed_at", "month").items():
        TB.upsert(spark, target, _dealt(batch, "change_seq"), F.col("appt_id"), "appt_id", "change_seq",
                  lambda: month_str("appt_dt"), "appt_month", "appt_dt", ("clinic_id",))
        batch_of[TB.current_number(spark, target)] = month
    maintain(spark, target, schema, "appt_month", ("appt_dt", "clinic_id"))
    counts = [F.count_if(F.col("status") == status).alias(name) for status, name in
              [("Scheduled", "scheduled"), ("Completed", "completed"), ("NoShow", "no_show"), ("Cancelled", "cancelled")]]
    kept = [TB.read_months(spark, rows, schema).agg(F.count("*").alias("bookings"), *counts).select(
        F.lit(batch_of[number]).alias("version_month"), "*") for number, (_, rows) in sorted(versions(spark, target).items())]
    return reduce(DataFrame.unionByName, kept)


INCREMENTAL_COLUMNS = ["record_seq", "encounter_id", "patient_id", "admit_dt", "discharge_dt", "net_revenue",
                       "extracted_at"]


def load_encounters_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Initial load before 2025-07-01, then two append runs with a three-day lookback (the second a replay)."""
    feed = Warehouse(spark, root).raw["encounter"]
    target = f"{fresh_dir(spark, 'stays-incremental')}/encounter"
    cutoff = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    TB.load_incremental(spark, target, feed.filter(F.col("extracted_at") < cutoff), "record_seq", "extracted_at",
                        3, "extracted_month")
    for _ in range(2):
        TB.load_incremental(spark, target, feed, "record_seq", "extracted_at", 3, "extracted_month")
    return spark.read.parquet(target).select(*INCREMENTAL_COLUMNS)


# ---------------------------------------------------------------- layout, restatement, export


def write_clustered_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current stays partitioned by admit month and sorted by admit date and facility within files."""
    enc = Warehouse(spark, root).enc.select("encounter_id", "admit_date", "facility_id")
    path = write_clustered(enc, f"{fresh_dir(spark, 'clustered')}/FactEncounter", "admit_date", ("facility_id",),
                           month_col="admit_month")
    return read_table(spark, path, schema_with_month(enc, "admit_month")).select(
        "encounter_id", "admit_month", "admit_date", "facility_id")


def replace_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Store the census from stays admitted before March 2025, then restate March 2025 from all stays."""
    wh = Warehouse(spark, root)
    stays, sites = wh.raw["unit_stay"], wh.raw["care_site"]
    early = stays.filter(F.col("in_dt") < F.lit("2025-03-01 00:00:00").cast("timestamp_ntz"))
    target = f"{fresh_dir(spark, 'census')}/FactCensusDaily"
    first = B.fact_census_daily(early, sites, wh.period.start, wh.period.as_of).withColumn(
        "census_month", month_str("census_date"))
    TB.commit_months(spark, target, first, "census_month", "census_date", ("facility_id",),
                     [f"{y}-{m:02d}" for y in (2024, 2025) for m in range(1, 13)])
    march = B.fact_census_daily(stays, sites, "2025-03-01", "2025-03-31")
    TB.replace_snapshot(spark, target, march, "census_date", "2025-03-01", "2025-03-31", "census_month",
                        ("facility_id",))
    return TB.read_current(spark, target, first.schema).select(
        "census_date", "unit_id", "facility_id", "occupied_beds", "patient_days")


def bi_mart(wh: Warehouse) -> DataFrame:
    """Flat discharged-stay table with names in place of codes, stay length and readmission flag."""
    enc = wh.enc.filter(is_discharged())
    payers = B.lookup(wh.lookups, "payer").select(F.col("code").alias("payer_id"), F.col("label").alias("payer"))
    drgs = B.lookup(wh.lookups, "drg").select(F.col("code").try_cast("int").alias("drg_code"),
                                              F.col("label").alias("drg_name"))
    flags = flag_readmissions(wh.enc).select("encounter_id", "readmitted")
    return (
        enc.join(facility_sites(wh.raw["care_site"]), "facility_id", "left")
        .join(payers, "payer_id", "left")
        .join(drgs, "drg_code", "left")
        .join(flags, "encounter_id", "left")
        .select("encounter_id", "facility_name", "payer", "drg_name", "discharge_date",
                los_days().cast("int").alias("los_days"),
                F.coalesce(F.col("readmitted"), F.lit(False)).alias("readmitted"),
                filled_net_revenue().alias("net_revenue"))
    )


def publish_bi_mart(spark: SparkSession, root: str) -> DataFrame:
    """Export the flat stay mart as Parquet for a BI import and return what was written."""
    mart = bi_mart(Warehouse(spark, root, reuse_stays=True))
    path = write_plain(mart, f"{fresh_dir(spark, 'bi-mart')}/stays")
    return read_table(spark, path, mart.schema)


# ---------------------------------------------------------------- summary


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls per column of every raw extract (a nested column counts as one)."""
    raw = Warehouse(spark, root).raw
    parts = []
    for table in RAW_TABLES:
        df = raw[table]
        aggs = [F.count("*").alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(df.agg(*aggs).select(
            F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
            F.expr(f"stack({len(df.columns)}, {stack}) AS (column_name, null_count)")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "row_count", "null_count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

UPSERT_ENCOUNTER_CHANGES_SQL = """
SELECT rtrim(encounter_id) AS encounter_id, record_seq, patient_id, facility_id, admit_dt, discharge_dt, drg_code,
       total_charges, net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY rtrim(encounter_id) ORDER BY record_seq DESC) AS rn FROM encounter)
WHERE rn = 1
"""


def _log_stay_changes_sql() -> str:
    fields = sorted((f for f in RAW_SCHEMAS["encounter"].fields if f.name not in ("encounter_id", "record_seq", "extracted_at")),
                    key=lambda f: f.name)
    value = lambda side, f: f"rtrim({side}.{f.name})" if f.dataType.simpleString() == "string" else f"{side}.{f.name}"
    differ = ", ".join(f"CASE WHEN {value('o', f)} IS DISTINCT FROM {value('n', f)} THEN '{f.name}' END" for f in fields)
    newest = "QUALIFY row_number() OVER (PARTITION BY rtrim(encounter_id) ORDER BY record_seq DESC) = 1"
    return f"""
WITH o AS (SELECT * FROM encounter WHERE extracted_at < TIMESTAMP '2025-12-31' {newest}),
n AS (SELECT * FROM encounter {newest})
SELECT rtrim(n.encounter_id) AS encounter_id, CASE WHEN o.record_seq IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.record_seq AS old_record_seq, n.record_seq AS new_record_seq,
       CASE WHEN o.record_seq IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{differ}], lambda x: x IS NOT NULL) END AS changed_columns
FROM n LEFT JOIN o ON rtrim(o.encounter_id) = rtrim(n.encounter_id)
WHERE o.record_seq IS DISTINCT FROM n.record_seq
"""


LOG_STAY_CHANGES_SQL = _log_stay_changes_sql()

UPSERT_APPOINTMENT_CHANGES_SQL = with_ctes(CURRENT_BOOKINGS) + """
SELECT appt_id, change_seq, clinic_id, appt_dt, status, cancel_dt, check_in_delay_min FROM cur_appt
"""

COMPACT_AND_EXPIRE_VERSIONS_SQL = """
WITH m AS (SELECT DISTINCT strftime(changed_at, '%Y-%m') AS version_month FROM appointment ORDER BY 1 DESC LIMIT 3),
c AS (SELECT version_month, lower(replace(status, ' ', '')) AS s FROM m JOIN appointment ON strftime(changed_at, '%Y-%m') <= version_month
      QUALIFY row_number() OVER (PARTITION BY version_month, appt_id ORDER BY change_seq DESC) = 1)
SELECT version_month, count(*) AS bookings, count(*) FILTER (WHERE s = 'scheduled') AS scheduled,
       count(*) FILTER (WHERE s = 'completed') AS completed, count(*) FILTER (WHERE s = 'noshow') AS no_show,
       count(*) FILTER (WHERE s = 'cancelled') AS cancelled
FROM c GROUP BY version_month
"""

LOAD_ENCOUNTERS_INCREMENTAL_SQL = """
SELECT DISTINCT record_seq, encounter_id, patient_id, admit_dt, discharge_dt, net_revenue, extracted_at FROM encounter
"""

WRITE_CLUSTERED_FACTS_SQL = with_ctes(CURRENT_STAYS) + """
SELECT encounter_id, strftime(admit_dt, '%Y-%m') AS admit_month, admit_date, facility_id FROM cur_enc
"""

REPLACE_SNAPSHOT_DATES_SQL = """
WITH u AS (SELECT rtrim(site_id) AS unit_id, rtrim(facility_id) AS facility_id, staffed_beds FROM care_site
           WHERE rtrim(site_level) = 'unit' AND staffed_beds IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT rtrim(unit_id) AS unit_id, CAST(in_dt AS DATE) AS i, CAST(out_dt AS DATE) AS o,
             in_dt < TIMESTAMP '2025-03-01' AS early
      FROM unit_stay WHERE out_dt IS NULL OR out_dt >= in_dt),
g AS (SELECT d.day, u.unit_id, u.facility_id, (d.day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31') AS restated
      FROM u CROSS JOIN days d)
SELECT g.day AS census_date, g.unit_id, g.facility_id,
       CAST(count(s.unit_id) FILTER (WHERE s.i <= g.day AND (s.o IS NULL OR g.day < s.o)) AS INTEGER) AS occupied_beds,
       CAST(count(s.unit_id) FILTER (WHERE (s.i <= g.day AND (s.o IS NULL OR g.day < s.o))
                                      OR (s.i = g.day AND s.o = g.day)) AS INTEGER) AS patient_days
FROM g LEFT JOIN s ON s.unit_id = g.unit_id AND s.i <= g.day AND (s.o IS NULL OR s.o >= g.day)
  AND (g.restated OR s.early)
GROUP BY ALL
"""

PUBLISH_BI_MART_SQL = with_ctes(CURRENT_STAYS, READMISSION_FLAGS, LOOKUPS) + """
SELECT d.encounter_id, rtrim(f.site_name) AS facility_name, py.label AS payer, dg.label AS drg_name, d.discharge_date,
       CAST(greatest(date_diff('day', d.admit_date, d.discharge_date), 1) AS INTEGER) AS los_days,
       coalesce(fl.readmitted, false) AS readmitted, CAST(d.net_rev AS DECIMAL(18,2)) AS net_revenue
FROM disch d
LEFT JOIN care_site f ON rtrim(f.site_id) = d.facility_id AND rtrim(f.site_level) = 'facility'
LEFT JOIN lk py ON py.list_name = 'payer' AND py.code = d.payer_id
LEFT JOIN lk dg ON dg.list_name = 'drg' AND TRY_CAST(dg.code AS INTEGER) = d.drg_code
LEFT JOIN flags fl ON fl.encounter_id = d.encounter_id
"""


def _load_summary_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count FROM {table}")
    return "\nUNION ALL ".join(parts)


LOAD_SUMMARY_SQL = _load_summary_sql()
