"""Dashboard measures beyond the core set: readmissions by service line, unit census peaks,
the receivables roll-forward and survey results by readmission outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.functions import month_str, ratio
from wardstar.model import ED_DECISION
from wardstar.operators import measures as M
from wardstar.operators.periods import month_spine
from wardstar.operators.readmission import flag_readmissions
from wardstar.plans.builders import FACT_AR_SNAPSHOT_SQL, FACT_CENSUS_DAILY_SQL
from wardstar.plans.sql_common import CURRENT_STAYS, DISTINCT_VISITS, READMISSION_FLAGS, with_ctes
from wardstar.plans.warehouse import Period, Warehouse


def readmission_rate_by_service_line(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """The 30-day readmission rate per facility and service line of the index stay
    (full follow-up only; a stay without a service line is its own group)."""
    wh = Warehouse(spark, root)
    lines = wh.enc.select("encounter_id", "service_line_id")
    flags = flag_readmissions(wh.enc).filter(F.date_add("discharge_date", 30) <= F.to_date(F.lit(period.as_of)))
    out = flags.join(lines, "encounter_id", "left").groupBy("facility_id", "service_line_id").agg(
        F.count("*").alias("index_stays"), F.count_if("readmitted").alias("readmissions"))
    return out.withColumn("readmission_rate", ratio("readmissions", "index_stays"))


def unit_census_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and month: the highest midnight census, the first day it was reached, and that
    peak over staffed beds."""
    census = Warehouse(spark, root).census.withColumn("month", month_str("census_date"))
    peak = census.groupBy("unit_id", "month").agg(
        F.max("occupied_beds").alias("peak_occupied"),
        F.min_by("census_date", F.struct(-F.col("occupied_beds"), F.col("census_date"))).alias("peak_date"),
        F.max_by("staffed_beds", F.struct(-F.col("occupied_beds"), F.col("census_date"))).alias("staffed_beds"),
    )
    return peak.withColumn("peak_over_staffed", ratio("peak_occupied", "staffed_beds"))


def ar_rollforward(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Per facility and month: opening receivables, charges, payments, adjustments and closing
    receivables, where opening plus the month's postings equals closing (the month-end
    snapshot balance)."""
    wh = Warehouse(spark, root, period)
    month_end = F.last_day("post_date")
    flows = wh.postings.filter(F.trunc("post_date", "month").between(F.lit(period.first_month).cast("date"), F.lit(period.last_month).cast("date"))) \
        .groupBy("facility_id", month_end.alias("snapshot_date")).agg(
            *[F.coalesce(F.sum(F.when(F.col("posting_type") == t, F.col("amount"))), F.lit(0)).alias(f"{t}s")
              for t in ("charge", "payment", "adjustment")])
    closing = wh.ar.groupBy("facility_id", "snapshot_date").agg(F.sum("ar_balance").alias("closing_balance"))
    rows = closing.join(flows, ["facility_id", "snapshot_date"], "full")
    w = Window.partitionBy("facility_id").orderBy("snapshot_date")
    out = rows.withColumn("opening_balance", F.coalesce(F.lag("closing_balance").over(w), F.lit(0)))
    zero = F.lit(0).cast("decimal(28,2)")
    return out.select(
        "facility_id", month_str("snapshot_date").alias("month"),
        F.col("opening_balance").cast("decimal(28,2)").alias("opening_balance"),
        F.coalesce(F.col("charges"), zero).cast("decimal(28,2)").alias("charges"),
        F.coalesce(F.col("payments"), zero).cast("decimal(28,2)").alias("payments"),
        F.coalesce(F.col("adjustments"), zero).cast("decimal(28,2)").alias("adjustments"),
        F.coalesce(F.col("closing_balance"), zero).cast("decimal(28,2)").alias("closing_balance"),
    )


def survey_readmission_link(spark: SparkSession, root: str) -> DataFrame:
    """Top-box rate and mean score of inpatient survey responses (scores 1 to 5) linked to an index
    stay, split by whether that stay was readmitted within 30 days."""
    wh = Warehouse(spark, root)
    flags = flag_readmissions(wh.enc).select(F.col("encounter_id").alias("_e"), "readmitted")
    scored = wh.survey.filter((F.col("instrument") == "Inpatient") & F.col("score").between(1, 5))
    linked = scored.join(flags, F.rtrim("linked_encounter_id") == F.col("_e"), "inner")
    out = linked.groupBy("readmitted", "survey_domain_id").agg(
        F.count("*").alias("responses"), F.count_if(F.col("score") == 5).alias("_top"),
        F.avg("score").alias("mean_score"))
    return out.select("readmitted", "survey_domain_id", "responses", ratio("_top", "responses").alias("top_box_rate"),
                      "mean_score")


def ed_lwbs_trend(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Monthly share of emergency visits that left without being seen, per facility, over every month
    of the period, with the trailing three-month share (visits summed over the months first)."""
    visits = Warehouse(spark, root).ed_visits
    monthly = visits.groupBy("facility_id", month_str("arrival_dt").alias("month")).agg(
        F.count("*").alias("visits"), F.count_if(F.col("disposition") == "LWBS").alias("lwbs"))
    spine = month_spine(visits.select("facility_id").distinct(), period.first_month, period.last_month)
    dense = spine.join(monthly, ["facility_id", "month"], "left").select(
        "facility_id", "month", F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("lwbs", F.lit(0)).alias("lwbs"))
    w = Window.partitionBy("facility_id").orderBy("month").rowsBetween(-2, 0)
    return dense.select(
        "facility_id", "month", "visits", "lwbs", ratio("lwbs", "visits").alias("lwbs_share"),
        ratio(F.sum("lwbs").over(w), F.sum("visits").over(w)).alias("lwbs_share_3m"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


READMISSION_RATE_BY_SERVICE_LINE_SQL = with_ctes(CURRENT_STAYS, READMISSION_FLAGS) + """
SELECT f.facility_id, e.service_line_id, count(*) AS index_stays, count(*) FILTER (WHERE f.readmitted) AS readmissions,
       CAST(count(*) FILTER (WHERE f.readmitted) AS DOUBLE) / count(*) AS readmission_rate
FROM flags f JOIN cur_enc e USING (encounter_id)
WHERE f.discharge_date + INTERVAL 30 DAY <= DATE '2025-12-31' GROUP BY ALL
"""

UNIT_CENSUS_PEAK_SQL = f"""
WITH c AS ({FACT_CENSUS_DAILY_SQL.strip()}),
r AS (SELECT *, strftime(census_date, '%Y-%m') AS month,
             row_number() OVER (PARTITION BY unit_id, strftime(census_date, '%Y-%m')
                                ORDER BY occupied_beds DESC, census_date) AS rn FROM c)
SELECT unit_id, month, occupied_beds AS peak_occupied, census_date AS peak_date, staffed_beds,
       CAST(occupied_beds AS DOUBLE) / nullif(staffed_beds, 0) AS peak_over_staffed
FROM r WHERE rn = 1
"""

AR_ROLLFORWARD_SQL = f"""
WITH a AS ({FACT_AR_SNAPSHOT_SQL.strip()}),
cl AS (SELECT facility_id, snapshot_date, sum(ar_balance) AS bal FROM a GROUP BY ALL),
p AS (SELECT DISTINCT ON (posting_id) * FROM ar_ledger),
fl AS (SELECT facility_id, last_day(post_date) AS snapshot_date,
              coalesce(sum(amount) FILTER (WHERE posting_type = 'charge'), 0) AS ch,
              coalesce(sum(amount) FILTER (WHERE posting_type = 'payment'), 0) AS pa,
              coalesce(sum(amount) FILTER (WHERE posting_type = 'adjustment'), 0) AS ad
       FROM p WHERE last_day(post_date) BETWEEN DATE '2024-01-31' AND DATE '2025-12-31' GROUP BY ALL),
k AS (SELECT facility_id, snapshot_date FROM cl UNION SELECT facility_id, snapshot_date FROM fl)
SELECT k.facility_id, strftime(k.snapshot_date, '%Y-%m') AS month,
       coalesce((SELECT bal FROM cl c2 WHERE c2.facility_id = k.facility_id AND c2.snapshot_date =
                 (SELECT max(k2.snapshot_date) FROM k k2 WHERE k2.facility_id = k.facility_id
                  AND k2.snapshot_date < k.snapshot_date)), 0) AS opening_balance,
       coalesce(fl.ch, 0) AS charges, coalesce(fl.pa, 0) AS payments, coalesce(fl.ad, 0) AS adjustments,
       coalesce(cl.bal, 0) AS closing_balance
FROM k LEFT JOIN cl USING (facility_id, snapshot_date) LEFT JOIN fl USING (facility_id, snapshot_date)
"""

SURVEY_READMISSION_LINK_SQL = with_ctes(CURRENT_STAYS, READMISSION_FLAGS) + """,
s AS (SELECT DISTINCT ON (response_id) * FROM survey_response)
SELECT f.readmitted, s.survey_domain_id, count(*) AS responses,
       CAST(count(*) FILTER (WHERE s.score = 5) AS DOUBLE) / count(*) AS top_box_rate, avg(s.score) AS mean_score
FROM s JOIN flags f ON f.encounter_id = rtrim(s.linked_encounter_id)
WHERE lower(trim(s.instrument)) = 'inpatient' AND s.score BETWEEN 1 AND 5
GROUP BY ALL
"""

ED_LWBS_TREND_SQL = with_ctes(DISTINCT_VISITS) + """,
f AS (SELECT DISTINCT facility_id FROM visits),
months AS (SELECT strftime(CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))
                                AS DATE), '%Y-%m') AS month),
m AS (SELECT facility_id, strftime(arrival_dt, '%Y-%m') AS month, count(*) AS visits,
             count(*) FILTER (WHERE disposition = 'LWBS') AS lwbs FROM visits GROUP BY ALL),
g AS (SELECT f.facility_id, months.month, coalesce(m.visits, 0) AS visits, coalesce(m.lwbs, 0) AS lwbs
      FROM f CROSS JOIN months LEFT JOIN m USING (facility_id, month))
SELECT g.facility_id, g.month, g.visits, g.lwbs, CAST(g.lwbs AS DOUBLE) / nullif(g.visits, 0) AS lwbs_share,
       CAST(sum(h.lwbs) AS DOUBLE) / nullif(sum(h.visits), 0) AS lwbs_share_3m
FROM g JOIN g h ON h.facility_id = g.facility_id
  AND h.month BETWEEN strftime(CAST(g.month || '-01' AS DATE) - INTERVAL 2 MONTH, '%Y-%m') AND g.month
GROUP BY g.facility_id, g.month, g.visits, g.lwbs
"""


def ed_boarding_time(spark: SparkSession, root: str) -> DataFrame:
    """Boarding minutes of admitted emergency patients per facility and arrival month."""
    decisions = spark.read.schema(ED_DECISION).parquet(f"{root}/ed_decision.parquet")
    return M.ed_boarding_time(Warehouse(spark, root).accepted_ed_visits, decisions)


ED_BOARDING_TIME_SQL = with_ctes(DISTINCT_VISITS) + """,
d AS (SELECT rtrim(ed_encounter_id) AS id, decision_dt FROM ed_decision
      QUALIFY row_number() OVER (PARTITION BY rtrim(ed_encounter_id) ORDER BY decision_seq DESC) = 1),
w AS (SELECT facility_id, strftime(arrival_dt, '%Y-%m') AS arrival_month,
             CASE WHEN decision_dt BETWEEN arrival_dt AND departure_dt
                  THEN (epoch_us(departure_dt) - epoch_us(decision_dt)) / 60000000.0 END AS m
      FROM visits v LEFT JOIN d ON d.id = rtrim(v.ed_encounter_id) WHERE disposition = 'Admitted' AND acuity IS NOT NULL)
SELECT facility_id, arrival_month, count(*) AS admitted_visits, count(m) AS timed_visits, avg(m) AS mean_minutes,
       quantile_cont(m, 0.5) AS median_minutes, quantile_cont(m, 0.9) AS p90_minutes
FROM w GROUP BY ALL
"""
