"""Jobs about patients across settings: how many a period reached, and their episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators import episodes, reach
from wardstar.operators.measures import visit_rows
from wardstar.plans.sql_common import CURRENT_BOOKINGS, CURRENT_STAYS, DISTINCT_VISITS, with_ctes
from wardstar.plans.warehouse import Warehouse
from wardstar.session import fresh_dir
from wardstar.sources import tables as TB


def patient_reach(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct patients per facility, and over all, in each calendar quarter and year.

    Stores the daily summaries of all visits, and answers from these alone.
    """
    wh, target = Warehouse(spark, root), f"{fresh_dir(spark, 'reach')}/daily"
    reach.add_visits(spark, target, visit_rows(wh.enc, wh.ed_visits, wh.appts))
    stored = TB.read_current(spark, target, spark.createDataFrame([], reach.SUMMARY).schema)
    year = F.year("visit_date").cast("string")
    return reach.reach(stored, F.array(year, F.concat(year, F.lit("-Q"), F.quarter("visit_date").cast("string"))))


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's stays, emergency visits and completed clinic visits, in episodes at least 30 days apart."""
    wh = Warehouse(spark, root)
    return episodes.care_episodes(wh.enc, wh.accepted_ed_visits, wh.appts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CARE_EPISODES_SQL = with_ctes(CURRENT_STAYS, DISTINCT_VISITS, CURRENT_BOOKINGS) + """,
ev AS (
  SELECT patient_id, 's' AS kind, admit_dt AS s, greatest(admit_dt, coalesce(discharge_dt, admit_dt)) AS e,
         coalesce(net_revenue, total_charges - total_adjustments) AS rev FROM cur_enc
  UNION ALL SELECT patient_id, 'e', arrival_dt, greatest(arrival_dt, coalesce(departure_dt, arrival_dt)), NULL
  FROM visits WHERE acuity IS NOT NULL
  UNION ALL SELECT patient_id, 'c', appt_dt, appt_dt, NULL FROM cur_appt WHERE status = 'Completed'),
marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY patient_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                           + INTERVAL 720 HOUR THEN 0 ELSE 1 END AS opens
  FROM ev WHERE patient_id <> 'P000000000'),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT patient_id, CAST(n AS INTEGER) AS episode_no, min(s) AS start_dt, max(e) AS end_dt, count(*) FILTER (WHERE kind = 's') AS stays,
       count(*) FILTER (WHERE kind = 'e') AS ed_visits, count(*) FILTER (WHERE kind = 'c') AS clinic_visits, sum(rev) AS net_revenue
FROM numbered GROUP BY patient_id, n
"""
