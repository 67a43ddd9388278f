"""Episodes of care: a patient's events with no long gap between them, in any setting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions import rtrim
from wardstar.operators.current import filled_net_revenue

PLACEHOLDER = "P000000000"  # stands for all unidentified patients


def care_episodes(stays: DataFrame, visits: DataFrame, bookings: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per episode. An event joins the running one if it starts at most ``gap_days`` after its latest end.

    ``stays``, ``visits`` and ``bookings`` hold current rows; only completed bookings count. An end that is missing
    or before the start equals the start. Events are first summed for each patient and day, within which no gap can
    lie, so a patient's work is bounded by the calendar, however many events there are.
    """
    def events(rows: DataFrame, setting: str, start: str, end: str, revenue=F.lit(None)) -> DataFrame:
        return rows.select(
            rtrim("patient_id").alias("patient_id"), F.lit(setting).alias("setting"), F.col(start).alias("start_dt"),
            F.greatest(start, end).alias("end_dt"), revenue.cast("decimal(18,2)").alias("revenue"))

    found = events(stays, "stay", "admit_dt", "discharge_dt", filled_net_revenue()).unionByName(
        events(visits, "ed", "arrival_dt", "departure_dt")).unionByName(
        events(bookings.filter(F.col("status") == "Completed"), "clinic", "appt_dt", "appt_dt"))
    counts = {"stays": "stay", "ed_visits": "ed", "clinic_visits": "clinic"}
    days = found.filter(F.col("patient_id") != PLACEHOLDER).groupBy("patient_id", F.to_date("start_dt").alias("day")).agg(
        F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt"), F.sum("revenue").alias("revenue"),
        *[F.count_if(F.col("setting") == setting).alias(name) for name, setting in counts.items()])
    by_day = Window.partitionBy("patient_id").orderBy("day")
    latest = F.max("end_dt").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_dt") > latest + F.expr(f"INTERVAL {gap_days * 24} HOURS"), F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("episode_no", F.sum("opens").over(by_day).cast("int"))
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt"), *[F.sum(name).alias(name) for name in counts],
        F.sum("revenue").cast("decimal(28,2)").alias("net_revenue"))
