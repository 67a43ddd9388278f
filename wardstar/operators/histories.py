"""Care histories of de-identified patients: events stay linked and in order, without ids, dates or places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import rtrim
from wardstar.operators.current import is_discharged
from wardstar.operators.measures import los_days


def linked_histories(released: DataFrame, pseudonym, stays: DataFrame, visits: DataFrame, bookings: DataFrame,
                     infections: DataFrame) -> DataFrame:
    """One row per event of a released patient, dated in days since the patient's first event.

    ``released`` has (pseudo_id, age_band, sex, zip3); ``pseudonym`` turns a column of patient ids into pseudo_id.
    First dates are one aggregate per patient, combined before the shuffle, so a patient with very many events
    costs no single task. Stays also carry their DRG and their days, null while open.
    """
    def events(rows: DataFrame, kind: str, time: str, drg=None, days=None) -> DataFrame:
        return rows.select(
            pseudonym(rtrim("patient_id")).alias("pseudo_id"), F.lit(kind).alias("event_type"), F.to_date(time).alias("day"),
            (F.lit(None) if drg is None else drg).cast("int").alias("drg_code"),
            (F.lit(None) if days is None else days).cast("int").alias("los_days"))

    found = events(stays, "stay", "admit_dt", F.col("drg_code"), F.when(is_discharged(), los_days())).unionByName(
        events(visits, "ed", "arrival_dt")).unionByName(events(bookings, "appointment", "appt_dt")).unionByName(
        events(infections, "infection", "event_dt"))
    first = found.groupBy("pseudo_id").agg(F.min("day").alias("first_day"))
    return found.join(released.join(first, "pseudo_id"), "pseudo_id").select(
        "pseudo_id", "age_band", "sex", "zip3", "event_type", F.year("day").alias("event_year"),
        F.date_diff("day", "first_day").alias("days_since_first"), "drg_code", "los_days")
