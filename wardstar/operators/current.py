"""Current versions of change-feed records and distinct event rows.

The feeds carry several versions per record (an admission row, later a discharge
row; a booking, a reschedule, an outcome) plus exact repeats. The current version
is the one with the greatest sequence. It is picked with one aggregation per key
(``max_by`` per column), which combines map-side before the shuffle, so a key
that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import canonical, canonical_nospace, rtrim, trimmed_int
from wardstar.model import APPT_STATUSES, DISPOSITIONS, ENCOUNTER_TYPES, INSTRUMENTS


def latest_by(df: DataFrame, key: Column, order: str, key_name: str) -> DataFrame:
    """One row per key value: the row with the greatest ``order`` (ties are identical copies).

    Each column is its own ``max_by`` aggregate, all picking the row of the
    greatest sequence. Aggregates whose column a job never uses are pruned by
    the optimizer, so the scan reads only the columns the job needs.
    """
    others = [c for c in df.columns if c != key_name]
    return df.groupBy(key.alias(key_name)).agg(
        *[(F.max(order) if c == order else F.max_by(c, order)).alias(c) for c in others]
    )


def current_encounters(encounter: DataFrame) -> DataFrame:
    """Current stays: the greatest record_seq per trimmed encounter_id.

    IDs lose trailing spaces; encounter_type is canonical ('Inpatient'/'Observation');
    admit_date and discharge_date are derived; net_revenue keeps its raw value here.
    """
    enc = latest_by(encounter, rtrim("encounter_id"), "record_seq", "encounter_id")
    return (
        enc.withColumn("patient_id", rtrim("patient_id"))
        .withColumn("facility_id", rtrim("facility_id"))
        .withColumn("provider_id", rtrim("provider_id"))
        .withColumn("payer_id", rtrim("payer_id"))
        .withColumn("service_line_id", rtrim("service_line_id"))
        .withColumn("encounter_type", canonical("encounter_type", ENCOUNTER_TYPES))
        .withColumn("admit_date", F.to_date("admit_dt"))
        .withColumn("discharge_date", F.to_date("discharge_dt"))
    )


def is_discharged(enc: DataFrame | None = None) -> Column:
    """A stay is discharged when discharge_dt is set and not before admit_dt."""
    return F.col("discharge_dt").isNotNull() & (F.col("discharge_dt") >= F.col("admit_dt"))


def filled_net_revenue() -> Column:
    """The row's net revenue, else charges minus adjustments (null if either is null)."""
    return F.coalesce(F.col("net_revenue"), (F.col("total_charges") - F.col("total_adjustments")).cast("decimal(18,2)"))


def current_appointments(appointment: DataFrame) -> DataFrame:
    """Current bookings: the greatest change_seq per appt_id, with canonical status and appt_date."""
    appt = latest_by(appointment, F.col("appt_id"), "change_seq", "appt_id")
    return (
        appt.withColumn("status", canonical_nospace("status", APPT_STATUSES))
        .withColumn("patient_id", rtrim("patient_id"))
        .withColumn("appt_date", F.to_date("appt_dt"))
    )


def distinct_ed_visits(ed_visit: DataFrame) -> DataFrame:
    """One row per ed_encounter_id (repeats are identical), canonical disposition."""
    visits = ed_visit.dropDuplicates(["ed_encounter_id"])
    return (
        visits.withColumn("disposition", canonical("disposition", DISPOSITIONS))
        .withColumn("patient_id", rtrim("patient_id"))
        .withColumn("arrival_date", F.to_date("arrival_dt"))
    )


def accepted_ed_visits(ed_visit: DataFrame) -> DataFrame:
    """Distinct visits whose trimmed acuity casts to an integer."""
    return (
        distinct_ed_visits(ed_visit)
        .withColumn("esi_acuity", trimmed_int("esi_acuity"))
        .filter(F.col("esi_acuity").isNotNull())
    )


def current_patients(patient: DataFrame) -> DataFrame:
    """Current demographic version: the greatest updated_at per patient_id."""
    return latest_by(patient, rtrim("patient_id"), "updated_at", "patient_id")


def distinct_responses(survey_response: DataFrame) -> DataFrame:
    """One row per response_id (repeats are identical), canonical instrument."""
    return survey_response.dropDuplicates(["response_id"]).withColumn(
        "instrument", canonical("instrument", INSTRUMENTS)
    )


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key where the promise is that equal keys are identical copies."""
    return df.dropDuplicates([key])
