"""30-day unplanned readmission flags.

An index stay is flagged when any other unplanned inpatient stay of the same
patient, at any facility, starts strictly after its discharge time and on or
before its discharge date plus ``days``. ``lead()`` over stays is wrong: the next
stay may be planned and hide a later unplanned one.

The plan never pairs stays with each other. Discharge days of index stays and
admission days of unplanned stays are first reduced to one row per patient and
day, so the work per patient is bounded by the calendar, not by how many stays
the patient has; a placeholder patient carrying a large share of all stays cannot
blow up a task. Then one pass per patient over its days, ordered backwards in
time, carries the earliest later admission date to every discharge day; the
same-day case compares with the latest admission time of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.current import is_discharged


def index_stays(enc: DataFrame) -> DataFrame:
    """Inpatient, eligible, discharged current stays (discharge not before admission)."""
    return enc.filter(
        (F.col("encounter_type") == "Inpatient") & (F.col("is_index_eligible") == F.lit(True)) & is_discharged()
    )


def flag_readmissions(enc: DataFrame, days: int = 30) -> DataFrame:
    """Index stays of current encounters with a ``readmitted`` flag.

    ``enc`` holds current stays (see ``current_encounters``). Returns the index
    stays with encounter_id, patient_id, facility_id, discharge_dt,
    discharge_date and readmitted.

    One pass over the inpatient stays emits at most two day markers per stay
    (its discharge day if it is an index stay, its admission day if it is
    unplanned), reduced to one row per patient and day. A backward running
    minimum per patient then gives, for every day, the first later admission
    day; the same row carries the day's latest admission time for the
    same-day case. Index stays pick up their day's answer by an equality join.
    """
    inpatient = enc.filter(F.col("encounter_type") == "Inpatient").select(
        "encounter_id", "patient_id", "facility_id", "admit_dt", "admit_date", "discharge_dt", "discharge_date",
        "is_index_eligible", "is_planned_readmit")
    index_stay = (F.col("is_index_eligible") == F.lit(True)) & is_discharged()
    unplanned = ~F.coalesce(F.col("is_planned_readmit"), F.lit(False))
    marker = "struct<day: date, discharge: boolean, admit_dt: timestamp_ntz>"
    markers = inpatient.select("patient_id", F.explode(F.array(
        F.when(index_stay, F.struct(F.col("discharge_date").alias("day"), F.lit(True).alias("discharge"),
                                    F.lit(None).cast("timestamp_ntz").alias("admit_dt"))).cast(marker),
        F.when(unplanned, F.struct(F.col("admit_date").alias("day"), F.lit(False).alias("discharge"),
                                   F.col("admit_dt").alias("admit_dt"))).cast(marker),
    )).alias("m")).filter(F.col("m").isNotNull())
    per_day = markers.groupBy("patient_id", F.col("m.day").alias("day")).agg(
        F.max(F.col("m.discharge")).alias("has_discharge"),
        F.max(F.col("m.admit_dt")).alias("same_day_last_admit"),
    )
    later = Window.partitionBy("patient_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    answers = per_day.withColumn(
        "next_admit_date", F.min(F.when(F.col("same_day_last_admit").isNotNull(), F.col("day"))).over(later)
    ).filter("has_discharge").select(
        "patient_id", F.col("day").alias("discharge_date"), "next_admit_date", "same_day_last_admit")
    idx = inpatient.filter(index_stay).select("encounter_id", "patient_id", "facility_id", "discharge_dt",
                                              "discharge_date")
    flagged = idx.join(answers, ["patient_id", "discharge_date"], "left")
    readmitted = F.coalesce(
        (F.col("same_day_last_admit") > F.col("discharge_dt"))
        | (F.col("next_admit_date") <= F.date_add(F.col("discharge_date"), days)),
        F.lit(False),
    )
    return flagged.select(
        "encounter_id", "patient_id", "facility_id", "discharge_dt", "discharge_date", readmitted.alias("readmitted")
    )


def readmission_rate(enc: DataFrame, as_of: str, by: tuple[str, ...] = ("facility_id",), days: int = 30) -> DataFrame:
    """Readmissions over index stays with a full follow-up window before ``as_of``.

    Flags are computed over all current stays first; only then are index stays
    without ``days`` of follow-up dropped and the rest grouped.
    """
    flags = flag_readmissions(enc, days)
    kept = flags.filter(F.date_add(F.col("discharge_date"), days) <= F.to_date(F.lit(as_of)))
    return (
        kept.groupBy(*by)
        .agg(F.count("*").alias("index_stays"), F.count_if("readmitted").alias("readmissions"))
        .withColumn("readmission_rate", F.try_divide(F.col("readmissions").cast("double"), F.col("index_stays").cast("double")))
    )
