"""Distinct patients of any period and place, from stored daily summaries.

A summary is the number of visits of one facility and day and a HyperLogLog sketch of their patients. Sketches can be
merged in any order, and a patient in several of them counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import month_str, rtrim
from wardstar.sources import tables as TB

PRECISION = 16  # 65,536 registers: a standard error of 0.4%, in 64 KB for a sketch of very many patients
SUMMARY = "facility_id string, visit_date date, visits long, patients binary, visit_month string"


def summarize(visits: DataFrame) -> DataFrame:
    """One summary for each facility and day of visits (patient_id, facility_id, visit_date)."""
    return visits.groupBy(rtrim("facility_id").alias("facility_id"), "visit_date").agg(
        F.count("*").alias("visits"), F.hll_sketch_agg(rtrim("patient_id"), F.lit(PRECISION)).alias("patients"),
    ).withColumn("visit_month", month_str("visit_date"))


def add_visits(spark: SparkSession, target: str, visits: DataFrame) -> None:
    """Add visits that aren't stored yet to the daily summaries under ``target``, which needn't exist.

    Reads and writes only the months of these visits; in them, a summary without a new visit stays as it is.
    The same visits added twice count twice, but their patients once. Visits without a date are left out.
    """
    months = TB.month_keys(visits.select(month_str("visit_date").alias("month")), "month")
    schema = spark.createDataFrame([], SUMMARY).schema
    stored = TB.read_months(spark, [r for r in TB.newest_manifest(spark, target)[1] if r.month in months], schema)
    both = stored.unionByName(summarize(visits.filter(F.col("visit_date").isNotNull())))
    merged = both.groupBy("facility_id", "visit_date", "visit_month").agg(
        F.sum("visits").alias("visits"),
        F.when(F.count("*") == 1, F.max("patients")).otherwise(F.hll_union_agg("patients")).alias("patients"))
    TB.commit_months(spark, target, merged.select(*schema.names), "visit_month", "visit_date", ("facility_id",), months)


def reach(summaries: DataFrame, periods: Column) -> DataFrame:
    """(facility_id, period, visits, approx_patients) for each facility and, with a null facility_id, for all.

    ``periods`` is an array of the names of all periods that a ``visit_date`` belongs to.
    """
    merged = [F.sum("visits").alias("visits"), F.hll_union_agg("patients").alias("patients")]
    own = summaries.select("facility_id", F.explode(periods).alias("period"), "visits", "patients").groupBy(
        "facility_id", "period").agg(*merged)
    everywhere = own.groupBy("period").agg(*merged).withColumn("facility_id", F.lit(None).cast("string"))
    return own.unionByName(everywhere).select(
        "facility_id", "period", "visits", F.hll_sketch_estimate("patients").cast("double").alias("approx_patients"))
