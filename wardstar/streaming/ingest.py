"""Structured Streaming over extract files landing in a folder.

Each job reads new files with the extract's explicit schema and processes them in
micro-batches with ``foreachBatch``. Progress lives in the checkpoint folder; the
writes of a batch go to a new attempt folder under its batch id (readers take the
newest attempt) or are upserts by record sequence, so a batch that is replayed
after a failure or restart leaves the same result and no earlier file is replaced. No watermark is
used: late rows are always applied, never dropped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import canonical, canonical_nospace, rtrim, trimmed_int
from wardstar.model import APPT_STATUSES, DISPOSITIONS, RAW_SCHEMAS
from wardstar.sources.tables import table_exists, upsert


def _read_stream(spark: SparkSession, landing: str, table: str, batch_bytes: int | None) -> DataFrame:
    """New files of a landing folder; a micro-batch takes all that wait, or as many as ``batch_bytes`` allows.

    Each batch also reads and rewrites some of what earlier ones stored, so a delivery cut into a number of
    batches that grows with its size would take time that grows with the square of it.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    return (reader if batch_bytes is None else reader.option("maxBytesPerTrigger", batch_bytes)).parquet(landing)


def _attempt_path(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at one micro-batch. A batch replayed after a failure or
    restart writes a new attempt instead of replacing files of an earlier run."""
    return f"{folder}/batch_id={batch_id}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempts(df: DataFrame) -> DataFrame:
    """Rows of the newest complete attempt of every micro-batch (attempts of one batch are equal)."""
    newest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(newest, ["batch_id", "attempt"], "left_semi")


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _reasons(bad: dict[str, Column]) -> Column:
    """The names of the conditions that hold; array_compact would take these rows out of generated code."""
    return F.array_remove(F.array(*[F.when(cond, F.lit(name)).otherwise(F.lit("")) for name, cond in bad.items()]), "")


# ---------------------------------------------------------------- bookings


def validate_bookings(batch: DataFrame, clinic_ids: DataFrame) -> DataFrame:
    """Booking changes with their rejection reasons (empty when accepted) and canonical status."""
    clinics = clinic_ids.select(F.col("clinic_id").alias("_clinic")).distinct()
    checked = batch.withColumn("status", canonical_nospace("status", APPT_STATUSES)).join(
        clinics, F.col("clinic_id") == F.col("_clinic"), "left")
    return checked.withColumn("reasons", _reasons({
        "clinic_id": F.col("_clinic").isNull(),
        "planned_duration_min": ~F.coalesce(F.col("planned_duration_min") > 0, F.lit(False)),
        "status": F.col("status").isNull(),
    })).drop("_clinic")


def ingest_bookings(spark: SparkSession, landing: str, clinic_ids: DataFrame, target: str, quarantine: str,
                    checkpoint: str, batch_bytes: int | None = None) -> None:
    """Validate each micro-batch of booking changes, quarantine bad rows, upsert the rest by change_seq."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = validate_bookings(batch, clinic_ids)
        rejected = checked.filter(F.size("reasons") > 0)
        rejected.write.mode("errorifexists").parquet(_attempt_path(quarantine, batch_id))
        accepted = checked.filter(F.size("reasons") == 0).drop("reasons")
        upsert(batch.sparkSession, target, accepted, F.col("appt_id"), "appt_id", "change_seq",
               lambda: F.date_format("appt_dt", "yyyy-MM"), "appt_month", "appt_dt", ("clinic_id",))

    _run(_read_stream(spark, landing, "appointment", batch_bytes).writeStream.foreachBatch(apply), checkpoint)


# ---------------------------------------------------------------- emergency visits


def validate_visits(batch: DataFrame) -> DataFrame:
    acuity = trimmed_int("esi_acuity")
    return batch.withColumn("esi_acuity", acuity).withColumn(
        "disposition", canonical("disposition", DISPOSITIONS)).withColumn(
        "reasons", _reasons({"esi_acuity": F.col("esi_acuity").isNull() | ~F.col("esi_acuity").between(1, 5)}))


VISIT_COLUMNS = ["ed_encounter_id", "patient_id", "facility_id", "arrival_dt", "arrival_date", "departure_dt",
                 "disposition", "esi_acuity"]


def not_stored(visits: DataFrame, stored: DataFrame) -> DataFrame:
    """Visits without a stored row. Stored ids grow with the table, so they are shuffled and never broadcast."""
    return visits.join(stored.select("ed_encounter_id").hint("merge"), "ed_encounter_id", "left_anti")


def ingest_visits(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                  batch_bytes: int | None = None) -> None:
    """Keep the first application of each visit; bad acuity goes to quarantine.

    A batch writes only visits whose key is not stored by an earlier batch, into
    a new attempt folder of its ``batch_id``, so redelivered and late rows change
    nothing after a visit's first application. A redelivered visit has the arrival
    time it had before, so only stored visits of the batch's arrival days are read.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        checked = validate_visits(batch.withColumn("raw_acuity", F.col("esi_acuity")))
        checked.filter(F.size("reasons") > 0).write.mode("errorifexists").parquet(
            _attempt_path(quarantine, batch_id))
        ok = checked.filter(F.size("reasons") == 0)
        first = ok.groupBy("ed_encounter_id").agg(
            F.min_by(F.struct(*[c for c in ok.columns if c != "ed_encounter_id"]), "extracted_at").alias("_r")
        ).select("ed_encounter_id", "_r.*")
        first = first.withColumn("patient_id", rtrim("patient_id")).withColumn("arrival_date", F.to_date("arrival_dt"))
        if table_exists(session, target):
            earlier = latest_attempts(session.read.parquet(target)).filter(F.col("batch_id") < batch_id)
            day = F.to_date("arrival_dt")
            days = ok.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
            same_days = earlier.filter(F.col("arrival_date").between(F.lit(days["first"]), F.lit(days["last"])))
            first = not_stored(first, same_days)
        first.select(*VISIT_COLUMNS).write.mode("errorifexists").parquet(_attempt_path(target, batch_id))

    _run(_read_stream(spark, landing, "ed_visit", batch_bytes).writeStream.foreachBatch(apply), checkpoint)


def read_visits(spark: SparkSession, target: str) -> DataFrame:
    return latest_attempts(spark.read.parquet(target)).select(*VISIT_COLUMNS)


# ---------------------------------------------------------------- live arrivals board


def arrivals_board(spark: SparkSession, landing: str, out: str, checkpoint: str, batch_bytes: int | None = None) -> None:
    """Arrivals per facility and clock hour, updated as files land.

    Redelivered visits are dropped by their id (the dedup state keeps every id,
    so a copy arriving any time later is still recognised); without a
    watermark, a late visit still updates its hour. Each micro-batch writes
    the windows it changed with their new totals under its batch id.
    """
    visits = _read_stream(spark, landing, "ed_visit", batch_bytes)
    acuity = trimmed_int("esi_acuity")
    counts = (
        visits.dropDuplicates(["ed_encounter_id"])
        .groupBy("facility_id", F.window("arrival_dt", "1 hour").alias("w"))
        .agg(F.count("*").alias("arrivals"), F.count_if(acuity.isin(1, 2)).alias("acuity_1_2"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select("facility_id", F.col("w.start").alias("window_start"), "arrivals", "acuity_1_2").write.mode(
            "errorifexists").parquet(_attempt_path(out, batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def read_board(spark: SparkSession, out: str) -> DataFrame:
    """The board as of the last batch: each window's most recent total."""
    updates = latest_attempts(spark.read.parquet(out))
    latest = updates.groupBy("facility_id", "window_start").agg(
        F.max_by(F.struct("arrivals", "acuity_1_2"), "batch_id").alias("_v"))
    return latest.select("facility_id", "window_start", "_v.arrivals", "_v.acuity_1_2")
