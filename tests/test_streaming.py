"""File-stream ingest: validation, quarantine, first-application-wins and restart from checkpoint.

The visit and booking files below are made up for the test.
"""

from pyspark.sql import functions as F

from rows import raw, ts
from wardstar.session import fresh_dir
from wardstar.sources.tables import read_current
from wardstar.streaming import ingest


def visit(eid, acuity, extracted, disposition="admitted ", facility="F01"):
    return dict(ed_encounter_id=eid, patient_id="P1 ", facility_id=facility, unit_id="U1", payer_id="PY01",
                arrival_dt=ts("2025-01-01 10:15"), departure_dt=None, disposition=disposition, esi_acuity=acuity,
                extracted_at=ts(extracted))


def land(spark, landing, name, rows, table="ed_visit"):
    raw(spark, table, rows).coalesce(1).write.mode("errorifexists").parquet(f"{landing}/{name}")


def test_visit_stream_keeps_first_application_across_a_restart(spark):
    base = fresh_dir(spark, "visit-stream-test")
    landing, target, quarantine, checkpoint = (f"{base}/{x}" for x in ("landing", "visits", "quarantine", "ckpt"))
    land(spark, landing, "part-000", [visit("X1", " 2", "2025-01-01 11:00"), visit("X2", "x", "2025-01-01 11:00")])
    land(spark, landing, "part-001", [visit("X3", "9", "2025-01-01 12:00"), visit("X4", "4", "2025-01-01 12:00")])
    ingest.ingest_visits(spark, f"{landing}/part-*", target, quarantine, checkpoint)
    # second run after a restart: a redelivered X1 (with a later extract time) and a new visit
    land(spark, landing, "part-002", [visit("X1", "5", "2025-01-20 00:00", "Discharged"),
                                      visit("X5", "1", "2025-01-21 00:00", facility="F02")])
    ingest.ingest_visits(spark, f"{landing}/part-*", target, quarantine, checkpoint)
    got = {r.ed_encounter_id: (r.esi_acuity, r.disposition, r.patient_id) for r in
           ingest.read_visits(spark, target).collect()}
    assert got == {"X1": (2, "Admitted", "P1"), "X4": (4, "Admitted", "P1"), "X5": (1, "Admitted", "P1")}
    bad = {r.ed_encounter_id for r in ingest.latest_attempts(spark.read.parquet(quarantine)).collect()}
    assert bad == {"X2", "X3"}


def test_arrivals_board_counts_each_visit_once(spark):
    base = fresh_dir(spark, "board-test")
    landing, out, checkpoint = (f"{base}/{x}" for x in ("landing", "board", "ckpt"))
    land(spark, landing, "part-000", [visit("X1", "1", "2025-01-01 11:00"), visit("X2", "3", "2025-01-01 11:00")])
    ingest.arrivals_board(spark, f"{landing}/part-*", out, checkpoint)
    land(spark, landing, "part-001", [visit("X1", "1", "2025-01-02 11:00"), visit("X3", "2", "2025-01-09 11:00")])
    ingest.arrivals_board(spark, f"{landing}/part-*", out, checkpoint)
    rows = ingest.read_board(spark, out).collect()
    assert [(r.facility_id, str(r.window_start), r.arrivals, r.acuity_1_2) for r in rows] == [
        ("F01", "2025-01-01 10:00:00", 3, 2)]


def test_booking_stream_upserts_by_sequence_and_quarantines(spark):
    base = fresh_dir(spark, "booking-stream-test")
    landing, target, quarantine, checkpoint = (f"{base}/{x}" for x in ("landing", "bookings", "quarantine", "ckpt"))

    def booking(seq, status, clinic="C1", minutes=15, when="2025-02-03 09:00"):
        return dict(appt_id="A1", patient_id="P1", clinic_id=clinic, facility_id="F01", provider_id="D1",
                    payer_id="PY01", appt_type_id="AT1", scheduled_dt=ts("2025-01-01 08:00"), appt_dt=ts(when),
                    status=status, planned_duration_min=minutes, change_seq=seq, changed_at=ts("2025-01-01 08:00"))

    clinics = spark.createDataFrame([("C1",)], "clinic_id string")
    land(spark, landing, "part-000", [booking(1, "Scheduled"), booking(3, "No Show", when="2025-03-03 09:00")],
         "appointment")
    ingest.ingest_bookings(spark, f"{landing}/part-*", clinics, target, quarantine, checkpoint)
    # an older change arriving later is ignored; bad rows go to quarantine
    land(spark, landing, "part-001", [booking(2, "completed"), booking(4, "Completed", clinic="C9"),
                                      booking(5, "Completed", minutes=-5), booking(6, "Maybe")], "appointment")
    ingest.ingest_bookings(spark, f"{landing}/part-*", clinics, target, quarantine, checkpoint)
    schema = raw(spark, "appointment", []).withColumn("appt_month", F.lit("")).schema
    got = [(r.appt_id, r.change_seq, r.status, r.appt_month) for r in read_current(spark, target, schema).collect()]
    assert got == [("A1", 3, "NoShow", "2025-03")]
    assert ingest.latest_attempts(spark.read.parquet(quarantine)).count() == 3


def land_in_files(spark, landing, name, rows, table="ed_visit"):
    raw(spark, table, rows).repartition(len(rows)).write.parquet(f"{landing}/{name}")


def batches_in(spark, folder):
    return spark.read.parquet(folder).select("batch_id").distinct().count()


def test_board_takes_a_delivery_in_many_files_as_one_batch(spark):
    base = fresh_dir(spark, "board-files-test")
    landing, out = f"{base}/landing", f"{base}/board"
    land_in_files(spark, landing, "part-000", [visit(f"X{n}", "1", "2025-01-01 11:00", facility=f"F{n:02d}") for n in range(6)])
    ingest.arrivals_board(spark, f"{landing}/part-*", out, f"{base}/ckpt")
    assert batches_in(spark, out) == 1 and ingest.read_board(spark, out).count() == 6


def test_visits_of_a_delivery_in_many_files_are_stored_as_one_batch(spark):
    base = fresh_dir(spark, "visit-files-test")
    landing, target = f"{base}/landing", f"{base}/visits"
    land_in_files(spark, landing, "part-000", [visit(f"X{n}", "1", "2025-01-01 11:00") for n in range(6)])
    ingest.ingest_visits(spark, f"{landing}/part-*", target, f"{base}/quarantine", f"{base}/ckpt")
    assert batches_in(spark, target) == 1 and ingest.read_visits(spark, target).count() == 6


def test_bookings_of_a_delivery_in_many_files_are_applied_as_one_batch(spark):
    base = fresh_dir(spark, "booking-files-test")
    landing, target, quarantine = (f"{base}/{x}" for x in ("landing", "bookings", "quarantine"))
    rows = [dict(appt_id=f"A{n}", patient_id="P1", clinic_id="C1", facility_id="F01", provider_id="D1", payer_id="PY01",
                 appt_type_id="AT1", scheduled_dt=ts("2025-01-01 08:00"), appt_dt=ts("2025-02-03 09:00"), status="Maybe",
                 planned_duration_min=15, change_seq=n, changed_at=ts("2025-01-01 08:00")) for n in range(6)]
    land_in_files(spark, landing, "part-000", rows, "appointment")
    clinics = spark.createDataFrame([("C1",)], "clinic_id string")
    ingest.ingest_bookings(spark, f"{landing}/part-*", clinics, target, quarantine, f"{base}/ckpt")
    assert batches_in(spark, quarantine) == 1 and ingest.latest_attempts(spark.read.parquet(quarantine)).count() == 6


def test_ids_of_stored_visits_are_not_broadcast(spark):
    new, stored = (raw(spark, "ed_visit", [visit(x, "1", "2025-01-01 11:00") for x in ids]) for ids in (["X1", "X2"], ["X1"]))
    found = ingest.not_stored(new, stored)
    assert [r.ed_encounter_id for r in found.collect()] == ["X2"]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
