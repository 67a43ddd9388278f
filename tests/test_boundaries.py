"""Boundary cases of the builders, joins and measures on small hand-written rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import d, money, raw, stay, ts
from wardstar.operators import builders as B
from wardstar.operators import joins as J
from wardstar.operators import measures as M
from wardstar.operators import quality as Q
from wardstar.operators.current import current_appointments, current_encounters
from wardstar.operators.readmission import flag_readmissions


def flags(spark, rows):
    enc = current_encounters(raw(spark, "encounter", rows))
    return {r.encounter_id: r.readmitted for r in flag_readmissions(enc).collect()}


def test_readmission_day_30_counts_and_day_31_does_not(spark):
    got = flags(spark, [
        stay("A", "P1", "2025-01-01 08:00", "2025-01-05 10:00"),
        stay("B", "P1", "2025-02-04 09:00", "2025-02-06 10:00", eligible=False),   # day 30 after A
        stay("C", "P2", "2025-01-01 08:00", "2025-01-05 10:00"),
        stay("D", "P2", "2025-02-05 09:00", "2025-02-06 10:00", eligible=False),   # day 31 after C
    ])
    assert got == {"A": True, "C": False}


def test_planned_stay_does_not_hide_a_later_unplanned_one(spark):
    got = flags(spark, [
        stay("A", "P1", "2025-01-01 08:00", "2025-01-05 10:00"),
        stay("B", "P1", "2025-01-10 08:00", "2025-01-11 10:00", planned=True, eligible=False),
        stay("C", "P1", "2025-01-25 08:00", "2025-01-26 10:00", eligible=False),
    ])
    assert got["A"] is True


def test_readmission_edge_cases(spark):
    got = flags(spark, [
        # admission exactly at the discharge time does not count
        stay("A", "P1", "2025-01-01 08:00", "2025-01-05 10:00"),
        stay("B", "P1", "2025-01-05 10:00", "2025-01-06 10:00", eligible=False),
        # null eligibility: not an index stay
        stay("C", "P2", "2025-01-01 08:00", "2025-01-05 10:00", eligible=None),
        stay("D", "P2", "2025-01-06 08:00", "2025-01-07 10:00", eligible=False),
        # open stay: not an index stay
        stay("E", "P3", "2025-01-01 08:00"),
        # same-day readmission later that day counts; observation stays never do
        stay("F", "P4", "2025-03-01 08:00", "2025-03-02 09:00"),
        stay("G", "P4", "2025-03-02 18:00", "2025-03-03 09:00", eligible=False),
        stay("H", "P5", "2025-03-01 08:00", "2025-03-02 09:00"),
        stay("I", "P5", "2025-03-03 08:00", "2025-03-04 09:00", typ="Observation"),
        # a null planned flag counts as unplanned; a trailing space in the patient id is ignored
        stay("K", "P6", "2025-04-01 08:00", "2025-04-02 09:00"),
        stay("L", "P6 ", "2025-04-10 08:00", "2025-04-11 09:00", planned=None, eligible=False),
    ])
    assert got == {"A": False, "F": True, "H": False, "K": True}


def test_latest_version_wins_and_repeats_count_once(spark):
    rows = [
        stay("A", "P1", "2025-01-01 08:00", seq=1),
        stay("A", "P1", "2025-01-01 08:00", "2025-01-04 08:00", seq=3),
        stay("A", "P1", "2025-01-01 08:00", "2025-01-03 08:00", seq=2),
        stay("A", "P1", "2025-01-01 08:00", "2025-01-04 08:00", seq=3),
    ]
    enc = current_encounters(raw(spark, "encounter", rows)).collect()
    assert len(enc) == 1 and enc[0].record_seq == 3 and enc[0].discharge_date == d("2025-01-04")


def test_fiscal_calendar_leap_day(spark):
    bounds = spark.createDataFrame([(d("2000-02-28"), d("2000-03-01"))], "lo date, hi date")
    cal = {r.date: r for r in B.calendar(bounds, 7).collect()}
    leap = cal[d("2000-02-29")]
    assert (leap.date_key, leap.fiscal_year, leap.fiscal_quarter, leap.fiscal_period) == (20000229, 2000, 3, 8)
    assert leap.month_name == "February" and leap.day_of_week == "Tuesday" and not leap.is_weekend
    assert len(cal) == 3


def test_fiscal_year_starts_in_july(spark):
    bounds = spark.createDataFrame([(d("2024-06-29"), d("2024-07-01"))], "lo date, hi date")
    cal = {r.date: r for r in B.calendar(bounds, 7).collect()}
    first = cal[d("2024-07-01")]
    assert (first.fiscal_year, first.fiscal_quarter, first.fiscal_period) == (2025, 1, 1)
    assert cal[d("2024-06-29")].is_weekend  # a Saturday


def sites(spark):
    return raw(spark, "care_site", [
        dict(site_id="F01", site_level="facility", facility_id="F01", site_name="General", site_type="Acute",
             city="Town", state="AZ"),
        dict(site_id="U1", site_level="unit", facility_id="F01", site_name="Ward", site_type="ICU", staffed_beds=2),
        dict(site_id="C1", site_level="clinic", facility_id="F01", site_name="Clinic", city="Town"),
    ])


def test_census_same_day_stay_is_a_patient_day_not_a_bed(spark):
    stays = raw(spark, "unit_stay", [
        dict(encounter_id="E1", facility_id="F01", unit_id="U1", in_dt=ts("2025-01-02 08:00"),
             out_dt=ts("2025-01-02 17:00")),
        dict(encounter_id="E2", facility_id="F01", unit_id="U1", in_dt=ts("2024-12-30 08:00"),
             out_dt=ts("2025-01-03 09:00")),
        dict(encounter_id="E3", facility_id="F01", unit_id="U1", in_dt=ts("2025-01-03 08:00")),
        # ends before it starts: counts nowhere
        dict(encounter_id="E4", facility_id="F01", unit_id="U1", in_dt=ts("2025-01-02 08:00"),
             out_dt=ts("2025-01-01 08:00")),
    ])
    census = {r.census_date: r for r in B.fact_census_daily(stays, sites(spark), "2025-01-01", "2025-01-04").collect()}
    assert [(census[d(x)].occupied_beds, census[d(x)].patient_days) for x in
            ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"]] == [(1, 1), (1, 2), (1, 1), (1, 1)]
    assert census[d("2025-01-01")].staffed_beds == 2 and census[d("2025-01-01")].facility_id == "F01"


def test_device_days_cover_both_calendar_days_and_count_a_stay_once(spark):
    dev = [("CENTRAL LINE ", ts("2025-01-01 23:00"), ts("2025-01-02 01:00")),
           ("Central Line", ts("2025-01-02 05:00"), ts("2025-01-02 06:00")),
           ("Ventilator", ts("2025-01-05 05:00"), ts("2025-01-04 06:00"))]
    stays = raw(spark, "unit_stay", [dict(encounter_id="E1", facility_id="F01", unit_id="U1",
                                          in_dt=ts("2025-01-01 08:00"), devices=dev)])
    got = {(r.device_date, r.device_type): r.device_days
           for r in B.fact_device_days(stays, sites(spark), "2025-12-31").collect()}
    assert got == {(d("2025-01-01"), "Central Line"): 1, (d("2025-01-02"), "Central Line"): 1}


def test_aging_bucket_edges(spark):
    post = [dict(posting_id=i, encounter_id="E", facility_id="F01", payer_id="PY01", bill_date=bill,
                 post_date=bill, amount=money(amt), posting_type="charge")
            for i, (bill, amt) in enumerate([(d("2025-12-01"), 1), (d("2025-11-30"), 10), (d("2025-09-02"), 100),
                                             (d("2025-09-01"), 1000), (d("2025-12-20"), -5)])]
    snap = B.fact_ar_snapshot(raw(spark, "ar_ledger", post), "2025-12-01", "2025-12-01").collect()
    assert len(snap) == 1
    s = snap[0]
    assert (s.ar_0_30, s.ar_31_60, s.ar_91_120, s.ar_120_plus) == (money(-4), money(10), money(100), money(1000))
    assert s.ar_balance == s.ar_0_30 + s.ar_31_60 + s.ar_61_90 + s.ar_91_120 + s.ar_120_plus


def slot(i, when, booked=None, released="2024-01-01 00:00"):
    return dict(slot_id=i, clinic_id="C1", appt_type_id="AT1", slot_dt=ts(when),
                booked_dt=ts(booked) if booked else None, released_dt=ts(released))


def test_third_next_available(spark):
    monday = "2025-03-03"
    two_open = [slot(1, "2025-03-04 09:00"), slot(2, "2025-03-05 09:00"),
                slot(3, "2025-03-06 09:00", booked="2025-03-01 09:00")]
    assert B.fact_tna_snapshot(raw(spark, "appt_slot", two_open), monday, monday).count() == 0
    same_day = [slot(1, "2025-03-03 09:00"), slot(2, "2025-03-03 10:00"), slot(3, "2025-03-03 11:00"),
                slot(4, "2025-03-03 12:00", booked="2025-03-03 08:00")]
    rows = B.fact_tna_snapshot(raw(spark, "appt_slot", same_day), monday, monday).collect()
    assert [(r.third_next_available_date, r.tna_days) for r in rows] == [(d(monday), 0)]


def test_survey_context_prefers_the_stay(spark):
    enc = current_encounters(raw(spark, "encounter", [stay("E1", "P1", "2025-01-01 08:00", provider_id="D9")]))
    appts = current_appointments(raw(spark, "appointment", [dict(
        appt_id="A1", patient_id="P2", clinic_id="C1", facility_id="F01", provider_id="D2", payer_id="PY02",
        appt_type_id="AT1", scheduled_dt=ts("2025-01-01 08:00"), appt_dt=ts("2025-01-05 08:00"),
        status="Completed", planned_duration_min=15, change_seq=1, changed_at=ts("2025-01-05 09:00"))]))
    resp = raw(spark, "survey_response", [
        dict(response_id="R1", linked_encounter_id="E1", linked_appt_id="A1"),
        dict(response_id="R2"),
        dict(response_id="R3", linked_appt_id="A1"),
    ])
    got = {r.response_id: (r.patient_id, r.provider_id) for r in J.survey_context(resp, enc, appts).collect()}
    assert got == {"R1": ("P1", "D9"), "R2": (None, None), "R3": ("P2", "D2")}


def test_infection_rate_zero_with_exposure_and_null_without(spark):
    lookups = B.dim_lookups(raw(spark, "code_list", [dict(list_name="infection_type", code="IT1", label="CLABSI"),
                                                     dict(list_name="infection_type", code="IT4", label="CDI")]))[0]
    census = spark.createDataFrame([("F01", 10)], "facility_id string, patient_days int")
    devices = spark.createDataFrame([], "facility_id string, device_type string, device_days int")
    infections = spark.createDataFrame([], "facility_id string, infection_type_id string")
    got = {r.infection_type_id: r.rate for r in
           M.infection_rate(infections, census, devices, lookups, sites(spark)).collect()}
    assert got == {"IT1": None, "IT4": 0.0}


def test_zip_prefix_keeps_leading_zero(spark):
    pats = spark.createDataFrame([("P1", "F", d("1950-06-01"), 2134)] * 5,
                                 "patient_id string, sex string, birth_date date, zip int")
    out = Q.generalize_patients(pats, "2025-12-31", "salt", 5).collect()   # "salt" is a made-up test secret
    assert {r.zip3 for r in out} == {"021"} and {r.age_band for r in out} == {"75-79"}
    assert Q.generalize_patients(pats.limit(4), "2025-12-31", "salt", 5).count() == 0


def test_surrogate_keys_keep_existing_and_continue_after_max(spark):
    members = spark.createDataFrame([(p,) for p in ["P3", "P1", "P9", "P5"]], "patient_id string")
    existing = spark.createDataFrame([("P5", 1), ("P9", 2)], "patient_id string, patient_key long")
    got = {r.patient_id: r.patient_key for r in J.assign_surrogate_keys(members, existing).collect()}
    assert got == {"P5": 1, "P9": 2, "P1": 3, "P3": 4}
    again = J.assign_surrogate_keys(members, spark.createDataFrame(list(got.items()),
                                                                   "patient_id string, patient_key long"))
    assert {r.patient_id: r.patient_key for r in again.collect()} == got


def test_number_in_order_is_gap_free_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select(F.format_string("K%05d", (F.col("id") * 7919) % 1000).alias("k"))
    out = J.number_in_order(df, "k").orderBy("k").collect()
    assert [r.n for r in out] == list(range(1, 1001))
    assert [r.k for r in out] == sorted(r.k for r in out)


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_surrogate_keys_are_unique_and_gap_free_for_many_members(spark, partitions):
    before, size = spark.conf.get("spark.sql.shuffle.partitions"), 1_500_000
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        members = spark.range(size).select(F.format_string("P%09d", F.pmod(F.col("id") * 7919, F.lit(size))).alias("patient_id"))
        stored = J.number_in_order(members.filter(F.crc32("patient_id") % 3 == 0), "patient_id", name="patient_key")
        keys = J.assign_surrogate_keys(members, stored)
        got = keys.agg(F.count("*"), F.countDistinct("patient_key"), F.min("patient_key"), F.max("patient_key")).first()
        assert tuple(got) == (size, size, 1, size)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rows_of_one_key_that_differ_by_a_microsecond_are_reported(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        ('A', TIMESTAMP_NTZ'2025-01-01 10:00:00.123456'), ('A', TIMESTAMP_NTZ'2025-01-01 10:00:00.123457'),
        ('B', TIMESTAMP_NTZ'2025-01-01 10:00:00.5'), ('B', TIMESTAMP_NTZ'2025-01-01 10:00:00.5') AS t(k, at)""")
    got = Q.check_primary_keys({"t": (rows, F.col("k"))}).collect()
    assert [(r.key_value, r.copies) for r in got] == [("A", 2)]


def test_as_of_snapshot_takes_latest_on_or_before(spark):
    tna = spark.createDataFrame([(d("2025-01-06"), "C1", "AT1", 5), (d("2025-01-20"), "C1", "AT1", 7)],
                                "snapshot_date date, clinic_id string, appt_type_id string, tna_days int")
    probes = spark.createDataFrame([("A", "C1", "AT1", d("2025-01-05")), ("B", "C1", "AT1", d("2025-01-19")),
                                    ("C", "C1", "AT1", d("2025-01-20")), ("D", "C2", "AT1", d("2025-01-20")),
                                    ("E", "C1", "AT1", d("2026-02-01"))],
                                   "appt_id string, clinic_id string, appt_type_id string, appt_date date")
    got = {r.appt_id: r.tna_days for r in J.snapshot_as_of(probes, "appt_date", tna, ["clinic_id", "appt_type_id"],
                                                          ["tna_days"], "2025-01-06", "2025-12-29").collect()}
    assert got == {"A": None, "B": 5, "C": 7, "D": None, "E": 7}


def test_overlapping_stays_attribute_to_the_containing_one(spark):
    enc = current_encounters(raw(spark, "encounter", [
        stay("A", "P1", "2025-01-01 08:00", "2025-01-10 08:00"),
        stay("B", "P1", "2025-01-03 08:00", "2025-01-04 08:00"),
        stay("C", "P1", "2025-01-05 08:00"),
    ]))
    events = raw(spark, "infection_event", [
        dict(infection_event_id="N1", event_dt=ts("2025-01-06 12:00"), facility_id="F01", patient_id="P1"),
        dict(infection_event_id="N2", event_dt=ts("2025-01-03 12:00"), facility_id="F01", patient_id="P1"),
        dict(infection_event_id="N3", event_dt=ts("2024-12-31 12:00"), facility_id="F01", patient_id="P1"),
        dict(infection_event_id="N4", event_dt=ts("2025-01-03 12:00"), facility_id="F02", patient_id="P1"),
    ])
    got = {r.infection_event_id: r.encounter_id for r in J.attribute_infections(events, enc).collect()}
    assert got == {"N1": "C", "N2": "B", "N3": None, "N4": None}


def test_exact_median_interpolates(spark):
    visits = spark.createDataFrame(
        [("F01", 1, ts("2025-01-01 00:00"), ts("2025-01-01 00:10")),
         ("F01", 1, ts("2025-01-01 00:00"), ts("2025-01-01 00:20")),
         ("F01", 1, ts("2025-01-01 00:00"), None)],
        "facility_id string, esi_acuity int, arrival_dt timestamp_ntz, departure_dt timestamp_ntz")
    r = M.ed_throughput(visits).collect()[0]
    assert (r.visits, r.closed_visits, r.median_minutes) == (3, 2, 15.0)
    assert abs(r.p90_minutes - 19.0) < 1e-9
    assert isinstance(r.mean_minutes, float) and Decimal(str(r.mean_minutes)) == Decimal("15.0")


def test_subtotals_rollup_levels_and_cube_ids(spark):
    df = spark.createDataFrame([("F1", 2024, 1, Decimal("1.00")), ("F1", 2025, 1, Decimal("2.00")),
                                ("F2", 2024, 2, Decimal("4.00"))], "f string, y int, q int, v decimal(18,2)")
    roll = M.subtotals(df, ["f", "y", "q"], {"v": F.sum("v")})
    got = {(r.level, r.f, r.y, r.q): r.v for r in roll.collect()}
    assert got[(3, None, None, None)] == Decimal("7.00") and got[(2, "F1", None, None)] == Decimal("3.00")
    assert got[(1, "F1", 2025, None)] == Decimal("2.00") and got[(0, "F2", 2024, 2)] == Decimal("4.00")
    assert len(got) == 3 + 3 + 2 + 1
    cube = M.subtotals(df, ["f", "y"], {"v": F.sum("v")}, mode="cube")
    ids = {(r.level, r.f, r.y): r.v for r in cube.collect()}
    assert ids[(2, None, 2024)] == Decimal("5.00") and ids[(1, "F1", None)] == Decimal("3.00")


def test_top_n_ranks_ties_by_code_and_drops_small_volumes(spark):
    df = spark.createDataFrame([("F1", 300, 12), ("F1", 100, 12), ("F1", 200, 30), ("F1", 400, 9), ("F2", 1, 10)],
                               "f string, code int, stays long")
    got = [(r.f, r.rank, r.code) for r in M.top_n(df, ["f"], "stays", 2, ["code"], 10).orderBy("f", "rank").collect()]
    assert got == [("F1", 1, 200), ("F1", 2, 100), ("F2", 1, 1)]


def test_minutes_ignore_the_session_time_zone(spark):
    visits = spark.createDataFrame(
        [("F01", 1, ts("2025-03-09 01:30"), ts("2025-03-09 03:30"))],   # spans a daylight-saving jump
        "facility_id string, esi_acuity int, arrival_dt timestamp_ntz, departure_dt timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = M.ed_throughput(visits).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.mean_minutes == 120.0 and r.median_minutes == 120.0


def test_calendar_between_explicit_dates(spark):
    cal = B.calendar_between(spark, "2024-12-30", "2025-01-02").orderBy("date").collect()
    assert [r.date_key for r in cal] == [20241230, 20241231, 20250101, 20250102]
    assert [r.fiscal_year for r in cal] == [2025] * 4 and cal[0].day_of_week == "Monday"
