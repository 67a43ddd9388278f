"""Injected faults are caught by the checks; clean rows pass."""

from pyspark.sql import functions as F

from rows import d, raw, stay, ts
from wardstar.operators import builders as B
from wardstar.operators import quality as Q
from wardstar.operators.current import current_encounters, current_patients


def test_type_and_length_faults(spark):
    ed = raw(spark, "ed_visit", [dict(ed_encounter_id="X1", esi_acuity="x"), dict(ed_encounter_id="X2",
                                                                                  esi_acuity=" 3")])
    pat = raw(spark, "patient", [dict(patient_id="P12345678901", zip_code="85001-1234", sex="F"),
                                 dict(patient_id="P2", zip_code="N/A", sex="M ")])
    codes = raw(spark, "code_list", [dict(list_name="drg", code="12a", label="x")])
    types = {(r.table_name, r.row_key) for r in Q.check_types(ed, pat, codes).collect()}
    assert types == {("ed_visit", "X1"), ("patient", "P2"), ("code_list", "12a")}
    tables = {t: raw(spark, t, []) for t in Q.LENGTH_LIMITS}
    tables["patient"] = pat
    lengths = {(r.table_name, r.row_key, r.column_name) for r in Q.check_lengths(tables).collect()}
    assert lengths == {("patient", "P12345678901", "patient_id")}   # 'M ' fits after trimming


def test_not_null_uses_the_current_version(spark):
    pat = raw(spark, "patient", [
        dict(patient_id="P1", sex=None, birth_date=d("1950-01-01"), zip_code="85001", updated_at=ts("2024-01-01")),
        dict(patient_id="P1", sex="F", birth_date=d("1950-01-01"), zip_code="85001", updated_at=ts("2024-02-01")),
        dict(patient_id="P2", sex="F", birth_date=None, zip_code="85001", updated_at=ts("2024-02-01")),
    ])
    empty = {t: raw(spark, t, []) for t in ["care_site", "ed_visit", "survey_response"]}
    out = {(r.row_key, r.column_name) for r in Q.check_not_null(
        empty["care_site"], current_patients(pat), empty["ed_visit"], empty["survey_response"]).collect()}
    assert out == {("P2", "birth_date")}


def test_every_key_duplicate_is_reported_once_with_its_copies(spark):
    posts = raw(spark, "ar_ledger", [dict(posting_id=1, amount=None), dict(posting_id=1, amount=None),
                                     dict(posting_id=2, posting_type="charge"),
                                     dict(posting_id=2, posting_type="payment"),
                                     dict(posting_id=2, posting_type="adjustment")])
    got = [(r.key_value, r.copies) for r in Q.check_primary_keys({"ar_ledger": (posts, F.col("posting_id"))}).collect()]
    assert got == [("2", 3)]


def test_shared_npi_is_only_a_warning(spark):
    prov = raw(spark, "provider", [dict(provider_id="D2", npi=1), dict(provider_id="D1", npi=1),
                                   dict(provider_id="D3", npi=2)])
    got = [(r.npi, r.provider_count, r.provider_ids) for r in Q.check_unique_natural(prov).collect()]
    assert got == [(1, 2, ["D1", "D2"])]


def test_unknown_drg_is_an_orphan_and_null_passes(spark):
    enc = current_encounters(raw(spark, "encounter", [stay("E1", "P1", "2025-01-01 08:00", drg_code=999),
                                                      stay("E2", "P1", "2025-01-01 08:00")]))
    codes = spark.createDataFrame([(100,)], "k int")
    got = [(r.row_key, r.bad_value) for r in
           Q.orphans(enc, "encounter", F.col("encounter_id"), "drg_code", F.col("drg_code"), codes).collect()]
    assert got == [("E1", "999")]


def test_ranges_and_consistency_warnings(spark):
    resp = raw(spark, "survey_response", [dict(response_id="R1", score=6), dict(response_id="R2", score=5)])
    enc = current_encounters(raw(spark, "encounter", [stay("E1", "P1", "2025-01-05 08:00", "2025-01-04 08:00")]))
    empty = {t: raw(spark, t, []) for t in ["ed_visit", "appointment", "unit_stay", "infection_event", "provider"]}
    rng = {(r.rule, r.row_key) for r in
           Q.check_ranges(resp, empty["ed_visit"], empty["appointment"], enc, empty["unit_stay"]).collect()}
    assert rng == {("score_range", "R1"), ("stay_order", "E1")}
    sites = raw(spark, "care_site", [dict(site_id="U1", site_level="unit", facility_id="F01")])
    ed = raw(spark, "ed_visit", [dict(ed_encounter_id="X1", unit_id="U1", facility_id="F02"),
                                 dict(ed_encounter_id="X2", unit_id="U1", facility_id="F01")])
    lookups = B.dim_lookups(raw(spark, "code_list", []))[0]
    cons = [(r.table_name, r.row_key) for r in Q.check_consistency(
        ed, empty["appointment"].withColumn("appt_date", F.lit(None)), empty["unit_stay"],
        empty["infection_event"], sites, empty["provider"], lookups).collect()]
    assert cons == [("ed_visit", "X1")]


def test_rejected_patient_rejects_its_stays_and_their_surveys(spark):
    pat = raw(spark, "patient", [dict(patient_id="P1", sex="F", birth_date=d("1950-01-01"), zip_code="85001",
                                      updated_at=ts("2024-01-01")),
                                 dict(patient_id="P2", sex="F", birth_date=d("1950-01-01"), zip_code="N/A",
                                      updated_at=ts("2024-01-01"))])
    sites = B.dim_locations(raw(spark, "care_site", [
        dict(site_id="F01", site_level="facility", facility_id="F01", site_name="North", site_type="Hospital", city="Mesa", state="AZ"),
        dict(site_id="F02", site_level="facility", facility_id="F02", site_name="South", site_type="Hospital", city="Mesa", state="ARIZ")]))[0]
    codes = B.dim_lookups(raw(spark, "code_list", [dict(list_name="payer", code="PY01", label="Medicare"),
                                                   dict(list_name="payer", code="PY02", label="One"),
                                                   dict(list_name="payer", code="PY02", label="Two")]))[0]
    prov = B.dim_provider(raw(spark, "provider", [
        dict(provider_id="D1", provider_name="A", specialty="S", primary_facility_id="F01", npi=1),
        dict(provider_id="D2", provider_name="B", specialty="S", primary_facility_id="F02", npi=2)]), sites, codes)[0]
    enc = current_encounters(raw(spark, "encounter", [
        stay("E1", "P1", "2025-01-01 08:00"), stay("E2", "P2", "2025-01-01 08:00"),
        stay("E3", "P1", "2025-01-01 08:00", provider_id="D2", payer_id="PY02", fac="F02")]))
    verdicts = Q.quarantine_stays(enc, B.dim_patient(current_patients(pat))[0], prov, sites, codes)
    got = {r.encounter_id: (r.accepted, r.reasons) for r in verdicts.collect()}
    assert got == {"E1": (True, []), "E2": (False, ["patient"]), "E3": (False, ["facility", "payer", "provider"])}
    assert verdicts.count() == enc.count()
    surveys = raw(spark, "survey_response", [dict(response_id="R1", linked_encounter_id="E2"),
                                             dict(response_id="R2", linked_encounter_id="E1")])
    rejected = Q.reject_linked(surveys, verdicts.filter(~F.col("accepted")), "linked_encounter_id")
    assert [r.response_id for r in rejected.collect()] == ["R1"]


def test_facility_with_units_is_blocked_from_deletion(spark):
    facs = spark.createDataFrame([("F01",), ("F02",)], "facility_id string")
    units = spark.createDataFrame([("F01",), ("F01",)], "facility_id string")
    got = [(r.facility_id, r.child_table, r.child_rows) for r in
           Q.check_delete_blockers(facs, {"unit": units}).collect()]
    assert got == [("F01", "unit", 2)]


def test_default_applies_only_to_an_absent_column(spark):
    absent = spark.createDataFrame([("R1", 5)], "response_id string, score int")
    present = spark.createDataFrame([("R1", 5, None)], "response_id string, score int, top_box_flag boolean")
    assert Q.apply_defaults(absent, {"top_box_flag": False}).first().top_box_flag is False
    assert Q.apply_defaults(present, {"top_box_flag": False}).first().top_box_flag is None


def test_a_key_already_stored_is_reported(spark):
    stored = spark.createDataFrame([("E1",), ("E2",)], "encounter_id string")
    batch = spark.createDataFrame([("E2",), ("E3",), ("E2",)], "encounter_id string")
    got = [(r.key_value, r.copies) for r in Q.check_keys_against_stored(batch, stored, "encounter_id",
                                                                         "FactEncounter").collect()]
    assert got == [("E2", 2)]


def test_strict_loading_fails_the_whole_batch(spark):
    import pytest

    ok = spark.createDataFrame([("E1", True, [])], "encounter_id string, accepted boolean, reasons array<string>")
    assert Q.require_all_accepted(ok, "encounter_id") is ok
    bad = ok.union(spark.createDataFrame([("E2", False, ["patient"])], ok.schema))
    with pytest.raises(Q.RejectedBatch, match="E2: patient"):
        Q.require_all_accepted(bad, "encounter_id")
