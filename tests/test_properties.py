"""Randomized checks against brute force on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import raw, stay
from wardstar.operators import builders as B
from wardstar.operators.current import current_encounters
from wardstar.operators.readmission import flag_readmissions

BASE = dt.datetime(2025, 1, 1)

stay_rows = st.lists(
    st.tuples(
        st.sampled_from(["P1", "P2", "P2 "]),                 # trailing space must not split a patient
        st.integers(0, 60 * 24),                               # admit offset in hours
        st.one_of(st.none(), st.integers(0, 24 * 12)),         # length in hours; None: still open
        st.sampled_from([True, False, None]),                  # index eligible
        st.sampled_from([True, False, None]),                  # planned
        st.sampled_from(["Inpatient", "Observation", "inpatient "]),
    ),
    min_size=1, max_size=12)


def brute_force_flags(rows):
    stays = []
    for i, (pid, start, hours, eligible, planned, typ) in enumerate(rows):
        admit = BASE + dt.timedelta(hours=start)
        discharge = None if hours is None else admit + dt.timedelta(hours=hours)
        stays.append((f"E{i}", pid.rstrip(), admit, discharge, eligible, planned, typ.strip().lower() == "inpatient"))
    out = {}
    for eid, pid, admit, discharge, eligible, planned, inpatient in stays:
        if not (inpatient and eligible is True and discharge is not None and discharge >= admit):
            continue
        out[eid] = any(
            o_pid == pid and o_inp and o_planned is not True and o_admit > discharge
            and o_admit.date() <= discharge.date() + dt.timedelta(days=30)
            for o_eid, o_pid, o_admit, _, _, o_planned, o_inp in stays if o_eid != eid)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stay_rows)
def test_readmission_flags_match_brute_force(spark, rows):
    built = []
    for i, (pid, start, hours, eligible, planned, typ) in enumerate(rows):
        admit = BASE + dt.timedelta(hours=start)
        discharge = None if hours is None else admit + dt.timedelta(hours=hours)
        built.append(stay(f"E{i}", pid, admit.isoformat(), discharge.isoformat() if discharge else None,
                          eligible=eligible, planned=planned, typ=typ))
    enc = current_encounters(raw(spark, "encounter", built))
    got = {r.encounter_id: r.readmitted for r in flag_readmissions(enc).collect()}
    assert got == brute_force_flags(rows)


unit_stays = st.lists(
    st.tuples(st.integers(0, 20 * 24), st.one_of(st.none(), st.integers(-30, 8 * 24))), min_size=0, max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=unit_stays)
def test_census_matches_day_by_day_count(spark, rows):
    start, end = dt.date(2025, 1, 3), dt.date(2025, 1, 16)
    stays = []
    for i, (off, hours) in enumerate(rows):
        t_in = BASE + dt.timedelta(hours=off)
        t_out = None if hours is None else t_in + dt.timedelta(hours=hours)
        stays.append(dict(encounter_id=f"E{i}", facility_id="F01", unit_id="U1", in_dt=t_in, out_dt=t_out))
    sites = raw(spark, "care_site", [dict(site_id="U1", site_level="unit", facility_id="F01", staffed_beds=3)])
    got = {r.census_date: (r.occupied_beds, r.patient_days) for r in
           B.fact_census_daily(raw(spark, "unit_stay", stays), sites, start.isoformat(), end.isoformat()).collect()}
    expected = {}
    day = start
    while day <= end:
        occ = same = 0
        for s in stays:
            i, o = s["in_dt"], s["out_dt"]
            if o is not None and o < i:
                continue
            i_d, o_d = i.date(), (o.date() if o else None)
            if i_d <= day and (o_d is None or day < o_d):
                occ += 1
            elif i_d == day and o_d == day:
                same += 1
        expected[day] = (occ, occ + same)
        day += dt.timedelta(days=1)
    assert got == expected


device_rows = st.lists(
    st.tuples(
        st.sampled_from(["E1", "E2", "E3"]),
        st.sampled_from(["Central Line", "VENTILATOR ", "urinary catheter", "Other"]),
        st.integers(0, 10 * 24),                               # start offset in hours
        st.one_of(st.none(), st.integers(-12, 4 * 24)),        # length in hours; None: still in place
    ),
    min_size=0, max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=device_rows)
def test_device_days_match_day_by_day_count(spark, rows):
    as_of = dt.date(2025, 1, 20)
    canon = {"central line": "Central Line", "ventilator": "Ventilator", "urinary catheter": "Urinary Catheter"}
    by_stay = {}
    for eid, kind, off, hours in rows:
        start = BASE + dt.timedelta(hours=off)
        end = None if hours is None else start + dt.timedelta(hours=hours)
        by_stay.setdefault(eid, []).append((kind, start, end))
    stays = [dict(encounter_id=eid, facility_id="F01", unit_id="U1", in_dt=BASE, devices=devs)
             for eid, devs in by_stay.items()]
    sites = raw(spark, "care_site", [dict(site_id="U1", site_level="unit", facility_id="F01", staffed_beds=3)])
    got = {(r.device_date, r.device_type): r.device_days for r in
           B.fact_device_days(raw(spark, "unit_stay", stays), sites, as_of.isoformat()).collect()}
    expected = {}
    for eid, devs in by_stay.items():
        seen = set()
        for kind, start, end in devs:
            name = canon.get(kind.strip().lower())
            last = end.date() if end else as_of
            day = start.date()
            while name and day <= last:
                seen.add((day, name))
                day += dt.timedelta(days=1)
        for key in seen:
            expected[key] = expected.get(key, 0) + 1
    assert got == expected
