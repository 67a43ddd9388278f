"""Declared schemas: the twelve raw extracts and the 22 star-schema tables.

Raw extracts are always read with these schemas, never inferred. The star tables
are described as plain data (columns, keys, parents, layout) that the loaders,
checks and writers read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
WEIGHT = T.DecimalType(10, 3)
DAYS = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


DEVICE = T.StructType([
    T.StructField("device_type", S, True),
    T.StructField("start_dt", TS, True),
    T.StructField("end_dt", TS, True),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "care_site": _schema(
        ("site_id", S), ("site_level", S), ("facility_id", S), ("site_name", S), ("site_type", S),
        ("city", S), ("state", S), ("staffed_beds", I)),
    "code_list": _schema(("list_name", S), ("code", S), ("label", S), ("weight", WEIGHT)),
    "provider": _schema(
        ("provider_id", S), ("provider_name", S), ("specialty", S), ("primary_facility_id", S),
        ("service_line_id", S), ("npi", L)),
    "patient": _schema(("patient_id", S), ("sex", S), ("birth_date", D), ("zip_code", S), ("updated_at", TS)),
    "encounter": _schema(
        ("encounter_id", S), ("patient_id", S), ("facility_id", S), ("service_line_id", S), ("provider_id", S),
        ("payer_id", S), ("encounter_type", S), ("admit_dt", TS), ("discharge_dt", TS), ("drg_code", I),
        ("drg_weight", WEIGHT), ("expected_los_days", DAYS), ("is_index_eligible", B), ("is_planned_readmit", B),
        ("total_charges", MONEY), ("total_payments", MONEY), ("total_adjustments", MONEY), ("net_revenue", MONEY),
        ("record_seq", L), ("extracted_at", TS)),
    "unit_stay": _schema(
        ("encounter_id", S), ("facility_id", S), ("unit_id", S), ("in_dt", TS), ("out_dt", TS),
        ("devices", T.ArrayType(DEVICE, True))),
    "ar_ledger": _schema(
        ("posting_id", L), ("encounter_id", S), ("facility_id", S), ("payer_id", S), ("bill_date", D),
        ("post_date", D), ("amount", MONEY), ("posting_type", S)),
    "infection_event": _schema(
        ("infection_event_id", S), ("event_dt", TS), ("facility_id", S), ("unit_id", S),
        ("infection_type_id", S), ("patient_id", S), ("reported_at", TS)),
    "ed_visit": _schema(
        ("ed_encounter_id", S), ("patient_id", S), ("facility_id", S), ("unit_id", S), ("payer_id", S),
        ("arrival_dt", TS), ("departure_dt", TS), ("disposition", S), ("esi_acuity", S), ("extracted_at", TS)),
    "appointment": _schema(
        ("appt_id", S), ("patient_id", S), ("clinic_id", S), ("facility_id", S), ("provider_id", S),
        ("payer_id", S), ("appt_type_id", S), ("scheduled_dt", TS), ("appt_dt", TS), ("status", S),
        ("cancel_dt", TS), ("planned_duration_min", I), ("check_in_delay_min", I), ("change_seq", L),
        ("changed_at", TS)),
    "appt_slot": _schema(
        ("slot_id", L), ("clinic_id", S), ("appt_type_id", S), ("slot_dt", TS), ("booked_dt", TS),
        ("released_dt", TS)),
    "survey_response": _schema(
        ("response_id", S), ("response_dt", TS), ("instrument", S), ("survey_domain_id", S), ("score", I),
        ("facility_id", S), ("linked_encounter_id", S), ("linked_appt_id", S), ("comment_text", S)),
}

# Decisions to admit an emergency patient: a change feed that feeds no star table.
ED_DECISION = _schema(("ed_encounter_id", S), ("decision_dt", TS), ("decision_seq", L), ("recorded_at", TS))

RAW_TABLES = tuple(RAW_SCHEMAS)

# Canonical spellings of the coded text columns.
ENCOUNTER_TYPES = ("Inpatient", "Observation")
DISPOSITIONS = ("Admitted", "Discharged", "Transferred", "LWBS")
APPT_STATUSES = ("Scheduled", "Completed", "NoShow", "Cancelled")
INSTRUMENTS = ("Inpatient", "Clinic")
DEVICE_TYPES = ("Central Line", "Urinary Catheter", "Ventilator")

# Code lists held in code_list and the star dimension each one feeds.
LOOKUP_LISTS = {
    "payer": "DimPayer",
    "service_line": "DimServiceLine",
    "appointment_type": "DimAppointmentType",
    "infection_type": "DimInfectionType",
    "survey_domain": "DimSurveyDomain",
    "drg": "DimDRG",
}


@dataclass(frozen=True)
class StarColumn:
    """A published column: its name, the builder column that fills it, its type, and whether it may be null."""

    name: str
    source: str
    type: str
    length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class StarTable:
    """One star table: columns, key, parents (column -> table) and, for facts, the date that leads its layout."""

    name: str
    columns: tuple[StarColumn, ...]
    key: tuple[str, ...]
    parents: dict[str, str]
    unique: tuple[str, ...] = ()
    leading_date: str | None = None
    indexes: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


def _table(name: str, columns: str, key: str, parents: dict[str, str] | None = None, **more) -> StarTable:
    """A table from lines of: published name, builder column, type, and ``null`` where nulls are allowed."""
    parsed = []
    for line in columns.strip().splitlines():
        column, source, dtype, *null = line.split()
        length = int(dtype[8:-1]) if dtype.startswith("varchar") else None
        parsed.append(StarColumn(column, source, "string" if length else dtype, length, bool(null)))
    return StarTable(name, tuple(parsed), tuple(key.split()), parents or {}, **more)


def _codes(name: str, key: str, label: str, length: int) -> StarTable:
    return _table(name, f"{key} code varchar(10)\n{label} label varchar({length})", key)


# The warehouse's declared tables, parents before children.
STAR_TABLES: dict[str, StarTable] = {t.name: t for t in [
    _table("DimDate", """
        DateKey date_key int
        Date date date
        Year year int
        Month month int
        MonthName month_name varchar(10)
        Quarter quarter int
        DayOfWeek day_of_week varchar(10)
        IsWeekend is_weekend boolean
        """, "DateKey", unique=("Date",)),
    _table("DimFacility", """
        FacilityID site_id varchar(10)
        FacilityName site_name varchar(100)
        FacilityType site_type varchar(50)
        City city varchar(50)
        State state varchar(2)
        """, "FacilityID"),
    _table("DimUnit", """
        UnitID site_id varchar(10)
        FacilityID facility_id varchar(10)
        UnitName site_name varchar(50)
        UnitType site_type varchar(50)
        StaffedBeds staffed_beds int
        """, "UnitID", {"FacilityID": "DimFacility"}),
    _table("DimClinic", """
        ClinicID site_id varchar(10)
        FacilityID facility_id varchar(10)
        ClinicName site_name varchar(100)
        City city varchar(50)
        """, "ClinicID", {"FacilityID": "DimFacility"}),
    _table("DimProvider", """
        ProviderID provider_id varchar(10)
        ProviderName provider_name varchar(100)
        Specialty specialty varchar(50)
        PrimaryFacilityID primary_facility_id varchar(10)
        ServiceLineID service_line_id varchar(10) null
        NPI npi bigint
        """, "ProviderID", {"PrimaryFacilityID": "DimFacility"}),
    _table("DimPatient", """
        PatientID patient_id varchar(10)
        Sex sex varchar(1)
        BirthDate birth_date date
        ZIP zip int
        """, "PatientID"),
    _codes("DimPayer", "PayerID", "Payer", 50),
    _codes("DimServiceLine", "ServiceLineID", "ServiceLine", 50),
    _codes("DimAppointmentType", "ApptTypeID", "AppointmentType", 50),
    _codes("DimInfectionType", "InfectionTypeID", "InfectionType", 50),
    _codes("DimSurveyDomain", "SurveyDomainID", "SurveyDomain", 100),
    _table("DimDRG", """
        DRGCode code int
        DRGName label varchar(100)
        DRGWeight weight decimal(10,3)
        """, "DRGCode"),
    _table("FactEncounter", """
        EncounterID encounter_id varchar(20)
        PatientID patient_id varchar(10)
        FacilityID facility_id varchar(10)
        ServiceLineID service_line_id varchar(10) null
        ProviderID provider_id varchar(10)
        PayerID payer_id varchar(10)
        EncounterType encounter_type varchar(20)
        AdmitDT admit_dt timestamp_ntz
        DischargeDT discharge_dt timestamp_ntz null
        AdmitDate admit_date date
        DischargeDate discharge_date date null
        DRGCode drg_code int null
        DRGWeight drg_weight decimal(10,3) null
        ExpectedLOS_Days expected_los_days decimal(10,2) null
        IsIndexEligible is_index_eligible boolean null
        IsPlannedReadmit is_planned_readmit boolean null
        TotalCharges total_charges decimal(18,2) null
        TotalPayments total_payments decimal(18,2) null
        TotalAdjustments total_adjustments decimal(18,2) null
        NetRevenue net_revenue decimal(18,2) null
        ReadmittedWithin30D readmitted_within_30d boolean
        """, "EncounterID", {
            "PatientID": "DimPatient", "FacilityID": "DimFacility", "ServiceLineID": "DimServiceLine",
            "ProviderID": "DimProvider", "PayerID": "DimPayer", "DRGCode": "DimDRG"}, leading_date="AdmitDate",
        indexes=("AdmitDate", "DischargeDate", "FacilityID", "ServiceLineID", "DRGCode", "ReadmittedWithin30D")),
    _table("FactEDVisit", """
        EDEncounterID ed_encounter_id varchar(20)
        PatientID patient_id varchar(10)
        FacilityID facility_id varchar(10)
        UnitID unit_id varchar(10)
        PayerID payer_id varchar(10)
        ArrivalDT arrival_dt timestamp_ntz
        DepartureDT departure_dt timestamp_ntz null
        ArrivalDate arrival_date date
        Disposition disposition varchar(20)
        ESI_Acuity esi_acuity int
        """, "EDEncounterID", {
            "PatientID": "DimPatient", "FacilityID": "DimFacility", "UnitID": "DimUnit", "PayerID": "DimPayer"},
        leading_date="ArrivalDate", indexes=("ArrivalDate", "FacilityID", "ESI_Acuity")),
    _table("FactAppointment", """
        ApptID appt_id varchar(20)
        PatientID patient_id varchar(10)
        ClinicID clinic_id varchar(10)
        FacilityID facility_id varchar(10)
        ProviderID provider_id varchar(10)
        PayerID payer_id varchar(10)
        ApptTypeID appt_type_id varchar(10)
        ScheduledDT scheduled_dt timestamp_ntz
        ApptDT appt_dt timestamp_ntz
        ApptDate appt_date date
        Status status varchar(20)
        CancelDT cancel_dt timestamp_ntz null
        PlannedDurationMin planned_duration_min int
        CheckInDelayMin check_in_delay_min int null
        """, "ApptID", {
            "PatientID": "DimPatient", "ClinicID": "DimClinic", "FacilityID": "DimFacility",
            "ProviderID": "DimProvider", "PayerID": "DimPayer", "ApptTypeID": "DimAppointmentType"},
        leading_date="ApptDate", indexes=("ApptDate", "ClinicID", "Status", "ApptTypeID")),
    _table("FactCensusDaily", """
        CensusDate census_date date
        FacilityID facility_id varchar(10)
        UnitID unit_id varchar(10)
        OccupiedBeds occupied_beds int
        StaffedBeds staffed_beds int
        PatientDays patient_days int
        """, "CensusDate FacilityID UnitID", {"FacilityID": "DimFacility", "UnitID": "DimUnit"},
        leading_date="CensusDate", indexes=("CensusDate", "FacilityID")),
    _table("FactDeviceDays", """
        DeviceDate device_date date
        FacilityID facility_id varchar(10)
        UnitID unit_id varchar(10)
        DeviceType device_type varchar(50)
        DeviceDays device_days int
        """, "DeviceDate FacilityID UnitID DeviceType", {"FacilityID": "DimFacility", "UnitID": "DimUnit"},
        leading_date="DeviceDate", indexes=("DeviceDate", "DeviceType")),
    _table("FactInfectionEvent", """
        InfectionEventID infection_event_id varchar(20)
        EventDT event_dt timestamp_ntz
        EventDate event_date date
        FacilityID facility_id varchar(10)
        UnitID unit_id varchar(10)
        InfectionTypeID infection_type_id varchar(10)
        PatientID patient_id varchar(10)
        """, "InfectionEventID", {
            "FacilityID": "DimFacility", "UnitID": "DimUnit", "InfectionTypeID": "DimInfectionType",
            "PatientID": "DimPatient"}, leading_date="EventDate", indexes=("EventDate", "InfectionTypeID")),
    _table("FactSurveyResponse", """
        ResponseID response_id varchar(20)
        ResponseDT response_dt timestamp_ntz
        ResponseDate response_date date
        Instrument instrument varchar(50)
        SurveyDomainID survey_domain_id varchar(10)
        Score_1to5 score int
        TopBoxFlag top_box_flag boolean
        FacilityID facility_id varchar(10)
        LinkedEncounterID linked_encounter_id varchar(20) null
        LinkedApptID linked_appt_id varchar(20) null
        """, "ResponseID", {
            "SurveyDomainID": "DimSurveyDomain", "FacilityID": "DimFacility", "LinkedEncounterID": "FactEncounter",
            "LinkedApptID": "FactAppointment"}, leading_date="ResponseDate",
        indexes=("ResponseDate", "SurveyDomainID", "TopBoxFlag")),
    _table("FactRevenueDaily", """
        RevenueDate revenue_date date
        FacilityID facility_id varchar(10)
        NetPatientRevenue net_patient_revenue decimal(18,2)
        """, "RevenueDate FacilityID", {"FacilityID": "DimFacility"}, leading_date="RevenueDate",
        indexes=("RevenueDate",)),
    _table("FactARSnapshot", """
        SnapshotDate snapshot_date date
        FacilityID facility_id varchar(10)
        PayerID payer_id varchar(10)
        ARBalance ar_balance decimal(18,2)
        AR_0_30 ar_0_30 decimal(18,2)
        AR_31_60 ar_31_60 decimal(18,2)
        AR_61_90 ar_61_90 decimal(18,2)
        AR_91_120 ar_91_120 decimal(18,2)
        AR_120_plus ar_120_plus decimal(18,2)
        """, "SnapshotDate FacilityID PayerID", {"FacilityID": "DimFacility", "PayerID": "DimPayer"},
        leading_date="SnapshotDate", indexes=("SnapshotDate",)),
    _table("FactTNA_Snapshot", """
        SnapshotDate snapshot_date date
        ClinicID clinic_id varchar(10)
        ApptTypeID appt_type_id varchar(10)
        ThirdNextAvailableDate third_next_available_date date
        TNA_Days tna_days int
        """, "SnapshotDate ClinicID ApptTypeID", {"ClinicID": "DimClinic", "ApptTypeID": "DimAppointmentType"},
        leading_date="SnapshotDate", indexes=("SnapshotDate",)),
]}
