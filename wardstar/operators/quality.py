"""Data-quality checks as distributed jobs.

Parquet enforces none of the star schema's declared rules, so each rule is a job
that returns violations as rows. Checks over one table are projections and
filters (no shuffle); key checks group by the key; foreign-key checks are
anti-joins against the parent keys. Spark broadcasts a parent list when its
measured size is under the broadcast threshold (the fixed reference lists) and
shuffles otherwise (patients, stays, bookings).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import age_years, rtrim, trimmed_int
from wardstar.operators.builders import facilities, lookup


def _rows(df: DataFrame, table: str, rule: str, key: Column, column: str, bad: Column,
          value: Column | None = None) -> DataFrame:
    cols = [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.cast("string").alias("row_key"),
            F.lit(column).alias("column_name")]
    if value is not None:
        cols.append(value.cast("string").alias("bad_value"))
    return df.filter(bad).select(*cols)


def _flagged(df: DataFrame, table: str, rule: str, key: Column, checks: list[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df``: every (row, column) whose check fails, as violation rows."""
    bad = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks]))
    return df.select(key.cast("string").alias("row_key"), bad.alias("_bad")).filter(F.size("_bad") > 0).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_key",
        F.explode("_bad").alias("column_name"))


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# ---------------------------------------------------------------- types, lengths, nulls


def cast_failures(df: DataFrame, table: str, key: Column, targets: dict[str, str]) -> DataFrame:
    """Values that are set but do not cast to their declared type (after trimming text).

    ``targets`` maps a column to a Spark type name; integers must be whole
    numbers in the text, other types use ``try_cast``. Nulls pass.
    """
    checks = []
    for col, dtype in targets.items():
        value = F.col(col)
        cast = trimmed_int(value) if dtype in ("int", "integer", "bigint") else F.trim(value).try_cast(dtype)
        checks.append((col, value.isNotNull() & cast.isNull()))
    return _flagged(df, table, "type", key, checks)


def check_types(ed_visit: DataFrame, patient: DataFrame, code_list: DataFrame) -> DataFrame:
    """Raw text values that cannot be cast to their declared types (nulls pass)."""
    zip_code = F.col("zip_code")
    drg = code_list.filter(F.col("list_name") == "drg")
    return _union([
        cast_failures(ed_visit, "ed_visit", F.col("ed_encounter_id"), {"esi_acuity": "int"}),
        _rows(patient, "patient", "type", F.col("patient_id"), "zip_code",
              zip_code.isNotNull() & ~zip_code.rlike(r"^[0-9]{5}(-[0-9]{4})?$")),
        cast_failures(drg, "code_list", F.col("code"), {"code": "int"}),
    ])


# Declared character limits of the raw extract columns, after right-trimming.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "care_site": {"site_id": 10, "facility_id": 10, "site_type": 50, "city": 50, "state": 2},
    "provider": {"provider_id": 10, "primary_facility_id": 10, "service_line_id": 10, "provider_name": 100,
                 "specialty": 50},
    "patient": {"patient_id": 10, "sex": 1},
    "encounter": {"encounter_id": 20, "patient_id": 10, "facility_id": 10, "provider_id": 10, "payer_id": 10,
                  "service_line_id": 10, "encounter_type": 20},
    "ed_visit": {"ed_encounter_id": 20, "patient_id": 10, "facility_id": 10, "unit_id": 10, "payer_id": 10,
                 "disposition": 20},
    "appointment": {"appt_id": 20, "patient_id": 10, "clinic_id": 10, "facility_id": 10, "provider_id": 10,
                    "payer_id": 10, "appt_type_id": 10, "status": 20},
    "survey_response": {"response_id": 20, "survey_domain_id": 10, "facility_id": 10, "instrument": 50},
    "code_list": {"code": 10},
}


def _too_long(c: str, n: "int | Column") -> Column:
    return F.col(c).isNotNull() & (F.char_length(F.rtrim(F.col(c))) > n)


def check_lengths(raw: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared limit after right-trimming; nothing is truncated."""
    level = rtrim("site_level")
    extra = {
        "care_site": [("site_name", _too_long("site_name", F.when(level == "unit", 50).otherwise(100)))],
        "code_list": [("label", _too_long("label", F.when(F.col("list_name").isin("drg", "survey_domain"), 100)
                                                .otherwise(50)))],
    }
    parts = []
    for table, limits in LENGTH_LIMITS.items():
        df = raw[table]
        checks = [(col, _too_long(col, n)) for col, n in limits.items()] + extra.get(table, [])
        # a code is told apart by its list and itself
        key = F.concat_ws(":", "list_name", "code") if table == "code_list" else F.col(df.columns[0])
        parts.append(_flagged(df, table, "length", key, checks))
    return _union(parts)


def check_not_null(care_site: DataFrame, current_patients: DataFrame, ed_visit: DataFrame,
                   survey_response: DataFrame) -> DataFrame:
    """Nulls in columns the star schema declares required."""
    level = rtrim("site_level")
    sites = [
        ("city", level.isin("facility", "clinic") & F.col("city").isNull()),
        ("state", (level == "facility") & F.col("state").isNull()),
        ("site_type", (level == "unit") & F.col("site_type").isNull()),
        ("staffed_beds", (level == "unit") & F.col("staffed_beds").isNull()),
    ]
    parts = [_flagged(care_site, "care_site", "not_null", F.col("site_id"), sites),
             _flagged(current_patients, "patient", "not_null", F.col("patient_id"),
                      [(c, F.col(c).isNull()) for c in ("sex", "birth_date", "zip_code")])]
    parts.append(_rows(ed_visit, "ed_visit", "not_null", F.col("ed_encounter_id"), "esi_acuity",
                       F.col("esi_acuity").isNull()))
    parts.append(_rows(survey_response, "survey_response", "not_null", F.col("response_id"), "score",
                       F.col("score").isNull()))
    return _union(parts).select("table_name", "rule", "row_key", "column_name")


def apply_defaults(df: DataFrame, defaults: dict[str, bool | int | str]) -> DataFrame:
    """Add each declared default column that is absent from the batch; present values are untouched.

    An explicit null in a present column stays null and fails the not-null check,
    as a declared default only applies to omitted columns.
    """
    out = df
    for col, value in defaults.items():
        if col not in out.columns:
            out = out.withColumn(col, F.lit(value))
    return out


# Declared defaults of the star tables: flags that are false unless given.
STAR_DEFAULTS = {
    "DimDate": {"is_weekend": False},
    "FactEncounter": {"readmitted_within_30d": False},
    "FactSurveyResponse": {"top_box_flag": False},
}


# ---------------------------------------------------------------- keys


# JSON that differs whenever two rows do: times to the microsecond, and nulls written out
EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def check_primary_keys(keyed: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Key values carried by more than one distinct row; exact copies are one row."""
    parts = []
    for table, (df, key) in keyed.items():
        # a row is identified by a SHA-256 of all its values, so the shuffle carries
        # the key and a 64-character digest instead of whole rows (free text included)
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXACT_JSON), 256)
        versions = df.select(key.cast("string").alias("key_value"), digest.alias("_row")).distinct()
        parts.append(
            versions.groupBy("key_value").agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1).select(F.lit(table).alias("table_name"), "key_value", "copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys_against_stored(batch: DataFrame, stored: DataFrame, key: str, table: str) -> DataFrame:
    """Keys of an incoming batch that already exist in the stored table (a second insert of a key)."""
    existing = stored.select(F.col(key).alias("_k")).distinct()
    hits = batch.join(existing, F.col(key) == F.col("_k"), "left_semi")
    return hits.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count("*").alias("copies")).select(
        F.lit(table).alias("table_name"), "key_value", "copies")


def check_unique_natural(provider: DataFrame) -> DataFrame:
    """NPI numbers held by more than one provider (a warning; nobody is rejected).

    The providers of one NPI are gathered only for NPIs already known to be
    shared, and a group holds at most the providers of that NPI.
    """
    per = provider.select("npi", rtrim("provider_id").alias("provider_id")).distinct()
    shared = per.groupBy("npi").agg(F.count("*").alias("provider_count")).filter(F.col("provider_count") > 1)
    return per.join(shared, "npi", "inner").groupBy("npi", "provider_count").agg(
        F.array_sort(F.collect_list("provider_id")).alias("provider_ids"))


# ---------------------------------------------------------------- references


def orphans(child: DataFrame, table: str, key: Column, column: str, value: Column, parent_keys: DataFrame) -> DataFrame:
    """Rows whose non-null reference has no parent key (a null reference passes)."""
    parent = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk")).distinct()
    refs = child.select(key.cast("string").alias("row_key"), value.alias("_ref")).filter(F.col("_ref").isNotNull())
    return refs.join(parent, F.col("_ref") == F.col("_pk"), "left_anti").select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), "row_key",
        F.lit(column).alias("column_name"), F.col("_ref").cast("string").alias("bad_value"))


def orphans_of(parent_keys: DataFrame, references: list[tuple[DataFrame, str, Column, str, Column]]) -> DataFrame:
    """Orphans of every reference to one parent, found with a single anti-join.

    References from all child tables to the same parent are stacked first, so
    a large parent key list (patients, stays) is shuffled once, not once per
    referring column. Keys are compared as text; null references pass.
    """
    refs = None
    for child, table, key, column, value in references:
        part = child.select(F.lit(table).alias("table_name"), key.cast("string").alias("row_key"),
                            F.lit(column).alias("column_name"), value.cast("string").alias("_ref")).filter(
            F.col("_ref").isNotNull())
        refs = part if refs is None else refs.unionByName(part)
    parent = parent_keys.select(F.col(parent_keys.columns[0]).cast("string").alias("_pk")).distinct()
    return refs.join(parent, F.col("_ref") == F.col("_pk"), "left_anti").select(
        "table_name", F.lit("foreign_key").alias("rule"), "row_key", "column_name",
        F.col("_ref").alias("bad_value"))


def check_ranges(survey: DataFrame, ed_visit: DataFrame, appts: DataFrame, enc: DataFrame,
                 unit_stay: DataFrame) -> DataFrame:
    """Warnings for values outside plausible ranges and intervals that end before they start."""
    acuity = trimmed_int("esi_acuity")
    dev = unit_stay.select("encounter_id", "unit_id", F.explode("devices").alias("d")).filter(
        F.col("d.end_dt") < F.col("d.start_dt"))
    dev_key = F.concat_ws("|", F.col("encounter_id"), F.col("unit_id"),
                          F.date_format("d.start_dt", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))

    def rows(df, table, rule, key, bad):
        return df.filter(bad).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                     key.cast("string").alias("row_key"))

    return _union([
        rows(survey, "survey_response", "score_range", F.col("response_id"),
             F.col("score").isNotNull() & ~F.col("score").between(1, 5)),
        rows(ed_visit, "ed_visit", "acuity_range", F.col("ed_encounter_id"),
             acuity.isNotNull() & ~acuity.between(1, 5)),
        rows(appts, "appointment", "duration", F.col("appt_id"), F.col("planned_duration_min") < 0),
        rows(enc, "encounter", "stay_order", F.col("encounter_id"), F.col("discharge_dt") < F.col("admit_dt")),
        rows(ed_visit, "ed_visit", "visit_order", F.col("ed_encounter_id"),
             F.col("departure_dt") < F.col("arrival_dt")),
        rows(dev, "unit_stay", "device_order", dev_key, F.lit(True)),
    ])


def check_consistency(ed_visit: DataFrame, appts: DataFrame, unit_stay: DataFrame, infection_event: DataFrame,
                      care_site: DataFrame, provider: DataFrame, lookups: DataFrame) -> DataFrame:
    """Warnings where redundant facts disagree: a row's facility against its unit's or clinic's parent,
    and provider service lines missing from the code list."""
    parents = care_site.select(rtrim("site_id").alias("_site"), rtrim("facility_id").alias("_parent"),
                               rtrim("site_level").alias("_level"))

    def mismatch(df: DataFrame, table: str, rule: str, key: Column, site: str, level: str) -> DataFrame:
        j = df.join(parents, (rtrim(site) == F.col("_site")) & (F.col("_level") == level), "inner")
        return j.filter(rtrim("facility_id") != F.col("_parent")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.cast("string").alias("row_key"))

    lines = lookup(lookups, "service_line").select(F.col("code").alias("_line"))
    prov = provider.filter(F.col("service_line_id").isNotNull()).join(
        lines, rtrim("service_line_id") == F.col("_line"), "left_anti").select(
        F.lit("provider").alias("table_name"), F.lit("provider_service_line").alias("rule"),
        rtrim("provider_id").alias("row_key"))
    return _union([
        mismatch(ed_visit, "ed_visit", "unit_facility", F.col("ed_encounter_id"), "unit_id", "unit"),
        mismatch(unit_stay, "unit_stay", "unit_facility", F.concat_ws("|", "encounter_id", "unit_id"), "unit_id",
                 "unit"),
        mismatch(infection_event, "infection_event", "unit_facility", F.col("infection_event_id"), "unit_id", "unit"),
        mismatch(appts, "appointment", "clinic_facility", F.col("appt_id"), "clinic_id", "clinic"),
        prov,
    ])


def check_delete_blockers(facility_ids: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Rows per facility and child table that reference it (no reference cascades).

    Each child is counted per facility_id first; the counts are joined to the
    facility list, so no child row is ever paired with another.
    """
    parts = []
    for name, df in children.items():
        parts.append(df.groupBy(F.col("facility_id")).agg(F.count("*").alias("child_rows")).select(
            "facility_id", F.lit(name).alias("child_table"), "child_rows"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.join(facility_ids, "facility_id", "left_semi").filter(F.col("child_rows") > 0).select(
        "facility_id", "child_table", "child_rows")


# ---------------------------------------------------------------- de-identification


def five_year_band(age: Column) -> Column:
    lo = (F.floor(age / 5) * 5).cast("int")
    return F.when(age >= 90, F.lit("90+")).otherwise(F.concat(lo.cast("string"), F.lit("-"),
                                                               (lo + 4).cast("string")))


def pseudonym(patient_id: Column, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(secret), patient_id), 256)


def generalize_patients(patients: DataFrame, as_of: str, secret: str, k: int) -> DataFrame:
    """Pseudonymous ID, five-year age band (90+ top), three-digit ZIP; groups under ``k`` suppressed.

    Group sizes are counted per (band, sex, zip3) with partial aggregation and
    joined back as a key list, so no group is ever gathered in one task.
    """
    age = age_years("birth_date", F.to_date(F.lit(as_of)))
    g = patients.withColumn("age", age).filter(F.col("age") >= 0).select(
        pseudonym(F.col("patient_id"), secret).alias("pseudo_id"),
        five_year_band(F.col("age")).alias("age_band"),
        "sex",
        F.substring(F.lpad(F.col("zip").cast("string"), 5, "0"), 1, 3).alias("zip3"),
    )
    sizes = g.groupBy("age_band", "sex", "zip3").agg(F.count("*").alias("_n")).filter(F.col("_n") >= k)
    return g.join(sizes.drop("_n"), ["age_band", "sex", "zip3"], "left_semi").select(
        "pseudo_id", "age_band", "sex", "zip3")


# ---------------------------------------------------------------- quarantine


def quarantine_stays(enc: DataFrame, patients: DataFrame, providers: DataFrame, locations: DataFrame,
                     lookups: DataFrame) -> DataFrame:
    """One verdict per current stay: accepted, or rejected with sorted reasons.

    ``patients``, ``providers``, ``locations`` and ``lookups`` are the accepted rows of
    their dimensions, so a stay whose parent was rejected is rejected too. Each
    reason is a left join to a parent key list followed by a null test, all in one
    projection.
    """
    pats = patients.select(F.col("patient_id").alias("_pat")).distinct()
    facs = facilities(locations).select(F.col("site_id").alias("_fac")).distinct()
    provs = providers.select(F.col("provider_id").alias("_prov")).distinct()

    def codes(name: str, alias: str, as_int: bool = False) -> DataFrame:
        c = lookup(lookups, name)
        return c.select((trimmed_int("code") if as_int else rtrim("code")).alias(alias)).distinct()

    j = (
        enc.join(pats, F.col("patient_id") == F.col("_pat"), "left")
        .join(provs, F.col("provider_id") == F.col("_prov"), "left")
        .join(facs, F.col("facility_id") == F.col("_fac"), "left")
        .join(codes("payer", "_payer"), F.col("payer_id") == F.col("_payer"), "left")
        .join(codes("service_line", "_line"), F.col("service_line_id") == F.col("_line"), "left")
        .join(codes("drg", "_drg", True), F.col("drg_code") == F.col("_drg"), "left")
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("_pat").isNull(), F.lit("patient")),
        F.when(F.col("_prov").isNull(), F.lit("provider")),
        F.when(F.col("_fac").isNull(), F.lit("facility")),
        F.when(F.col("_payer").isNull(), F.lit("payer")),
        F.when(F.col("service_line_id").isNotNull() & F.col("_line").isNull(), F.lit("service_line")),
        F.when(F.col("drg_code").isNotNull() & F.col("_drg").isNull(), F.lit("drg")),
        F.when(F.col("discharge_dt") < F.col("admit_dt"), F.lit("order")),
    ))
    return j.select("encounter_id", F.array_sort(reasons).alias("reasons")).select(
        "encounter_id", (F.size("reasons") == 0).alias("accepted"), "reasons")


def reject_linked(children: DataFrame, rejected_parents: DataFrame, link: str) -> DataFrame:
    """Children whose link points to a rejected parent, with the reason ``parent``."""
    bad = rejected_parents.select(F.col("encounter_id").alias("_bad"))
    return children.join(bad, rtrim(link) == F.col("_bad"), "left_semi").withColumn(
        "reasons", F.array(F.lit("parent_rejected")))


class RejectedBatch(ValueError):
    """A batch loaded in strict mode held rejected rows."""


def require_all_accepted(verdicts: DataFrame, key: str) -> DataFrame:
    """Strict loading: fail the whole batch when any row is rejected, as a database would.

    Runs one aggregation; the error names up to five rejected keys with their reasons.
    """
    rejected = verdicts.filter(~F.col("accepted"))
    sample = rejected.select(key, "reasons").limit(5).collect()
    if sample:
        raise RejectedBatch(f"{rejected.count()} rejected rows, e.g. " +
                            ", ".join(f"{r[key]}: {'/'.join(r['reasons'])}" for r in sample))
    return verdicts
