"""Joins along the star's keys, as-of and interval joins, set operations and slices.

Dimensions from the fixed location, code and provider extracts are tiny and do not
grow with the facts; no hint forces their broadcast, so Spark broadcasts them after
checking their size (file statistics when planning, measured sizes under adaptive
execution) and falls back to a shuffle join if a list ever outgrows the threshold.
Patients and facts are joined by shuffle. Only one-row summaries are broadcast
explicitly. Range and as-of joins are rewritten into equality joins on a bounded
key (a day or a week) so that no join ever pairs all rows of a hot key; where an
interval lookup needs a sorted sweep, it runs per bounded group in applyInPandas.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.functions import age_years, rtrim
from wardstar.operators.builders import lookup
from wardstar.session import fresh_dir


# ---------------------------------------------------------------- slices


def slice_period(df: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    return df.filter(F.col(date_col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def filter_through(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: Column, condition: Column) -> DataFrame:
    """Keep fact rows whose ``fact_key`` points to a dimension row meeting ``condition``.

    A left semi join never duplicates fact rows; Spark broadcasts the key list
    when it is small and shuffles it otherwise.
    """
    keys = dim.filter(condition).select(dim_key.alias("_k")).distinct()
    return fact.join(keys, F.col(fact_key) == F.col("_k"), "left_semi")


def slice_attributes(appts: DataFrame, care_site: DataFrame, provider: DataFrame, facility_id: str,
                     specialty: str, status: str = "Completed") -> DataFrame:
    """Bookings of a status at one facility's clinics with providers of one specialty."""
    clinic_of_facility = (rtrim("site_level") == "clinic") & (rtrim("facility_id") == facility_id)
    booked = appts.filter(F.col("status") == status)
    at_clinics = filter_through(booked, "clinic_id", care_site, rtrim("site_id"), clinic_of_facility)
    return filter_through(at_clinics, "provider_id", provider, rtrim("provider_id"), F.col("specialty") == specialty)


def patient_cohort(patients: DataFrame, as_of: str, sex: str, min_age: int, max_age: int, zip_lo: int,
                   zip_hi: int) -> DataFrame:
    """Patients of one sex, completed age and ZIP range at ``as_of``, with their age."""
    return patients.withColumn("age", age_years("birth_date", F.to_date(F.lit(as_of)))).filter(
        (F.col("sex") == sex) & F.col("age").between(min_age, max_age) & F.col("zip").between(zip_lo, zip_hi)
    )


# ---------------------------------------------------------------- star joins


def facility_sites(care_site: DataFrame) -> DataFrame:
    return care_site.filter(rtrim("site_level") == "facility").select(
        rtrim("site_id").alias("facility_id"), rtrim("site_name").alias("facility_name"))


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, bool]]) -> DataFrame:
    """Add dimension attributes along the fact's keys, joining only the dimensions asked for.

    Each entry is (dimension with one row per key, key column, required). A
    required key drops fact rows without a match (inner); an optional one keeps
    them with null attributes (left). Dimensions must be unique on their key, so
    the row count never grows. Spark broadcasts dimensions under its size
    threshold and shuffles larger ones.
    """
    out = fact
    for dim, key, required in dims:
        out = out.join(dim, key, "inner" if required else "left")
    return out


def star_join_encounters(enc: DataFrame, care_site: DataFrame, lookups: DataFrame, provider: DataFrame) -> DataFrame:
    """Attributes along required keys (facility, payer, provider; rows without a match are dropped)
    and optional keys (service line, DRG; null when missing)."""
    payers = lookup(lookups, "payer").select(F.col("code").alias("payer_id"), F.col("label").alias("payer"))
    provs = provider.select(rtrim("provider_id").alias("provider_id"), "specialty").dropDuplicates(["provider_id"])
    lines = lookup(lookups, "service_line").select(F.col("code").alias("service_line_id"),
                                                   F.col("label").alias("service_line"))
    drgs = lookup(lookups, "drg").select(F.col("code").try_cast("int").alias("drg_code"),
                                         F.col("label").alias("drg_name"))
    return star_join(enc, [(facility_sites(care_site), "facility_id", True), (payers, "payer_id", True),
                           (provs, "provider_id", True), (lines, "service_line_id", False),
                           (drgs, "drg_code", False)])


def snowflake_facility(rows: DataFrame, care_site: DataFrame, via: str = "clinic_id") -> DataFrame:
    """Reach the facility through a unit or clinic: its care_site parent, if that is a facility."""
    parents = care_site.filter(rtrim("site_level").isin("clinic", "unit")).select(
        rtrim("site_id").alias(via), rtrim("facility_id").alias("_parent"))
    fac = facility_sites(care_site).withColumnRenamed("facility_id", "_fac_id")
    return (
        rows.join(parents, via, "left")
        .join(fac, F.col("_parent") == F.col("_fac_id"), "left")
        .withColumn("facility_id", F.col("_fac_id"))
        .drop("_parent", "_fac_id")
    )


def calendar_roles(enc: DataFrame, calendar: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Join the calendar once per date role (``{prefix: date column}``)."""
    out = enc
    for prefix, col in roles.items():
        cal = calendar.select(
            F.col("date").alias(f"_{prefix}_date"),
            F.col("year").alias(f"{prefix}_year"),
            F.col("month_name").alias(f"{prefix}_month_name"),
            F.col("is_weekend").alias(f"{prefix}_is_weekend"),
        )
        out = out.join(cal, F.col(col) == F.col(f"_{prefix}_date"), "left").drop(f"_{prefix}_date")
    return out


def survey_context(responses: DataFrame, enc: DataFrame, appts: DataFrame) -> DataFrame:
    """Patient, provider and payer of the linked stay, else of the linked booking; unlinked rows stay."""
    stay = enc.select(F.col("encounter_id").alias("_e"), F.col("patient_id").alias("_ep"),
                      F.col("provider_id").alias("_ed"), F.col("payer_id").alias("_ey"))
    book = appts.select(F.col("appt_id").alias("_a"), F.col("patient_id").alias("_ap"),
                        rtrim("provider_id").alias("_ad"), rtrim("payer_id").alias("_ay"))
    j = (
        responses.join(stay, rtrim("linked_encounter_id") == F.col("_e"), "left")
        .join(book, rtrim("linked_appt_id") == F.col("_a"), "left")
    )
    from_stay = F.col("_e").isNotNull()
    return j.select(
        "response_id",
        F.when(from_stay, F.col("_ep")).otherwise(F.col("_ap")).alias("patient_id"),
        F.when(from_stay, F.col("_ed")).otherwise(F.col("_ad")).alias("provider_id"),
        F.when(from_stay, F.col("_ey")).otherwise(F.col("_ay")).alias("payer_id"),
    )


def drill_across(measures: dict[str, DataFrame], by: list[str]) -> DataFrame:
    """Line up measures from different facts, each already aggregated to ``by``.

    Instead of chained full outer joins, the pre-aggregated sets are stacked and
    summed per key: one shuffle, and no key can multiply another fact's rows.
    """
    names = list(measures)
    stacked = None
    for name, df in measures.items():
        part = df.select(*by, *[(F.col(name) if n == name else F.lit(None).cast("long")).alias(n) for n in names])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy(*by).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


# ---------------------------------------------------------------- as-of and interval joins


def weekly_as_of(snapshots: DataFrame, keys: list[str], value_cols: list[str], first_monday: str,
                 last_monday: str) -> DataFrame:
    """For every key and Monday in range, the latest weekly snapshot on or before that Monday.

    The dense (key, Monday) grid is bounded by keys x weeks and filled forward
    per key, so probes can find their snapshot with an equality join on the
    Monday of their date instead of a window over the probes themselves.
    """
    present = snapshots.select(*keys).distinct()
    grid = present.select(*keys, F.explode(F.sequence(F.to_date(F.lit(first_monday)), F.to_date(F.lit(last_monday)),
                                                      F.expr("INTERVAL 7 DAYS"))).alias("monday"))
    snap = snapshots.select(*keys, F.col("snapshot_date").alias("monday"),
                            F.struct(F.col("snapshot_date"), *[F.col(c) for c in value_cols]).alias("_s"))
    w = Window.partitionBy(*keys).orderBy("monday").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(snap, [*keys, "monday"], "left").withColumn("_s", F.last("_s", ignorenulls=True).over(w))
    return filled.select(*keys, "monday", F.col("_s.snapshot_date").alias("snapshot_date"),
                         *[F.col(f"_s.{c}").alias(c) for c in value_cols])


def snapshot_as_of(probes: DataFrame, date_col: str, snapshots: DataFrame, keys: list[str], value_cols: list[str],
                   first_monday: str, last_monday: str) -> DataFrame:
    """Each probe gets the latest weekly snapshot of its keys dated on or before its date."""
    grid = weekly_as_of(snapshots, keys, value_cols, first_monday, last_monday)
    d = F.col(date_col)
    monday = F.least(F.date_sub(d, F.weekday(d)), F.to_date(F.lit(last_monday)))
    keyed = probes.withColumn("monday", F.when(d >= F.to_date(F.lit(first_monday)), monday))
    return keyed.join(grid, [*keys, "monday"], "left").drop("monday")


CONTAINING_STAY_SCHEMA = "infection_event_id string, encounter_id string"


def _containing_stays(group: pd.DataFrame) -> pd.DataFrame:
    """For the events of one (patient, facility, day), the containing stay with the latest admission.

    Stays are taken in admission order (then encounter_id) and events in time
    order; a heap holds the stays admitted so far, and those discharged by the
    event time are dropped for good, since event times only increase. Each row
    enters and leaves the heap once: no event is compared with every stay.
    """
    stays = group[group["kind"] == 1].sort_values(["admit_dt", "encounter_id"], kind="stable")
    events = group[group["kind"] == 0].sort_values(["event_dt", "infection_event_id"], kind="stable")
    admits = stays["admit_dt"].to_numpy()
    discharges = stays["discharge_dt"].to_numpy()
    ids = stays["encounter_id"].to_numpy()
    heap: list[int] = []
    nxt = 0
    found = []
    for t in events["event_dt"].to_numpy():
        while nxt < len(admits) and admits[nxt] <= t:
            heapq.heappush(heap, -nxt)
            nxt += 1
        while heap and not pd.isna(discharges[-heap[0]]) and discharges[-heap[0]] <= t:
            heapq.heappop(heap)
        found.append(ids[-heap[0]] if heap else None)
    return pd.DataFrame({"infection_event_id": events["infection_event_id"].to_numpy(), "encounter_id": found})


def attribute_infections(events: DataFrame, enc: DataFrame) -> DataFrame:
    """Each infection event with the stay of its patient and facility that contains the event time.

    Stays are narrowed to patients and facilities that have events and fanned
    out to the days they cover; each (patient, facility, day) group then holds
    that day's events and the stays present on it, and a sorted sweep picks the
    latest-admitted containing stay (then the greater encounter_id). Work per
    group grows with the stays present that day, never with events x stays, so a
    placeholder patient with a large share of all stays stays tractable.
    """
    ev = events.select("infection_event_id", rtrim("patient_id").alias("patient_id"),
                       rtrim("facility_id").alias("facility_id"), "event_dt",
                       F.to_date("event_dt").alias("day"))
    last_day_seen = ev.agg(F.max("day").alias("_last"))
    stays = enc.join(ev.select("patient_id", "facility_id").distinct(), ["patient_id", "facility_id"], "left_semi")
    spans = stays.filter(F.col("discharge_dt").isNull() | (F.col("discharge_dt") >= F.col("admit_dt"))).join(
        F.broadcast(last_day_seen)
    ).select(
        "encounter_id", "patient_id", "facility_id", "admit_dt", "discharge_dt",
        F.explode(F.sequence("admit_date", F.coalesce("discharge_date", F.greatest("admit_date", "_last")))).alias(
            "day"),
    )
    rows = ev.select("patient_id", "facility_id", "day", F.lit(0).alias("kind"), "infection_event_id", "event_dt",
                     F.lit(None).cast("string").alias("encounter_id"),
                     F.lit(None).cast("timestamp_ntz").alias("admit_dt"),
                     F.lit(None).cast("timestamp_ntz").alias("discharge_dt")).unionByName(
        spans.join(ev.select("patient_id", "facility_id", "day").distinct(), ["patient_id", "facility_id", "day"],
                   "left_semi").select(
            "patient_id", "facility_id", "day", F.lit(1).alias("kind"),
            F.lit(None).cast("string").alias("infection_event_id"), F.lit(None).cast("timestamp_ntz").alias("event_dt"),
            "encounter_id", "admit_dt", "discharge_dt"))
    return rows.groupBy("patient_id", "facility_id", "day").applyInPandas(_containing_stays, CONTAINING_STAY_SCHEMA)


# ---------------------------------------------------------------- keys and sets


def number_in_order(df: DataFrame, key: str, offset_col: str | None = None, name: str = "n") -> DataFrame:
    """Consecutive numbers 1..n in ascending ``key`` order, without a single-task global window.

    Rows are range-partitioned by key; each partition is numbered locally and
    shifted by the row count of all earlier partitions (a table with one row per
    partition). The partitioned rows are written once: ranges are sampled, so
    computing them a second time could put rows into other partitions than the
    ones that were counted.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, "numbered")
    parted = df.repartitionByRange(key).withColumn("_part", F.spark_partition_id())
    parted.write.mode("errorifexists").parquet(folder)
    parted = spark.read.schema(parted.schema).parquet(folder)
    sizes = parted.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    local = Window.partitionBy("_part").orderBy(key)
    out = parted.withColumn("_local", F.row_number().over(local)).join(F.broadcast(offsets), "_part")
    start = F.col(offset_col) if offset_col else F.lit(0)
    return out.withColumn(name, (start + F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset")


def assign_surrogate_keys(members: DataFrame, existing: DataFrame, key: str = "patient_id",
                          name: str = "patient_key") -> DataFrame:
    """Keep existing keys; number new members after the current maximum in natural-key order."""
    kept = existing.select(key, name)
    top = kept.agg(F.coalesce(F.max(name), F.lit(0)).alias("_max"))
    new = members.select(key).join(kept, key, "left_anti").join(F.broadcast(top))
    numbered = number_in_order(new, key, "_max", name).select(key, name)
    return kept.join(members.select(key), key, "left_semi").unionByName(numbered)


def patient_timeline(enc: DataFrame, visits: DataFrame, appts: DataFrame, infections: DataFrame) -> DataFrame:
    def part(df: DataFrame, kind: str, id_col: str, dt_col: str) -> DataFrame:
        return df.select(rtrim("patient_id").alias("patient_id"), F.lit(kind).alias("event_type"),
                         F.col(id_col).alias("event_id"), F.col(dt_col).alias("event_dt"), "facility_id")

    return (
        part(enc, "stay", "encounter_id", "admit_dt")
        .unionByName(part(visits, "ed", "ed_encounter_id", "arrival_dt"))
        .unionByName(part(appts, "appointment", "appt_id", "appt_dt"))
        .unionByName(part(infections, "infection", "infection_event_id", "event_dt"))
    )


def setting_overlap(a: DataFrame, b: DataFrame, a_name: str, b_name: str) -> DataFrame:
    """Members of two sets of patient_id: in both, or in only one."""
    left = a.select("patient_id").distinct().withColumn(f"in_{a_name}", F.lit(True))
    right = b.select("patient_id").distinct().withColumn(f"in_{b_name}", F.lit(True))
    both = left.join(right, "patient_id", "full")
    ina = F.coalesce(F.col(f"in_{a_name}"), F.lit(False))
    inb = F.coalesce(F.col(f"in_{b_name}"), F.lit(False))
    return both.select(
        "patient_id", ina.alias(f"in_{a_name}"), inb.alias(f"in_{b_name}"),
        F.when(ina & inb, "both").when(ina, f"{a_name}_only").otherwise(f"{b_name}_only").alias("setting"),
    )
