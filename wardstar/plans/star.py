"""Jobs over the published warehouse: load it, audit its rules, give it surrogate keys, and report from it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import ratio
from wardstar.model import LOOKUP_LISTS, STAR_TABLES
from wardstar.operators import builders as B
from wardstar.operators import star
from wardstar.operators.joins import assign_surrogate_keys
from wardstar.plans.warehouse import FISCAL_START_MONTH, Warehouse
from wardstar.session import fresh_dir
from wardstar.sources import versions
from wardstar.sources.curve import write_on_curve
from wardstar.sources.versions import Part

AT_ONCE = 8  # tables that are built at the same time


def codes(wh: Warehouse, table: str) -> DataFrame:
    return wh.lookups.filter(F.col("list_name") == {t: name for name, t in LOOKUP_LISTS.items()}[table])


BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "DimDate": lambda wh: wh.calendar,
    "DimFacility": lambda wh: B.facilities(wh.locations),
    "DimUnit": lambda wh: B.units(wh.locations),
    "DimClinic": lambda wh: B.clinics(wh.locations),
    "DimProvider": lambda wh: wh.providers_split[0],
    "DimPatient": lambda wh: wh.patients,
    "FactEncounter": lambda wh: wh.fact_encounter,
    "FactEDVisit": lambda wh: wh.fact_ed_visit,
    "FactAppointment": lambda wh: wh.fact_appointment,
    "FactCensusDaily": lambda wh: wh.census,
    "FactDeviceDays": lambda wh: wh.device_days,
    "FactInfectionEvent": lambda wh: wh.infections,
    "FactSurveyResponse": lambda wh: wh.survey,
    "FactRevenueDaily": lambda wh: wh.revenue,
    "FactARSnapshot": lambda wh: wh.ar,
    "FactTNA_Snapshot": lambda wh: wh.tna,
} | {table: partial(codes, table=table) for table in LOOKUP_LISTS.values()}


def built(wh: Warehouse, name: str) -> DataFrame:
    """A star table with its published columns, before any rule is applied."""
    return star.conform(BUILDERS[name](wh), STAR_TABLES[name])


def with_ancestors(names: Iterable[str]) -> list[str]:
    """These tables and all that they refer to, parents first."""
    found, todo = set(), list(names)
    while todo:
        name = todo.pop()
        found.add(name)
        todo += set(STAR_TABLES[name].parents.values()) - found
    return [name for name in STAR_TABLES if name in found]


def parents_first(names: list[str], job: Callable[[str], None]) -> None:
    """Run a job for each table. Tables whose parents are done run at once, so that small ones don't hold up the cluster."""
    left = list(names)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        while left:
            ready = [name for name in left if not set(STAR_TABLES[name].parents.values()) & set(left)]
            list(pool.map(inheritable_thread_target(SparkSession.active())(job), ready))
            left = [name for name in left if name not in ready]


def written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def publish(wh: Warehouse, root: str, names: Iterable[str] = STAR_TABLES) -> list[Part]:
    """Build tables, reject what breaks a declared rule, and publish the rest as a new version under ``root``.
    By default all are built, else the named ones and those they refer to.

    Tables are checked parents first, each against its parents as published, so nothing is published whose
    parent isn't. Each table is built once, into a staging folder; the checks read only the columns they need from it.
    Rejected rows go to ``quarantine`` with their reasons, those that the builders reject included.
    """
    spark, stage, names = wh.spark, fresh_dir(wh.spark, "stage"), with_ancestors(names)
    quarantine = f"{root}/quarantine/{stage.rsplit('/', 1)[1]}"
    for name, split in [("sites", wh.locations_split), ("codes", wh.lookups_split), ("providers", wh.providers_split),
                        ("patients", wh.patients_split)]:
        split[1].write.parquet(f"{quarantine}/{name}")
    parts: dict[str, list[Part]] = {}
    parents: dict[str, DataFrame] = {}
    tables = {name: built(wh, name) for name in names}

    def load(name: str) -> None:
        table = STAR_TABLES[name]
        rows = written(tables[name], f"{stage}/{name}")
        rejected = written(star.rejected_rows(rows, table, parents), f"{quarantine}/{name}")
        parts[name] = versions.write_parts(star.accepted_rows(rows, table, rejected), root, table)
        parents[name] = versions.read(spark, parts[name], name)

    parents_first(names, load)
    version = [part for name in names for part in parts[name]]
    versions.switch(spark, root, version)
    return version


def load_warehouse_full(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh: publish all 22 tables as one new version, and return the rows of each."""
    target = fresh_dir(spark, "warehouse")
    publish(Warehouse(spark, root, reuse_stays=True), target)
    counts = versions.rows_of(versions.newest(spark, target)[1])
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written long")


def audit_star_constraints(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of the 22 tables break each declared rule, before any is rejected."""
    stage, wh = fresh_dir(spark, "audit"), Warehouse(spark, root, reuse_stays=True)
    tables = {name: built(wh, name) for name in STAR_TABLES}
    stored: dict[str, DataFrame] = {}

    def check(name: str) -> None:
        stored[name] = written(tables[name], f"{stage}/{name}")
        written(star.audit(stored[name], STAR_TABLES[name], stored), f"{stage}/found/{name}")

    parents_first(list(STAR_TABLES), check)
    return spark.read.schema("table_name string, rule string, column_name string, rows_checked long, violations long").parquet(
        *[f"{stage}/found/{name}" for name in STAR_TABLES])


# ---------------------------------------------------------------- files that serve every indexed column


def lay_out_fact(spark: SparkSession, parts: list[Part], name: str, out: str, files: int | None = None) -> DataFrame:
    """Write a published fact anew under ``out``, so that a filter on any indexed column skips files, and read it back."""
    table, rows = STAR_TABLES[name], versions.read(spark, parts, name)
    ids = tuple(c.name for c in table.columns if c.name.endswith("ID") and c.name not in table.indexes)
    return spark.read.schema(rows.schema).parquet(
        write_on_curve(rows, f"{out}/{name}", table.indexes, table.key, ids, files))


def index_fact_files(spark: SparkSession, root: str) -> DataFrame:
    """Lay out the ten published facts for all their indexes, and find each indexed column's rarest value by a filter."""
    target = fresh_dir(spark, "warehouse")
    parts = publish(Warehouse(spark, root, reuse_stays=True), target)
    totals = versions.rows_of(parts)

    def probe(name: str) -> list[tuple]:
        rows, found = lay_out_fact(spark, parts, name, f"{target}/indexed"), []
        for column in STAR_TABLES[name].indexes:
            rarest = rows.groupBy(column).count().filter(F.col(column).isNotNull()).agg(
                F.min(F.struct("count", column)).alias("least")).first()["least"]
            value = rarest and rarest[column]
            text = None if value is None else str(value).lower() if isinstance(value, bool) else str(value)
            found.append((name, column, text, 0 if value is None else rows.filter(F.col(column) == F.lit(value)).count(), totals[name]))
        return found

    facts = [name for name, table in STAR_TABLES.items() if table.leading_date]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        found = [row for rows in pool.map(inheritable_thread_target(spark)(probe), facts) for row in rows]
    return spark.createDataFrame(
        found, "table_name string, column_name string, probe_value string, rows_matched long, rows_total long")


# ---------------------------------------------------------------- surrogate keys


def surrogate_name(dimension: str) -> str:
    return f"{dimension.removeprefix('Dim')}Key"


def date_key(date: str) -> Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def rekey(spark: SparkSession, parts: list[Part], out: str, stored: str | None = None) -> dict[str, DataFrame]:
    """Write the published tables with surrogate keys under ``out``, and return them as read back.

    Each dimension member but a date has a number. ``stored`` is the ``out`` of an earlier run: its members keep
    their numbers, even if they are no longer published, and new ones follow after the highest. In a fact, the number
    replaces every reference to a dimension, and each date becomes its DateKey.
    """
    keys: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}

    def number_members(name: str) -> None:
        table, rows = STAR_TABLES[name], versions.read(spark, parts, name)
        if name.startswith("Dim") and name != "DimDate":
            key, number = table.key[0], surrogate_name(name)
            kind = f"`{key}` {table.columns[0].type}, `{number}` long"
            known = spark.read.schema(kind).parquet(f"{stored}/keys/{name}") if stored else spark.createDataFrame([], kind)
            members = rows.select(key).unionByName(known.select(key)).distinct()
            keys[name] = written(assign_surrogate_keys(members, known, key, number), f"{out}/keys/{name}")
            rows = rows.join(keys[name], key)
        for column, parent in table.parents.items():
            if parent in keys:
                number = surrogate_name(parent)
                own = keys[parent].toDF("_member", "_number")
                rows = rows.join(own, F.col(column) == F.col("_member"), "left").drop("_member", column).withColumnRenamed(
                    "_number", number)
        if name.startswith("Fact"):
            for column in [c.name for c in table.columns if c.type == "date"]:
                rows = rows.withColumn(f"{column}Key", date_key(column)).drop(column)
        tables[name] = written(rows, f"{out}/{name}")

    parents_first(list(STAR_TABLES), number_members)
    return tables


def rekey_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the warehouse, give its members surrogate keys, and return the stay fact with them."""
    target = fresh_dir(spark, "warehouse")
    parts = publish(Warehouse(spark, root, reuse_stays=True), target)
    stays = rekey(spark, parts, f"{target}/rekeyed")["FactEncounter"]
    return stays.select(
        F.col("EncounterID").alias("encounter_id"), F.col("PatientKey").alias("patient_key"),
        F.col("FacilityKey").alias("facility_key"), F.col("ServiceLineKey").alias("service_line_key"),
        F.col("ProviderKey").alias("provider_key"), F.col("PayerKey").alias("payer_key"), F.col("DRGKey").alias("drg_key"),
        F.col("AdmitDateKey").alias("admit_date_key"), F.col("DischargeDateKey").alias("discharge_date_key"))


# ---------------------------------------------------------------- reports from the published tables


def service_lines(spark: SparkSession, parts: list[Part], first: str, last: str) -> DataFrame:
    """Volume, stay length, case mix, revenue and readmissions per service line and fiscal quarter of the stays
    discharged from ``first`` to ``last``. Months of admissions after ``last`` aren't read."""
    stays = versions.read_between(spark, parts, "FactEncounter", None, last).filter(
        F.col("DischargeDate").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))) & (F.col("DischargeDT") >= F.col("AdmitDT")))
    period = F.pmod(F.month("DischargeDate") - FISCAL_START_MONTH, F.lit(12))
    days = F.greatest(F.date_diff("DischargeDate", "AdmitDate"), F.lit(1))
    index = (F.col("EncounterType") == "Inpatient") & F.coalesce("IsIndexEligible", F.lit(False))
    expected = F.col("ExpectedLOS_Days")
    found = stays.groupBy(
        F.col("ServiceLineID").alias("service_line_id"),
        F.year(F.add_months("DischargeDate", (13 - FISCAL_START_MONTH) % 12)).alias("fiscal_year"),
        (F.floor(period / 3) + 1).cast("int").alias("fiscal_quarter"),
    ).agg(
        F.count("*").alias("discharges"), F.avg(days).alias("avg_los_days"),
        ratio(F.sum(F.when(expected.isNotNull(), days)), F.sum(expected)).alias("oe_ratio"),
        F.avg(F.col("DRGWeight").cast("double")).alias("case_mix_index"),
        F.sum("NetRevenue").cast("decimal(28,2)").alias("net_revenue"),
        ratio(F.count_if(index & F.col("ReadmittedWithin30D")), F.count_if(index)).alias("readmission_rate"))
    names = versions.read(spark, parts, "DimServiceLine").toDF("service_line_id", "service_line")
    return found.join(names, "service_line_id", "left").select(
        "service_line_id", "service_line", "fiscal_year", "fiscal_quarter", "discharges", "avg_los_days", "oe_ratio",
        "case_mix_index", "net_revenue", "readmission_rate")


def service_line_review(spark: SparkSession, root: str) -> DataFrame:
    """The service lines in the fiscal year from July 2024, from a newly published warehouse."""
    target = fresh_dir(spark, "warehouse")
    publish(Warehouse(spark, root, reuse_stays=True), target, ["FactEncounter"])
    return service_lines(spark, versions.newest(spark, target)[1], "2024-07-01", "2025-06-30")
