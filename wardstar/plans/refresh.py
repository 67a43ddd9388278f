"""Incremental refresh of the published warehouse.

New extract rows are traced to what they can change: to patients and their stays (an admission can flag an older
stay as readmitted), to children held back until their parent arrived, and to the dates of periodic facts. Only
that is built again, checked against the published parents and compared with the stored rows. Months with a
difference get new files; all others keep theirs. One new version then switches all tables.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions import rtrim
from wardstar.model import STAR_TABLES
from wardstar.operators import builders as B
from wardstar.operators import star
from wardstar.plans.star import built, parents_first, publish, written
from wardstar.plans.warehouse import CALENDAR_COLUMNS, FISCAL_START_MONTH, Period, Warehouse
from wardstar.session import fresh_dir
from wardstar.sources import versions
from wardstar.sources.extracts import Extracts

# When a row of each extract arrives. The other extracts are fixed lists that are read whole.
ARRIVAL = {
    "patient": "updated_at", "encounter": "extracted_at", "ed_visit": "extracted_at", "appointment": "changed_at",
    "infection_event": "reported_at", "survey_response": "response_dt", "ar_ledger": "post_date", "appt_slot": "released_dt",
    "unit_stay": "in_dt",
}

# Tables whose rows come from one record each: its extract and id, and the references that can hold it back.
RECORDS = {
    "DimPatient": ("patient", "patient_id", {}),
    "FactEDVisit": ("ed_visit", "ed_encounter_id", {"patient_id": "DimPatient"}),
    "FactAppointment": ("appointment", "appt_id", {"patient_id": "DimPatient"}),
    "FactInfectionEvent": ("infection_event", "infection_event_id", {"patient_id": "DimPatient"}),
    "FactSurveyResponse": ("survey_response", "response_id", {
        "linked_encounter_id": "FactEncounter", "linked_appt_id": "FactAppointment"}),
}


def arrived(raw: Extracts, keep) -> Extracts:
    """The extracts with only the rows whose arrival time passes ``keep``."""
    return raw.replaced({table: raw[table].filter(keep(F.col(column))) for table, column in ARRIVAL.items()})


def moment(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose column, without trailing spaces, is one of the keys."""
    return rows.join(keys.toDF("_among"), rtrim(column) == F.col("_among"), "left_semi")


class Refresh:
    """One refresh: which rows can change, how they are built again, and what became of them."""

    def __init__(self, wh: Warehouse, root: str, since: str, until: str):
        """``wh`` has all extracts; rows that arrived from ``since`` on are new. The stored version ends at ``until``."""
        self.wh, self.spark, self.root, self.until = wh, wh.spark, root, until
        self.new = arrived(wh.raw, lambda time: time >= moment(since))
        self.stage = fresh_dir(wh.spark, "refresh")
        self.before = versions.newest(wh.spark, root)[1]
        self.parts = {name: [p for p in self.before if p.table == name] for name in STAR_TABLES}
        self.counts: dict[str, dict[str, int]] = {}
        self.moved: dict[str, DataFrame] = {}  # keys that appeared in a table or left it
        self.lists_changed = False

    def stored(self, name: str) -> DataFrame:
        return versions.read(self.spark, self.before, name)

    def over(self, tables: dict[str, DataFrame], period: Period | None = None) -> Warehouse:
        """A warehouse over fewer rows of some extracts."""
        return Warehouse(self.spark, self.wh.root, period or self.wh.period, True, self.wh.raw.replaced(tables))

    # ---- what can change, as (rows built again, stored rows they replace)

    def records(self, name: str) -> tuple[DataFrame, DataFrame]:
        table, key, references = RECORDS[name]
        feed = self.wh.raw[table]
        ids = self.new[table].select(rtrim(key).alias("id"))
        for column, parent in references.items():
            ids = ids.unionByName(among(feed, column, self.moved[parent]).select(rtrim(key).alias("id")))
        ids = written(ids.distinct(), f"{self.stage}/{name}/ids")
        return built(self.over({table: among(feed, key, ids)}), name), among(self.stored(name), STAR_TABLES[name].key[0], ids)

    def stays(self, name: str) -> tuple[DataFrame, DataFrame]:
        """All stays of patients with a new or changed stay, or who were accepted or rejected since."""
        feed = self.wh.raw["encounter"]
        changed = self.new["encounter"].select(rtrim("encounter_id").alias("id")).distinct()
        patients = among(feed, "encounter_id", changed).select(rtrim("patient_id").alias("id"))
        patients = written(patients.unionByName(self.moved["DimPatient"].toDF("id")).distinct(), f"{self.stage}/{name}/patients")
        ids = among(feed, "patient_id", patients).select(rtrim("encounter_id").alias("id")).distinct()
        rows = among(built(self.over({"encounter": among(feed, "encounter_id", ids)}), name), "PatientID", patients)
        rows = written(rows, f"{self.stage}/{name}/stays")
        return rows, among(self.stored(name), "EncounterID", rows.select("EncounterID"))

    def revenue(self, name: str) -> tuple[DataFrame, DataFrame]:
        """The days on which a stay with new rows is or was discharged."""
        feed = self.wh.raw["encounter"]
        changed = self.new["encounter"].select(rtrim("encounter_id").alias("id")).distinct()
        days = written(among(feed, "encounter_id", changed).select(F.to_date("discharge_dt").alias("day")).dropna().distinct(),
                       f"{self.stage}/{name}/days")
        ids = feed.join(days, F.to_date("discharge_dt") == F.col("day"), "left_semi").select(rtrim("encounter_id").alias("id")).distinct()
        rows = built(self.over({"encounter": among(feed, "encounter_id", ids)}), name)
        return tuple(r.join(days, F.col("RevenueDate") == F.col("day"), "left_semi") for r in (rows, self.stored(name)))

    def since_date(self, name: str) -> tuple[DataFrame, DataFrame]:
        """A periodic fact from the first date on that a new row can change, or that the stored version lacks."""
        raw, devices = self.wh.raw, F.explode("devices").alias("d")
        first = {
            "FactCensusDaily": lambda: self.new["unit_stay"].agg(F.min(F.to_date("in_dt"))),
            "FactDeviceDays": lambda: self.new["unit_stay"].select(devices).agg(F.min(F.to_date("d.start_dt"))),
            "FactARSnapshot": lambda: self.new["ar_ledger"].agg(F.min("post_date")),
            "FactTNA_Snapshot": lambda: self.new["appt_slot"].agg(F.min(F.to_date("released_dt"))),
        }[name]().first()[0]
        after = date.fromisoformat(self.until) + timedelta(1)
        first = max(min(first or after, after), date.fromisoformat(self.wh.period.start)
                    if name != "FactDeviceDays" else date.min).isoformat()
        # rows that ended before that date can't count on it or later
        ended = {
            "FactCensusDaily": {"unit_stay": lambda: F.col("out_dt").isNull() | (F.col("out_dt") >= moment(first))},
            "FactDeviceDays": {"unit_stay": lambda: F.exists("devices", lambda d: d.end_dt.isNull() | (d.end_dt >= moment(first)))},
            "FactARSnapshot": {},
            "FactTNA_Snapshot": {"appt_slot": lambda: F.col("slot_dt") >= moment(first)},
        }[name]
        wh = self.over({t: raw[t].filter(keep()) for t, keep in ended.items()}, replace(self.wh.period, start=first))
        column = STAR_TABLES[name].leading_date
        return (built(wh, name).filter(F.col(column) >= F.to_date(F.lit(first))),
                versions.read_between(self.spark, self.before, name, first, None))

    def scope(self, name: str) -> tuple[DataFrame, DataFrame]:
        if name == "DimDate":
            dates = [self.new[table].select(*columns) for table, columns in CALENDAR_COLUMNS.items()]
            days = B.calendar(B.date_bounds(self.stored(name).select("Date"), *dates), FISCAL_START_MONTH)
            return star.conform(days, STAR_TABLES[name]), self.stored(name)
        if name == "DimPatient" or (name in RECORDS and not self.lists_changed):
            return self.records(name)
        if name.startswith("Dim") or self.lists_changed:  # a change in a list can touch any row of a fact
            return built(self.wh, name), self.stored(name)
        return {"FactEncounter": self.stays, "FactRevenueDaily": self.revenue}.get(name, self.since_date)(name)

    # ---- applying it

    def apply(self, name: str) -> None:
        """Build what can change in a table, compare, and write the months that differ."""
        table, folder = STAR_TABLES[name], f"{self.stage}/{name}"
        parents = {p: versions.read(self.spark, self.parts[p], p) for p in set(table.parents.values())}
        rows, old = self.scope(name)
        rows = written(rows, f"{folder}/rows")
        rejected = written(star.rejected_rows(rows, table, parents), f"{self.root}/quarantine/{self.stage.rsplit('/', 1)[1]}/{name}")
        found = written(star.changes(old, star.accepted_rows(rows, table, rejected), table), f"{folder}/changes")
        self.counts[name] = {r.change: r["count"] for r in found.groupBy("change").count().collect()}
        self.moved[name] = found.filter("change <> 'updated'").select(table.key[0])
        if not self.counts[name]:
            return
        months = {None}
        if table.leading_date:
            dates = [F.date_format(F.col(f"{side}.{table.leading_date}"), "yyyy-MM") for side in ("old", "new")]
            months = {r.month for r in found.select(F.explode(F.array_compact(F.array(*dates))).alias("month")).distinct().collect()}
        kept = versions.read(self.spark, self.before, name, months).join(found.select(*table.key), list(table.key), "left_anti")
        fresh = kept.select(*[c.name for c in table.columns]).unionByName(found.filter("new IS NOT NULL").select("new.*"))
        self.parts[name] = [p for p in self.parts[name] if p.month not in months] + versions.write_parts(fresh, self.root, table)

    def run(self) -> DataFrame:
        """(table_name, rows_before, rows_after, rows_inserted, rows_updated, rows_deleted). Without a change, the
        stored version stays the newest."""
        dimensions = [name for name in STAR_TABLES if name.startswith("Dim")]
        parents_first(dimensions, self.apply)
        self.lists_changed = any(self.counts[name] for name in dimensions if name not in ("DimDate", "DimPatient"))
        parents_first([name for name in STAR_TABLES if name not in dimensions], self.apply)
        after = [part for parts in self.parts.values() for part in parts]
        if any(self.counts.values()):
            versions.switch(self.spark, self.root, after)
        rows = [(name, versions.rows_of(self.before)[name], count, *[self.counts[name].get(c, 0) for c in ("inserted", "updated", "deleted")])
                for name, count in versions.rows_of(after).items()]
        return self.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_inserted long, "
                                                "rows_updated long, rows_deleted long")


def publish_before(spark: SparkSession, root: str, target: str, since: str, until: str) -> None:
    """Publish what had arrived before ``since``, with periodic facts up to ``until``."""
    raw = arrived(Extracts(spark, root), lambda time: time < moment(since))
    publish(Warehouse(spark, root, Period(as_of=until), True, raw), target)


def refresh_warehouse_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Publish the first half of 2025 and what came before, then apply all later rows."""
    target = fresh_dir(spark, "warehouse")
    publish_before(spark, root, target, "2025-07-01 00:00:00", "2025-06-30")
    return Refresh(Warehouse(spark, root), target, "2025-07-01 00:00:00", "2025-06-30").run()
