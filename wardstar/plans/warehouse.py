"""The star tables of one extract folder, built lazily as DataFrame plans.

Jobs ask for the tables they need; each is a lazy plan built on first use, so a
job reads only the extracts its tables depend on, and Catalyst prunes columns
and pushes filters down to those scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators import builders as B
from wardstar.operators import current as C
from wardstar.session import fresh_dir
from wardstar.sources import Extracts

TNA_HORIZON_DAYS = 90
FISCAL_START_MONTH = 7

# Columns whose dates the calendar covers.
CALENDAR_COLUMNS = {
    "encounter": ("admit_dt", "discharge_dt"), "ed_visit": ("arrival_dt",), "appointment": ("appt_dt",), "appt_slot": ("slot_dt",),
    "ar_ledger": ("post_date",), "survey_response": ("response_dt",), "infection_event": ("event_dt",),
}


@dataclass(frozen=True)
class Period:
    """The reporting period: periodic facts, month grids and reports cover ``start`` to ``as_of``, and
    measures are computed as of its last day. Months and Mondays follow from the two dates."""

    start: str = "2024-01-01"
    as_of: str = "2025-12-31"

    @property
    def first_month(self) -> str:
        return self.start[:8] + "01"

    @property
    def last_month(self) -> str:
        """First day of the last month that has ended by ``as_of``."""
        return self.last_month_end[:8] + "01"

    @property
    def last_month_end(self) -> str:
        after = date.fromisoformat(self.as_of) + timedelta(1)
        return (after.replace(day=1) - timedelta(1)).isoformat()

    @property
    def first_monday(self) -> str:
        first = date.fromisoformat(self.start)
        return (first + timedelta(-first.weekday() % 7)).isoformat()

    @property
    def last_monday(self) -> str:
        last = date.fromisoformat(self.as_of)
        return (last - timedelta(last.weekday())).isoformat()


class Warehouse:
    """Lazily built star tables over the raw extracts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, period: Period = Period(), reuse_stays: bool = False,
                 raw: Extracts | None = None):
        """``reuse_stays`` writes the current stays once to the shared folder, for jobs that read
        them several times: each later read is a pruned columnar scan instead of another shuffle
        of the whole change feed. ``raw`` are other extracts than those under ``root``."""
        self.spark, self.root, self.period = spark, root, period
        self.reuse_stays = reuse_stays
        self.raw = raw or Extracts(spark, root)

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{fresh_dir(self.spark, name)}/data"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ---- cleaned feeds
    @cached_property
    def enc(self) -> DataFrame:
        enc = C.current_encounters(self.raw["encounter"])
        return self._written(enc, "current-stays") if self.reuse_stays else enc

    @cached_property
    def appts(self) -> DataFrame:
        return C.current_appointments(self.raw["appointment"])

    @cached_property
    def ed_visits(self) -> DataFrame:
        return C.distinct_ed_visits(self.raw["ed_visit"])

    @cached_property
    def accepted_ed_visits(self) -> DataFrame:
        return C.accepted_ed_visits(self.raw["ed_visit"])

    @cached_property
    def responses(self) -> DataFrame:
        return C.distinct_responses(self.raw["survey_response"])

    @cached_property
    def postings(self) -> DataFrame:
        return self.raw["ar_ledger"].dropDuplicates(["posting_id"])

    @cached_property
    def slots(self) -> DataFrame:
        return self.raw["appt_slot"].dropDuplicates(["slot_id"])

    # ---- dimensions
    @cached_property
    def locations_split(self) -> tuple[DataFrame, DataFrame]:
        return B.dim_locations(self.raw["care_site"])

    @cached_property
    def locations(self) -> DataFrame:
        return self.locations_split[0]

    @cached_property
    def lookups_split(self) -> tuple[DataFrame, DataFrame]:
        return B.dim_lookups(self.raw["code_list"])

    @cached_property
    def lookups(self) -> DataFrame:
        return self.lookups_split[0]

    @cached_property
    def providers_split(self) -> tuple[DataFrame, DataFrame]:
        return B.dim_provider(self.raw["provider"], self.locations, self.lookups)

    @cached_property
    def patients_split(self) -> tuple[DataFrame, DataFrame]:
        return B.dim_patient(C.current_patients(self.raw["patient"]))

    @cached_property
    def patients(self) -> DataFrame:
        return self.patients_split[0]

    @cached_property
    def calendar(self) -> DataFrame:
        bounds = B.date_bounds(*[self.raw[table].select(*columns) for table, columns in CALENDAR_COLUMNS.items()])
        return B.calendar(bounds, FISCAL_START_MONTH)

    # ---- facts
    @cached_property
    def fact_encounter(self) -> DataFrame:
        return B.fact_encounter(self.enc, self.lookups)

    @cached_property
    def fact_ed_visit(self) -> DataFrame:
        return B.fact_ed_visit(self.accepted_ed_visits)

    @cached_property
    def fact_appointment(self) -> DataFrame:
        return B.fact_appointment(self.appts)

    @cached_property
    def census(self) -> DataFrame:
        return B.fact_census_daily(self.raw["unit_stay"], self.raw["care_site"], self.period.start, self.period.as_of)

    @cached_property
    def device_days(self) -> DataFrame:
        return B.fact_device_days(self.raw["unit_stay"], self.raw["care_site"], self.period.as_of)

    @cached_property
    def infections(self) -> DataFrame:
        return B.fact_infection_event(self.raw["infection_event"])

    @cached_property
    def survey(self) -> DataFrame:
        return B.fact_survey_response(self.responses)

    @cached_property
    def revenue(self) -> DataFrame:
        return B.fact_revenue_daily(self.enc)

    @cached_property
    def ar(self) -> DataFrame:
        return B.fact_ar_snapshot(self.postings, self.period.first_month, self.period.last_month)

    @cached_property
    def tna(self) -> DataFrame:
        return B.fact_tna_snapshot(self.slots, self.period.first_monday, self.period.last_monday, TNA_HORIZON_DAYS)

    def facility_ids(self) -> DataFrame:
        return B.facilities(self.locations).select(F.col("site_id").alias("facility_id"))
