"""Physical plans: pushed filters and pruned columns at the scans, partition pruning on the
clustered layout, no Python UDFs and no cartesian products."""

import pytest
from pyspark.sql import functions as F

from wardstar.plans import loads, measures
from wardstar.plans.warehouse import Period, Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df) -> str:
    return df._jdf.queryExecution().toString()


def scans(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]


def test_current_versions_read_only_the_columns_a_job_uses(spark, data_dir):
    # the period filter applies to the current version, so it must stay above the dedup,
    # but the scan still reads only the four columns involved
    scan = scans(measures.slice_period(spark, f"{data_dir}/sf0.001"))[0]
    assert "ReadSchema: struct<encounter_id:string,facility_id:string,discharge_dt:timestamp_ntz,record_seq:bigint>" \
        in scan


def test_dimension_filters_reach_the_scan(spark, data_dir):
    text = "\n".join(scans(measures.slice_attributes(spark, f"{data_dir}/sf0.001")))
    assert "EqualTo(specialty,Family Medicine)" in text


def test_reading_one_admit_month_reads_only_its_folder(spark, data_dir):
    df = loads.write_clustered_facts(spark, f"{data_dir}/sf0.001")
    one = df.filter(F.col("admit_month") == "2025-03")
    plan = full_plan(one)
    assert "PartitionFilters: [isnotnull(admit_month" in plan and "(admit_month#" in plan
    assert one.select("admit_month").distinct().collect() == [("2025-03",)] or one.count() == 0


def test_interval_sweep_runs_per_group_in_arrow_batches(spark, data_dir):
    plan = full_plan(measures.attribute_infections(spark, f"{data_dir}/sf0.001"))
    assert "FlatMapGroupsInPandas" in plan
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin BuildLeft"):
        assert bad not in plan, bad


def test_periodic_facts_follow_one_reporting_period(spark, data_dir):
    wh = Warehouse(spark, f"{data_dir}/sf0.001", Period("2024-03-05", "2025-06-30"))
    span = lambda df, day: tuple(str(x) for x in df.agg(F.min(day), F.max(day)).first())
    assert span(wh.census, "census_date") == ("2024-03-05", "2025-06-30")
    assert span(wh.ar, "snapshot_date") == ("2024-03-31", "2025-06-30")
    assert span(wh.tna, "snapshot_date") == ("2024-03-11", "2025-06-30")
    assert Period(as_of="2025-06-15").last_month == "2025-05-01"
    assert Period().last_monday == "2025-12-29"
