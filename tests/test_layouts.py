"""Facts laid out for several filters, upserts through a key index, daily patient summaries, and episodes of care."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rows import raw, stay, ts
from sql_compare import assert_same
from wardstar.operators import reach
from wardstar.operators.current import current_appointments, current_encounters, distinct_ed_visits
from wardstar.operators.episodes import care_episodes
from wardstar.operators.measures import visit_rows
from wardstar.plans import loads, patients
from wardstar.session import fresh_dir
from wardstar.sources import tables as TB
from wardstar.sources.curve import range_number, write_on_curve
from wardstar.sources.extracts import Extracts
from wardstar.sources.indexed import IndexedTable, apply_logged


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", [(loads, "log_stay_changes"), (patients, "care_episodes")])
def test_job_matches_reference_sql(spark, data_dir, module, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(module, name)(spark, root), getattr(module, name.upper() + "_SQL"), root)


def test_a_filter_on_any_column_of_the_curve_skips_most_files(spark):
    rows = spark.range(40_000).select(
        "id", F.expr("date_add(DATE '2024-01-01', CAST(pmod(hash(id), 700) AS INT))").alias("day"),
        F.format_string("F%02d", F.pmod(F.hash("id", F.lit(1)), F.lit(12))).alias("place"),
        F.when(F.col("id") % 50 > 0, F.pmod(F.hash("id", F.lit(2)), F.lit(300))).alias("code"))
    path = write_on_curve(rows, f"{fresh_dir(spark, 'curve')}/t", ("day", "place", "code"), ("id",), ("id",), files=64)
    back = spark.read.parquet(path)
    assert back.dtypes == rows.dtypes and back.exceptAll(rows).isEmpty() and back.count() == 40_000
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{path}/*.parquet")]
    assert len(groups) > 50
    for number, value in [(1, back.agg(F.min("day")).first()[0]), (2, "F07"), (3, 123)]:
        stats = [g.column(number).statistics for g in groups]
        assert sum(s.min <= value <= s.max for s in stats) < 0.45 * len(groups), number


def indexed_stays(spark, feed):
    return IndexedTable(f"{fresh_dir(spark, 'indexed')}/t", feed.schema, "encounter_id", "record_seq", "admit_dt",
                        unlogged=("extracted_at",), buckets=8)


def test_range_number_counts_the_cuts_that_a_value_has_reached(spark):
    cuts = sorted([5] * 20 + list(range(-10, 33)))
    values = [None, -11, -10, 4, 5, 6, 31, 32, 99]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    got = [tuple(r) for r in rows.select("v", range_number(F.col("v"), cuts), range_number(F.col("v"), None)).collect()]
    assert got == [(v, 0 if v is None else sum(v >= c for c in cuts), 0) for v in values]


def test_small_batch_is_logged_and_leaves_other_months_and_buckets(spark):
    first = raw(spark, "encounter", [stay(f"E{i}", "P1", f"2025-{i % 6 + 1:02d}-03 08:00", seq=i + 1) for i in range(40)])
    table = indexed_stays(spark, first)
    assert {r.change for r in apply_logged(table, first).collect()} == {"inserted"}
    files = lambda part: {r.month: r.path for r in TB.newest_manifest(spark, f"{table.path}/{part}")[1]}
    rows, index = files("rows"), files("index")
    # E0 moves from January to February, E6 is only sent again with a space, E12 has an older row
    batch = raw(spark, "encounter", [
        stay("E0 ", "P1 ", "2025-02-03 08:00", "2025-02-05 08:00", seq=99), stay("E6", "P1 ", "2025-01-03 08:00", seq=100),
        stay("E12", "P2", "2025-01-03 08:00", seq=2)])
    log = {r.encounter_id: tuple(r)[1:] for r in apply_logged(table, batch).collect()}
    assert log == {"E0": ("updated", 1, 99, ["admit_dt", "discharge_dt"]), "E6": ("updated", 7, 100, [])}
    assert {m for m, p in files("rows").items() if p != rows[m]} == {"2025-01", "2025-02"}
    assert 1 <= sum(p != index[b] for b, p in files("index").items()) <= 2
    assert apply_logged(table, batch).count() == 0
    stored = TB.read_current(spark, f"{table.path}/rows", table.stored_schema)
    assert stored.count() == 40 and stored.filter("encounter_id = 'E0'").first().admit_month == "2025-02"


def test_batches_through_the_index_end_like_upserts_of_the_whole_feed(spark, data_dir):
    feed = Extracts(spark, f"{data_dir}/sf0.001")["encounter"]
    table = indexed_stays(spark, feed)
    for batch in (feed.filter("record_seq % 3 = 1"), feed.filter("record_seq % 3 <> 1")):
        apply_logged(table, batch)
    stored = TB.read_current(spark, f"{table.path}/rows", table.stored_schema).select(*loads.ENCOUNTER_UPSERT_COLUMNS)
    assert_same(stored, loads.UPSERT_ENCOUNTER_CHANGES_SQL, f"{data_dir}/sf0.001")


def test_patients_of_a_period_are_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raws = Extracts(spark, root)
    visits = visit_rows(current_encounters(raws["encounter"]), distinct_ed_visits(raws["ed_visit"]),
                        current_appointments(raws["appointment"])).withColumn("year", F.year("visit_date").cast("string"))
    by_year = visits.cube("facility_id", "year").agg(F.count("*").alias("n"), F.count_distinct("patient_id").alias("d"))
    exact = {(r.facility_id, r.year): (r.n, r.d) for r in by_year.filter("year IS NOT NULL").collect()}
    found = {(r.facility_id, r.period): r for r in patients.patient_reach(spark, root).collect()}
    assert {k for k in found if "Q" not in k[1]} == set(exact)
    for key, (n, distinct) in exact.items():
        assert found[key].visits == n and abs(found[key].approx_patients - distinct) <= 0.02 * distinct, key


def test_new_visit_changes_only_its_own_summary(spark):
    kind = "patient_id string, facility_id string, visit_date string"
    visits = lambda *rows: spark.createDataFrame(rows, kind).withColumn("visit_date", F.to_date("visit_date"))
    target = f"{fresh_dir(spark, 'summaries')}/t"
    schema = spark.createDataFrame([], reach.SUMMARY).schema
    stored = lambda: {(r.facility_id, str(r.visit_date)): (r.visits, bytes(r.patients)) for r in
                      TB.read_current(spark, target, schema).collect()}
    reach.add_visits(spark, target, visits(("P1", "F1", "2025-01-01"), ("P2", "F1", "2025-01-02"), ("P2 ", "F2", "2025-02-01")))
    before = stored()
    reach.add_visits(spark, target, visits(("P3", "F1", "2025-01-02")))
    after = stored()
    assert {k for k in after if after[k] != before.get(k)} == {("F1", "2025-01-02")}
    found = reach.reach(TB.read_current(spark, target, schema), F.array(F.lit("all"))).collect()
    assert {(r.facility_id, r.visits, round(r.approx_patients)) for r in found} == {("F1", 3, 3), ("F2", 1, 1), (None, 4, 3)}


def test_episodes_end_after_a_gap_of_more_than_thirty_days(spark):
    stays = current_encounters(raw(spark, "encounter", [
        stay("E1", "P1", "2025-01-01 08:00", "2025-01-10 08:00", net_revenue=None), stay("E2", "P1", "2025-02-09 08:00"),
        stay("E3", "P1", "2025-03-11 08:01"), stay("E4", "P000000000", "2025-01-01 08:00"),
        stay("E5", "P1", "2025-01-02 08:00", "2025-01-01 08:00")]))
    visits = distinct_ed_visits(raw(spark, "ed_visit", []))
    found = care_episodes(stays, visits, current_appointments(raw(spark, "appointment", []))).orderBy("episode_no").collect()
    assert [(r.patient_id, r.episode_no, r.start_dt, r.end_dt, r.stays, r.net_revenue) for r in found] == [
        ("P1", 1, ts("2025-01-01 08:00"), ts("2025-02-09 08:00"), 3, None),
        ("P1", 2, ts("2025-03-11 08:01"), ts("2025-03-11 08:01"), 1, None)]
