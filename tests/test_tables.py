"""Upserts, incremental loads and restatement: order independence, replays and emptied months."""

import os
import random
import time

from pyspark.sql import functions as F

from rows import raw, stay, ts
from wardstar.functions import month_str
from wardstar.plans.loads import _batches
from wardstar.session import fresh_dir
from wardstar.sources import maintenance as M
from wardstar.sources import tables as TB
from wardstar.sources.maintenance import versions


def upsert_stays(spark, target, batch):
    TB.upsert(spark, target, batch, F.rtrim("encounter_id"), "encounter_id", "record_seq",
              lambda: month_str("admit_dt"), "admit_month", "admit_dt", ("facility_id",))


def stored(spark, target):
    schema = raw(spark, "encounter", []).withColumn("admit_month", F.lit("")).schema
    return TB.read_current(spark, target, schema)


def snapshot(spark, target):
    return sorted((r.encounter_id, r.record_seq, r.admit_month) for r in
                  stored(spark, target).select("encounter_id", "record_seq", "admit_month").collect())


FEED = [
    stay("A", "P1", "2025-01-10 08:00", seq=1),
    stay("A", "P1", "2025-01-10 08:00", "2025-01-12 08:00", seq=4),
    stay("B", "P2", "2025-01-20 08:00", seq=2),
    stay("B", "P2", "2025-02-02 08:00", seq=5),          # admission corrected into February: January loses B
    stay("C", "P3", "2025-03-01 08:00", seq=3),
    stay("C", "P3", "2025-03-01 08:00", "2025-03-04 08:00", seq=6),
    stay("C", "P3", "2025-03-01 08:00", "2025-03-04 08:00", seq=6),   # exact repeat
]


def test_upsert_result_does_not_depend_on_batches_or_order(spark):
    expected = [("A", 4, "2025-01"), ("B", 5, "2025-02"), ("C", 6, "2025-03")]
    for seed in range(3):
        rows = FEED[:]
        random.Random(seed).shuffle(rows)
        cut = sorted(random.Random(seed + 10).sample(range(1, len(rows)), 2))
        batches = [rows[:cut[0]], rows[cut[0]:cut[1]], rows[cut[1]:]]
        target = f"{fresh_dir(spark, 'upsert-test')}/t"
        for b in batches:
            upsert_stays(spark, target, raw(spark, "encounter", b))
        assert snapshot(spark, target) == expected
        before = snapshot(spark, target)
        upsert_stays(spark, target, raw(spark, "encounter", batches[0]))   # replay
        assert snapshot(spark, target) == before


def test_upsert_moves_a_months_only_row_and_ignores_older_changes(spark):
    target = f"{fresh_dir(spark, 'upsert-move')}/t"
    upsert_stays(spark, target, raw(spark, "encounter", [stay("B", "P2", "2025-01-20 08:00", seq=2)]))
    upsert_stays(spark, target, raw(spark, "encounter", [stay("B", "P2", "2025-02-02 08:00", seq=5)]))
    assert stored(spark, target).filter(F.col("admit_month") == "2025-01").count() == 0
    # the earlier version of January is still on disk, only the manifest moved on
    folder = target.removeprefix("file:")
    versions = [v for v in os.listdir(f"{folder}/data") if os.path.isdir(f"{folder}/data/{v}/admit_month=2025-01")]
    assert len(versions) == 1
    upsert_stays(spark, target, raw(spark, "encounter", [stay("B", "P2", "2025-01-25 08:00", seq=3)]))
    assert snapshot(spark, target) == [("B", 5, "2025-02")]


def test_months_that_several_upserts_wrote_are_read_in_one_scan(spark):
    target = f"{fresh_dir(spark, 'upsert-scan')}/t"
    for month in (1, 2, 3):
        upsert_stays(spark, target, raw(spark, "encounter", [stay(f"E{month}", "P1", f"2025-0{month}-10 08:00", seq=month)]))
    plan = stored(spark, target)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
    assert snapshot(spark, target) == [(f"E{m}", m, f"2025-0{m}") for m in (1, 2, 3)]


def test_a_batch_is_shuffled_once_to_find_its_newest_rows(spark):
    newest = TB.newest_changes(raw(spark, "encounter", FEED), F.rtrim("encounter_id"), "encounter_id", "record_seq")
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.encounter_id, r.record_seq) for r in newest.collect()) == [("A", 4), ("B", 5), ("C", 6)]


def test_a_feed_is_split_so_that_each_batch_reads_only_its_own_files(spark):
    days = ["2025-01-01 00:00", "2025-02-28 23:59", "2025-03-31 23:59", "2025-04-01 00:00"]
    feed = raw(spark, "encounter", [stay(f"E{i}", "P1", "2025-01-01 08:00", seq=i, extracted_at=ts(d)) for i, d in enumerate(days)])
    seqs = lambda period: {p: sorted(r.record_seq for r in b.collect()) for p, b in _batches(feed, "extracted_at", period).items()}
    assert seqs("quarter") == {"2025-01": [0, 1, 2], "2025-04": [3]}
    assert seqs("month") == {"2025-01": [0], "2025-02": [1], "2025-03": [2], "2025-04": [3]}
    files = [set(b.inputFiles()) for b in _batches(feed, "extracted_at", "month").values()]
    assert len(set.union(*files)) == sum(map(len, files))


def test_maintenance_merges_months_of_several_versions_together(spark):
    target = f"{fresh_dir(spark, 'maintain-together')}/t"
    schema = raw(spark, "encounter", []).withColumn("admit_month", F.lit("")).schema
    rows = raw(spark, "encounter", [stay(f"E{i}", "P1", f"2025-0{1 + i % 3}-10 08:00", seq=i) for i in range(12)]).withColumn(
        "admit_month", month_str("admit_dt"))
    for month in ("2025-01", "2025-02", "2025-03"):  # each in a version of its own, in several files
        base = TB.new_version(target)
        rows.filter(F.col("admit_month") == month).repartition(3).write.partitionBy("admit_month").parquet(base)
        number, known = TB.newest_manifest(spark, target)
        TB.write_manifest(spark, target, f"{number + 1:012d}", [
            *[(number + 1, r.month, r.path, r.base) for r in known], (number + 1, month, f"{base}/admit_month={month}", base)])
    before = snapshot(spark, target)
    assert M.maintain(spark, target, schema, "admit_month", ("admit_dt",), keep=1) == []
    kept = versions(spark, target)[3][1]
    assert snapshot(spark, target) == before and len({r.base for r in kept}) == 1
    assert M.files_by_month(TB.read_months(spark, kept, schema), "admit_month") == {r.month: (1, 1) for r in kept}


def test_maintenance_merges_files_and_deletes_what_no_kept_version_uses(spark):
    target = f"{fresh_dir(spark, 'maintain')}/t"
    schema = raw(spark, "encounter", []).withColumn("admit_month", F.lit("")).schema
    for i in range(5):
        rows = [stay(f"E{i}{j}", "P1", f"2025-0{1 + j % 2}-1{j} 08:00", seq=i) for j in range(4)]
        upsert_stays(spark, target, raw(spark, "encounter", rows))
    # a month in many small files, as an uneven write can leave it
    whole = stored(spark, target).repartition(6)
    base = f"{target}/data/many"
    whole.write.partitionBy("admit_month").parquet(base)
    TB.WRITTEN_HERE.add(base)
    spark.createDataFrame([(6, m, f"{base}/admit_month={m}", base) for m in ("2025-01", "2025-02")], TB.MANIFEST_SCHEMA).coalesce(
        1).write.json(f"{target}/manifest/{6:012d}")
    TB.WRITTEN_HERE.add(f"{target}/manifest/{6:012d}")
    read = lambda: {n: sorted(map(str, TB.read_months(spark, rows, schema).collect())) for n, (_, rows) in versions(spark, target).items()}
    files = lambda: sorted(f"{d}/{f}" for d, _, names in os.walk(target.removeprefix("file:")) for f in names if f.endswith((".parquet", ".json")))
    before = read()
    assert sorted(before) == [1, 2, 3, 4, 5, 6]
    maintain = lambda: M.maintain(spark, target, schema, "admit_month", ("admit_dt",))
    assert maintain() == []
    assert read() == {n: before[n] for n in (4, 5, 6)}
    for r in [r for _, rows in versions(spark, target).values() for r in rows]:
        assert M.files_by_month(TB.read_months(spark, [r], schema), "admit_month") == {r.month: (1, 1)}
    kept = files()
    assert maintain() == [] and files() == kept
    # another process's files stay, and are named
    mine = set(TB.WRITTEN_HERE)
    TB.WRITTEN_HERE.clear()
    left = M.maintain(spark, target, schema, "admit_month", ("admit_dt",), keep=1)
    assert left and files() == kept
    TB.WRITTEN_HERE.update(mine)
    upsert_stays(spark, target, raw(spark, "encounter", [stay("E99", "P1", "2025-01-20 08:00", seq=9)]))
    assert len(snapshot(spark, target)) == 21


def test_incremental_append_with_lookback_and_replay(spark):
    rows = [stay(f"E{i}", "P1", f"2025-01-{i + 1:02d} 08:00", seq=i, extracted_at=ts(f"2025-01-{i + 1:02d} 09:00"))
            for i in range(1, 9)]
    feed = raw(spark, "encounter", rows + rows[:2])
    target = f"{fresh_dir(spark, 'incremental')}/t"
    first = TB.load_incremental(spark, target, feed.filter(F.col("extracted_at") < ts("2025-01-05 00:00")),
                                "record_seq", "extracted_at", 1, "extracted_month")
    second = TB.load_incremental(spark, target, feed, "record_seq", "extracted_at", 1, "extracted_month")
    third = TB.load_incremental(spark, target, feed, "record_seq", "extracted_at", 1, "extracted_month")
    assert (first, second, third) == (3, 5, 0)
    assert sorted(r.record_seq for r in spark.read.parquet(target).collect()) == list(range(1, 9))


def test_late_row_just_inside_the_lookback_is_loaded_in_any_session_zone(spark, monkeypatch):
    rows = [stay(f"E{i}", "P1", "2025-01-01 08:00", seq=i, extracted_at=ts(at)) for i, at in
            enumerate(["2025-01-10 09:00", "2025-01-09 09:01", "2025-01-09 08:59"])]
    feed = raw(spark, "encounter", rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    try:
        for zone in ("Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            target = f"{fresh_dir(spark, 'zones')}/t"
            load = lambda df: TB.load_incremental(spark, target, df, "record_seq", "extracted_at", 1, "extracted_month")
            assert (load(feed.filter("record_seq = 0")), load(feed)) == (1, 1)
            assert {r.record_seq for r in spark.read.parquet(target).collect()} == {0, 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        monkeypatch.undo()
        time.tzset()


def test_restating_dates_keeps_the_rest_of_the_month(spark):
    target = f"{fresh_dir(spark, 'restate')}/t"
    base = spark.createDataFrame([(d, "U1", 1) for d in ["2025-03-01", "2025-03-02", "2025-04-01"]],
                                 "day string, unit_id string, v int").withColumn("day", F.to_date("day")).withColumn(
        "day_month", F.date_format("day", "yyyy-MM"))
    TB.commit_months(spark, target, base, "day_month", "day", (), ["2025-03", "2025-04"])
    new = spark.createDataFrame([("2025-03-02", "U1", 9)], "day string, unit_id string, v int").withColumn(
        "day", F.to_date("day"))
    for _ in range(2):
        TB.replace_snapshot(spark, target, new, "day", "2025-03-02", "2025-03-02", "day_month")
        got = sorted((str(r.day), r.v) for r in TB.read_current(spark, target, base.schema).collect())
        assert got == [("2025-03-01", 1), ("2025-03-02", 9), ("2025-04-01", 1)]


def test_publishing_adds_a_version_and_readers_see_the_newest(spark):
    root = fresh_dir(spark, "publish-test")
    first = TB.publish(spark, root, {"DimX": spark.createDataFrame([(1,)], "x int")}, {})
    assert TB.current_version(spark, root) == first
    second = TB.publish(spark, root, {"DimX": spark.createDataFrame([(2,)], "x int")}, {})
    assert second != first and TB.current_version(spark, root) == second
    assert [r.x for r in spark.read.parquet(f"{TB.current_version(spark, root)}/DimX").collect()] == [2]


def test_surrogate_key_laws_on_the_extracts(spark, data_dir):
    from wardstar.operators import joins as J
    from wardstar.plans import measures
    from wardstar.plans.warehouse import Warehouse

    root = f"{data_dir}/sf0.01"
    keys = measures.assign_surrogate_keys(spark, root)
    got = sorted(r.patient_key for r in keys.collect())
    assert got == list(range(1, len(got) + 1))
    members = Warehouse(spark, root).patients.select("patient_id")
    again = J.assign_surrogate_keys(members, keys)
    assert sorted((r.patient_id, r.patient_key) for r in again.collect()) == \
        sorted((r.patient_id, r.patient_key) for r in keys.collect())
