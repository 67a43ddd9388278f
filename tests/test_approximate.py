"""Approximate measures against their exact counterparts, and the stay-length model on held-out stays."""

import random

import pytest
from pyspark.sql import functions as F

from sql_compare import duck
from wardstar.operators import los_model
from wardstar.operators.sketches import approx_quantiles
from wardstar.plans import measures


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ed_throughput_approx_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    exact = {(r.facility_id, r.esi_acuity): r for r in measures.ed_throughput(spark, root).collect()}
    approx = measures.ed_throughput_approx(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.facility_id, r.esi_acuity)]
        assert (r.visits, r.closed_visits) == (e.visits, e.closed_visits)
        for got, want in [(r.approx_median_minutes, e.median_minutes), (r.approx_p90_minutes, e.p90_minutes)]:
            assert (got is None) == (want is None)
            if want is not None:
                assert abs(got - want) <= 0.05 * abs(want) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patient_volume_approx_within_ten_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    sql = measures.with_ctes(measures.CURRENT_STAYS, measures.DISTINCT_VISITS, measures.CURRENT_BOOKINGS) + """,
    v AS (SELECT patient_id, facility_id, admit_date AS d FROM cur_enc
          UNION ALL SELECT patient_id, facility_id, arrival_date FROM visits
          UNION ALL SELECT patient_id, facility_id, appt_date FROM cur_appt WHERE status = 'Completed')
    SELECT facility_id, strftime(d, '%Y-%m') AS month, count(*) AS visits, count(DISTINCT patient_id) AS patients
    FROM v GROUP BY ALL"""
    exact = {(f, m): (v, p) for f, m, v, p in duck(root).execute(sql).fetchall()}
    got = measures.patient_volume_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        visits, patients = exact[(r.facility_id, r.month)]
        assert r.visits == visits
        assert abs(r.approx_patients - patients) <= 0.10 * patients


def test_log_histogram_quantiles_on_odd_values(spark):
    rnd = random.Random(7)
    values = [rnd.lognormvariate(3, 1.5) for _ in range(3000)] + [0.0] * 40 + [-5.0, -0.5, 1e-6, 1e6]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 4.0), ("h", None)], "g string, v double")
    got = {r.g: r for r in approx_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p0": 0.0}, 0.01).collect()}
    exact = {r.g: r for r in df.groupBy("g").agg(F.percentile("v", 0.5).alias("p50"),
                                                 F.percentile("v", 0.9).alias("p90"),
                                                 F.percentile("v", 0.0).alias("p0")).collect()}
    for g in ("g", "h"):
        for q in ("p50", "p90", "p0"):
            want = exact[g][q]
            assert abs(got[g][q] - want) <= 0.005 * abs(want) + 1e-12, (g, q)


def test_stay_length_model_beats_the_mean_when_drg_matters(spark):
    # made-up stays whose length depends on the DRG, with noise
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        drg = rnd.choice([100, 200, 300])
        los = max(1, int(rnd.gauss({100: 2, 200: 6, 300: 12}[drg], 1.5)))
        rows.append((f"E{i}", drg, "60-69", rnd.choice("FM"), los, "train" if i < 3000 else "test"))
    stays = spark.createDataFrame(rows, "encounter_id string, drg_code int, age_band string, sex string, "
                                        "los_days int, sample string")
    model = los_model.fit(stays.filter(F.col("sample") == "train"))
    scored = los_model.score(stays, model)
    err = los_model.held_out_error(scored).first()
    assert err.stays == 1000
    assert float(err.model_mae) < 0.5 * err.baseline_mae


def test_expected_los_covers_every_current_stay(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = measures.expected_los_model(spark, root)
    n_current = duck(root).execute(
        "SELECT count(DISTINCT rtrim(encounter_id)) FROM encounter").fetchone()[0]
    assert out.count() == n_current
    assert out.filter(F.col("expected_los_days").isNull()).count() == 0


def test_bucketed_selection_is_exact_on_ties_skew_and_odd_values(spark):
    from wardstar.operators.sketches import exact_quantiles

    rnd = random.Random(11)
    hot = [round(rnd.expovariate(0.01), 3) for _ in range(5000)] + [42.0] * 700 + [0.0] * 30 + [-3.5, -1e-3]
    rows = [("hot", v) for v in hot] + [("one", 7.0), ("two", 1.0), ("two", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p0": 0.0, "p37": 0.37, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(*[F.percentile("v", p).alias(n) for n, p in qs.items()]).collect()}
    assert set(got) == {"hot", "one", "two"} and want["nulls"]["p50"] is None
    for g in got:
        for name in qs:
            assert abs(got[g][name] - want[g][name]) <= 1e-9 * max(1.0, abs(want[g][name])), (g, name)


def test_held_out_error_matches_a_direct_computation(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = measures.expected_los_model(spark, root).toPandas()
    train_mean = scored.loc[scored["sample"] == "train", "los_days"].astype(float).mean()
    test = scored[scored["sample"] == "test"]
    got = measures.expected_los_accuracy(spark, root).first()
    assert got.stays == len(test)
    assert abs(float(got.model_mae) - (test["los_days"] - test["expected_los_days"].astype(float)).abs().mean()) < 1e-6
    assert abs(got.baseline_mae - (test["los_days"] - train_mean).abs().mean()) < 1e-9
