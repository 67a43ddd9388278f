"""Expected length of stay learned from past stays, for the observed-over-expected measure.

The model is a shrunken cell mean: stays are grouped by DRG, ten-year age band at
admission and sex; each cell's mean stay is pulled toward its DRG's mean, and each
DRG's mean toward the overall mean, in proportion to how few stays support it
(``prior`` pseudo-stays). Fitting is three grouped aggregations and scoring is
two joins, so both scale with the stays while the fitted tables stay bounded by
the code lists (DRGs x bands x sexes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import age_years
from wardstar.operators.current import is_discharged
from wardstar.operators.measures import los_days, ten_year_band


def stay_features(enc: DataFrame, patients: DataFrame) -> DataFrame:
    """Current stays with DRG, age band at admission, sex and observed stay (null while open)."""
    pats = patients.select("patient_id", "sex", "birth_date")
    return enc.join(pats, "patient_id", "left").select(
        "encounter_id", "drg_code", "admit_date", "discharge_date",
        F.coalesce(ten_year_band(age_years("birth_date", "admit_date")), F.lit("unknown")).alias("age_band"),
        F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"),
        F.when(is_discharged(), los_days()).alias("los_days"),
        F.col("expected_los_days").alias("given_expected_los_days"),
    )


def fit(train: DataFrame, prior: float = 10.0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(overall mean, DRG means, cell means) from stays with an observed ``los_days``."""
    t = train.filter(F.col("los_days").isNotNull())
    overall = t.agg(F.avg("los_days").alias("mu"))
    drg = t.groupBy("drg_code").agg(F.sum("los_days").alias("s"), F.count("*").alias("n")).join(
        F.broadcast(overall)).select(
        "drg_code", ((F.col("s") + F.lit(prior) * F.col("mu")) / (F.col("n") + F.lit(prior))).alias("drg_mean"))
    cell = t.groupBy("drg_code", "age_band", "sex").agg(F.sum("los_days").alias("s"), F.count("*").alias("n")).join(
        drg, "drg_code", "left").join(F.broadcast(overall)).select(
        "drg_code", "age_band", "sex",
        ((F.col("s") + F.lit(prior) * F.coalesce(F.col("drg_mean"), F.col("mu")))
         / (F.col("n") + F.lit(prior))).alias("cell_mean"))
    return overall, drg, cell


def score(stays: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Expected days per stay: its cell's mean, else its DRG's, else the overall mean."""
    overall, drg, cell = model
    scored = stays.join(cell, ["drg_code", "age_band", "sex"], "left").join(drg, "drg_code", "left").join(
        F.broadcast(overall))
    expected = F.coalesce(F.col("cell_mean"), F.col("drg_mean"), F.col("mu"))
    return scored.withColumn("expected_los_days", F.round(expected, 2).cast("decimal(10,2)")).drop(
        "cell_mean", "drg_mean", "mu")


def expected_los(enc: DataFrame, patients: DataFrame, split_date: str, prior: float = 10.0) -> DataFrame:
    """Fit on stays discharged before ``split_date``; score every current stay.

    ``sample`` tells which stays trained the model ('train'), which are held out
    for evaluation ('test') and which are still open ('open').
    """
    feats = stay_features(enc, patients)
    split = F.to_date(F.lit(split_date))
    feats = feats.withColumn(
        "sample",
        F.when(F.col("los_days").isNull(), F.lit("open"))
        .when(F.col("discharge_date") < split, F.lit("train")).otherwise(F.lit("test")))
    model = fit(feats.filter(F.col("sample") == "train"), prior)
    return score(feats, model).select(
        "encounter_id", "drg_code", "age_band", "sex", "sample", "los_days", "expected_los_days",
        "given_expected_los_days")


def held_out_error(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the training mean on the held-out stays."""
    train_mean = scored.filter(F.col("sample") == "train").agg(F.avg("los_days").alias("_m"))
    test = scored.filter(F.col("sample") == "test").join(F.broadcast(train_mean))
    return test.agg(
        F.count("*").alias("stays"),
        F.avg(F.abs(F.col("los_days") - F.col("expected_los_days"))).alias("model_mae"),
        F.avg(F.abs(F.col("los_days") - F.col("_m"))).alias("baseline_mae"),
    )
