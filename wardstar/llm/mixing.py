"""Mixing documents to target token shares with soft membership of domains.

A classifier trained on labelled documents gives each document a probability for every domain.
Projected-gradient least squares then fits a nonnegative rate for each document, such that the
expected tokens of the domains (rate x tokens x probability, summed) match their targets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.columns import free_name
from wardstar.llm.sampling import labelled_sample
from wardstar.llm.text_bytes import bytes_of, slices, use_text_batches
from wardstar.session import fresh_dir

FEATURES = 4096  # hashed pairs of neighbouring bytes
SAMPLE = 500  # labelled documents of each domain that the classifier is fitted on, at most
STEPS = 60  # gradient steps; it stops before when every domain is within TOLERANCE
TOLERANCE = 1e-4  # of all tokens
TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def pair_codes(data: np.ndarray) -> np.ndarray:
    """A feature number for each byte and the one after it."""
    after = np.append(data[1:], 32).astype(np.uint32)
    return ((data.astype(np.uint32) * 256 + after) * np.uint32(2654435761)) >> np.uint32(20)


def fit_classifier(texts: pa.Array, labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights (FEATURES + 1) x classes of a softmax regression on the shares of byte pairs."""
    data, starts = bytes_of(texts)
    codes, rows = pair_codes(data), np.repeat(np.arange(len(texts)), np.diff(starts))
    shares = np.bincount(rows * FEATURES + codes, minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    x = np.sqrt(len(codes) / max(1, len(texts))) * (shares / np.maximum(1, np.diff(starts))[:, None]).astype(np.float32)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    goal, w, speed = np.eye(classes, dtype=np.float32)[labels], np.zeros((FEATURES + 1, classes), np.float32), 0
    rate = 4 / max(1e-9, float((x**2).sum(axis=1).mean()))
    for _ in range(300):
        slope = x.T @ (softmax(x @ w) - goal) / len(x) + 1e-5 * w
        speed = 0.9 * speed - rate * slope
        w = w + speed
    w[:-1] *= np.sqrt(len(codes) / max(1, len(texts)))
    return w


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def posterior_column(text: Column, weights: np.ndarray) -> Column:
    """The probability of each domain, in the order of the weights' columns, from the whole text.
    An empty or null text has the same probabilities as a text without any evidence."""

    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [np.zeros((0, weights.shape[1]), np.float32)]
            for part in slices(texts, 4_000_000):
                data, starts = bytes_of(part)
                codes, logits = pair_codes(data), np.empty((len(part), weights.shape[1]))
                filled = np.diff(starts) > 0
                for c in range(weights.shape[1]):
                    sums = np.zeros(len(part))
                    if len(codes):
                        sums[filled] = np.add.reduceat(weights[:, c][codes], starts[:-1][filled], dtype=np.float64)
                    logits[:, c] = sums / np.maximum(1, np.diff(starts)) + weights[-1, c]
                out.append(softmax(logits))
            flat = np.concatenate(out).astype(np.float64)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * weights.shape[1], pa.int32()),
                                           pa.array(flat.ravel()))

    return F.arrow_udf(classify, "array<double>").asNondeterministic()(text)


def rate_column(posterior: Column, moves: list[list[float]]) -> Column:
    """The rate after some gradient steps, from 1: each step adds the domains' moves weighted by the
    probabilities, and negative rates become 0. Recomputing it saves storing a rate at each step."""
    steps = F.array(*[F.array(*map(F.lit, m)) for m in moves]) if moves else F.array().cast("array<array<double>>")
    dot = lambda m: F.aggregate(F.zip_with(posterior, m, lambda p, x: p * x), F.lit(0.0), lambda s, v: s + v)
    return F.aggregate(steps, F.lit(1.0), lambda rate, m: F.greatest(F.lit(0.0), rate + dot(m)))


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """Moves for ``rate_column`` that bring the domains' expected token shares to ``targets``.

    ``members`` has (tokens, posterior). Each step is one distributed sum per domain. Steps are scaled
    by tokens, so that a document's rate depends on its domains and not on its length.
    """
    n, goal = len(targets), np.array(targets)
    second = [F.sum(F.col("tokens") * F.col("posterior")[a] * F.col("posterior")[b]) for a in range(n) for b in range(n)]
    total, *products = members.agg(F.sum("tokens").cast("double"), *second).first()
    if not total:
        return []
    curve = np.array(products, dtype=float).reshape(n, n) / total
    # a scaling by domain makes small domains move as fast as large ones
    scale = 1 / np.maximum(curve.sum(axis=1), 1e-6)
    pace = 1 / np.linalg.eigvalsh(np.sqrt(np.outer(scale, scale)) * curve).max()
    moves: list[list[float]] = []
    for _ in range(STEPS):
        weight = F.col("tokens") * F.col("rate")
        now = members.withColumn("rate", rate_column(F.col("posterior"), moves)).agg(
            *[F.sum(weight * F.col("posterior")[d]) for d in range(n)]).first()
        away = np.array(now, dtype=float) / total - goal
        if np.abs(away).max() < TOLERANCE:
            break
        moves.append((-pace * scale * away).tolist())
    return moves


@dataclass
class Mix:
    """A fitted mix: the domains, the classifier's weights, and the moves that lead to the rates."""

    domains: list[str]
    weights: np.ndarray
    moves: list[list[float]]

    def posterior(self) -> Column:
        return posterior_column(F.col("text"), self.weights)

    def copies(self, rate: Column) -> Column:
        """How often a document enters the mix: its rate rounded up or down by a hash of its id, so that
        the expected number equals the rate."""
        chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(2**20)) / 2**20
        return F.floor(rate + chance).cast("int")


def token_count(text: Column) -> Column:
    """Words of a text, split at white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def fit_mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> tuple[Mix, DataFrame]:
    """Fit the rates, and return them with the members (doc_id, tokens, posterior) as stored.

    ``docs`` has at least doc_id and text, ``labels`` has (doc_id, label). ``targets`` gives domains
    their shares of all tokens; they are scaled to add up to 1. Null and empty texts have no tokens,
    weigh nothing and keep a rate. Without labelled documents every domain is as likely as its target.
    """
    domains, spark = sorted(targets), docs.sparkSession
    use_text_batches(spark)
    share = [targets[d] / sum(targets.values()) for d in domains]
    sample = labelled_sample(docs, labels.filter(F.col("label").isin(domains)), SAMPLE).orderBy(
        F.xxhash64("doc_id"), "doc_id").toArrow()
    known = np.array([domains.index(x) for x in sample["label"].to_pylist()], dtype=np.int64)
    if len(known):
        weights = fit_classifier(sample["text"].combine_chunks(), known, len(domains))
    else:
        weights = np.zeros((FEATURES + 1, len(domains)), np.float32)
        weights[-1] = np.log(np.maximum(share, 1e-9))
    members = docs.select("doc_id", token_count(F.col("text")).alias("tokens"),
                          posterior_column(F.col("text"), weights).alias("posterior"))
    folder = fresh_dir(spark, "mix-members")
    members.write.parquet(folder)
    members = spark.read.schema(members.schema).parquet(folder)
    return Mix(domains, weights, fit_rates(members, share)), members


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document enters a mix with set token shares of four languages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix, members = fit_mix(docs, docs.select("doc_id", F.col("lang").alias("label")), TARGETS)
    return members.withColumn("rate", rate_column(F.col("posterior"), mix.moves)).select(
        "doc_id", F.map_from_arrays(F.array(*map(F.lit, mix.domains)), "posterior").alias("domain_shares"),
        "tokens", "rate", mix.copies(F.col("rate")).alias("copies"))


def remix(docs: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The documents of the mix: each as often as its copies say. Columns and their order stay.
    The probabilities are computed again from the text, which costs less than shuffling it."""
    mix, _ = fit_mix(docs, docs.select("doc_id", F.col("lang").alias("label")), targets)
    posterior, copies, time = (free_name(docs, name) for name in ("_posterior", "_copies", "_time"))
    rated = docs.withColumn(posterior, mix.posterior()).withColumn(copies, mix.copies(rate_column(F.col(posterior), mix.moves)))
    return rated.filter(F.col(copies) > 0).withColumn(
        time, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
