"""Text quality by a small convolutional network over bytes.

A document's UTF-8 bytes are cut into overlapping chunks that cover all of it. In a chunk,
learned filters slide over learned byte vectors and each keeps its strongest response. A
dense layer makes one logit per chunk, and these combine into one probability for the document. Everything is numpy; texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.columns import free_name
from wardstar.llm.sampling import labelled_sample, not_in_fold
from wardstar.llm.text_bytes import bytes_of, slices, use_text_batches

CHUNK, STEP = 512, 448  # bytes in a chunk, and from one chunk's start to the next
WIDTH, STRIDE = 8, 4  # bytes under a filter, and from one position to the next
DEPTH, FILTERS = 8, 32  # numbers in a byte's vector; filters
SAMPLE = 1200  # labelled documents of each label that the network is fitted on, at most
TRAINING_CHUNKS = 24_000  # chunks of these documents that one pass of the fit sees, at most
PASSES, BATCH, RATE = 6, 128, 0.004
THRESHOLD = 0.3  # documents that score at least this much count as good


@dataclass
class Network:
    vectors: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    bias: np.ndarray  # FILTERS
    dense: np.ndarray  # FILTERS
    offset: np.ndarray  # 1
    combine: np.ndarray  # weights of the columns of ``summary``

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.dense, self.offset]


def chunks_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks (rows of CHUNK bytes, the last of a text padded with 0) and the text of each.
    An empty text has one chunk of padding."""
    lengths = np.diff(starts)
    counts = 1 + np.maximum(0, -(-(lengths - CHUNK) // STEP))
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    offset = nth[:, None] * STEP + np.arange(CHUNK)
    inside = offset < lengths[owner][:, None]
    at = np.where(inside, starts[:-1][owner][:, None] + offset, 0)
    return (np.where(inside, data[at], 0) if len(data) else np.zeros(at.shape)).astype(np.uint8), owner


def chunk_logits(net: Network, chunks: np.ndarray) -> np.ndarray:
    out = np.empty(len(chunks), dtype=np.float32)
    for a in range(0, len(chunks), 64):
        part = net.vectors[chunks[a : a + 64]].reshape(-1, CHUNK * DEPTH)
        seen = np.lib.stride_tricks.sliding_window_view(part, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]
        best = (seen.reshape(-1, WIDTH * DEPTH) @ net.filters).reshape(len(part), -1, FILTERS).max(axis=1)
        out[a : a + 64] = np.maximum(best + net.bias, 0) @ net.dense + net.offset
    return out


def summary(logits: np.ndarray, owner: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each text, the mean, lowest and highest logit of its chunks, how much a short text leaves
    of its only chunk (where few filters find anything, good or bad), and 1."""
    texts = len(lengths)
    first = np.searchsorted(owner, np.arange(texts))
    counts = np.diff(np.append(first, len(owner)))
    return np.column_stack([np.add.reduceat(logits, first) / counts, np.minimum.reduceat(logits, first),
                            np.maximum.reduceat(logits, first), np.maximum(0, 1 - lengths / CHUNK) ** 4,
                            np.ones(texts)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network on labelled texts (labels 0 and 1): first filters and dense layer on single
    chunks with their document's label, then the combination on whole documents. If the labels are
    all equal or there are none, every text scores their mean (0.5 without any)."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
                  rng.normal(0, 0.15, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32), rng.normal(0, 0.2, FILTERS).astype(np.float32),
                  np.zeros(1, np.float32), np.zeros(5))
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        net.combine[4] = np.log(share / (1 - share))
        return net
    data, starts = bytes_of(texts)
    chunks, owner = chunks_of(data, starts)
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    means, squares, step = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()], 0
    for _ in range(PASSES):
        order = rng.permutation(len(chunks))[:TRAINING_CHUNKS]
        for a in range(0, len(order), BATCH):
            rows, step = order[a : a + BATCH], step + 1
            slopes = gradients(net, chunks[rows], labels[owner[rows]], weight[owner[rows]])
            for p, g, m, s in zip(net.parts(), slopes, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    features = summary(chunk_logits(net, chunks), owner, np.diff(starts))
    scale = np.abs(features).max(axis=0)
    net.combine = logistic(features / scale, labels) / scale
    return net


def gradients(net: Network, chunks: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Slopes of the weighted log loss of chunks, in the order of ``Network.parts``."""
    n = len(chunks)
    known = net.vectors[chunks].reshape(n, CHUNK * DEPTH)
    seen = np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(known, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH])
    answers = (seen.reshape(-1, WIDTH * DEPTH) @ net.filters).reshape(n, -1, FILTERS)
    where = answers.argmax(axis=1)
    pooled = np.take_along_axis(answers, where[:, None], axis=1)[:, 0] + net.bias
    active = np.maximum(pooled, 0)
    error = ((sigmoid(active @ net.dense + net.offset) - labels) * weight / n).astype(np.float32)
    back = error[:, None] * net.dense * (pooled > 0)
    under = seen[np.arange(n)[:, None], where]  # n x FILTERS x WIDTH * DEPTH
    to_filters = np.einsum("nf,nfk->kf", back, under)
    to_bytes = (back[:, :, None] * net.filters.T).reshape(n, FILTERS, WIDTH, DEPTH)
    hit = chunks[np.arange(n)[:, None, None], where[:, :, None] * STRIDE + np.arange(WIDTH)]
    to_vectors = np.zeros_like(net.vectors)
    np.add.at(to_vectors, hit.ravel(), to_bytes.reshape(-1, DEPTH))
    return [to_vectors, to_filters, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = sigmoid(features @ w)
        slope = features.T @ (p - labels) / len(labels) + ridge * w
        curve = (features * (p * (1 - p))[:, None]).T @ features / len(labels) + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def scores(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability that each text is good. Nulls score like empty texts."""
    out = [np.zeros(0)]
    for part in slices(texts, 2_000_000):
        data, starts = bytes_of(part)
        logits, owners = [], []
        # a very long text goes through in pieces that begin where a chunk begins
        if len(part) == 1 and len(data) > 4_000_000:
            for a in range(0, max(1, len(data) - (CHUNK - STEP)), STEP * 4096):
                piece = data[a : a + STEP * 4095 + CHUNK]
                logits.append(chunk_logits(net, chunks_of(piece, np.array([0, len(piece)]))[0]))
                owners.append(np.zeros(len(logits[-1]), dtype=np.int64))
        else:
            chunks, owner = chunks_of(data, starts)
            logits.append(chunk_logits(net, chunks))
            owners.append(owner)
        out.append(sigmoid(summary(np.concatenate(logits), np.concatenate(owners), np.diff(starts)) @ net.combine))
    return np.concatenate(out)


def quality_column(text: Column, net: Network) -> Column:
    """The quality score of a text, between 0 and 1. Null texts score like empty ones."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(scores(net, texts), pa.float64())

    # marked as not deterministic so that a filter on the result does not compute it a second time
    return F.arrow_udf(score, "double").asNondeterministic()(text)


def learn_quality(docs: DataFrame, labels: DataFrame, eligible=None) -> Network:
    """Fit the network on at most ``SAMPLE`` documents of each quality label (0 and 1)."""
    use_text_batches(docs.sparkSession)
    wanted = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    rows = labelled_sample(docs, wanted, SAMPLE, eligible).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    eligible = not_in_fold(5, 0)
    net = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), eligible)
    scored = docs.select("doc_id", quality_column(F.col("text"), net).alias("score"))
    return scored.select("doc_id", (~eligible(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``. Columns and their order stay, and so do repeated ids."""
    net, score = learn_quality(docs, labels), free_name(docs, "_score")
    return docs.withColumn(score, quality_column(F.col("text"), net)).filter(F.col(score) >= threshold).select(*docs.columns)
