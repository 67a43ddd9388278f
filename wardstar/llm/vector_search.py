"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves, and each half has its own codebook, so a pair of centroids names one of
K x K cells. A query walks the pairs from the best sum of inner products downwards with a heap until
the cells hold enough vectors; those are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.llm.embedding_dedup import usable
from wardstar.session import fresh_dir

CENTROIDS = 64  # of each half
SAMPLE = 16_384  # vectors the codebooks are fitted on, at most
SHARE = 0.5  # of all vectors, how many the visited cells hold at least; see the recall in the tests
BLOCK = 8_192  # vectors of neighbouring cells that a task compares with queries that visit them
ASKING = 8_192  # queries that a task compares with a block, about; more are split into parts


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids by Lloyd's algorithm from sampled points; fewer if there are fewer points."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        owner = nearest_centroid(points, centroids)
        sums, counts = np.zeros_like(centroids), np.bincount(owner, minlength=len(centroids))
        np.add.at(sums, owner, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> float:
    """Walk the cells from the greatest ``first[i] + second[j]`` downwards until they hold ``enough``
    vectors. Returns the sum of the last cell: the visited cells are those with at least this sum."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, held, last = [(-(first[a[0]] + second[b[0]]), 0, 0)], 0, np.inf
    while heap and held < enough:
        total, i, j = heapq.heappop(heap)
        last = -total
        held += counts[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))
    return float(last)


def search(vectors: DataFrame, is_query, k: int, share: float = SHARE) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found for each query, by greatest inner product.

    ``vectors`` has (id, vector) with unique ids and vectors of one length; ``is_query`` tests an id
    column. A query is compared with every row but its own; ties go to the smaller id. If there are
    fewer than ``k`` other rows, all are returned. Vectors that are null, zero or hold a null or
    non-finite component take no part, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "multi-index")
    kind = vectors.schema["id"].dataType.simpleString()
    vectors = vectors.select("id", "vector").filter(F.col("id").isNotNull() & usable(F.col("vector")))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], f"query_id {kind}, rank int, id {kind}, score double")
    points = matrix(sample["vector"])
    half = points.shape[1] // 2
    books = [fit_codebook(points[:, :half], CENTROIDS), fit_codebook(points[:, half:], CENTROIDS)]
    sizes = [len(b) for b in books]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                own = matrix(rows["vector"])
                yield rows.assign(first=nearest_centroid(own[:, :half], books[0]).astype(np.int32),
                                  second=nearest_centroid(own[:, half:], books[1]).astype(np.int32))

    indexed = f"id {kind}, vector array<double>, first int, second int"
    vectors.mapInPandas(index, indexed).write.parquet(f"{folder}/entries")
    entries = spark.read.schema(indexed).parquet(f"{folder}/entries")
    counts = np.zeros(sizes, dtype=np.int64)  # K x K numbers, however many vectors there are
    for row in entries.groupBy("first", "second").count().collect():
        counts[row["first"], row["second"]] = row["count"]
    enough = max(int(np.ceil(share * counts.sum())), k + 1)

    # cells with the same first centroid stay together; small ones share a block, crowded ones are cut
    held = counts.sum(axis=1)
    block = (np.cumsum(held) - held) // BLOCK
    parts = np.maximum(1, -(-held // BLOCK))
    blocks = [np.unique(np.concatenate([np.arange(block[i], block[i] + parts[i]) for i in np.flatnonzero(own)]))
              if own.any() else np.zeros(0, np.int64) for own in np.eye(sizes[0], dtype=bool)]

    def sums(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return own[:, :half] @ books[0].T, own[:, half:] @ books[1].T

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every block that has a cell it visits."""
        for rows in batches:
            out = []
            for i, (a, b) in enumerate(zip(*sums(matrix(rows["vector"])))) if len(rows) else ():
                limit = visit(a, b, counts, enough)
                goals = np.unique(np.concatenate([blocks[c] for c in np.flatnonzero(a + b.max() >= limit)]))
                out += [(goal, rows["id"].iat[i], rows["vector"].iat[i], limit) for goal in goals.tolist()]
            yield pd.DataFrame(out, columns=["block", "id", "vector", "bound"])

    asked = entries.filter(is_query(F.col("id"))).select("id", "vector")
    turns = max(1, -(-asked.count() // ASKING))  # parts of the queries; each meets every block that it visits
    queries = asked.mapInPandas(send, f"block long, id {kind}, vector array<double>, bound double").withColumn(
        "turn", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(turns)))
    where, cut = F.array(*map(F.lit, block.tolist())), F.array(*map(F.lit, parts.tolist()))
    placed = entries.select(
        (F.get(where, "first") + F.pmod(F.xxhash64("id"), F.get(cut, "first"))).cast("long").alias("block"),
        "id", "vector", F.lit(None).cast("double").alias("bound"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))).alias("turn"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["bound"].notna().to_numpy()
        out = [pd.DataFrame({"query_id": rows["id"][:0], "id": rows["id"][:0], "score": np.zeros(0)})]
        if asks.any() and not asks.all():
            ids, own = rows["id"].to_numpy()[~asks], matrix(rows["vector"][~asks])
            cells = [nearest_centroid(own[:, :half], books[0]), nearest_centroid(own[:, half:], books[1])]
            asking, wanted, bounds = rows["id"].to_numpy()[asks], matrix(rows["vector"][asks]), rows["bound"][asks]
            for query, vector, bound in zip(asking, wanted, bounds):
                a, b = sums(vector[None])
                slack = 1e-9 * (1 + np.abs(a).max() + np.abs(b).max())
                seen = np.flatnonzero((a[0][cells[0]] + b[0][cells[1]] >= bound - slack) & (ids != query))
                rough = own[seen] @ vector
                if len(seen) > k:
                    seen = seen[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - 1e-9 * np.abs(rough).max()]
                # summed row by row in one order, so that equal vectors have equal scores
                score = (own[seen] * vector).sum(axis=1)
                best = np.lexsort((ids[seen], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[seen][best], "score": score[best]}))
        return pd.concat(out)

    found = placed.unionByName(queries).groupBy("block", "turn").applyInPandas(
        compare, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(rows, lambda i: i % 20 == 0, 20).withColumnRenamed("id", "vec_id")
