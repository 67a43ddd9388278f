"""Whitening embeddings: uncorrelated components of unit variance.

Entries are put on a grid of whole numbers, so equal vectors are found exactly. Each distinct vector is
fitted once, weighted by how often it occurs, projected once, and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.session import fresh_dir

STEPS, SHIFT = 1024, 100_000  # an entry c stands on the grid at floor(STEPS * c) + SHIFT
LARGEST = 2.0**40  # entries beyond this have no place on the grid
LEAST_SHARE = 1e-11  # of the whole variance: a component with less has none to scale up


def on_grid(vector: Column) -> Column:
    """The vector as whole numbers; null if it is null, or holds a null, non-finite or larger entry than LARGEST."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def sums(rows: DataFrame, vector: str) -> list[Decimal | float]:
    """The weighted sum of each dimension; whole numbers are summed exactly."""
    entry = F.posexplode(vector).alias("at", "entry")
    exact = "bigint" in rows.schema[vector].dataType.simpleString()
    kind = "decimal(38,0)" if exact else "double"
    found = rows.select("weight", entry).groupBy("at").agg(
        F.sum((F.col("entry").cast("decimal(19,0)" if exact else kind) * F.col("weight")).cast(kind)).alias("total"))
    return [r.total for r in found.orderBy("at").collect()]


def covariance(rows: DataFrame, vector: str, whole: list[int], rest: np.ndarray, n: int) -> np.ndarray:
    """The weighted covariance with divisor ``n`` around the mean ``whole`` + ``rest``.

    Each task multiplies its own centred rows. What it passes on is one number for each pair of dimensions,
    and those are added up by pair.
    """
    size = len(whole)
    upper = np.triu_indices(size)
    centre = np.array(whole)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch["vector"]) - centre - rest
                total += (own * batch["weight"].to_numpy()[:, None]).T @ own
        if total.any():
            yield pa.record_batch({"pair": np.arange(len(upper[0])), "product": total[upper]})

    found = rows.select(F.col(vector).alias("vector"), "weight").mapInArrow(products, "pair long, product double")
    result = np.zeros(len(upper[0]))
    for r in found.groupBy("pair").agg(F.sum("product").alias("total")).collect():
        result[r.pair] = r.total / n
    square = np.zeros((size, size))
    square[upper] = result
    return square + np.triu(square, 1).T


def deviations(offsets: np.ndarray, rest: list[int], n: int) -> list[Decimal]:
    """The sum over dimensions of (n * offset - rest)^2 for each row, exactly.

    The squares of offsets and their products with ``rest`` are summed as 64-bit numbers where these can hold
    them; only three numbers of each row are then multiplied by n.
    """
    most = max(int(np.abs(offsets).max(initial=0)), 1)
    if most * max(most, *map(abs, rest)) * len(rest) >= 2**63:
        offsets = offsets.astype(object)
    squares = (offsets * offsets).sum(axis=1).astype(object)
    crossed = (offsets * np.array(rest, dtype=offsets.dtype)).sum(axis=1).astype(object)
    return [Decimal(int(v)) for v in n * n * squares - 2 * n * crossed + sum(r * r for r in rest)]


def whiten(vectors: DataFrame, components: int = 8, count_copies: bool = True) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of each vector and component.

    ``vectors`` has (id, vector); other columns are ignored and ids may repeat. Every row gets its own result.
    The fit counts a vector as often as it occurs, or once with ``count_copies`` off; ``n`` is the sum of these
    weights. ``deviation`` is n^2 times the squared distance from the mean on the grid, as a decimal.
    ``identity_error`` tells how far the covariance of the result is from the identity.

    Vectors that are null or empty, or hold a null, non-finite or huge entry take no part, nor do those of
    another length than most (the shorter length if two are as frequent). There are fewer components where
    the vectors vary in fewer directions, and no rows if all are equal or the table is empty.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "whitening")
    key = F.sha2(F.col("x").cast("string"), 256).alias("key")
    rows = vectors.select("id", on_grid(F.col("vector")).alias("x")).filter(F.size("x") > 0)
    groups = rows.groupBy("x").agg(F.count("*").alias("copies")).select(
        key, "x", (F.col("copies") if count_copies else F.lit(1).cast("long")).alias("weight"), "copies")
    groups.write.parquet(f"{folder}/distinct")
    groups = spark.read.schema(groups.schema).parquet(f"{folder}/distinct")

    result = (f"id {vectors.schema['id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    length = groups.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows"), F.sum("weight").alias("n")).orderBy(
        F.desc("rows"), "size").first()
    if length is None:
        return spark.createDataFrame([], result)
    groups, n = groups.filter(F.size("x") == length["size"]), length["n"]
    total = [int(s) for s in sums(groups, "x")]
    # the mean is a whole number and a rest below one, so that centring loses no digits
    whole = [s // n for s in total]
    rest = [s - n * w for s, w in zip(total, whole)]
    below_one = np.array([r / n for r in rest])
    values, directions = np.linalg.eigh(covariance(groups, "x", whole, below_one, n))
    variance = values.sum()
    chosen = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * variance]
    if not chosen:
        return spark.createDataFrame([], result)
    scaled = directions[:, chosen] / np.sqrt(values[chosen])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                offsets = matrix(batch["x"]) - np.array(whole)
                flat = pa.array(((offsets - below_one) @ scaled).ravel())
                ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(chosen))
                yield pa.record_batch({
                    "key": batch["key"], "weight": batch["weight"],
                    "deviation": pa.array(deviations(offsets, rest, n), pa.decimal128(38, 0)),
                    "whitened": pa.ListArray.from_arrays(ends, flat)})

    projected = groups.select("key", "x", "weight").mapInArrow(
        project, "key string, weight long, deviation decimal(38,0), whitened array<double>")
    projected.write.parquet(f"{folder}/whitened")
    projected = spark.read.schema(projected.schema).parquet(f"{folder}/whitened")
    mean = np.array(sums(projected, "whitened")) / n
    error = np.abs(covariance(projected, "whitened", [0] * len(chosen), mean, n) - np.eye(len(chosen))).max()

    explained = F.array(*[F.lit(float(values[i] / variance)) for i in chosen])
    return rows.select("id", key).join(projected, "key").select(
        "id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding. A deviation beyond 64 bits is null."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(rows).withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")
