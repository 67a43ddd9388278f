"""Near-duplicate vectors by cover trees: all pairs within a cosine threshold, exactly.

The vectors of a label are cut into blocks of neighbours. A task holds one pair of blocks, builds a
cover tree over each (nested levels whose balls halve in radius) and walks both trees together. Two
nodes whose balls are too far apart are dropped with all below them; two whose balls lie close enough
are linked whole, without looking at pairs. A task returns the number of links of each vector and a
spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wardstar.llm.components import components
from wardstar.session import fresh_dir

BLOCK = 4096  # vectors in a block; one with crowded neighbours can hold twice as many
TOP = 512  # sampled vectors whose neighbourhoods decide which vectors share a block
LEAF = 12  # points in a node that is compared point by point
SLACK = 1e-9  # distances this close to a bound are left to the exact comparison


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)  # keeps squares of large components finite
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@dataclass
class Ball:
    """A node of a cover tree: its centre's row, the greatest distance below it, and its rows."""

    centre: int
    radius: float
    rows: np.ndarray
    reach: float  # its children's balls are at most half of this
    children: list[Ball] | None = None


def distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * points[a] @ points[b].T))


def split(points: np.ndarray, ball: Ball) -> list[Ball]:
    """The node's children: balls of half its reach around points that are farther apart than that.
    The first child has the node's own centre. Computed when first asked for."""
    if ball.children is None:
        ball.children, reach = [], ball.reach / 2
        rest = np.concatenate([[ball.centre], ball.rows[ball.rows != ball.centre]])
        while len(rest):
            tried = rest[:256]
            away = distances(points, rest, tried)
            free = np.ones(len(rest), dtype=bool)
            for i in range(len(tried)):
                if free[i]:
                    mine = free & (away[:, i] <= reach)
                    mine[i] = True
                    free &= ~mine
                    ball.children.append(Ball(int(tried[i]), float(away[mine, i].max()), rest[mine], reach))
            rest = rest[free]
    return ball.children


class Links:
    """Links found so far: for each row the weight linked to it, and a forest of linked rows."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.linked, self.up = weights, np.zeros(len(weights), np.int64), np.arange(len(weights))

    def root(self, row: int) -> int:
        while self.up[row] != row:
            self.up[row] = self.up[self.up[row]]
            row = self.up[row]
        return row

    def tie(self, rows: np.ndarray) -> None:
        first = self.root(int(rows[0]))
        for row in np.unique(self.up[rows]):
            self.up[self.root(int(row))] = first

    def all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link every row of a with every other row of b; a and b are equal or have no row in common."""
        if a is b:
            self.linked[a] += self.weights[a].sum() - self.weights[a]
        else:
            self.linked[a] += self.weights[b].sum()
            self.linked[b] += self.weights[a].sum()
        self.tie(np.concatenate([a, b]))


def walk(points: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray | None,
         threshold: float) -> Links:
    """Find all links between the rows ``left`` and ``right``, or within ``left`` if there is no right."""
    links, most = Links(weights), float(np.sqrt(2 - 2 * threshold))
    tops = [Ball(int(rows[0]), 2.0, rows, 2.0) for rows in ([left] if right is None else [left, right])]
    todo = [(tops[0], tops[-1])]
    while todo:
        a, b = todo.pop()
        small = [len(x.rows) <= LEAF or x.reach < 1e-7 for x in (a, b)]
        if all(small):
            if a is b and len(a.rows) == 1:
                continue
            near = points[a.rows] @ points[b.rows].T >= threshold
            if a is b:
                near &= ~np.eye(len(a.rows), dtype=bool)
            for i in np.flatnonzero(near.any(axis=1)):
                found = b.rows[near[i]]
                links.linked[a.rows[i]] += weights[found].sum()
                if a is not b:
                    links.linked[found] += weights[a.rows[i]]
                links.tie(np.append(found, a.rows[i]))
            continue
        below = [[x] if leaf else split(points, x) for x, leaf in zip((a, b), small)]
        radii = [np.array([x.radius for x in own]) for own in below]
        centres = [np.array([x.centre for x in own]) for own in below]
        for start in range(0, len(below[0]), 512):
            stop = start + 512
            away = distances(points, centres[0][start:stop], centres[1])
            reach = radii[0][start:stop, None] + radii[1]
            near = away - reach <= most + SLACK
            if a is b:  # each pair of children once
                near &= np.arange(len(below[0]))[start:stop, None] <= np.arange(len(below[1]))
            for i, j in zip(*np.nonzero(near)):
                x, y = below[0][start + i], below[1][j]
                close = 2 * x.radius if x is y else away[i, j] + reach[i, j]
                if close <= most - SLACK:
                    links.all(x.rows, x.rows if x is y else y.rows)
                else:
                    todo.append((x, y))
    return links


def place_in_blocks(vectors: DataFrame) -> DataFrame:
    """Add ``block`` to (label, id, vector): neighbours share one. Every vector goes to the nearest of
    ``TOP`` sampled ones; small neighbourhoods of a label are put together and large ones are cut."""
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(TOP).toPandas()
    top = unit(sample["vector"]) if len(sample) else np.zeros((0, 0))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(cell=(unit(rows["vector"]) @ top.T).argmax(axis=1).astype(np.int32))

    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "vector-cells")
    celled = vectors.mapInPandas(nearest, StructType([*vectors.schema.fields, StructField("cell", IntegerType())]))
    celled.write.parquet(folder)
    celled = spark.read.schema(celled.schema).parquet(folder)
    sizes = celled.groupBy("label", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("label").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("label", "cell", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / BLOCK).alias("first"),
                          F.ceil(F.col("n") / BLOCK).alias("parts"))
    return celled.join(blocks, ["label", "cell"]).withColumn(
        "block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).drop("cell", "first", "parts")


def balls_of(blocks: DataFrame) -> DataFrame:
    """(label, block, centre, radius): a ball around each block."""

    def ball(rows: pd.DataFrame) -> pd.DataFrame:
        points = unit(rows["vector"])
        centre = points.mean(axis=0)
        radius = np.linalg.norm(points - centre, axis=1).max()
        return pd.DataFrame({"label": rows["label"][:1], "block": rows["block"][:1], "centre": [centre],
                             "radius": [radius]})

    kind = blocks.schema["label"].dataType.simpleString()
    return blocks.groupBy("label", "block").applyInPandas(
        ball, f"label {kind}, block long, centre array<double>, radius double")


def near_duplicates(vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``vectors`` (id, vector, label).

    Rows are linked if their labels are equal and not null and their cosine is at least ``threshold``.
    Vectors that are null, zero or hold a null or non-finite component link with nothing, as do rows
    without a label. Equal vectors are compared once and count as often as they occur. Ids are expected
    to be unique. ``component_id`` is the smallest id that links lead to, and the row with it is ``kept``.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "vector-links")
    vectors = vectors.select("id", "vector", "label")
    fit = vectors.filter(F.col("label").isNotNull() & usable(F.col("vector")))
    classes = fit.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    blocks = place_in_blocks(classes.select("label", "id", "vector", "copies"))

    balls = balls_of(blocks)
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                               lambda s, x: s + x))
    others = balls.select("label", F.col("block").alias("other"), F.col("centre").alias("other_centre"),
                          F.col("radius").alias("other_radius"))
    most = float(np.sqrt(2 - 2 * threshold)) + SLACK
    pairs = balls.join(others, "label").filter(
        (F.col("block") == F.col("other"))
        | (F.col("block") < F.col("other")) & (apart <= F.col("radius") + F.col("other_radius") + most)
    ).select("label", "block", "other")
    ends = pairs.select("label", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"),
                        F.col("block").alias("a"), F.col("other").alias("b"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        first = (rows["block"] == rows["a"]).to_numpy()
        links = walk(unit(rows["vector"]), rows["copies"].to_numpy(), np.flatnonzero(first),
                     None if first.all() else np.flatnonzero(~first), threshold)
        ids, roots = rows["id"].to_numpy(), np.array([links.root(i) for i in range(len(rows))])
        hit = links.linked > 0
        return pd.DataFrame({"id": ids[hit], "root": ids[roots[hit]], "linked": links.linked[hit]})

    kind = vectors.schema["id"].dataType.simpleString()
    found = blocks.join(ends, ["label", "block"]).groupBy("label", "a", "b").applyInPandas(
        find, f"id {kind}, root {kind}, linked long")
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)

    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    known = classes.join(linked, "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    rest = vectors.filter(~(F.col("label").isNotNull() & usable(F.col("vector"))))
    return (
        fit.join(known, ["label", "vector"]).select("id", "n_links", "component_id")
        .union(rest.select("id", F.lit(0).cast("long"), "id"))
        .withColumn("kept", F.col("id") == F.col("component_id"))
    )


def deduplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label, at a cosine of 0.93 or more."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return near_duplicates(rows, 0.93).withColumnRenamed("id", "vec_id")
