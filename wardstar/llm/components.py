"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.session import fresh_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links lead to.

    Alternating large-star and small-star steps hang every id on ever smaller ones until each hangs
    on its component's smallest. A step is a minimum per id (combined before the shuffle) and a join,
    so no id's links meet in one place. Each round is written to the shared folder, which cuts the
    lineage and survives lost executors.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")

    def stored(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{name}")
        edges = spark.read.schema(edges.schema).parquet(f"{folder}/{name}")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return edges, tuple(mark)

    edges, mark = stored(links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "round-0")
    turn = 0
    while True:
        # large star: what is greater than an id hangs on the id's smallest neighbour, or on the id
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = both.join(least, "high").filter(F.col("low") > F.col("high")).select(
            F.col("low").alias("high"), F.least("high", "least").alias("low"))
        # small star: an id and its smaller neighbours hang on the smallest of them
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").filter(F.col("low") != F.col("least")).select(
            F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low")))
        turn, before = turn + 1, mark
        edges, mark = stored(small.distinct(), f"round-{turn}")
        if mark == before:
            break
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
