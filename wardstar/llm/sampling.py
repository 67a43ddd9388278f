"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_in_fold(modulus: int, held_out: int) -> Callable[[Column], Column]:
    """A test of an id: true unless crc32 of its decimal text, modulo ``modulus``, is ``held_out``."""
    return lambda key: F.crc32(key.cast("string")) % modulus != held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int,
                    eligible: Callable[[Column], Column] | None = None) -> DataFrame:
    """(doc_id, text, label) for at most ``per_label`` documents of each label.

    ``docs`` has (doc_id, text), ``labels`` has (doc_id, label); null ids and labels are
    left out. Documents are taken in the order of a hash of their id, so the sample is the
    same on every run. Only ids and labels are ranked: no text is shuffled for it.
    """
    ids = labels.select("doc_id", "label").filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    if eligible is not None:
        ids = ids.filter(eligible(F.col("doc_id")))
    # a first cut by hash leaves about twice the rows wanted, so that a label with most documents is ranked quickly
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(2**31))
    counts = ids.groupBy("label").agg(F.count("*").alias("_count"))
    # counts has a row for each class that a model tells apart, however many documents there are
    near = ids.join(F.broadcast(counts), "label").filter(spot * F.col("_count") <= F.lit(2**31 * (2 * per_label + 100)).cast("double"))
    order = Window.partitionBy("label").orderBy(spot, "doc_id")
    chosen = near.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_label).select("doc_id", "label")
    # at most per_label ids for each class, so broadcasting them spares a shuffle of all texts
    return docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
