"""Mergeable approximate quantiles: a log-bucketed histogram per group.

Values are counted per group and logarithmic bucket (relative width ``rel_err``),
which Spark combines map-side like any count, so memory per group is bounded by
the number of buckets, not by the group's size. A quantile is read off the
cumulative counts: the order statistics around position p(n-1) are replaced by
their bucket's geometric midpoint and interpolated linearly, so the estimate is
within ``rel_err / 2`` relative of the exact interpolated quantile. Zero and
negative values keep their own exact buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: Column, rel_err: float) -> Column:
    base = math.log1p(rel_err)
    return (
        F.when(value > 0, F.floor(F.log(value) / F.lit(base)).cast("long") + F.lit(1 << 40))
        .when(value == 0, F.lit(0).cast("long"))
        .otherwise(-(F.floor(F.log(-value) / F.lit(base)).cast("long") + F.lit(1 << 40)))
    )


def _representative(bucket: Column, rel_err: float) -> Column:
    base = math.log1p(rel_err)
    mag = F.exp((F.abs(bucket) - F.lit(1 << 40) + F.lit(0.5)) * F.lit(base))
    return F.when(bucket == 0, F.lit(0.0)).when(bucket > 0, mag).otherwise(-mag)


def approx_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float],
                     rel_err: float = 0.01) -> DataFrame:
    """Per group of ``by``: approximate interpolated quantiles of ``value`` (nulls skipped)."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, _bucket(F.col(value).cast("double"), rel_err).alias("_b"))
        .agg(F.count("*").alias("_n"))
    )
    # bucket numbers sort in value order: larger negative magnitudes get smaller numbers
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*by)
    ranked = (
        counts.withColumn("_hi", F.sum("_n").over(w))
        .withColumn("_lo", F.col("_hi") - F.col("_n"))
        .withColumn("_total", F.sum("_n").over(total))
        .withColumn("_v", _representative(F.col("_b"), rel_err))
    )
    aggs = []
    for name, p in quantiles.items():
        pos = F.lit(p) * (F.col("_total") - 1)
        k = F.floor(pos)
        frac = pos - k
        at_k = (F.col("_lo") <= k) & (k < F.col("_hi"))
        at_k1 = (F.col("_lo") <= k + 1) & (k + 1 < F.col("_hi"))
        v_k = F.max(F.when(at_k, F.col("_v")))
        v_k1 = F.max(F.when(at_k1, F.col("_v")))
        f = F.max(frac)
        aggs.append(F.when(f == 0, v_k).otherwise(v_k + f * (v_k1 - v_k)).alias(name))
    return ranked.groupBy(*by).agg(*aggs)


def exact_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float],
                    rel_err: float = 0.001) -> DataFrame:
    """Exact interpolated quantiles (value at position p(n-1)) without gathering a group.

    A first pass counts each group's values per narrow logarithmic bucket and
    locates the buckets holding the two order statistics around each position.
    A second pass reads only the values in those buckets, counts them per
    distinct value (map-side combined) and walks the cumulative counts. Every
    step is an aggregation or a window over bucket counts, so a group holding a
    third of all rows costs no more memory in one task than a small one.
    """
    v = F.col(value).cast("double")
    rows = df.filter(F.col(value).isNotNull()).select(*by, v.alias("_x"), _bucket(v, rel_err).alias("_b"))
    counts = rows.groupBy(*by, "_b").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_hi", F.sum("_n").over(w)).withColumn("_lo", F.col("_hi") - F.col("_n")).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*by)))
    specs = F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(p)).alias("_p"), F.lit(o).alias("_o"))
                      for name, p in quantiles.items() for o in (0, 1)])
    pos = F.col("_p") * (F.col("_total") - 1)
    rank = F.least(F.floor(pos) + F.col("_o"), F.col("_total") - 1)
    targets = (
        ranked.select(*by, "_b", "_lo", "_hi", "_total", F.explode(specs).alias("_s"))
        .select(*by, "_b", "_lo", "_hi", "_total", "_s._q", "_s._p", "_s._o")
        .filter((F.col("_lo") <= rank) & (rank < F.col("_hi")))
        .select(*by, "_b", (rank - F.col("_lo")).alias("_r"), "_q", "_o", (pos - F.floor(pos)).alias("_f"))
    )
    bins = targets.select(*by, "_b").distinct()
    per_value = rows.join(bins, [*by, "_b"], "left_semi").groupBy(*by, "_b", "_x").agg(F.count("*").alias("_c"))
    wv = Window.partitionBy(*by, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumn("_to", F.sum("_c").over(wv)).withColumn("_from", F.col("_to") - F.col("_c"))
    picked = targets.join(cum, [*by, "_b"], "inner").filter(
        (F.col("_from") <= F.col("_r")) & (F.col("_r") < F.col("_to")))
    aggs = []
    for name in quantiles:
        mine = F.col("_q") == name
        v0 = F.max(F.when(mine & (F.col("_o") == 0), F.col("_x")))
        v1 = F.max(F.when(mine & (F.col("_o") == 1), F.col("_x")))
        f = F.max(F.when(mine, F.col("_f")))
        aggs.append(F.when(f == 0, v0).otherwise(v0 + f * (v1 - v0)).alias(name))
    return picked.groupBy(*by).agg(*aggs)
