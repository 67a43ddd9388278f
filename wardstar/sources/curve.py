"""Files laid out along a space-filling curve, so that a filter on any of several columns skips most of them.

Sorting serves only the leading column. Here each column's values are cut into ranges of equal size, and the bits
of the range numbers are interleaved to one number. Rows that are near each other in all columns then share a file,
and the least and greatest value that Parquet keeps for each column rule out the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6  # 64 ranges of each column


def in_order(column: str, kind: str) -> Column:
    """A whole number that keeps the order of a column's values; of a text, its first seven bytes count."""
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.encode(F.col(column), "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")
    return F.unix_date(column).cast("long") if kind == "date" else F.col(column).cast("long")


def range_number(number: Column, cuts: list[int] | None) -> Column:
    """How many of the ``2**BITS - 1`` rising cuts a number has reached, found by halving; 0 for null."""
    if not cuts:
        return F.lit(0).cast("long")
    bounds, steps = F.lit(cuts).cast("array<long>"), F.lit([2**bit for bit in reversed(range(BITS))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(number >= F.get(bounds, n + step - 1), n + step).otherwise(n)).cast("long")


def curve_position(rows: DataFrame, columns: tuple[str, ...]) -> Column:
    """The place of a row on the curve through ``columns`` (texts, dates, whole numbers or flags; at most ten).

    The bounds of the ranges come from one pass over all rows; 63 numbers a column reach the driver. Nulls are in the first range.
    """
    kinds = dict(rows.dtypes)
    shares = [n / 2**BITS for n in range(1, 2**BITS)]
    bounds = rows.agg(*[F.percentile_approx(in_order(c, kinds[c]), shares).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    place = F.lit(0).cast("long")
    for i, column in enumerate(columns):
        part = range_number(in_order(column, kinds[column]), bounds[i])
        for bit in range(BITS):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i))
    return place


def write_on_curve(rows: DataFrame, path: str, columns: tuple[str, ...], key: tuple[str, ...], ids: tuple[str, ...] = (),
                   files: int | None = None) -> str:
    """Write rows into a new folder in the order of the curve through ``columns``.

    ``key`` parts rows that share a place, so that a crowded one fills several files. Columns in ``ids`` get Bloom
    filters: their values are too many and too scattered for ranges. ``files`` is by default
    ``spark.sql.shuffle.partitions``.
    """
    files = files or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [curve_position(rows, columns).alias("place"), *[F.col(c) for c in key]]
    placed = rows.select(F.struct(*rows.columns).alias("row"), F.struct(*order).alias("order"))
    writer = placed.repartitionByRange(files, "order").sortWithinPartitions("order").select("row.*").write
    for column in ids:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(
            f"parquet.bloom.filter.adaptive.enabled#{column}", "true")
    writer.parquet(path)
    return path
