"""Versions of a warehouse whose tables readers see switch together.

A version is a manifest that names, for each table and month, the folder that holds its rows. A new version
names new folders for the months that changed and the old ones for all others, so untouched months keep
their files. Nothing is overwritten: a job that fails before its manifest leaves the last version in force.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wardstar.model import STAR_TABLES, StarTable
from wardstar.sources.writers import write_clustered

MANIFEST = "table string, month string, path string, base string, rows long"
MONTH = "published_month"  # folders of a fact


@dataclass(frozen=True)
class Part:
    """The rows of a table in one month of its leading date; a dimension is one part without a month."""

    table: str
    month: str | None
    path: str
    base: str
    rows: int


def write_parts(rows: DataFrame, root: str, table: StarTable) -> list[Part]:
    """Write rows of one table under ``root`` and return their parts, which no version names yet."""
    base = f"{root}/data/{table.name}-{uuid.uuid4().hex}"
    spark = rows.sparkSession
    if table.leading_date is None:
        rows.write.parquet(base)
        count = spark.read.schema(table.schema).parquet(base).count()
        return [Part(table.name, None, base, base, count)]
    others = tuple(c for c in table.indexes if c != table.leading_date)
    write_clustered(rows, base, table.leading_date, others, month_col=MONTH)
    months = spark.read.schema(f"{table.schema}, {MONTH} string").parquet(base).groupBy(MONTH).count().orderBy(MONTH)
    return [Part(table.name, r[MONTH], f"{base}/{MONTH}={r[MONTH]}", base, r["count"]) for r in months.collect()]


def switch(spark: SparkSession, root: str, parts: list[Part]) -> int:
    """Make ``parts`` the newest version: one row for each table and month, however many rows these hold."""
    number = newest(spark, root)[0] + 1
    spark.createDataFrame([astuple(p) for p in parts], MANIFEST).coalesce(1).write.json(f"{root}/manifest/{number:012d}")
    return number


def newest(spark: SparkSession, root: str) -> tuple[int, list[Part]]:
    """The number and the parts of the newest version; 0 and none before the first."""
    try:
        files = spark.read.schema(MANIFEST).json(f"{root}/manifest/*").inputFiles()
    except AnalysisException:
        return 0, []
    if not files:
        return 0, []
    number = max(name.rsplit("/", 2)[1] for name in files)
    rows = spark.read.schema(MANIFEST).json(f"{root}/manifest/{number}").collect()
    return int(number), [Part(*r) for r in rows]


def read(spark: SparkSession, parts: list[Part], name: str, months: set[str] | None = None) -> DataFrame:
    """A table of a version, or only some of its months. A filter on the leading date skips other months' files."""
    table, by_base = STAR_TABLES[name], {}
    for part in parts:
        if part.table == name and part.rows and (months is None or part.month in months):
            by_base.setdefault(part.base, []).append(part.path)
    found = [spark.read.schema(table.schema).parquet(*paths) for paths in by_base.values()]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], table.schema)


def read_between(spark: SparkSession, parts: list[Part], name: str, first: str | None, last: str | None) -> DataFrame:
    """The rows of a fact with a leading date from ``first`` to ``last``, read from the months that can hold them."""
    months = {p.month for p in parts if p.table == name and (first is None or p.month >= first[:7])
              and (last is None or p.month <= last[:7])}
    rows, date = read(spark, parts, name, months), STAR_TABLES[name].leading_date
    for bound, keep in ((first, F.col(date) >= F.to_date(F.lit(first))), (last, F.col(date) <= F.to_date(F.lit(last)))):
        rows = rows.filter(keep) if bound else rows
    return rows


def rows_of(parts: list[Part]) -> dict[str, int]:
    """Rows of each table."""
    counts = dict.fromkeys(STAR_TABLES, 0)
    for part in parts:
        counts[part.table] += part.rows
    return counts
