"""Maintaining stored Parquet tables: incremental append, upsert by sequence,
restating snapshot dates, and publishing a warehouse version.

No transactional table format is available, so stored tables that change are kept
copy-on-write: every change writes the months it touches as a new version folder,
and an append-only manifest records which folder currently holds each month.
Nothing is deleted or overwritten: a reader resolves the newest manifest and sees
a complete table, a failed job leaves the previous manifest current, and a month
that loses its last row simply drops out of the next manifest. All data work is
joins and anti-joins on keys; only the manifest (one row per month) and the small
list of affected month keys pass through the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wardstar.session import fresh_dir
from wardstar.sources.writers import read_table, write_clustered

# Folders that this process wrote: the only ones that maintenance deletes.
WRITTEN_HERE: set[str] = set()

MANIFEST_SCHEMA = "seq long, month string, path string, base string"

# Version folders are named like a partition column, so that one scan can read months of several.
VERSION = "stored_version="


def new_version(target: str) -> str:
    """A new folder for rows of a copy-on-write table, which this process may delete later."""
    base = f"{target}/data/{VERSION}v{uuid.uuid4().hex}"
    WRITTEN_HERE.add(base)
    return base


def write_manifest(spark: SparkSession, target: str, name: str, rows: list[tuple]) -> None:
    """Add a manifest of (seq, month, path, base), one JSON object per line; a table without rows has one without a month."""
    WRITTEN_HERE.add(f"{target}/manifest/{name}")
    fields = [f.split()[0] for f in MANIFEST_SCHEMA.split(", ")]
    lines = "\n".join(json.dumps(dict(zip(fields, row))) for row in rows)
    spark.range(0, 1, 1, 1).select(F.lit(lines)).write.mode("errorifexists").text(f"{target}/manifest/{name}")


def written_months(spark: SparkSession, base: str, schema: T.StructType, month_col: str) -> set[str]:
    """The months that a version folder holds, by the names of its files."""
    files = spark.read.schema(schema).parquet(base).inputFiles()
    folders = {name.rsplit("/", 2)[1] for name in files}
    return {f.split("=", 1)[1] for f in folders if f.startswith(f"{month_col}=")} - {"__HIVE_DEFAULT_PARTITION__"}


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def month_keys(df: DataFrame, col: str) -> list[str]:
    """Distinct month keys of a column — at most one per calendar month."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def newest_manifest(spark: SparkSession, target: str) -> tuple[int, list]:
    """The newest manifest of a copy-on-write table: (sequence, rows of month, path, base)."""
    try:
        files = spark.read.schema(MANIFEST_SCHEMA).json(f"{target}/manifest/*").inputFiles()
    except AnalysisException:
        return 0, []
    if not files:
        return 0, []
    # folders are named by sequence with leading zeros, so a listing finds the newest and only that is read
    newest = max(name.rsplit("/", 2)[1] for name in files)
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{target}/manifest/{newest}").collect()
    return int(newest.split("-")[0]), [r for r in rows if r.month is not None]


def current_number(spark: SparkSession, target: str) -> int:
    """The number of the newest version; 0 before the first."""
    return newest_manifest(spark, target)[0]


def read_current(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current contents of a copy-on-write table (``schema`` includes the month column)."""
    return read_months(spark, newest_manifest(spark, target)[1], schema)


def read_months(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """The contents that rows of a manifest name: one scan, however many versions wrote them."""
    by_root: dict[str, list[str]] = {}
    for r in rows:
        parent, name = r.base.rsplit("/", 1)
        by_root.setdefault(parent if name.startswith(VERSION) else r.base, []).append(r.path)
    parts = [spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)
             for root, paths in by_root.items()]
    if not parts:
        return spark.range(1).filter(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def commit_months(spark: SparkSession, target: str, rows: DataFrame, month_col: str, date_col: str,
                  sort_by: tuple[str, ...], months: list[str]) -> None:
    """Make ``rows`` the whole content of ``months`` in the table; other months stay as they are.

    The rows are written as a new version folder (clustered by month), then a
    new manifest is added that points the touched months at it; a touched
    month without rows leaves the manifest.
    """
    seq, current = newest_manifest(spark, target)
    base = new_version(target)
    write_clustered(rows, base, date_col, sort_by, month_col=month_col, mode="errorifexists")
    written = written_months(spark, base, rows.schema, month_col)
    touched = set(months) | written
    entries = [(seq + 1, r.month, r.path, r.base) for r in current if r.month not in touched]
    entries += [(seq + 1, m, f"{base}/{month_col}={m}", base) for m in sorted(written)]
    write_manifest(spark, target, f"{seq + 1:012d}", entries or [(seq + 1, None, None, None)])


def recent_rows(stored: DataFrame, ts: str, lookback_days: float, month_col: str) -> Callable[[DataFrame], DataFrame]:
    """A filter for rows at or after the stored maximum of ``ts`` minus a lookback.

    The bound is fetched as a value, so that it reaches the scans; the month column
    holds the month of ``ts`` and prunes whole folders of a table partitioned by it.
    It travels as text, which means the same time whatever zone this process is in.
    """
    newest = stored.agg(F.max(month_col)).first()[0]
    lookback = F.expr(f"INTERVAL {int(round(lookback_days * 86400))} SECONDS")
    since = stored.filter(F.col(month_col) == newest).agg(
        (F.max(ts) - lookback).cast("string").alias("since")).first()["since"]
    if since is None:
        return lambda df: df
    bound = F.lit(since).cast(stored.schema[ts].dataType)
    return lambda df: df.filter((F.col(ts) >= bound) & (F.col(month_col) >= F.lit(since[:7])))


def load_incremental(spark: SparkSession, target: str, source: DataFrame, key: str, ts: str,
                     lookback_days: float, month_col: str) -> int:
    """Append source rows extracted after (stored max ``ts`` - lookback) whose ``key`` is not stored.

    The first run stores every distinct source row. Versions carry a sequence
    that grows with ``ts``, so stored copies of a re-read row lie inside the same
    lookback window: the anti-join reads only those months of the target, and
    older source rows are dropped before anything is shuffled.
    Returns the number of rows appended.
    """
    batch = source.withColumn(month_col, F.date_format(ts, "yyyy-MM"))
    if not table_exists(spark, target):
        new = batch.dropDuplicates([key])
    else:
        recent = recent_rows(spark.read.parquet(target), ts, lookback_days, month_col)
        new = recent(batch).dropDuplicates([key]).join(
            recent(spark.read.parquet(target)).select(key), key, "left_anti")
    stage = fresh_dir(spark, "append")
    new.write.mode("errorifexists").partitionBy(month_col).parquet(stage)
    staged = read_table(spark, stage, new.schema)
    count = staged.count()
    if count:
        staged.write.mode("append").partitionBy(month_col).parquet(target)
    return count


def newest_changes(changes: DataFrame, key: Column, key_name: str, seq: str) -> DataFrame:
    """The row of greatest ``seq`` per key. Each task first reduces its own rows, so they are shuffled only once."""
    others = [c for c in changes.columns if c != key_name]
    return changes.groupBy(key.alias(key_name)).agg(
        F.max_by(F.struct(*others), seq).alias("_newest")).select(key_name, "_newest.*")


def upsert(spark: SparkSession, target: str, changes: DataFrame, key: Column, key_name: str, seq: str,
           month_of: Callable[[], Column], month_col: str, date_col: str, sort_by: tuple[str, ...] = ()) -> int:
    """Apply a change batch so that the greatest ``seq`` per key wins, whatever the batch order.

    The stored rows keep their sequence, so the last applied sequence per key
    is read from the table itself: a change not newer than it is ignored, and
    replaying a batch changes nothing. Only the months that gain or lose a row
    get a new version; a row whose month changed leaves its old month.
    Returns the number of changes applied.
    """
    winners = newest_changes(changes, key, key_name, seq).withColumn(month_col, month_of())
    current = newest_manifest(spark, target)[1]
    # The stored keys grow with the table, and a batch with the feed: both are shuffled, never sent to the driver.
    index = read_months(spark, current, winners.schema).select(
        key_name, F.col(seq).alias("_old_seq"), F.col(month_col).alias("_old_month")).hint("merge")
    applied = winners.join(index, key_name, "left").filter(
        F.col("_old_seq").isNull() | (F.col(seq) > F.col("_old_seq")))
    stage = fresh_dir(spark, "changes")
    applied.write.mode("errorifexists").parquet(stage)
    applied = read_table(spark, stage, applied.schema)
    moves = applied.groupBy(month_col, "_old_month").count().collect()
    if not moves:
        return 0
    months = {m for r in moves for m in (r[month_col], r["_old_month"]) if m is not None}
    stored = read_months(spark, [r for r in current if r.month in months], winners.schema)
    kept = stored.join(applied.select(key_name).hint("shuffle_hash"), key_name, "left_anti")
    rows = kept.select(*winners.columns).unionByName(applied.select(*winners.columns))
    commit_months(spark, target, rows, month_col, date_col, sort_by, sorted(months))
    return sum(r["count"] for r in moves)


def replace_snapshot(spark: SparkSession, target: str, rows: DataFrame, date_col: str, start: str, end: str,
                     month_col: str, sort_by: tuple[str, ...] = ()) -> None:
    """Restate the dates ``start``..``end`` of a periodic fact; every other date stays as stored.

    The months holding the restated dates get a new version made of their
    stored rows on other dates plus the new rows, so restating one day carries
    over the rest of its month; restating again gives the same table.
    """
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    new = rows.filter(F.col(date_col).between(lo, hi)).withColumn(month_col, F.date_format(date_col, "yyyy-MM"))
    months = sorted({f"{y:04d}-{m:02d}" for y, m in _months_between(start, end)})
    stored = read_current(spark, target, new.schema)
    kept = stored.filter(F.col(month_col).isin(months) & ~F.col(date_col).between(lo, hi))
    merged = kept.unionByName(new.select(*stored.columns))
    commit_months(spark, target, merged, month_col, date_col, sort_by, months)


def _months_between(start: str, end: str) -> list[tuple[int, int]]:
    y, m = int(start[:4]), int(start[5:7])
    ey, em = int(end[:4]), int(end[5:7])
    out = []
    while (y, m) <= (ey, em):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            layout: dict[str, tuple[str, tuple[str, ...]]], small: frozenset[str] = frozenset()) -> str:
    """Write every table into a new version folder, then add a marker that publishes it.

    Facts follow ``layout`` (month partitions, sorted files); tables named in
    ``small`` (fixed-size dimensions) are written as one file; the rest keep
    their partitioning. Markers are only ever added, never overwritten, so a
    reader always finds the newest complete version, and a failure before the
    marker leaves the previous version current.
    """
    version = fresh_dir(spark, "version").rsplit("/", 1)[1]
    base = f"{root}/versions/{version}"
    for name, df in tables.items():
        if name in layout:
            date_col, sort_by = layout[name]
            write_clustered(df, f"{base}/{name}", date_col, sort_by)
        elif name in small:
            df.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{name}")
        else:
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
    marker = spark.range(1).select(F.lit(base).alias("path"), F.current_timestamp().alias("published_at"))
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/published/{version}")
    return base


def current_version(spark: SparkSession, root: str) -> str:
    """The newest published version folder under ``root``."""
    markers = spark.read.schema("path string, published_at timestamp").json(f"{root}/published/*")
    return markers.orderBy(F.col("published_at").desc(), F.col("path").desc()).first()[0]
