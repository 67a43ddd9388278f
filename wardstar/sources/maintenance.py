"""Maintenance of copy-on-write tables: merging small files and deleting expired versions.

Each version of a table is a manifest of month folders. A month of a kept version that lies in more files than
its size needs is written again, and the manifests of kept versions then name the new folder. What no kept
version names is deleted, but only if this process wrote it; the rest is returned, for a job that owns it or a
lifecycle rule of the store. Run it while no job reads the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.sources.tables import MANIFEST_SCHEMA, WRITTEN_HERE, new_version, read_months, write_manifest

FILE_BYTES = 128 * 2**20  # a file of a merged month holds about this much


def versions(spark: SparkSession, target: str) -> dict[int, tuple[str, list]]:
    """The name and month rows of each version's last manifest, by version number."""
    where = F.regexp_extract(F.col("_metadata.file_path"), "manifest/([^/]+)/", 1).alias("name")
    found: dict[int, tuple[str, list]] = {}
    for r in spark.read.schema(MANIFEST_SCHEMA).json(f"{target}/manifest/*").select("*", where).orderBy("name", "month").collect():
        number = int(r.name.split("-")[0])
        if number not in found or found[number][0] != r.name:
            found[number] = (r.name, [])
        if r.month is not None:
            found[number][1].append(r)
    return found


def files_by_month(rows: DataFrame, month_col: str) -> dict[str, tuple[int, int]]:
    """How many files hold each month, and how many its size needs. Only file names and sizes are read."""
    files = rows.groupBy(month_col, "_metadata.file_path").agg(F.first("_metadata.file_size").alias("bytes"))
    counts = files.groupBy(month_col).agg(F.count("*").alias("files"), F.ceil(F.sum("bytes") / FILE_BYTES).cast("int").alias("needed"))
    return {r[month_col]: (r.files, r.needed) for r in counts.collect()}


def merge_files(spark: SparkSession, target: str, months: dict, schema: T.StructType, month_col: str,
                sort_by: tuple[str, ...]) -> dict[str, tuple[str, str]]:
    """Write months that lie in too many files again, all in one job; returns the new path and base of each old path."""
    if not months:
        return {}
    counts = files_by_month(read_months(spark, list(months.values()), schema), month_col)
    needed = {month: need for month, (files, need) in counts.items() if files > need}
    if not needed:
        return {}
    base = new_version(target)
    files = F.create_map(*[F.lit(x) for item in sorted(needed.items()) for x in item])[F.col(month_col)]
    rows = read_months(spark, [months[m] for m in sorted(needed)], schema)
    # rows of one month go to as many tasks as it needs files
    rows.repartition(sum(needed.values()), month_col, F.pmod(F.xxhash64(*sort_by), files)).sortWithinPartitions(
        month_col, *sort_by).write.partitionBy(month_col).parquet(base)
    return {months[m].path: (f"{base}/{month_col}={m}", base) for m in needed}


def delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def maintain(spark: SparkSession, target: str, schema: T.StructType, month_col: str, sort_by: tuple[str, ...], keep: int = 3) -> list[str]:
    """Keep the newest ``keep`` versions and merge their small files. Readers of these see the same rows as before.

    Returns the expired folders that another process wrote, which stay. Running it again changes nothing.
    """
    found = versions(spark, target)
    kept = dict(sorted(found.items())[-keep:])
    months = {r.path: r for _, rows in kept.values() for r in rows}
    moved: dict[str, tuple[str, str]] = {}
    seen: set[str] = set()
    for _, rows in kept.values():  # a version holds a month once, so its new folders can be counted and merged together
        own = {r.month: r for r in rows if r.path not in seen}
        seen.update(r.path for r in own.values())
        moved |= merge_files(spark, target, own, schema, month_col, sort_by)
    if moved:
        for number, (name, rows) in kept.items():
            turn = int(name.split("-")[1]) + 1 if "-" in name else 1
            rows = [(r.seq, r.month, *moved.get(r.path, (r.path, r.base))) for r in rows] or [(number, None, None, None)]
            write_manifest(spark, target, f"{number:012d}-{turn:04d}", rows)
        kept = dict(sorted(versions(spark, target).items())[-keep:])
    names = {name for name, _ in kept.values()}
    used = {r.path for _, rows in kept.values() for r in rows}
    expired = {r.path: r.base for _, rows in found.values() for r in rows if r.path not in used}
    expired |= {f"{target}/manifest/{name}": f"{target}/manifest/{name}" for name, _ in found.values() if name not in names}
    left = []
    for path, owner in sorted(expired.items()):
        if any(owner == own or owner.startswith(f"{own}/") for own in WRITTEN_HERE):
            delete(spark, path)
        else:
            left.append(path)
    return left
