"""Upserts that read only what a batch touches, with a log of what they changed.

Beside the stored rows lies an index: for each key its newest sequence and the month that holds its row, in
buckets by a hash of the key. A batch reads the buckets of its own keys, and then only the months they name.
Rows and index are both copy-on-write tables, so all other months and buckets keep their files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.functions import month_str, rtrim
from wardstar.operators.current import latest_by
from wardstar.session import fresh_dir
from wardstar.sources import tables as TB


@dataclass(frozen=True)
class IndexedTable:
    """A stored table with one row per text key. ``date``, never null, gives a row its month.

    Choose ``buckets`` so that one holds the index of some ten million keys; it can't change later.
    """

    path: str
    schema: T.StructType
    key: str
    seq: str
    date: str
    sort_by: tuple[str, ...] = ()
    unlogged: tuple[str, ...] = ()
    buckets: int = 16

    @property
    def month(self) -> str:
        return f"{self.date.removesuffix('_dt').removesuffix('_date')}_month"

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(self.month, T.StringType())])

    @property
    def index_schema(self) -> str:
        return f"`{self.key}` string, known_seq long, known_month string, bucket string"


def parts(like: DataFrame, target: str, schema: T.StructType | str, wanted: set[str]) -> DataFrame:
    """The stored rows of the wanted months (or buckets); no other files are opened."""
    spark = like.sparkSession
    schema = spark.createDataFrame([], schema).schema
    return TB.read_months(spark, [r for r in TB.newest_manifest(spark, target)[1] if r.month in wanted], schema)


def changed_columns(table: IndexedTable) -> Column:
    """Names of the columns whose value differs between the structs ``before`` and ``after``, in order.
    Nulls are equal, and trailing spaces don't matter."""
    skipped = {table.key, table.seq, *table.unlogged}

    def value(side: str, field: T.StructField) -> Column:
        column = F.col(side)[field.name]
        return F.rtrim(column) if isinstance(field.dataType, T.StringType) else column

    fields = sorted((f for f in table.schema.fields if f.name not in skipped), key=lambda f: f.name)
    return F.array_compact(F.array(*[
        F.when(~value("before", f).eqNullSafe(value("after", f)), F.lit(f.name)) for f in fields]))


def apply_logged(table: IndexedTable, changes: DataFrame) -> DataFrame:
    """Apply a batch so that the greatest sequence of a key wins, and return what changed.

    The log has the key, change ('inserted' or 'updated'), old_seq (null if inserted), new_seq and
    changed_columns (empty if inserted). Rows that aren't newer than the stored one change nothing, so a batch
    applied again logs nothing. The log is written first, then the rows, then the index: if a job fails between
    them, the same batch can be applied again, and mends the index. The log of the failed attempt stays beside it.
    """
    spark, stage, key, seq, month = changes.sparkSession, fresh_dir(changes.sparkSession, "batch"), table.key, table.seq, table.month
    rows_at, index_at = f"{table.path}/rows", f"{table.path}/index"

    def written(rows: DataFrame, folder: str) -> DataFrame:
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    batch = latest_by(changes.select(*table.schema.names), rtrim(key), seq, key)
    batch = written(batch.withColumn(month, month_str(table.date)).withColumn(
        "bucket", F.pmod(F.xxhash64(key), F.lit(table.buckets)).cast("string")), f"{stage}/rows")
    known = parts(batch, index_at, table.index_schema, set(TB.month_keys(batch, "bucket")))
    newer = written(batch.join(known.drop("bucket"), key, "left").filter(
        F.col("known_seq").isNull() | (F.col(seq) > F.col("known_seq"))), f"{stage}/newer")
    months = set(TB.month_keys(newer, month)) | set(TB.month_keys(newer, "known_month"))
    buckets = set(TB.month_keys(newer, "bucket"))

    stored = parts(batch, rows_at, table.stored_schema, months)
    both = newer.select(key, F.struct(*table.schema.names).alias("after")).join(
        stored.select(key, F.struct(*table.schema.names).alias("before")), key, "left")
    is_new = F.col("before").isNull()
    log = both.filter(is_new | (F.col("after")[seq] > F.col("before")[seq])).select(
        key, F.when(is_new, "inserted").otherwise("updated").alias("change"), F.col("before")[seq].alias("old_seq"),
        F.col("after")[seq].alias("new_seq"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed_columns(table)).alias("changed_columns"))
    log = written(log, f"{table.path}/log/{TB.current_number(spark, rows_at) + 1:012d}-{uuid.uuid4().hex[:8]}")
    if not buckets:
        return log

    columns = table.stored_schema.names
    kept = stored.join(newer.select(key), key, "left_anti").select(*columns)
    TB.commit_months(spark, rows_at, kept.unionByName(newer.select(*columns)), month, table.date, table.sort_by, sorted(months))
    index = parts(batch, index_at, table.index_schema, buckets)
    entries = newer.select(key, F.col(seq).alias("known_seq"), F.col(month).alias("known_month"), "bucket")
    TB.commit_months(spark, index_at, index.join(newer.select(key), key, "left_anti").unionByName(entries), "bucket", key, (),
                     sorted(buckets))
    return log
