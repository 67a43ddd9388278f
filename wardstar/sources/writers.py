"""Writing warehouse tables as Parquet folders and reading them back.

Facts are laid out for their indexed filters: partitioned by the month of their
leading date and sorted within files by that date and the next filter columns,
so Parquet min/max statistics let scans skip row groups. Range partitioning on
(month, date, ...) before the write keeps tasks balanced even when one month or
facility holds much of the data, and keeps each task's files to a few months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.functions import month_str


def with_month(df: DataFrame, date_col: str, month_col: str) -> DataFrame:
    return df.withColumn(month_col, month_str(date_col))


def write_clustered(df: DataFrame, path: str, date_col: str, sort_by: tuple[str, ...] = (),
                    month_col: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` into a new folder, partitioned by the month of ``date_col`` and sorted within files."""
    month_col = month_col or f"{date_col.removesuffix('_date').removesuffix('_dt')}_month"
    keys = [month_col, *[c for c in (date_col, *sort_by) if c != month_col]]
    out = with_month(df, date_col, month_col) if month_col not in df.columns else df
    (
        out.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .partitionBy(month_col)
        .parquet(path)
    )
    return path


def write_plain(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table back; with a schema, partition values are never re-typed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def schema_with_month(df: DataFrame, month_col: str) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name != month_col]
    return T.StructType(fields + [T.StructField(month_col, T.StringType(), True)])


def export(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a table for a BI tool to import into a new folder: Parquet, or CSV with a header row."""
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return path
