"""Reading raw extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstar.functions import trimmed_int
from wardstar.model import RAW_SCHEMAS


def extract_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its explicit schema (never inferred).

    Parquet columns are projected and filters pushed into the scan by Catalyst;
    CSV and JSON extracts keep unparseable lines in ``_corrupt_record``.
    """
    schema = RAW_SCHEMAS[table]
    path = extract_path(root, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType(), True)])
    reader = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
    reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported extract format: {fmt}")


class Extracts:
    """Lazy access to the raw extracts under one root folder, each read once per job."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.root, table, self.fmt)
        return self._cache[table]

    def replaced(self, tables: dict[str, DataFrame]) -> Extracts:
        """The same extracts with other rows for some tables."""
        other = Extracts(self.spark, self.root, self.fmt)
        other._cache = self._cache | tables
        return other


def flag_malformed_acuity(ed_visit: DataFrame) -> DataFrame:
    """Keep every emergency visit row, with the raw acuity, its integer value and a malformed flag."""
    return ed_visit.select(
        "ed_encounter_id",
        "arrival_dt",
        F.col("esi_acuity").alias("esi_acuity_raw"),
        trimmed_int("esi_acuity").alias("esi_acuity"),
    ).withColumn("malformed", F.col("esi_acuity_raw").isNotNull() & F.col("esi_acuity").isNull())
