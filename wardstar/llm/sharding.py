"""Sharding by virtual slots: records hash to thousands of fixed slots, and a small stored
map says which shard holds each slot.

Balancing and growing edit the map only. A record's slot never changes, so a new version of
the map moves whole slots, and only as many as the balance asks for. Everything here is
DataFrame expressions; the map has one row per slot, however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.session import fresh_dir
from wardstar.sources.tables import table_exists

SLOTS = 8192  # virtual slots; a shard of N/24 records is then made of about 340 slots


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; a null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def slot_of(key: Column, fallback: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key. Records without a key are spread by ``fallback`` instead."""
    return F.pmod(F.coalesce(F.when(key.isNotNull(), F.xxhash64(key)), F.xxhash64(fallback)), F.lit(slots)).cast("int")


def assign_slots(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None,
                 tolerance: float = 0.02) -> DataFrame:
    """A slot-to-shard map (virtual_slot, shard) that balances bytes.

    ``slot_bytes`` has (virtual_slot, bytes). Slots are placed from the largest to the
    smallest. A slot stays in its shard of the ``current`` map while that shard stays within
    ``tolerance`` above the even share; any other slot goes to the shard that is emptiest so far.
    Without a current map this is the greedy largest-first balance. Works for an empty table.
    """
    known = slot_bytes.withColumn("was", F.lit(None).cast("int")) if current is None else slot_bytes.join(
        current.select("virtual_slot", F.col("shard").alias("was")), "virtual_slot", "left")
    listed = known.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "was")), asc=False).alias("all"))
    room = F.aggregate("all", F.lit(0.0), lambda t, s: t + s["bytes"]) / shards * (1 + tolerance)
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("load"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"),
    )

    def place(state: Column, slot: Column) -> Column:
        load = state["load"]
        stays = (slot["was"] < shards) & (F.get(load, slot["was"]) + slot["bytes"] <= F.col("room"))
        emptiest = (F.array_position(load, F.array_min(load)) - 1).cast("int")
        shard = F.when(stays, slot["was"]).otherwise(emptiest)
        return F.struct(
            F.transform(load, lambda b, i: F.when(i == shard, b + slot["bytes"]).otherwise(b)).alias("load"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                       shard.alias("shard")))).alias("placed"),
        )

    placed = listed.withColumn("room", room).select(F.aggregate("all", start, place)["placed"].alias("placed"))
    return placed.select(F.inline("placed"))


def newest_map(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """The number and the content of the newest map under ``folder``; 0 and none if it holds no map."""
    if not table_exists(spark, folder):
        return 0, None
    maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    version = maps.agg(F.max("version")).first()[0] or 0
    return version, maps.filter(F.col("version") == version).drop("version") if version else None


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map under ``folder`` and return it as stored. Versions are never overwritten."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def shard_records(records: DataFrame, shards: int, key: str, text: str, slots: int = SLOTS,
                  maps: str | None = None) -> DataFrame:
    """Give every record its shard and its place in the shard, with shards near equal in bytes.

    Returns (key, size, text_crc32, virtual_slot, shard, position). A record counts as its
    text's UTF-8 bytes plus 8. Positions run from 0 without gaps in each shard, in the order of
    virtual slot and key. Records without a key or text keep a shard and a place; equal keys
    share a slot. One record is never split, so a record above the even share makes its shard larger.

    ``maps`` is the folder of the stored maps. A run edits the newest map there, so that few records move, and
    stores the result beside it as the next version. Without it, the run starts a map of its own.

    The text is read once: what the later steps need is written as a few numbers per record.
    """
    spark = records.sparkSession
    folder = fresh_dir(spark, "shards")
    body = F.col(text)
    numbers = records.select(
        F.col(key).alias("key"), (text_bytes(body) + 8).alias("size"),
        F.crc32(F.coalesce(body, F.lit("")).cast("binary")).alias("text_crc32"),
        slot_of(F.col(key), body, slots).alias("virtual_slot"))
    numbers.write.parquet(f"{folder}/records")
    numbers = spark.read.schema(numbers.schema).parquet(f"{folder}/records")

    totals = numbers.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    maps = maps or f"{folder}/map"
    version, current = newest_map(spark, maps)
    slot_map = store_map(assign_slots(totals.drop("rows"), shards, current), maps, version + 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slot_map.join(totals, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("key", "size", "text_crc32")
    return (
        numbers.withColumn("nth", F.row_number().over(within) - 1).join(first, "virtual_slot")
        .select(F.col("key").alias(key), "size", "text_crc32", "virtual_slot", "shard",
                (F.col("first") + F.col("nth")).alias("position"))
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shard_records(docs, 24, "doc_id", "text").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
