"""From raw documents to training tokens, in stages that each write their result.

Every stage takes what the one before kept: documents in a known language, of good quality, one of each
group of near duplicates, mixed to set shares of languages, and encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstar.llm import bpe, language, minhash_dedup, mixing, quality
from wardstar.session import fresh_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return minhash_dedup.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.remix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.tokenize(docs, bpe.read_ranks())


STAGES = [
    ("language", keep_languages),
    ("quality", keep_quality),
    ("near duplicates", drop_copies),
    ("mix", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``. Each result is written to the shared folder."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/stage-{number}")
    return docs
