"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written to the cluster's
shared folder and read back as the next stage's documents, so a lost executor repeats part of one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.contamination import without_benchmark
from tidewater.llm.mixing import mix
from tidewater.llm.near_duplicates import one_per_group
from tidewater.llm.sharding import assign_shards
from tidewater.llm.tables import stored
from tidewater.llm.toxicity import without_toxic
from tidewater.sources.lake import read_table

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return one_per_group(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights."""
    return mix(docs, weights=[5, 2, 1], max_repeat=3.0)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row gets its shard and its place there."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
