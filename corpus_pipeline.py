"""From raw documents to training pieces, in five stages.

Every stage takes the documents that the one before it kept, as a written
table, and returns the columns of ``documents``; the last one adds the pieces.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.benchmark_overlap import find_overlaps
from rivulet.llm.hashing import IdFilter
from rivulet.llm.near_duplicates import group_near_duplicates
from rivulet.llm.personal_data import find_personal_data, redacted
from rivulet.llm.quality_ranking import GOOD_SCORE, learn_quality, score_quality
from rivulet.llm.subword_sampling import encode_documents
from rivulet.session import scratch_path, ship_package


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality model rejects."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return score_quality(docs, model, to="_quality").where(F.col("_quality") >= GOOD_SCORE).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each near-duplicate group: the one with the
    smallest id, or any if none has an id.  Rows are told apart by id and text,
    so different texts under one id, or without one, are different documents.
    Null and empty texts are near duplicates of nothing.  Only rows that may have
    to go are moved between tasks."""
    ship_package(spark)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_key", key)
    groups = group_near_duplicates(keyed, doc_id="_key")
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    others = groups.where("doc_id != component_id").select(F.xxhash64("doc_id").alias("id"))
    repeated = keyed.groupBy(F.xxhash64("_key").alias("id")).count().where("count > 1").select("id")
    doubtful = spark.sparkContext.broadcast(IdFilter(others.unionByName(repeated)))

    @F.pandas_udf("boolean")
    def may_go(ids: pd.Series) -> pd.Series:
        return pd.Series(doubtful.value.may_have(ids.to_numpy().view(np.uint64)))

    flagged = keyed.withColumn("_may_go", may_go(F.xxhash64("_key")))
    checked = flagged.where("_may_go").join(firsts, "_key", "left_semi").dropDuplicates(["_key"])
    return flagged.where("NOT _may_go").unionByName(checked).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that repeat ten words of a benchmark item."""
    found = find_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("overlap_hits") == 0).select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, such as <EMAIL>."""
    found = find_personal_data(docs).where(F.size("spans") > 0).distinct()
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_spans")))
    changed = docs.join(found, same, "left").withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the documents' subword pieces."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", keep_uncontaminated),
    ("personal data", redact),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the session's
    shared folder and read again, so a stage never runs twice."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
