"""From raw documents to token files, in five steps.

Each stage takes the documents that its predecessor kept.  Results are written as
Parquet between stages, so a failed run can go on from the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.leakage import benchmark_leaks
from tideline.llm.mixing import mixed_documents
from tideline.llm.neardup import near_duplicates
from tideline.llm.scratch import rows_with, stored
from tideline.llm.tokens import token_files
from tideline.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model learnt from the labels finds clean."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    extra = stored(near_duplicates(docs).where("not kept").select("doc_id"), "extra")
    return rows_with(docs, "doc_id", extra, kept=False)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    # Only the text decides, so documents without an id are judged as well.
    key = F.xxhash64(docs["text"])
    leaks = benchmark_leaks(docs.select(key.alias("doc_id"), "text"),
                            spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = stored(leaks.where("contaminated").select("doc_id").distinct(), "leaks")
    return rows_with(docs, key, leaks, kept=False)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the number of copies that brings sources to their target weights."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix; returns where each document stands in them."""
    return token_files(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
