"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage reads what the one before it has written, and every stage can be run and looked
at by itself. A run that is given a folder goes on with the first stage not finished there.

Missing and empty texts, like all that are too short, end at the first stage. Repeated rows
are near duplicates, of which one stays. An empty table gives an empty result, and further
columns of the documents pass through every stage but the last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerolytics.llm import lines, mixing, near_duplicates, packing, quality
from aerolytics.llm.queries import WEIGHTS, source_levels
from aerolytics.session import job_dir, resumable


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    return lines.without_near_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions wanted; one that is used twice has two rows."""
    return mixing.mixed(docs, source_levels(), WEIGHTS, max_epochs=2).select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in sequences of 2048 tokens."""
    return packing.packed(docs, with_ids=True).withColumnRenamed("id", "doc_id")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents), ("line deduplication", fresh_lines), ("near duplicates", distinct_documents),
    ("source mixing", mixed_documents), ("sequence packing", sequences)]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply every stage to the documents of ``data_dir`` and return the last one's result.

    ``folder`` keeps the stages' results; use a new one whenever the documents change. By
    default each run has a folder of its own in the shared working folder.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = folder or job_dir(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path, complete = resumable(spark, f"{folder}/{i}")
        if not complete:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
