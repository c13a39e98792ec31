"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the input
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.decontamination import drop_contaminated
from fareway.llm.mixing import training_order
from fareway.llm.packing import pack_documents, read_tokenizer
from fareway.llm.quality import keep_good_documents, train_quality_model
from fareway.llm.simhash import drop_near_duplicates
from fareway.session import new_work_dir
from fareway.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    return keep_good_documents(docs, train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's share asks for."""
    return training_order(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of equal length, numbered in training order.

    Spark reads the largest files first, so the order in which ``docs`` was written is restored from the
    files' numbers and the rows' places in them.
    """
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")  # has five digits or more
    ordered = docs.orderBy(number, "_metadata.file_name", "_metadata.row_index")
    return pack_documents(ordered, read_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written under the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
