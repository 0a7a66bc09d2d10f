"""From raw documents to packed training sequences.

Each stage reads the documents that the one before kept, and its result is
written as Parquet before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontaminate, line_rules, packing, simhash, span_dedup
from ridelake.plans.storage import remove_created
from ridelake.session import materialize, read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Lengths that go with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that are not prose, and without documents that fail the quality rules."""
    return _measured(line_rules.keep_good(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages that an earlier document has, and without documents that had nothing else."""
    return _measured(span_dedup.without_repeats(docs))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    row = F.xxhash64("doc_id", "text")  # Ids can be null or occur with several texts.
    keyed = docs.select(row.alias("row"), "text")
    found = decontaminate.find_benchmark_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col="row")
    leaked = found.select(F.col("row").alias("leaked_row")).distinct()
    return docs.join(leaked, row == F.col("leaked_row"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    created: list[str] = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"), created)
        remove_created(spark, created[:-1])  # What the stage has read.
        del created[:-1]
    return docs
