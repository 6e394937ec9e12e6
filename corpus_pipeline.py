"""The corpus pipeline: from raw documents to token files, stage by stage.

Each stage takes what its predecessor kept and is written as Parquet before the next one reads it,
so that a stage can be run again by itself. All stages but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cobalake.llm.common import documents, stored
from cobalake.llm.decontaminate import drop_contaminated
from cobalake.llm.mixing import mix_documents
from cobalake.llm.near_dedup import drop_near_duplicates
from cobalake.llm.quality import keep_good_documents
from cobalake.llm.token_files import TOKENIZER_FILE, token_digests
from cobalake.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base rules or look unlike the good labelled ones."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; returns each document's place, length and checksum in them."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token files", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns what the last one returns."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
