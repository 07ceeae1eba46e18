"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, all columns included; the last returns where each document lies in the
packed sequences. Stages are stored and read back, so each starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bailwatch.llm.exact_dedup import drop_duplicates
from bailwatch.llm.language_id import keep_identified
from bailwatch.llm.mixing import mix_documents
from bailwatch.llm.ngram_join import keep_first_of_each
from bailwatch.llm.packing import pack_documents
from bailwatch.session import discard, store


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; texts without any letter go."""
    return keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. What a stage kept is removed
    once the next one is stored."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        done = store(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
        discard(docs)
        docs = done
    return docs
