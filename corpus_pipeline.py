"""A text corpus from raw documents to token files, in five written stages.

Each stage takes the documents that the one before it kept, and all but the last
return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemtide.llm.decontamination import without_benchmark
from chemtide.llm.mixing import mixed_documents
from chemtide.llm.ngram_join import one_of_each
from chemtide.llm.store import saved
from chemtide.llm.token_files import encode_documents
from chemtide.llm.toxicity import without_toxic
from chemtide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    return mixed_documents(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, and where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mixture", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
