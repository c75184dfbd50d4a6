"""Turn raw documents into packed training sequences.

Low-quality texts go first, then exact copies and near copies; what is left is
mixed to the target weights of its sources and packed. Each stage reads what
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.llm.common import documents, saved
from churnlab.llm.exact_dedup import drop_exact_duplicates
from churnlab.llm.jaccard_join import keep_one_of_similar
from churnlab.llm.mixing import draw_mix
from churnlab.llm.packing import pack_documents
from churnlab.llm.quality import keep_good_quality
from churnlab.llm.training_text import held_out
from churnlab.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_quality(docs, read_table(spark, sf_dir, "labels"), held_out(4, 2))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams are at least 80% alike."""
    return keep_one_of_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return draw_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's words in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("similarity join", dissimilar_texts),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
