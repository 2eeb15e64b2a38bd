"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is written as Parquet to shared storage and read back by the next stage, so losing an
executor recomputes at most one stage.

The first three stages only filter rows and return the ``documents`` columns; extra columns are
dropped. Null languages and sources form their own groups. Null text is treated as empty, so the
quality stage removes it. Duplicate rows get the same result from each filter and are deduplicated
by the near-duplicate stage. Texts are evaluated in full regardless of length and are only split
during packing. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.llm.quality import drop_low_quality
from hazeline.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    sequence_layout,
    toxicity_model,
)
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.llm.toxicity import drop_toxic
from hazeline.sources.tables import Tables
from hazeline.workspace import make_unique_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents predicted toxic."""
    model = toxicity_model(docs, Tables(spark, tables_dir)["labels"])
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sequence layout."""
    docs = Tables(spark, tables_dir)["documents"]
    staging_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
