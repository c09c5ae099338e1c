"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve their input columns, including extra ones, and every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from skyledger.llm.frames import materialize
from skyledger.llm.lines import without_boilerplate
from skyledger.llm.mixing import (
    select_mixed_documents,
    compute_schedule_length,
    compute_tempered_weights,
)
from skyledger.llm.packing import pack_documents
from skyledger.llm.plans import train_quality_model, read_corpus_table, with_checksum
from skyledger.llm.quality_classifier import filter_by_quality
from skyledger.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The model is trained on the labels in the data directory. ``source`` is used as the host and
    ``lang`` as the path, with null treated as a regular value. Duplicate rows are either all kept
    or all dropped.
    """
    model = train_quality_model(spark, sf_dir)
    return filter_by_quality(docs, model, host=col("source"), path=col("lang"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, unless that would empty the document.

    A text copied to many sources consists entirely of such lines. It is left unchanged so that the
    next stage keeps one copy. ``n_chars`` is recomputed. Null texts, empty texts and duplicate rows
    pass through.
    """
    cleaned = without_boilerplate(docs, spare_emptied=True)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Exact duplicates count as near duplicates, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, downsampling the large ones.

    A null source is treated as its own source. Each input row appears at most once, regardless of
    its id and text.
    """
    weights = compute_tempered_weights(docs)
    return select_mixed_documents(docs, weights, slots=compute_schedule_length(weights))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and pack them into 1,024-token sequences.

    Full sequences follow the mix order, while shared sequences draw chunks at random from the whole
    mix. A null or empty text becomes a single end-of-document token, and duplicate rows are packed
    separately.
    """
    return with_checksum(pack_documents(docs, capacity=1024))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
