"""Predefined pipelines that run the corpus operators on a data directory with production settings.

Documents have no URL, so ``source`` is used as the host and ``lang`` as the path within that host.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skyledger.llm import warc
from skyledger.llm.frames import materialize
from skyledger.llm.language import identify_languages, train_profiles
from skyledger.llm.lines import remove_boilerplate
from skyledger.llm.mixing import (
    mix_sources,
    compute_schedule_length,
    compute_tempered_weights,
)
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality_classifier import classify_quality
from skyledger.llm.quality_rules import apply_quality_rules
from skyledger.llm.simhash import to_hex, find_near_duplicate_groups
from skyledger.llm.text_model import TextModel, train_text_model
from skyledger.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules
from skyledger.llm.vector_index import build_index
from skyledger.llm.vector_search import search
from skyledger.sources.filesystem import escape_glob
from skyledger.sources.scratch import new_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: documents, labels, pages or embeddings."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def train_quality_model(spark: SparkSession, data_dir: str) -> TextModel:
    """Train a text quality model on the labelled documents in ``data_dir``."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    return train_text_model(documents, labels)


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed chunk's token ids and move ``ids`` to the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule every document in a mix that downweights large sources."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    weights = compute_tempered_weights(documents)
    return mix_sources(documents, weights, slots=compute_schedule_length(weights))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk with its checksum."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return with_checksum(chunks).drop("ids")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and index the records found by the fault-tolerant reader."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    index = materialize(
        warc.build_record_index(warc.scan_archives(spark, archive_dir)), "records"
    )
    return warc.resolve_revisits(index)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that fail the base rules or are outliers for their language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its text and site, using a model trained on the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(spark, data_dir)
    return classify_quality(documents, model, host=col("source"), path=col("lang"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 25% holdout."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    documents = read_corpus_table(spark, data_dir, "documents")
    profiles = train_profiles(documents.filter(~held_out))
    return identify_languages(
        documents.select("doc_id", held_out, "text"), profiles
    ).drop("text")
