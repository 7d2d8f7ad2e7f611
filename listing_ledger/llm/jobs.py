"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and reads the full ``documents`` or ``embeddings`` table, plus ``labels`` if it
trains a model. Texts and ids are reported as digests; call the operators directly to get the data. Tokenizer files
are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from listing_ledger.llm import near_documents, near_vectors
from listing_ledger.llm.byte_pairs import BytePairTokenizer
from listing_ledger.llm.cross_entropy import cross_entropy_difference
from listing_ledger.llm.line_runs import remove_repeated_lines
from listing_ledger.llm.packing import pack_documents
from listing_ledger.llm.quality import train_quality_model
from listing_ledger.llm.repeated_bytes import remove_repeated_bytes
from listing_ledger.llm.repeated_units import remove_repeated_units
from listing_ledger.llm.sentence_pieces import SentencePieceTokenizer
from listing_ledger.llm.sketches import Sketcher
from listing_ledger.llm.top_k import to_sparse_vectors, top_k_search
from listing_ledger.operators.frames import ensure_parallelism
from listing_ledger.sources.crawl import table_path

# Favor recall: dropping a high-quality document costs more than keeping a low-quality one.
MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines, returning each cleaned text and its removed line numbers."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        col("n_lines").cast("bigint"),
        size("removed_lines").cast("bigint").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), " ").alias(
            "removed_lines"
        ),
        "text",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = SentencePieceTokenizer(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return tokenizer.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and 50-word passages, returning each cleaned text and its removed spans."""
    deduplicated = remove_repeated_units(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", *_removal_totals(), "removed", "text")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each chunk."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's same-label matches at cosine similarity >= 0.98 and flag one per cluster to keep."""
    return near_vectors.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 and flag one per cluster to keep."""
    return near_documents.near_duplicate_documents(
        read_corpus_table(spark, data_dir, "documents"), Sketcher(0.85)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes, returning removal totals and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        *_removal_totals(),
        sha2("kept_bytes", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by inner product, quantizing to steps of 1/256."""
    vectors = to_sparse_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k_search(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, exclude_own=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = build_quality_score(documents, read_corpus_table(spark, data_dir, "labels"))
    scored = ensure_parallelism(documents.select("doc_id", "text")).select(
        "doc_id", _is_held_out(), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality, non-toxic subset and the full corpus."""
    target_labels = read_corpus_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), target=target_labels
    )


def build_quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Train a quality model on labelled documents outside the holdout set and return its score for ``text``."""
    return train_quality_model(documents, labels.filter(~_is_held_out())).score("text")


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per chunk, with its token ``ids`` and their CRC32 as uint32 values."""
    tokenizer = BytePairTokenizer(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    id_type = tokenizer.id_type

    def compute_checksums(chunks: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_py(), id_type).astype("<u4") for ids in chunks
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    checksum = arrow_udf(compute_checksums, "bigint")("ids").alias("ids_crc32")
    chunks = pack_documents(documents, tokenizer, end_id=0, window=1024)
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


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _removal_totals() -> list[Column]:
    total = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return [total.alias("n_removed"), size("removed").cast("bigint").alias("n_spans")]


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
