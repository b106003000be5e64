"""Ready-made corpus jobs of the form ``job(spark, folder)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    fingerprints,
    language_id,
    licences,
    mixing,
    packing,
    page_text,
    passages,
    quality,
    simhash,
    subword_pieces,
    token_counts,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that earlier documents hold, and what was removed."""
    return passages.remove_repeats(table(spark, folder, "documents")).select(
        "row.doc_id", "component_id", "n_removed", "removed", "text"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, over three-word shingles at two bits or fewer."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, distance=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary, limit=512)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(table(spark, folder, "pages"))


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as training sequences in batches of similar length."""
    return packing.pack(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    # The schedule needs no text, so none is shuffled.
    return mixing.mix(table(spark, folder, "documents").select("doc_id", "source")).select(
        "row.doc_id", "source", "block", "slot", "place", "all_sources"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is kept out of learning."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return language_id.identify(table(spark, folder, "documents"), held_out=fold == 2)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices found in every document."""
    return licences.scan(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, held against an edited copy and the next document."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare encoders by."""
    vocabulary = subword_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = subword_pieces.encode(table(spark, folder, "documents"), vocabulary)
    return subword_pieces.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
