"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all that the one
before it kept.  What it returns is written as Parquet and read again, so a
lost executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm import mixing, packing, passages, quality, simhash
from carryover.workspace import shared_root

#: Documents that a source gives to the mixture at a time.
BLOCK_ROWS = 64
#: The column that takes a document's place in the mixture to the packing.
POSITION = "mixture_position"


def _chosen(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among those decided on; a NULL one counts as a value."""
    ids = decided.select(F.col("doc_id").alias("_chosen_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen_id"]), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _chosen(docs, judged.where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words_per_shingle=3, distance=2)
    return _chosen(docs, groups.where("doc_id <=> component_id"))


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take long passages out of every document but the first that holds them."""
    cleaned = passages.remove_repeats(docs)
    changed = F.col("n_removed") > 0
    new = {
        "text": F.when(changed, F.col("text")).otherwise(F.col("row.text")),
        "n_chars": F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")),
    }
    return cleaned.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of the mixture, and give each its position there."""
    mixed = mixing.mix(docs, block_rows=BLOCK_ROWS).orderBy("slot", "place")
    position = (F.col("slot") * BLOCK_ROWS + F.col("place")).alias(POSITION)
    return mixed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != POSITION), position)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into sequences and batches of similar length, filled in the order of the mixture."""
    return packing.pack(docs, order=F.col(POSITION))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("mixing sources", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, from files in the cluster's shared folder."""
    place = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
