"""Prepare a document table for language-model training, stage by stage.

``run`` applies the stages in order: rule out poor documents, keep one of each
exact copy, keep one of each group of near copies, mask personal data, and pack
the rest into training sequences. Every stage's result is written as Parquet
under the folder that ``spark.checkpoint.dir`` names and read again by the next,
so a stage that fails can be repeated from its predecessor's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.exact_copies import drop_copies
from arbora.llm.frames import documents, shared_folder, tokenizer_file
from arbora.llm.near_copies import drop_near_copies
from arbora.llm.packing import pack_texts
from arbora.llm.personal_data import mask_personal_data
from arbora.llm.quality_rules import keep_sound


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_sound(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Five-word shingles, similarity of 0.8 or more."""
    return drop_near_copies(docs, words=5, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the documents that are left: the token ids of each
    piece with their places."""
    folder = shared_folder(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
