"""Prepare a text corpus for training, from raw documents to packed sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``,
where ``docs`` has the columns of the documents table, and returns what it
kept with the same columns; the last returns packed pieces of token sequences.
``sf_dir`` holds the tables that stages look things up in.

Null and empty texts pass the quality stage if its bias does, count as copies of
each other, and pack as an end token alone. Rows without ``doc_id`` and repeated
rows are documents like any other. Further columns pass through unchanged up to
the last stage. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import leaks, packing, personal_data, quality, simhash
from tidelog.llm.common import checkpoint_folder, read_table
from tidelog.sources.topics import spread


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs = spread(docs)
    weights = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, weights)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return simhash.without_near_duplicates(spread(docs), shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(spread(docs), read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders and count characters anew."""
    masked = personal_data.mask(spread(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack_texts(spread(docs), os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written to the shared folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
