"""From raw documents to packed training sequences, one stage after another.

Each stage gets what the last one kept, as rows of `documents`, and its result
is written before the next begins, so a lost executor costs one stage's work at
most.  Fully repeated rows, null texts and empty tables pass through every
stage as its operator describes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import jaccard_join, language, mixing, naming, packing
from hirelake.llm.store import save, take_rows


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: null, empty or without a letter."""
    model = language.fit_filter(language.sample_examples(docs))
    if not model.languages:  # nothing to learn from, so nothing to reject by
        return docs
    judged = language.identify_languages(docs, model)
    return judged.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those whose texts differ in white space only."""
    found = naming.exact_duplicates(docs)
    return take_rows(docs, found.withColumn("times", F.col("kept").cast("int")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% common five-word n-grams."""
    found = jaccard_join.jaccard_links(docs)
    return take_rows(docs, found.withColumn("times", F.col("kept").cast("int")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its weight."""
    return take_rows(docs, mixing.mix_sources(docs).withColumnRenamed("copies", "times"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
