"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import jaccard_join, language, main_text, mixing, naming, packing, passages, personal_data, projections
from hirelake.llm import token_files, toxicity, whitening


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as byte-level tokens, packed into sequences of 1,024."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mix = mixing.mix_sources(_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as Huffman-coded token files and read back."""
    stored = token_files.write_token_files(_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(*stored).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return naming.exact_duplicates(_table(spark, base_dir, "documents"))


def _held_out() -> Column:
    """One document in four takes no part in learning, so that predictions can be judged on it."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    model = language.fit_filter(language.sample_examples(docs.where(~_held_out())))
    return language.identify_languages(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, judged by its nearest labelled examples."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(~_held_out())
    scored = toxicity.score_toxicity(docs, labels)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted, "evidence")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(_table(spark, base_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between documents that share at least 80% of their five-word n-grams."""
    return jaccard_join.jaccard_links(_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.98."""
    return projections.embedding_links(_table(spark, base_dir, "embeddings"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of all embeddings along their 32 leading components, with unit variance."""
    return whitening.whiten_embeddings(_table(spark, base_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the common kinds."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))
    common = ["email", "ip", "card", "phone"]
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in common]
    digest = F.sha2(personal_data.span_list(F.col("spans"), common).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.span_list(F.col("spans")).alias("spans"))
