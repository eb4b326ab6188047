"""Jobs that run each text operator on a source directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each stored as `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from tallyhouse.llm.blocks import configure_arrow_batch_size, to_utf8_bytes
from tallyhouse.llm.boilerplate import with_boilerplate_removed
from tallyhouse.llm.context_mixing import (
    fit_context_mixer,
    compute_mixer_scores,
    text_digest,
)
from tallyhouse.llm.decontamination import with_contamination
from tallyhouse.llm.html_text import with_visible_text
from tallyhouse.llm.language import fit_language_classifier, with_language
from tallyhouse.llm.packing import assign_sequences
from tallyhouse.llm.quality import fit_quality, with_quality
from tallyhouse.llm.sharding import stored_size_bytes, assign_shards
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.text_rules import with_text_rules
from tallyhouse.llm.tokenizing import token_pieces
from tallyhouse.llm.toxicity import fit_toxicity, with_toxicity
from tallyhouse.llm.training_shards import build_sharded_sequences
from tallyhouse.llm.unigrams import count_tokens, unigram_scores
from tallyhouse.operators.joins import null_safe_join

N_SHARDS = 16
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(
    spark: SparkSession, source_dir: str, table: str, *columns: str
) -> DataFrame:
    """Set the Arrow batch size for long texts and read a source table, optionally only `columns`."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet").select(*columns or "*")


def is_held_out(n_buckets: int) -> Column:
    """Flag about 1 in `n_buckets` documents by a hash of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_buckets).eqNullSafe(1)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models trained on an 80% split."""
    documents = read_table(spark, source_dir, "documents", "doc_id", "text")
    documents = documents.withColumn("held_out", is_held_out(5))
    train_df = documents.filter(~col("held_out"))
    vocabulary = count_tokens(train_df)
    model = fit_context_mixer(train_df, n_bytes=vocabulary.n_bytes)
    # Join the two sets of scores after dropping the text column to avoid shuffling it.
    unigram_df = unigram_scores(
        documents.withColumn("document", text_digest()), vocabulary
    )
    return null_safe_join(
        unigram_df, compute_mixer_scores(documents, model), ["document"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's expected toxicity grade, on the same scale as the labels."""
    documents = read_table(spark, source_dir, "documents", "doc_id", "text")
    model = fit_toxicity(
        documents, read_table(spark, source_dir, "labels", "doc_id", "toxic")
    )
    scored_df = with_toxicity(documents, model)
    return scored_df.select("doc_id", "severity", "toxic", "grade_probabilities")


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that are too short, repetitive, or mostly boilerplate from their source."""
    documents = read_table(spark, source_dir, "documents", "doc_id", "text", "source")
    return with_boilerplate_removed(with_text_rules(documents)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & ~col("depleted")).alias("kept"),
        "n_removed_lines",
        "n_kept_chars",
    )


def balanced_shards(
    spark: SparkSession, source_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Partition the documents, ordered by id, into shards of roughly equal size in bytes."""
    sizes_df = read_table(spark, source_dir, "documents").select(
        "doc_id",
        stored_size_bytes().alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(sizes_df, n_shards, ["doc_id", "text_crc32"]).select(
        *sizes_df.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into as few training sequences as possible."""
    return build_sequence_layout(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    )


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, replacing its token ids with a checksum."""
    pieces = tokenize_documents(documents, tokenizer_dir)
    checksums_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return assign_sequences(checksums_df, SEQUENCE_TOKENS)


def build_training_sequences(
    documents: DataFrame, n_shards: int = N_SHARDS, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed training sequences, each with its shard and slot within that shard."""
    return build_sharded_sequences(
        tokenize_documents(documents, tokenizer_dir), SEQUENCE_TOKENS, n_shards
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents with `token_pieces`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_pieces(documents, tokenizer_path, SEQUENCE_TOKENS, END_ID)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on a two-thirds split."""
    documents = read_table(spark, source_dir, "documents", "doc_id", "text", "lang")
    documents = documents.withColumn("held_out", is_held_out(3))
    model = fit_language_classifier(documents.filter(~col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the title and all visible text of each web page, preserving its layout."""
    pages = read_table(spark, source_dir, "pages", "page_id", "url", "html")
    return with_visible_text(pages).drop("html")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    documents = read_table(spark, source_dir, "documents", "doc_id", "text")
    labels = read_table(spark, source_dir, "labels", "doc_id", "quality")
    scored_df = with_quality(
        documents, fit_quality(documents, labels.filter(~is_held_out(3)))
    )
    return scored_df.select(
        "doc_id", is_held_out(3).alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    documents = read_table(spark, source_dir, "documents", "doc_id", "text")
    benchmark = read_table(spark, source_dir, "benchmark", "item_id", "text")
    return with_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
