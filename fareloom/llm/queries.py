"""Predefined queries that run each operator with standard settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from fareloom.llm.datasets import (
    has_held_out_label,
    in_fold,
    read_dataset,
    read_training_labels,
)
from fareloom.llm.decontamination import find_contamination
from fareloom.llm.language_model import fit_language_model, score_texts
from fareloom.llm.minhash import MinHashConfig
from fareloom.llm.mixing import MixConfig, plan_mix
from fareloom.llm.near_duplicates import find_near_duplicate_groups
from fareloom.llm.passages import remove_repeated_passages
from fareloom.llm.quality import fit_quality_model, score_quality
from fareloom.llm.search import quantize, find_top_k_matches
from fareloom.llm.token_counts import count_tokens
from fareloom.llm.token_files import read_token_files, write_token_files
from fareloom.llm.tokenizing import TokenizerFile
from fareloom.llm.toxicity import fit_classifier_chain, score_categories
from fareloom.sources.datasets import ensure_min_parallelism
from fareloom.workspace import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TOKEN_CACHE_SETTING = "spark.fareloom.tokenCache"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOKEN_FOLDER_SETTING = "spark.fareloom.tokenFolder"
MIX_CONFIG = MixConfig(weights=(1, 2, 3), share=1.0, most_repeats=3)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length.

    Counts are cached in the directory set by `spark.fareloom.tokenCache`. If unset, each run starts with an empty cache.
    """
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_scratch_path(
        spark, "token-cache"
    )
    counts = count_tokens(
        read_dataset(spark, data_dir, "documents"),
        TokenizerFile.read(COUNTING_TOKENIZER),
        cache_dir,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents to token files and return a per-document summary of the written data."""
    return export_tokens(read_dataset(spark, data_dir, "documents"))


def export_tokens(docs: DataFrame) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    Files are written to the new directory set by `spark.fareloom.tokenFolder`, or to a shared scratch path if unset.
    """
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_scratch_path(
        spark, "token-files"
    )
    write_token_files(
        docs, TokenizerFile.read(TRAINING_TOKENIZER), output_dir, END_OF_DOCUMENT
    )
    written = read_token_files(spark, output_dir, packed=True)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Held-out labels are excluded from training."""
    docs = _read_documents(spark, data_dir)
    scores = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        has_held_out_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% word bigram similarity, and select one to keep per group."""
    return find_near_duplicate_groups(
        read_dataset(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=2, percent=80),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return remove_repeated_passages(read_dataset(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. The classifier chain first predicts spam, using low quality as a proxy."""
    docs = _read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir).withColumn(
        "spam", 1 - col("quality")
    )
    scores = score_categories(
        docs, fit_classifier_chain(docs, labels, ["spam", "toxic"])
    )
    return scores.select(
        "doc_id",
        (col("toxic") >= 0.5).alias("toxic"),
        col("toxic").alias("toxic_score"),
        col("spam").alias("spam_score"),
        has_held_out_label().alias("held_out"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a language model, both fit with 10% held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, folds=10)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with cyclic source weights 1, 2, 3, 1, ..."""
    plan = plan_mix(read_dataset(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
    )


def embedding_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by inner product, after quantizing to steps of 1/1024."""
    vectors = quantize(read_dataset(spark, data_dir, "embeddings"), scale=1024)
    return find_top_k_matches(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_dataset(spark, data_dir, "documents"))
