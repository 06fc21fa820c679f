"""Cached token counting. Each distinct text is encoded only once, within a run and across runs.

The cache has one Parquet directory per tokenizer digest, with a (content_digest, n_tokens) row for each text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, make_valid_utf8, octet_length, sha2, unhex

from fareloom.llm.documents import select_id_and_text
from fareloom.llm.tasks import map_chunks
from fareloom.llm.tokenizing import ENCODING_CHUNK_BYTES, TokenizerFile
from fareloom.operators.hot_keys import salted_join
from fareloom.sources.filesystem import Folder
from fareloom.workspace import stored

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_root: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `cached` (whether the count was already cached) for each row.

    Cache misses are deduplicated, encoded and appended to the cache. If there are few misses, only those texts are
    shuffled. If there are none, no text is shuffled.

    Normalization is limited to changes that do not affect tokenization: null becomes empty text with zero tokens, and
    invalid UTF-8 bytes become U+FFFD. Long texts are not truncated. Every row gets a result, including rows with null
    or duplicate ids. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    cache_dir = f"{cache_root}/tokenizer={tokenizer.digest}"
    Folder(spark, cache_dir).create()
    texts = (
        select_id_and_text(docs)
        .withColumns(
            {
                "n_bytes": octet_length("text").cast("bigint"),
                "text": make_valid_utf8("text"),
            }
        )
        .withColumn("content_digest", unhex(sha2("text", 256)))
    )
    digests = stored(texts.drop("text"), "content-digests")
    cache_lookup = stored(
        digests.groupBy("content_digest")
        .count()
        .join(_read_cache(spark, cache_dir), "content_digest", "left"),
        "contents",
    )

    cache_misses = cache_lookup.filter(col("n_tokens").isNull()).select(
        "content_digest"
    )
    if not cache_misses.isEmpty():
        distinct_texts = texts.groupBy("content_digest").agg(
            first("text").alias("text")
        )
        uncached_texts = distinct_texts.join(
            stored(cache_misses, "cache-misses"), "content_digest", "left_semi"
        )
        _compute_token_counts(uncached_texts, tokenizer).write.mode("append").parquet(
            cache_dir
        )

    cache_status = cache_lookup.select(
        "content_digest", "count", col("n_tokens").isNotNull().alias("cached")
    )
    token_counts = stored(
        cache_status.join(_read_cache(spark, cache_dir), "content_digest"),
        "token-counts",
    )
    docs_with_counts = salted_join(
        digests, token_counts, "content_digest", size="count", spread_by="doc_id"
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read the cache and deduplicate by digest, since concurrent runs may have appended the same entry."""
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(path)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.encoder_per_worker(texts.sparkSession)
    return map_chunks(
        texts,
        lambda chunk: {
            "content_digest": chunk["content_digest"],
            "n_tokens": get_encoder().count(chunk["text"]),
        },
        _CACHE_SCHEMA,
        ENCODING_CHUNK_BYTES,
    )
