"""Compare token counts and token files with the output of the tokenizer libraries on unsplit texts."""

import json
import random
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fareloom.llm import queries, token_files, tokenizing
from fareloom.llm.token_counts import count_tokens
from fareloom.llm.token_files import Shard, read_token_files, write_token_files
from fareloom.llm.tokenizing import Encoder, TokenizerFile
from fareloom.session import overridden
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.samples import make_df, values

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "one"),
    (None, "no id"),
    (-(2**63), "long, text. " * 30_000),
]


def reference_token_ids(file, texts):
    if file.library == "sentencepiece":
        return SentencePieceProcessor(model_proto=file.content).encode(
            [text or "" for text in texts]
        )
    tokenizer = Tokenizer.from_buffer(file.content)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def altered(file, **settings):
    return replace(
        file, content=json.dumps(json.loads(file.content) | settings).encode()
    )


def assert_matches_reference_tokenizer(file):
    rng, encoder = random.Random(1), Encoder(file)
    fragments = [
        *"   \n\n\r\t.,!?;:'sStaé1<|\u00a0\u0085\u0301\u2003\u3000\x1cя…",
        "'ll",
        "<|endoftext|>",
        "word",
        "\n\n",
    ]
    for _ in range(4):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
        ]
        (ids, counts), expected = encoder.encode(pa.array(texts)), reference_token_ids(
            file, texts
        )
        assert [
            tokens.tolist() for tokens in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_encoder_matches_reference_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 200_000)
    assert_matches_reference_tokenizer(TokenizerFile.read(name))


@pytest.mark.parametrize(
    "settings",
    [
        {"normalizer": {"type": "Prepend", "prepend": "x"}},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
                "use_regex": True,
            }
        },
        {"pre_tokenizer": None},
    ],
)
def test_encoder_matches_reference_for_context_dependent_tokenizers(settings):
    assert_matches_reference_tokenizer(altered(TokenizerFile.read(BYTES), **settings))


def test_encoder_ignores_truncation_setting():
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    assert Encoder(altered(TokenizerFile.read(BYTES), truncation=truncation)).count(
        pa.array(["1-2-3"])
    ) == [5]


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_count_tokens_handles_edge_case_rows(spark, tmp_path, name):
    file = TokenizerFile.read(name)
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))
    encoded = reference_token_ids(file, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, len((text or "").encode()), len(ids), False)
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, encoded)
    ]
    assert_same_rows(count_tokens(docs, file, str(tmp_path)).collect(), expected)


def test_cache_stores_one_entry_per_text_and_tokenizer(spark, tmp_path):
    def get_cache_hits_and_size(name, *texts):
        counts_df = count_tokens(
            documents(spark, list(texts)), TokenizerFile.read(name), str(tmp_path)
        )
        return [
            hit for _, hit in values(counts_df, "doc_id", "cached")
        ], spark.read.parquet(str(tmp_path)).count()

    assert get_cache_hits_and_size(BYTES, "a b", "a b", None) == ([False] * 3, 2)
    assert get_cache_hits_and_size(BYTES, "", "a  b", "a b") == ([True, False, True], 3)
    assert get_cache_hits_and_size(BYTES, "a  b") == ([True], 3)
    assert get_cache_hits_and_size(WORDS, "a b") == ([False], 4)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tmp_path):
    file = TokenizerFile.read(BYTES)
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    assert count_tokens(docs, file, str(tmp_path)).first()[1:3] == (
        2,
        len(reference_token_ids(file, ["a�"])[0]),
    )


@pytest.mark.parametrize(("end_id", "token_type"), [(1, "<u2"), (2**32 - 1, "<u4")])
def test_token_files_round_trip_edge_case_rows_in_order(
    spark, tmp_path, many_partitions, end_id, token_type
):
    file = TokenizerFile.read(WORDS)
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).repartition(3)
    )
    shards = sorted(write_token_files(docs, file, str(tmp_path), end_id).collect())
    # Simulate an orphaned file left by a lost executor.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(bytes(6))

    doc_ids, texts = zip(
        *sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    )
    encoded = [[*ids, end_id] for ids in reference_token_ids(file, texts)]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            encoded,
        )
    )
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected
    mmap_shards = [
        Shard.open(str(tmp_path), shard.name, token_type) for shard in shards
    ]
    assert len(mmap_shards) > 1 and isinstance(mmap_shards[0].tokens, np.memmap)
    assert [
        shard[i].tolist() for shard in mmap_shards for i in range(len(shard))
    ] == encoded


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, many_partitions):
    docs = spark.range(0, 400, 1, 4).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    assert (
        max(
            values(
                write_token_files(docs, TokenizerFile.read(WORDS), str(tmp_path), 1),
                "n_documents",
            )
        )
        <= 200
    )


def test_writer_rolls_over_full_shards_and_rejects_overwrite(spark, tmp_path):
    file = TokenizerFile.read(WORDS)
    output_dir = str(tmp_path / "é corpus")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        shards = write_token_files(
            documents(spark, ["a"] * 45), file, output_dir, 1, shard_tokens=8
        )
    assert values(shards, "n_tokens") == [2] + [8] * 11
    assert sorted(values(read_token_files(spark, output_dir), "doc_id", "start")) == [
        (n, 2 * n) for n in range(45)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), file, output_dir, 1)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), TokenizerFile.read(BYTES), str(tmp_path)
        ).collect()
        == []
    )
    assert queries.export_tokens(documents(spark, [])).collect() == []


def test_token_queries_match_reference(spark, shop_data):
    doc_ids, texts = zip(
        *sorted(read_table_rows(shop_data, "documents", "doc_id", "text"))
    )
    counts = map(len, reference_token_ids(TokenizerFile.read(BYTES), texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert_same_rows(
        queries.document_token_counts(spark, shop_data).collect(), expected
    )

    encoded = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(TokenizerFile.read(WORDS), texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert_same_rows(
        [row[:4] for row in queries.document_token_files(spark, shop_data).collect()],
        list(expected),
    )


def test_writer_batches_do_not_exceed_chunk_size(spark, tmp_path, monkeypatch):
    original_text_chunks = token_files.text_chunks
    max_bytes = tokenizing.ENCODING_CHUNK_BYTES

    def iter_chunks_with_size_check(batches, size):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(f"A batch has {batch.nbytes} bytes")
            yield from original_text_chunks([batch], size)

    monkeypatch.setattr(token_files, "text_chunks", iter_chunks_with_size_check)
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    with overridden(spark, {"spark.sql.shuffle.partitions": 1}):
        shards = write_token_files(
            docs, TokenizerFile.read(WORDS), str(tmp_path), end_id=1
        )
    assert values(shards, "n_documents", "n_tokens") == [(2000, 2000 * 1001)]
