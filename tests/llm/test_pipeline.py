"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from fareloom.llm.datasets import read_dataset
from fareloom.workspace import stored
from tests.llm.corpora import (
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    write_tables,
)
from tests.samples import values

GOOD, JUNK = range(120), range(200, 260)
COPY, NEAR_COPY, CONTAMINATED, LONG, EMPTY, NO_TEXT = range(300, 306)


@pytest.fixture
def corpus(tmp_path):
    rng = random.Random(14)
    benchmark_item = generate_words(rng, 40)
    texts = {
        doc_id: generate_words(rng, int(100 * 300 ** rng.random())) for doc_id in GOOD
    } | {1: generate_words(rng, 300)}
    texts |= {
        doc_id: [f"{word.upper()}$$$" for word in generate_words(rng, 50)]
        for doc_id in JUNK
    }
    texts |= {
        COPY: texts[0],
        NEAR_COPY: replace_random_words(rng, texts[1], 2),
        CONTAMINATED: generate_words(rng, 200) + benchmark_item,
    }
    texts |= {
        LONG: generate_words(rng, 40_000),
        EMPTY: [],
        None: generate_words(rng, 200),
    }
    rows = [
        (doc_id, " ".join(words), rng.choice(["a", "a", "b", None]))
        for doc_id, words in texts.items()
    ]
    labels = [(doc_id, int(doc_id in GOOD), 0) for doc_id in [*GOOD[10:], *JUNK[10:]]]
    rows += [rows[5], (NO_TEXT, None, None)]
    return write_tables(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, " ".join(benchmark_item))],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = with_conflicting_columns(read_dataset(spark, corpus, "documents"))
    input_columns = docs.columns
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stored(stage(spark, docs, corpus), name)
        id_counts_by_stage.append(Counter(values(docs, "doc_id")))

    filtered, deduplicated, decontaminated, mixed, output = id_counts_by_stage
    assert filtered == Counter([*GOOD, 5, COPY, NEAR_COPY, CONTAMINATED, LONG, None])
    assert filtered - deduplicated == Counter(
        [5, COPY, NEAR_COPY]
    ) and deduplicated - decontaminated == Counter([CONTAMINATED])
    assert (
        mixed.keys() < decontaminated.keys()
        and 1 < max(mixed.values()) <= 3
        and output == mixed
    )
    starts, lengths = zip(*sorted(values(docs, "start", "n_tokens")))
    assert starts[1:] == tuple(accumulate(lengths))[:-1]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert result.collect() == [] and result.columns[:4] == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
