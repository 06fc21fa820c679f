"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two\r\n\r\nWORDS  ",
    "ÄÖ äö İ ß Σίσυφος ΟΔΟΣ 🎈 e\u0301 \u0301x",
    "no\u00a0break\u00a0  and\u2028wide \u3000spaces \u0085 .",
    "it's <|endoftext|> a\x00b <|startoftext|>, <|ENDOFTEXT|> 12,5!",
    "x" * 300,
]

# Column names used internally by the operators.
_INTERNAL_COLUMN_NAMES = "row found score size copies draw rate target source_size kept component_id node key count col".split()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random nonsense words with a skewed frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return ["".join("aeiostnrlé"[int(digit)] for digit in str(rank)) for rank in ranks]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced by new ones."""
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**9)}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, texts: list[str | list[str] | None], n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents from texts or word lists, with IDs starting at 0."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(name) for name in [*_INTERNAL_COLUMN_NAMES, "a.b"]}
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def write_tables(data_dir: Path, **tables: list) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def corpus_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.execute(sql).fetchall()
