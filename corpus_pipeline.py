"""Build token files from raw documents: filter by quality, deduplicate, decontaminate, mix sources, tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
documents with the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm.datasets import read_dataset, read_training_labels
from fareloom.llm.decontamination import drop_contaminated
from fareloom.llm.minhash import MinHashConfig
from fareloom.llm.mixing import mix_sources
from fareloom.llm.near_duplicates import drop_near_duplicates
from fareloom.llm.quality import drop_low_quality, fit_quality_model
from fareloom.llm.queries import MIX_CONFIG, export_tokens
from fareloom.workspace import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents classified as low quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, MIX_CONFIG)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mixed corpus as token files and return each document's location and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
