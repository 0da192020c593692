"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has left and returns those it
leaves; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.jobs import TOKENIZER
from tessera.llm.mixing import mixed_documents
from tessera.llm.near_text import without_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_good, train_quality
from tessera.llm.secret_scan import sample_strings, train_ratios, without_secrets
from tessera.llm.tokens import read_definition
from tessera.llm.workspace import Workspace


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop what it rejects."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return without_secrets(docs, train_ratios(sample_strings(spark)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; each row holds the ids of a piece and its place."""
    return pack_documents(docs, read_definition(TOKENIZER), with_ids=True)


STAGES = [
    ("quality", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each stage's rows are written and read again."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
