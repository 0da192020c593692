"""Jobs over the corpus tables below one folder: documents, labels, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.alignment import align_tokens, read_model
from tessera.llm.divergence import source_divergence
from tessera.llm.language_model import score_texts
from tessera.llm.mixing import mix_sources
from tessera.llm.near_text import near_duplicate_texts
from tessera.llm.near_vectors import near_duplicate_vectors
from tessera.llm.packing import pack_documents
from tessera.llm.page_samples import labelled_pages
from tessera.llm.page_text import main_texts, train_blocks
from tessera.llm.quality import score_quality, train_quality
from tessera.llm.repeated_lines import drop_repeated_lines
from tessera.llm.secret_scan import FORMS, find_secrets, listed, sample_strings, train_ratios
from tessera.llm.token_counts import section_token_counts
from tessera.llm.tokens import read_definition
from tessera.llm.vector_search import top_matches

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(n: int):
    """Which of ``n`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality. A third of the labels, those of fold 1, is held out."""
    docs = _read(spark, root, "documents")
    model = train_quality(docs, _read(spark, root, "labels").filter(_fold(3) != 1))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every line of every document."""
    return section_token_counts(_read(spark, root, "documents"), read_definition(TOKENIZER))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 80 % of their four-word shingles."""
    return near_duplicate_texts(_read(spark, root, "documents"), width=4, percent=80)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings that links of cosine 0.95 or more connect."""
    return near_duplicate_vectors(_read(spark, root, "embeddings"), cosine=0.95)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources by weight into one and a half times the corpus, with two repetitions at most."""
    return mix_sources(_read(spark, root, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model learned from nine tenths of them, all but fold 0."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scores = score_texts(_read(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(_read(spark, root, "documents"), read_definition(TOKENIZER), capacity=4096, end_id=1)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all, in whole 64ths."""
    return top_matches(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find the secrets of every document: counts and a digest of those of known forms, and all spans."""
    found = find_secrets(_read(spark, root, "documents"), train_ratios(sample_strings(spark)))
    known = F.filter("found", lambda s: s["rank"] < len(FORMS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name, *_ in FORMS]
    return found.select("row.doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_texts(_read(spark, root, "pages"), train_blocks(labelled_pages()))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of each language by their words, and list the ten words that set each apart most."""
    return source_divergence(_read(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Align two tokenizers on every document; of the groups only a digest is kept."""
    found = align_tokens(_read(spark, root, "documents"), read_definition(BYTE_TOKENIZER), read_model(PIECE_TOKENIZER),
                         groups=lambda text: F.when(text == "", "").otherwise(F.sha2(text, 256)))
    names = {"n_first": "n_a", "n_second": "n_b", "groups": "groups_sha256"}
    return found.withColumnsRenamed(names)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that three or more documents share from all but the last of these, with a digest of what stays."""
    left = drop_repeated_lines(_read(spark, root, "documents"), min_chars=20, min_documents=3)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
