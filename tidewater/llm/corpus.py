"""Jobs over a folder of crawl tables (documents, pages, embeddings, benchmark, labels).

Each job takes the session and the folder, runs over the whole table and returns
its result.  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import alignment, decontamination, licences, mixing, near_duplicates, neighbours, page_text, token_counts, token_files, toxicity, web_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by their pairs of words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived, normalised and read back as a WARC record."""
    return web_archives.archive_pages(table(spark, folder, "pages"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the corpus."""
    return token_files.tokenize_to_files(table(spark, folder, "documents"), vocabulary_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that stand in documents."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    return token_counts.count_document_tokens(table(spark, folder, "documents"), vocabulary_path())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document."""
    return alignment.align_documents(table(spark, folder, "documents"), vocabulary_path(), vocabulary_path("piece_bpe_32k.model"))
