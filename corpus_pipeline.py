"""The corpus pipeline: from crawled documents to token files.

STAGES run in order.  Each takes the session, what its predecessor kept and the
folder of the other tables; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from tidewater.llm.common import Scratch
from tidewater.llm.corpus import table, vocabulary_path

#: Documents with this toxicity or more are rejected.
TOXIC = 0.7
#: Stretches of text that a token worker remembers; few, as executors still hold memory of the stages before.
CACHED = 400_000


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity.fit(docs, toxicity.training_labels(table(spark, folder, "labels")))
    return docs.where(model.score(F.col("text")) < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_files.tokenize_to_files(docs, vocabulary_path(), cached=CACHED)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read back."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
