"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Training counts, per class, the documents that hold each character n-gram.  An
n-gram whose counts differ beyond chance becomes a feature with the value
``log((toxic + 1) / (toxic documents + 2)) - log((clean + 1) / (clean documents + 2))``,
and a logistic regression on those values gives the score.  The n-grams stay
inside words, so inflected and compounded insults share features with their stems.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import BoundedCache, Scratch

WORDS = re.compile(r"[^\W\d_]+")
SIZES = (3, 4, 5, 6)
#: Words whose features a worker remembers.
CACHED_WORDS = 300_000


def word_ngrams(word: str) -> tuple[str, ...]:
    """The distinct character n-grams of a word with its two borders."""
    w = f" {word} "
    return tuple({w[i : i + n] for n in SIZES for i in range(len(w) - n + 1)})


@dataclass
class ToxicityModel:
    """Weights by n-gram (already multiplied by the log-count ratio) and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null and empty texts get the score of no evidence."""
        weights, intercept = self.weights, self.intercept

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = BoundedCache(lambda w: tuple(g for g in word_ngrams(w) if g in weights), CACHED_WORDS)
            for texts in batches:
                yield pd.Series([_sigmoid(intercept + sum(weights[g] for g in _features(t, known))) for t in texts], dtype="float64")

        return F.pandas_udf(scores, "double")(text)


def _features(text: str | None, known: BoundedCache) -> set[str]:
    return set().union(*map(known.__getitem__, set(WORDS.findall((text or "").lower()))))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_evidence: float = 8.0) -> ToxicityModel:
    """Learn from the documents (doc_id, text) that labels (doc_id, toxic 0/1) covers.

    At most about ``max_rows`` labelled documents take part, chosen by a hash of
    their id, which also bounds the model.  Every n-gram becomes a feature whose
    likelihood-ratio statistic reaches ``min_evidence``.  A repeated label counts
    once, toxic if any copy says so; null ids and labels are left out.  Without
    documents of both classes every text gets the share of toxic labels.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")

    scratch = Scratch(docs.sparkSession, "toxicity")
    rows = scratch.keep(rows)
    n = {r.toxic: r["count"] for r in rows.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    if not toxic or not clean:
        return ToxicityModel({}, math.log((toxic + 0.5) / (clean + 0.5)))

    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    found = (
        rows.mapInArrow(_count_ngrams, "ngram string, toxic long, clean long")
        .groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("ngram", ratio.alias("ratio"), _evidence(F.col("toxic"), F.col("clean"), toxic, clean).alias("evidence"))
        .where(F.col("evidence") >= min_evidence).orderBy(F.desc("evidence"), "ngram").collect()
    )
    place = {r.ngram: i for i, r in enumerate(found)}
    ratios = [r.ratio for r in found]

    @F.udf(VectorUDT())
    def vector(text):
        held = {place[g] for w in set(WORDS.findall(text.lower())) for g in word_ngrams(w) if g in place}
        return Vectors.sparse(len(ratios), sorted((i, ratios[i]) for i in held))

    if not found:
        return ToxicityModel({}, math.log(toxic / clean))
    train = scratch.keep(rows.select(F.col("toxic").cast("double").alias("label"), vector("text").alias("features")))
    model = LogisticRegression(regParam=1e-4, maxIter=50, standardization=False).fit(train)
    weights = {r.ngram: float(c) * r.ratio for r, c in zip(found, model.coefficients.toArray(), strict=True) if c}
    scratch.drop(rows)
    scratch.drop(train)
    return ToxicityModel(weights, float(model.intercept))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per n-gram and class, summed over each task's rows before the shuffle."""
    known, counts = BoundedCache(word_ngrams, CACHED_WORDS // 15), (Counter(), Counter())
    schema = pa.schema([("ngram", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def out():
        keys = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_pydict({"ngram": keys, "toxic": [counts[1][k] for k in keys], "clean": [counts[0][k] for k in keys]}, schema=schema)

    for b in batches:
        for text, toxic in zip(b["text"].to_pylist(), b["toxic"].to_pylist(), strict=True):
            counts[toxic > 0].update(_features(text, known))
            if len(counts[0]) + len(counts[1]) > 250_000:
                yield out()
                counts[0].clear(), counts[1].clear()
    yield out()


def _evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """The likelihood-ratio statistic of an n-gram's presence against the class."""
    n = all_toxic + all_clean
    total = F.lit(0.0)
    for seen, of in ((toxic, all_toxic), (clean, all_clean)):
        for count, rows in ((seen, toxic + clean), (F.lit(of) - seen, F.lit(n) - toxic - clean)):
            total += F.when(count > 0, count * F.log(count * n / (rows * of))).otherwise(0.0)
    return 2 * total


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that may be learned from; a third of the ids, by checksum, is held out to measure accuracy."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` up) of every document, repeated rows included."""
    score = fit(docs, training_labels(labels)).score(F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
