"""Near-duplicate documents by MinHash: banding, signature check, exact confirmation, components.

Equal shingle sets are one node from the start, so copies cost nothing later.
Each set gets 240 universal hash minima in 40 bands of 6: two sets with a
similarity of 0.8 miss every band with probability 5e-6.  Candidates are joined
to one centre per bucket first, confirmed on their full sets, and grouped; then
only pairs that still lie in different groups are compared.  So a large group of
near copies costs a few comparisons per document and no link is left out.

Before any text moves, candidates are judged by a parity sketch: each shingle
flips one bit, so two sketches never differ in more bits than the sets do in
shingles, and a pair that differs in too many can't be a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch
from tidewater.llm.components import components

BANDS, ROWS = 40, 6
#: Four bits of each minimum make a sketch.  At similarity 0.8 two sketches differ in 45 of 240 places on average, and in more than 72 about 3 times in 10^6 pairs.
MOST_APART, SKETCH_WORDS = 72, BANDS * ROWS // 16
#: 64-bit words of the parity sketch.  It tells most for sets of up to a few thousand shingles; the sketch of minima serves longer ones.
PARITY_WORDS = 16
#: Bits of the table that says which keys may be wanted.  It bounds the broadcast to BITS / 64 rows.
BITS = 2**25
#: Centres that each document is confirmed against before the groups are formed.
CENTRES = 3
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_numbers = np.random.default_rng(20_240_229)
FACTORS = _numbers.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _numbers.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
BAND_FACTORS = _numbers.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, k: int) -> np.ndarray:
    """The distinct k-word shingles of a text as sorted 64-bit hashes.

    Words are runs without ASCII white space, A-Z in lower case.  Fewer than k
    words make one shingle; no words make none.
    """
    words = text.translate(LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    k = min(k, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(len(FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(found), 2048):  # keeps the table of hashes small for very long texts
        np.minimum(least, (found[None, at : at + 2048] * FACTORS[:, None] + SHIFTS[:, None]).min(axis=1), out=least)
    return least


def parity(found: np.ndarray) -> np.ndarray:
    """One bit for each remainder of the hashes: whether an odd number of shingles has it."""
    odd = np.bincount((found % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _signatures(k: int):
    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", longs), ("sketch", longs), ("parity", longs)])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                found = shingles(text.as_py(), k)
                if not len(found):
                    rows.append((doc, 0, None, None, None, None))
                    continue
                least = minima(found)
                bands = (least.reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                places = ((least >> np.uint64(32)) & np.uint64(15)).reshape(SKETCH_WORDS, 16) << np.arange(0, 64, 4, dtype=np.uint64)
                sketch = places.sum(axis=1, dtype=np.uint64)
                rows.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), bands.view(np.int64).tolist(), sketch.view(np.int64).tolist(), parity(found).tolist()))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return sign


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar enough, by their sizes and sketches."""
    sizes = [F.col(f"size_{x}") for x in (a, b)]
    close = (100 + percent) * _odd(a, b) <= (100 - percent) * (sizes[0] + sizes[1])
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & close & (_apart(a, b) <= MOST_APART)


def _odd(a: str, b: str) -> Column:
    """Bits in which two parity sketches differ: at most the number of shingles that only one set has."""
    return sum((F.bit_count(F.col(f"parity_{a}")[i].bitwiseXOR(F.col(f"parity_{b}")[i])) for i in range(PARITY_WORDS)), F.lit(0))


def _apart(a: str, b: str) -> Column:
    """Places in which two sketches differ."""
    total = F.lit(0)
    for i in range(SKETCH_WORDS):
        x = F.col(f"sketch_{a}")[i].bitwiseXOR(F.col(f"sketch_{b}")[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key may be among the wanted ones (a table of one column), found without a shuffle.

    Every wanted key is found.  Others pass too, the more the fuller the table of
    bits is, so a join must follow.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_place") % 64).cast("int"))
    bits = wanted.select(place(wanted.columns[0]).alias("_place")).groupBy(F.floor(F.col("_place") / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.withColumn("_place", place(key)).withColumn("_word", F.floor(F.col("_place") / 64)).join(F.broadcast(bits), "_word")
    return found.where(F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1).select(*rows.columns)


def _confirm(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last = (None, None)
        for left, right in batches:
            out = []
            for a, b in zip(left, right, strict=True):
                if last[0] != b:
                    last = b, shingles(b, k)
                x, y = shingles(a, k), last[1]
                common = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pd.Series(out, dtype=bool)

    texts = _wanted(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id", pairs.select("a").union(pairs.select("b")))
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(F.pandas_udf(similar, "boolean")("text_a", "text_b")).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (it is its group's smallest id) of every document.

    Two documents are linked when their sets of word shingles share at least
    ``percent`` of their union; groups are the connected components.  Null and
    empty texts are linked with nothing.  A row with a null id joins the group of
    its text and is never kept; rows that repeat an id are judged each by its text.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kinds = "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>, parity array<long>"
    signed = scratch.keep(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_signatures(shingle_words), kinds))
    sets = scratch.keep(signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc"), F.any_value("n_shingles").alias("size"), *(F.any_value(c).alias(c) for c in ("bands", "sketch", "parity"))
    ))
    sketch = lambda c: sets.select(F.col("doc").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"), F.col("parity").alias(f"parity_{c}"))

    placed = sets.select("doc", F.posexplode("bands").alias("band", "key")).select(F.xxhash64("band", "key").alias("bucket"), "doc")
    shared = scratch.keep(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("doc", F.xxhash64("doc", "bucket")).alias("centre")).where("n > 1").drop("n"))
    members = scratch.keep(_wanted(placed, "bucket", shared.select("bucket")).join(shared, "bucket"))

    stars = members.where("doc <> centre").select(F.col("doc").alias("a"), F.col("centre").alias("b")).distinct()
    stars = stars.join(sketch("a"), "a").join(sketch("b"), "b").where(_alike("a", "b", percent)).select("a", "b", _apart("a", "b").alias("apart"))
    nearest = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
    stars = scratch.keep(stars.withColumn("nearest", nearest).where(F.col("nearest") <= CENTRES).select("a", "b"))
    first = scratch.keep(_confirm(stars, docs, shingle_words, percent))
    groups = scratch.keep(components(first, scratch))

    # What is left: pairs that share a bucket but no group.  The largest group of a bucket is not compared with itself.
    grouped = members.join(groups, members["doc"] == groups["node"], "left").select("bucket", "doc", F.coalesce("component", "doc").alias("grp"))
    largest = grouped.groupBy("bucket", "grp").count().groupBy("bucket").agg(F.max_by("grp", "count").alias("main"), F.count(F.lit(1)).alias("groups"))
    open_ = scratch.keep(grouped.join(largest.where("groups > 1").drop("groups"), "bucket").join(sketch("doc"), "doc"))
    few = open_.where("grp <> main").select("bucket", F.col("doc").alias("a"), F.col("grp").alias("grp_a"), F.col("size_doc").alias("size_a"), F.col("sketch_doc").alias("sketch_a"), F.col("parity_doc").alias("parity_a"))
    once = (F.col("grp") == F.col("main")) | (F.col("a") < F.col("doc"))
    pairs = few.join(open_, "bucket").where((F.col("grp_a") != F.col("grp")) & once & _alike("a", "doc", percent))
    pairs = scratch.keep(pairs.select("a", F.col("doc").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    later = scratch.keep(_confirm(pairs, docs, shingle_words, percent))
    groups = scratch.keep(components(first.union(later), scratch))

    found = sets.select("set_id", "doc").join(groups, sets["doc"] == groups["node"], "left").select("set_id", F.coalesce("component", "doc").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that repeat an id count as one document; those without an id stay unless
    they repeat a text.
    """
    gone = near_duplicates(docs, **settings).where("not kept and doc_id is not null").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti")
    left = left.select("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_key"), F.struct(*docs.columns).alias("row"))
    return left.dropDuplicates(["doc_id", "text_key"]).select("row.*")
