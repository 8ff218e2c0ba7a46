"""Token counts of a byte-level BPE vocabulary, without making the token ids.

Each distinct piece of text is counted once per worker: its bytes form a linked
list, a heap holds the adjacent pairs by merge rank, and the lowest-ranked pair
is merged until none is left.  The count is the number of bytes minus the number
of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import BoundedCache, WorkerState

#: How byte-level BPE vocabularies split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A split here never cuts a piece: a space goes with the word after it.
BEFORE_WORD = regex.compile(r"(?= \S)", flags=regex.V1)
SPACE_RUN = regex.compile(r"\s ")
#: Stretches of text whose counts a worker remembers, and the longest worth remembering.
CACHED, CACHED_LENGTH = 1_000_000, 64


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes stand for themselves."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def stretches(text: str) -> list[str]:
    """A text cut before each word that follows a space; byte-level BPE never merges over such a cut."""
    if SPACE_RUN.search(text):
        return BEFORE_WORD.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


class Counter:
    """Counts tokens as the vocabulary in a tokenizer JSON file would make them."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        self.bytes = [vocab[s] for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces, self.known = BoundedCache(self.piece, CACHED // 2), BoundedCache(self.stretch, CACHED)

    def piece(self, piece: str) -> int:
        """Bytes minus merges of one piece."""
        ids = [self.bytes[b] for b in piece.encode()]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges, left = self.merges, n
        heap = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, merged, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else n
            if j >= n or ids[j] != b:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = merged, -1
            left -= 1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (m := merges.get((ids[x], ids[y]))):
                    heapq.heappush(heap, (m[0], x, m[1], ids[x], ids[y]))
        return left

    def stretch(self, text: str) -> int:
        return sum([self.pieces[p] if len(p) <= CACHED_LENGTH else self.piece(p) for p in PIECES.findall(text)])

    def count(self, text: str) -> int:
        """Tokens of a whole text; special strings in it count as one token each."""
        if self.special and (cuts := self.special.findall(text)):
            return len(cuts) + sum(map(self._plain, self.special.split(text)))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        known = self.known
        return sum([known[p] if len(p) <= CACHED_LENGTH else self.stretch(p) for p in stretches(text)])


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The token count of a text column (null counts as empty); ``vocabulary`` is the JSON text of the tokenizer file."""
    state = WorkerState(spark, Counter, vocabulary)

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = state.get()
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return F.pandas_udf(counts, "long")(text)


def count_document_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document; null texts count as empty, repeated rows stay."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
