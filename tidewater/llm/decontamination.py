"""Benchmark items that leaked into documents, found with BM25 over an index of the items.

The index is small and the corpus is the query stream: every passage of every
document is searched.  Posting lists are in blocks with their highest impact, and
block-max WAND skips the items that can't reach the threshold.  Impacts are shares
of an item's own score, so 1 means that a passage has all its words.  Retrieved
items are verified on their word shingles.  Question and answer must each be there
too, by their shingles or, as one changed word breaks several of these, by their words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WorkerState

WORDS = re.compile(r"\w+")
#: The answer is what follows the last line break, or else the last sentence.
LAST_PART = re.compile(r"(?s)^(.*(?:\n|[.?!]\s))(.+)$")
BLOCK = 16
K1, B = 1.2, 0.75


def shingles(words: list[str], k: int) -> set[tuple[str, ...]]:
    """Distinct k-word shingles; fewer words make one."""
    k = min(k, len(words))
    return set(zip(*(words[i:] for i in range(k)), strict=False)) if words else set()


class ItemIndex:
    """An inverted index of benchmark items (item_id, text)."""

    def __init__(self, data: tuple[list[tuple[int, str]], dict[str, float], float, float, int]):
        items, rarity, self.least, self.overlap, self.k = data
        self.ids = [i for i, _ in items]
        self.texts = texts = [WORDS.findall(t.lower()) for _, t in items]
        self.longest = max(map(len, texts), default=1)
        answers = [len(WORDS.findall(m[2])) if (m := LAST_PART.match(t.strip())) else 0 for _, t in items]
        # An item of fewer than k words is one shingle, so passages are cut to its length too.
        self.lengths = [min(self.k, len(t)) for t in texts]
        # Question and answer: the shingles that touch them, their first word and the one after their last.
        self.parts = [
            [(shingles(t[: len(t) - a + k - 1], k), 0, len(t) - a), (shingles(t[max(0, len(t) - a - k + 1) :], k), len(t) - a, len(t))] if a else []
            for t, a, k in zip(texts, answers, self.lengths, strict=True)
        ]
        self.whole = [shingles(t, self.k) for t in texts]
        mean = sum(map(len, texts)) / max(1, len(texts))
        lists = defaultdict(list)
        for n, text in enumerate(texts):
            scores = {w: rarity[w] * c * (K1 + 1) / (c + K1 * (1 - B + B * len(text) / mean)) for w, c in Counter(text).items()}
            for w, s in scores.items():
                lists[w].append((n, s / sum(scores.values())))
        self.items = {w: [n for n, _ in p] for w, p in lists.items()}
        self.impacts = {w: [s for _, s in p] for w, p in lists.items()}
        self.block_most = {w: [max(s[i : i + BLOCK]) for i in range(0, len(s), BLOCK)] for w, s in self.impacts.items()}
        self.most = {w: max(s) for w, s in self.impacts.items()}
        # Without any of its rarest words that make up more than 1 - least, an item can't reach the threshold.
        self.needed = set()
        for n, text in enumerate(texts):
            left = self.least
            for w in sorted(set(text), key=lambda w: (-rarity[w], w)):
                left += self.impacts[w][bisect_left(self.items[w], n)]
                self.needed.add(w)
                if left > 1 + 1e-9:
                    break

    def search(self, words: set[str]) -> list[tuple[int, float]]:
        """Items whose score against a set of indexed words reaches the threshold."""
        out, least = [], self.least
        cursors = [[self.items[w][0], 0, w] for w in words]
        while cursors:
            cursors.sort()
            bound = 0.0
            for pivot, (_, _, w) in enumerate(cursors):
                bound += self.most[w]
                if bound >= least:
                    break
            else:
                return out
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The blocks in which the item would lie say more than the whole lists.
            tight, after = 0.0, len(self.ids)
            for _, at, w in cursors[: pivot + 1]:
                own = self.items[w]
                block = bisect_left(own, item, at) // BLOCK
                if block < len(self.block_most[w]):
                    tight += self.block_most[w][block]
                    after = min(after, own[min(len(own), (block + 1) * BLOCK) - 1] + 1)
            if tight < least:
                target = max(item + 1, min(after, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else after))
            else:
                target = item + 1
                score = sum(self.impacts[w][i] for _, at, w in cursors[: pivot + 1] if (i := bisect_left(self.items[w], item, at)) < len(self.items[w]) and self.items[w][i] == item)
                if score >= least:
                    out.append((item, score))
            for c in cursors[: pivot + 1]:
                own = self.items[c[2]]
                c[1] = bisect_left(own, target, c[1])
                c[0] = own[c[1]] if c[1] < len(own) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return out

    def has_parts(self, item: int, window: list[str], held: set[tuple[str, ...]]) -> bool:
        """Whether a window with these shingles has both the question and the answer of an item.

        A part that lacks shingles counts by its words in the stretch where the item
        matches.  One of them may differ, but more than half of an answer must be
        there: the question alone, or with another answer of one word, is no leak.
        """
        lacking = [(a, b) for p, a, b in self.parts[item] if len(p & held) < self.overlap * len(p)]
        if not lacking:
            return True
        words = self.texts[item]
        match = SequenceMatcher(None, words, window, autojunk=False).find_longest_match()
        start = match.b - match.a
        stretch = window[max(0, start - self.k) : start + len(words) + self.k]
        found = [i for m in SequenceMatcher(None, words, stretch, autojunk=False).get_matching_blocks() for i in range(m.a, m.a + m.size)]
        for a, b in lacking:
            n = bisect_left(found, b) - bisect_left(found, a)
            if n < min(b - a - 1, self.overlap * (b - a)) or a > 0 and 2 * n <= b - a:
                return False
        return True

    def leaks(self, text: str | None) -> list[tuple[int, float, float]]:
        """item_id, score and shared part of the shingles of each item that the text holds."""
        words = WORDS.findall((text or "").lower())
        most, step, found = self.most, self.longest, {}
        needed = self.needed
        hits = {i // step for i, w in enumerate(words) if w in needed} if not needed.isdisjoint(words) else ()
        for n in sorted({max(0, n) for i in hits for n in (i - 1, i)}):
            at = n * step  # windows of two steps: any item lies whole in one
            window = words[at : at + 2 * step]
            known = most.keys() & window
            if sum([most[w] for w in known]) < self.least:
                continue
            cut = {}
            for item, score in self.search(known):
                k = self.lengths[item]
                held = cut[k] = cut.get(k) or shingles(window, k)
                share = len(self.whole[item] & held) / len(self.whole[item])
                if share >= self.overlap and (score, share) > found.get(item, (0, 0)) and self.has_parts(item, window, held):
                    found[item] = score, share
        return [(self.ids[i], *x) for i, x in sorted(found.items())]


def word_rarity(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """The inverse document frequency, over all documents, of each word of the items."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = Counter(), 0
        for b in batches:
            n += len(b)
            for text in b["text"]:
                seen.update(vocabulary.intersection(WORDS.findall((text or "").lower())))
        yield pd.DataFrame({"word": [None, *seen.keys()], "n": [n, *seen.values()]})

    counts = {r.word: r.n for r in docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(None, 0)
    return {w: math.log(1 + (total - (n := counts.get(w, 0)) + 0.5) / (n + 0.5)) for w in vocabulary}


def leaked_items(docs: DataFrame, items: DataFrame, least: float = 0.75, overlap: float = 0.8, shingle_words: int = 5, block_items: int = 20_000) -> list[Column]:
    """For each block of items, a column with the leaks in docs.text: array of (item_id, score, overlap).

    The items reach the workers in blocks of about ``block_items``; there is one
    column per block.  An item shorter than a shingle must stand word for word.
    Null and empty items are left out, null texts hold none.
    """
    spark = items.sparkSession
    items = items.where("item_id is not null and text rlike '\\\\w'").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    columns = []
    for n in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).orderBy("item_id", "text").collect()]
        rarity = word_rarity(docs, {w for _, t in block for w in WORDS.findall(t.lower())})
        columns.append(_leaks(WorkerState(spark, ItemIndex, (block, rarity, least, overlap, shingle_words)), F.col("text")))
    return columns


def _leaks(state: WorkerState, text: Column) -> Column:
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = state.get()
        for texts in batches:
            yield pd.Series([[{"item_id": i, "score": s, "overlap": o} for i, s, o in index.leaks(t)] for t in texts], dtype=object)

    return F.pandas_udf(find, "array<struct<item_id: long, score: double, overlap: double>>")(text)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score, overlap."""
    found = F.concat(*leaked_items(docs, items))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    for leaks in leaked_items(docs, items):
        docs = docs.where(F.size(leaks) == 0)
    return docs
