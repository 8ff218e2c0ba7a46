"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A text is tokenized by a byte-level BPE vocabulary (A, ``tokenizers``) and by a
SentencePiece model with byte fallback (B).  The tokens of each side give the text's
bytes back, so the lengths of their bytes tell where each one ends, also inside a
multibyte character.  Positions where tokens of both sides end cut the text into
groups; tokens whose bytes overlap are linked.

Texts are cut before each word first, as neither vocabulary merges over that place,
and each worker remembers the words it met.  The new words of many texts are aligned
together, as one run of bytes.  Links are counted over the whole corpus
in blocks of documents: a block's links stay in a file in the shared folder, and only
its distinct pairs of ids are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch, WorkerState, as_uri, read_file, write_file
from tidewater.llm.token_counts import byte_symbols

#: Between two words; trailing white space stays with the last word.
BEFORE_WORD = regex.compile(r"(?<=\S)(?= +\S)", flags=regex.V1)
SPACE_RUN = regex.compile(r"\s | $")
#: Words whose alignment a worker remembers, and the longest worth remembering.
CACHED, CACHED_LENGTH = 400_000, 48
#: Characters of text whose new words are aligned together; a longer text goes alone.
TOGETHER = 500_000
#: Words encoded as one text, which spares most of the cost of a call.
IN_A_ROW = 50
#: Stands for a null document id in a block.
NO_ID = -(2**63)


@dataclass(frozen=True)
class Group:
    """A stretch of bytes, ``start`` to ``end``, that both tokenizers cut at its ends."""

    start: int
    end: int
    a: list[int]
    b: list[int]


@dataclass(slots=True, eq=False)
class Word:
    """The alignment of one word in the form that is summed over a text."""

    n_a: int
    links: bytes
    groups: bytes


class Side:
    """One tokenizer's tokens over a run of texts, and the byte of the run where each token ends."""

    def __init__(self, ids: Iterable[list[int]], sizes: np.ndarray):
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64)
        self.ends = np.cumsum(sizes[self.ids])

    def before(self, ends: np.ndarray) -> np.ndarray:
        """How many tokens end at or before each of these bytes."""
        return np.searchsorted(self.ends, ends, "right")


class Aligner:
    """Aligns texts; ``data`` is the JSON text of the byte-level vocabulary and the bytes of the SentencePiece model."""

    def __init__(self, data: tuple[str, bytes]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        vocabulary, model = data
        self.a, self.b = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # special strings in a text are plain text
        symbol = {c: i for i, c in enumerate(byte_symbols())}
        entries = json.loads(vocabulary)["model"]["vocab"]
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            if set(entry) <= symbol.keys():
                self.a_bytes[i] = bytes(symbol[c] for c in entry)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        #: Each id in decimal, one byte a digit, padded with zero bytes.
        self.digits = np.arange(max(len(self.a_bytes), len(self.b_bytes))).astype("S")
        self.cuts_words = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, Word | None] = {}

    def _encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Ids on both sides of texts that begin with a space, or None where a side does not give the text's bytes back."""
        a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], out_type=int, num_threads=1)
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        return [(x, y) if b"".join(map(a_bytes, x)) == t.encode() == b"".join(map(b_bytes, y)) else None for t, x, y in zip(texts, a, b, strict=True)]

    def _sides(self, ids: list[tuple[list[int], list[int]]]) -> tuple[Side, Side]:
        a, b = zip(*ids, strict=True)
        return Side(a, self.a_sizes), Side(b, self.b_sizes)

    def _forms(self, a: Side, b: Side, cuts: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2,b3;``, and where each group's form ends."""
        a_before, b_before = a.before(cuts), b.before(cuts)
        # a group's A tokens stand behind the B tokens of earlier groups, its B tokens behind its A tokens
        a_at = np.arange(len(a.ids)) + np.append(0, b_before)[np.searchsorted(cuts, a.ends)]
        b_at = np.arange(len(b.ids)) + a_before[np.searchsorted(cuts, b.ends)]
        ids, marks = np.empty(len(a_at) + len(b_at), np.int64), np.full(len(a_at) + len(b_at), ord(","), np.uint8)
        ids[a_at], ids[b_at] = a.ids, b.ids
        marks[a_at[a_before - 1]], marks[b_at[b_before - 1]] = ord("|"), ord(";")
        written = np.column_stack([self.digits[ids].view(np.uint8).reshape(len(ids), -1), marks])
        ends = np.cumsum(np.count_nonzero(written, axis=1))
        return written[written != 0].tobytes(), ends[b_at[b_before - 1]]

    def _words(self, words: list[str]) -> dict[str, Word | None]:
        """Words in a row are encoded as one text, which both tokenizers cut between them again."""
        plain = [w for w in words if self.cuts_words and not w[1].isspace() and not w[-1].isspace()]
        rows = [plain[i : i + IN_A_ROW] for i in range(0, len(plain), IN_A_ROW)]
        single = [[w] for w in set(words).difference(plain)]
        found = self._encode(["".join(row) for row in rows])
        single += [[w] for row, ids in zip(rows, found, strict=True) if ids is None for w in row]
        whole = [(row, ids) for row, ids in zip(rows + single, found + self._encode([w for w, in single]), strict=True) if ids]
        made = dict.fromkeys(words)
        if not whole:
            return made
        rows, ids = zip(*whole, strict=True)
        a, b = self._sides(ids)
        # between two neighbouring ends lies a stretch that one token of each side covers: a link
        ends = np.union1d(a.ends, b.ends)
        links = (a.ids[np.searchsorted(a.ends, ends)] << 32 | b.ids[np.searchsorted(b.ends, ends)]).astype("<i8").tobytes()
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        forms, form_ends = self._forms(a, b, cuts)
        aligned = list(chain.from_iterable(rows))
        borders = np.cumsum([len(w.encode()) for w in aligned])
        n_groups = np.searchsorted(cuts, borders, "right")
        a_at, link, form = 0, 0, 0
        for word, a_end, link_end, form_end in zip(
                aligned, a.before(borders).tolist(), (np.searchsorted(ends, borders, "right") * 8).tolist(), form_ends[n_groups - 1].tolist(), strict=True):
            made[word] = Word(a_end - a_at, links[link:link_end], forms[form : form_end - 1])
            a_at, link, form = a_end, link_end, form_end
        return made

    def words(self, text: str) -> list[str]:
        """The text with a space in front, cut where neither tokenizer merges."""
        if not self.cuts_words:
            return [" " + text]
        if SPACE_RUN.search(text) or text[:1].isspace():
            return BEFORE_WORD.split(" " + text)
        return [" " + w for w in text.split(" ")]

    def groups(self, text: str) -> list[Group]:
        """The groups of a text, with byte positions in the text with a space in front; none if a side loses bytes."""
        ids = self._encode([" " + text])[0] if text else None
        if not ids:
            return []
        a, b = self._sides([ids])
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        inside = [[x.tolist() for x in np.split(side.ids, side.before(cuts))] for side in (a, b)]
        return [Group(start, end, x, y) for start, end, x, y in zip([0, *cuts.tolist()], cuts.tolist(), *inside)]

    def align(self, texts: list[str | None]) -> list[list[Word]]:
        """The aligned words of each text; none for a null or empty text, or if a side loses bytes."""
        known, cut = self.known, [self.words(t) if t else [] for t in texts]
        made = self._words(list(set().union(*cut).difference(known)))
        known.update(made)
        found = [list(map(known.__getitem__, words)) for words in cut]
        if len(known) > CACHED:
            known.clear()
        else:
            for w in made:
                if len(w) > CACHED_LENGTH:
                    del known[w]
        return [[] if None in words else words for words in found]


def _together(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of about TOGETHER characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= TOGETHER:
            yield run
            run, size = [], 0
    if run:
        yield run


def _block(rows: list[tuple], links: list[bytes]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A block's documents with their links as positions among its distinct pairs, those pairs, and the documents that hold each."""
    codes = np.frombuffer(b"".join(links), "<i8")
    at, pairs = pd.factorize(codes, sort=True)
    ends = np.cumsum([0] + [len(x) // 8 for x in links])
    documents = np.zeros(len(pairs), np.int64)
    for start, end in zip(ends, ends[1:]):
        documents[at[start:end]] += 1  # once for a pair that the document holds several times
    columns = dict(zip(["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"], map(list, zip(*rows, strict=True)), strict=True))
    columns["links"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at, pa.int32()))
    return pa.table(columns), pairs, documents


def write_blocks(docs: DataFrame, bpe_path: str, pieces_path: str, folder: str, block_links: int = 4_000_000) -> DataFrame:
    """Align every text and write blocks of about ``block_links`` links; returns block, pair and documents.

    There is one row per block and distinct pair (A's id times 2^32 plus B's id), and
    one with pair -1 per block.  A task that runs again replaces its own files with the same ones.
    """
    with open(bpe_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        state = WorkerState(docs.sparkSession, Aligner, (a.read(), b.read()))
    base = as_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, part, piece = state.get(), TaskContext.get().partitionId(), 0
        rows, links, size = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal piece, size
            uri = f"{base}/links-{part:06d}-{piece:06d}.arrow"
            table, pairs, documents = _block(rows, links)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            write_file(uri, memoryview(sink.getvalue()))
            piece, size = piece + 1, 0
            rows.clear(), links.clear()
            return pd.DataFrame({"block": uri, "pair": np.append(pairs, -1), "documents": np.append(documents, 0)})

        for batch in batches:
            aligned = chain.from_iterable(map(aligner.align, _together(batch["text"])))
            for doc, words in zip(batch["doc_id"], aligned, strict=True):
                groups, n_a = b";".join([w.groups for w in words]), sum([w.n_a for w in words])
                links.append(b"".join([w.links for w in words]))
                n_links, n_groups = len(links[-1]) // 8, groups.count(b"|")
                # each link ends where a token of either side does, each group where tokens of both do
                rows.append((doc, n_a, n_links + n_groups - n_a, n_groups, hashlib.sha256(groups).hexdigest() if words else ""))
                size += n_links
                if size >= block_links:
                    yield flush()
        if rows:
            yield flush()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(write, "block string, pair long, documents long")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Each linked pair of ids with the documents that hold it, and whether no pair of its A id is held by more."""
    counts = blocks.where("pair >= 0").groupBy("pair").agg(F.sum("documents").alias("documents"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def align_documents(docs: DataFrame, bpe_path: str, pieces_path: str, **settings) -> DataFrame:
    """Counts of every document's aligned tokens, groups and links.

    Per document: n_a and n_b tokens, n_groups, n_links, n_best (links whose pair is the
    A id's most widely held one, ties included), count_sum (documents that hold each
    link's pair, summed over its links) and groups_sha256.  Null and empty texts, and
    texts that a tokenizer does not give back byte for byte, have zeros and an empty
    digest.  Repeated rows are aligned and counted each time; long texts are read whole.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    blocks = scratch.keep(write_blocks(docs, bpe_path, pieces_path, scratch.folder("links"), **settings))
    totals = pair_counts(blocks).withColumnRenamed("documents", "total")
    counted = blocks.select("block", "pair").join(totals, "pair", "left")

    def total(group: pd.DataFrame) -> pd.DataFrame:
        table = pa.ipc.open_file(read_file(group["block"].iloc[0])).read_all()
        group = group[group["pair"] >= 0].sort_values("pair")
        links = table["links"].combine_chunks()
        ends, at = links.offsets.to_numpy(), links.values.to_numpy()
        sums = lambda column: np.diff(np.concatenate([[0], np.cumsum(column.to_numpy(dtype="int64")[at])])[ends])
        out = table.drop(["links"]).to_pandas()
        return out.assign(n_links=np.diff(ends), n_best=sums(group["best"]), count_sum=sums(group["total"]))

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    out = counted.groupBy("block").applyInPandas(total, schema)
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
