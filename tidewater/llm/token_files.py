"""Token files in which any token can be read without decoding a block.

A file stores ids as directly addressable codes.  Level 0 holds the low byte of
every id; a continuation bitmap marks the ids that go on, and the next level
holds the next byte of just those.  A rank directory over each bitmap tells where
an id's next byte lies, so one id costs one look-up per level.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch, WorkerState, as_uri, read_file, write_file
from tidewater.llm.token_counts import stretches

MAGIC = b"DACT"
#: Bits of a continuation bitmap that one entry of its rank directory covers.
RANK_BITS = 512
#: Stands for a null document id in a file.
NO_ID = -(2**63)
#: Token ids that close each document.
END_ID = 0
#: Stretches of text whose ids a worker remembers, and the longest worth remembering.
CACHED, CACHED_LENGTH = 1_500_000, 48


def pack(ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> bytes:
    """A file: ids (unsigned), with the id and the end position of each document."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint64)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u8")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
    head = MAGIC + struct.pack("<IQ", len(levels), len(doc_ids))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), *levels])


class TokenFile:
    """Reads a packed file; ``file[i]`` is one token, ``ids(a, b)`` a run of them."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        levels, docs = struct.unpack_from("<IQ", data, 4)
        at = 16

        def array(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.doc_ids, self.ends, self.levels = array("<i8", docs), array("<u8", docs), []
        for _ in range(levels):
            n = int(array("<u8", 1)[0])
            self.levels.append((array("u1", n), array("u1", -(-n // 8)), array("<u8", -(-n // RANK_BITS))))

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def _rank(self, level: int, i: int) -> int:
        """Ids before the i-th of a level that go on to the next one."""
        chunks, bits, ranks = self.levels[level]
        if i >= len(chunks):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        block = i // RANK_BITS
        own = np.unpackbits(bits[block * RANK_BITS // 8 : i // 8 + 1], bitorder="little")
        return int(ranks[block]) + int(own[: i - block * RANK_BITS].sum())

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i // 8] >> i % 8 & 1:
                break
            i = self._rank(level, i)
        return value

    def ids(self, start: int, end: int) -> np.ndarray:
        """Tokens start to end (exclusive) as unsigned 32-bit integers."""
        return self._run(0, start, end)

    def _run(self, level: int, a: int, b: int) -> np.ndarray:
        if a >= b:
            return np.zeros(0, "<u4")
        chunks, bits, _ = self.levels[level]
        out = chunks[a:b].astype("<u4")
        more = np.unpackbits(bits[a // 8 : -(-b // 8)], bitorder="little")[a % 8 : a % 8 + b - a].astype(bool)
        if more.any():
            first = self._rank(level, a)
            out[more] |= self._run(level + 1, first, first + int(more.sum())) << np.uint32(8)
        return out


class Encoder:
    """Token ids of texts as little-endian 32-bit integers; repeated stretches are encoded once per worker."""

    def __init__(self, data: tuple[str, int]):
        vocabulary, self.most = data
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(vocabulary), {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._encode([text])[0]
        parts, known = stretches(text), self.known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            new = list({p for p in parts if p not in known})
            made = dict(zip(new, self._encode(new), strict=True))
            out = b"".join([made[p] if p in made else known[p] for p in parts])
            if len(known) > self.most:
                known.clear()
            known.update({p: x for p, x in made.items() if len(p) <= CACHED_LENGTH})
            return out


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, file_tokens: int = 16_000_000, cached: int = CACHED) -> DataFrame:
    """Encode every text and write the ids, in doc_id order, to files of about ``file_tokens`` ids.

    Each document ends with id 0; a null text is just that.  A null doc_id comes
    first, and repeated rows are written each time.  Returns one row per file in
    order: uri, part, piece, n_tokens.  Files are named by partition and written
    whole, so a task that runs again replaces its own files with the same ones.
    ``cached`` stretches of text are remembered per worker, at about 200 bytes each.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        state = WorkerState(docs.sparkSession, Encoder, (f.read(), cached))
    base = as_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, piece = state.get(), TaskContext.get().partitionId(), 0
        ids, names, ends, n = [], [], [], 0

        def flush():
            nonlocal piece, n
            uri = f"{base}/tokens-{part:06d}-{piece:06d}.dac"
            write_file(uri, pack(np.frombuffer(b"".join(ids), "<u4"), np.array(names, "i8"), np.array(ends, "u8")))
            row = pd.DataFrame({"uri": [uri], "part": [part], "piece": [piece], "n_tokens": [n]})
            piece, n = piece + 1, 0
            ids.clear(), names.clear(), ends.clear()
            return row

        for b in batches:
            for doc, text in zip(b["doc_id"], b["text"], strict=True):
                ids.append(encoder.encode(text or "") + struct.pack("<I", END_ID))
                n += len(ids[-1]) // 4
                names.append(doc)
                ends.append(n)
                if n >= file_tokens:
                    yield flush()
        if names:
            yield flush()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, "uri string, part int, piece int, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files that write_token_files lists."""
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # one small row per file

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for uri, base in zip(b["uri"], b["base"], strict=True):
                f = TokenFile(read_file(uri))
                ends = f.ends.astype("i8")
                starts = np.concatenate([[0], ends[:-1]]).astype("i8")
                sums = [zlib.crc32(f.ids(a, e).tobytes()) for a, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame({"doc_id": f.doc_ids, "start": base + starts, "n_tokens": ends - starts, "ids_crc32": sums})

    out = placed.select("uri", "base").repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def tokenize_to_files(docs: DataFrame, vocabulary_path: str, **settings) -> DataFrame:
    """Write the token files of all documents in a fresh shared folder and list the documents as read back from them."""
    scratch = Scratch(docs.sparkSession, "tokens")
    return read_token_files(scratch.keep(write_token_files(docs, vocabulary_path, scratch.folder("files"), **settings)))
