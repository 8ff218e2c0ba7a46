"""Token alignment against whole-text encodings whose overlaps are found pair by pair."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm.alignment import Aligner, align_documents
from tidewater.llm.token_counts import byte_symbols

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "   ", "a", "a ", " a", "a  b", "\n x", "é à ß\t\n ok", "<|endoftext|> <s> <0x41>", "▁ no", "x" * 3000,
       "one two " * 400, "日本語テキスト 123😀👍🏽", "é ​　 ﬁ Ａ b", "don't  we'll 'S", "\x1c \x85 \x00a", "same same", "same same"]


def whole(text):
    """Ids and byte ranges of both sides over the whole text, by the bytes of their entries."""
    if not text:
        return [], []
    a = Tokenizer.from_file(BPE)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=PIECES)
    symbol = {c: i for i, c in enumerate(byte_symbols())}
    entry = {i: e for e, i in json.load(open(BPE, encoding="utf-8"))["model"]["vocab"].items()}
    sides = [[(i, bytes(symbol[c] for c in entry[i])) for i in a.encode(" " + text, add_special_tokens=False).ids], []]
    for i in b.encode(text):
        p = b.id_to_piece(i)
        sides[1].append((i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()))
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return [], []
    out = []
    for side in sides:
        at, ranges = 0, []
        for i, x in side:
            ranges.append((i, at, at + len(x)))
            at += len(x)
        out.append(ranges)
    return out


def expected(texts):
    links, shape = [], []
    for text in texts:
        a, b = whole(text)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        inside = lambda side, lo, hi: ",".join(str(i) for i, s, e in side if lo <= s and e <= hi)
        form = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        shape.append((len(a), len(b), len(cuts), hashlib.sha256(form.encode()).hexdigest() if a else ""))
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
    counts = Counter(p for found in links for p in set(found))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n_groups, len(found), sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), digest)
            for (n_a, n_b, n_groups, digest), found in zip(shape, links)]


def test_documents_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab é日😀 \n\t  the'.1ß▂") for _ in range(rng.choice([3, 30, 80]))) for _ in range(40)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    # few links a block, and columns named like those that the operator makes itself
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, pair int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, BPE, PIECES, block_links=500).collect()}
    want = expected(texts)
    assert {i: got[i] for i in got if got[i] != want[i]} == {} and len(got) == len(texts)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, BPE, PIECES).count() == 0
    docs = spark.createDataFrame([(None, "one word"), (7, "one word"), (7, "one word")], "doc_id long, text string")
    rows = align_documents(docs, BPE, PIECES).collect()
    assert len(rows) == 3 and {r.doc_id for r in rows} == {None, 7} and {r.count_sum for r in rows} == {6}


def test_groups_of_a_text():
    with open(BPE, encoding="utf-8") as a, open(PIECES, "rb") as b:
        aligner = Aligner((a.read(), b.read()))
    text = "Grüße 日本 x"
    groups = aligner.groups(text)
    assert groups[0].start == 0 and groups[-1].end == len((" " + text).encode())
    assert all(x.end == y.start for x, y in zip(groups, groups[1:]))
    assert [i for g in groups for i in g.b] == SentencePieceProcessor(model_file=PIECES).encode(text)


def test_texts_aligned_together_equal_single_ones():
    with open(BPE, encoding="utf-8") as a, open(PIECES, "rb") as b:
        data = a.read(), b.read()
    form = lambda words: [(w.n_a, w.links, w.groups) for w in words]
    together = Aligner(data).align(ODD)
    assert [form(words) for words in together] == [form(Aligner.align(one, [t])[0]) for one in [Aligner(data)] for t in ODD]
