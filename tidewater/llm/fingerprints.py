"""Document fingerprints that follow edits: each paragraph adds a wide vector, modulo powers of two.

The fingerprint of a text is the sum of the vectors of its paragraphs.  Texts with
the same paragraphs in any order have the same fingerprint, and a paragraph is put
in or taken out by adding or subtracting its vector, without the rest of the text.

A paragraph's vector has two parts.  The *exact* part is cut from its SHA-512, in
lanes modulo 2^32; it decides equality.  The *sentence* part adds +1 or -1 per
sentence to each of its lanes, modulo 2^16; the angle between two such sums tells
how many sentences the texts share.  The hash is meant for honest data: it does not
resist someone who searches for texts with equal sums.

Everything here is a Spark column expression.  Long texts are read whole; a null
text counts as empty, and an empty text has the fingerprint of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_LANES, EXACT_MODULUS = 16, 2**32
#: 64-bit hashes per sentence; each gives 64 lanes.
SENTENCE_HASHES = 2
SENTENCE_LANES, SENTENCE_MODULUS = 64 * SENTENCE_HASHES, 2**16
PARAGRAPH_BREAK = r"[\r\n]+"
SENTENCE_BREAK = r"[\r\n]+|(?<=[.!?。！？])\s+"
#: Picks bits j and j+32 of a hash shifted by j: two lanes that one 64-bit sum counts side by side.
LANE_PAIR = 1 << 32 | 1


def _parts(text: Column, break_: str) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), break_), lambda part: part != "")


def _exact(text: Column) -> Column:
    digests = F.transform(_parts(text, PARAGRAPH_BREAK), lambda p: F.sha2(p, 512))
    lanes = F.transform(digests, lambda d: F.transform(
        F.sequence(F.lit(0), F.lit(EXACT_LANES - 1)),
        lambda i: F.conv(F.substring(d, i * 8 + 1, F.lit(8)), 16, 10).cast("long")))
    zeros = F.array_repeat(F.lit(0).cast("long"), EXACT_LANES)
    return F.aggregate(lanes, zeros, lambda sums, v: F.zip_with(sums, v, lambda a, b: (a + b) % EXACT_MODULUS))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _ones(hashes: Column) -> Column:
    """How many hashes have each bit set: 32 sums, each with the counts of two bits."""
    count = lambda j: F.aggregate(
        hashes, F.lit(0).cast("long"), lambda n, h: n + F.call_function("shiftright", h, j).bitwiseAND(F.lit(LANE_PAIR)))
    return F.transform(F.sequence(F.lit(0), F.lit(31)), count)


def _salted(sentences: Column, salt: int) -> Column:
    return F.transform(sentences, lambda s: F.xxhash64(F.lit(salt), s))


def _sentences(text: Column) -> Column:
    def lanes(sentences: Column) -> Column:
        ones = F.concat(*[_once(_salted(sentences, salt), _ones) for salt in range(SENTENCE_HASHES)])
        counts = _once(ones, lambda n: F.concat(F.transform(n, lambda x: x % 2**32), F.transform(n, lambda x: F.shiftright(x, 32))))
        return F.transform(counts, lambda n: _signed(2 * n - F.size(sentences)))

    return _once(_parts(text, SENTENCE_BREAK), lanes)


def _signed(value: Column) -> Column:
    """A value modulo 2^16 as a signed number."""
    return (F.pmod(value + SENTENCE_MODULUS // 2, F.lit(SENTENCE_MODULUS)) - SENTENCE_MODULUS // 2).cast("int")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: a struct of two arrays, ``exact`` and ``sentences``."""
    return F.struct(_exact(text).alias("exact"), _sentences(text).alias("sentences"))


def insert(whole: Column, part: Column) -> Column:
    """The fingerprint after paragraphs with fingerprint ``part`` are added."""
    return F.struct(
        F.zip_with(whole["exact"], part["exact"], lambda a, b: (a + b) % EXACT_MODULUS).alias("exact"),
        F.zip_with(whole["sentences"], part["sentences"], lambda a, b: _signed(a + b)).alias("sentences"),
    )


def remove(whole: Column, part: Column) -> Column:
    """The fingerprint after paragraphs with fingerprint ``part`` are taken out."""
    return F.struct(
        F.zip_with(whole["exact"], part["exact"], lambda a, b: (a - b + EXACT_MODULUS) % EXACT_MODULUS).alias("exact"),
        F.zip_with(whole["sentences"], part["sentences"], lambda a, b: _signed(a - b)).alias("sentences"),
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common sentences, 0 to 1; equal fingerprints give exactly 1."""
    pairs = F.arrays_zip(one["sentences"].alias("a"), other["sentences"].alias("b"))
    total = lambda f: F.aggregate(pairs, F.lit(0.0), lambda n, p: n + f(p["a"].cast("double"), p["b"].cast("double")))
    shared = 2 * total(lambda a, b: a * b) / F.nullif(total(lambda a, b: a * a + b * b), F.lit(0.0))
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))


def as_text(value: Column) -> Column:
    """A fingerprint as hexadecimal digits: 8 for each exact lane, then 4 for each sentence lane."""
    exact = F.transform(value["exact"], lambda n: F.lpad(F.hex(n), 8, "0"))
    sentences = F.transform(value["sentences"], lambda n: F.lpad(F.hex(F.pmod(n.cast("long"), F.lit(SENTENCE_MODULUS))), 4, "0"))
    return F.lower(F.concat(F.array_join(exact, ""), F.array_join(sentences, "")))
