"""Fingerprints: order of paragraphs, insertion and removal, likeness against counted sentences."""

import random

from pyspark.sql import functions as F

from tidewater.llm.fingerprints import as_text, fingerprint, insert, likeness, remove


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.f for r in rows.select("i", as_text(fingerprint(F.col("text"))).alias("f")).orderBy("i").collect()]


def test_order_of_paragraphs_does_not_count(spark):
    a, b, c, d, e, f = prints(spark, ["One. Two.\nThree!", "Three!\r\n\nOne. Two.", "Two. One.\nThree!", "One. Two.\nThree!\nThree!", None, ""])
    assert a == b and len({a, c, d, e}) == 4 and e == f == "0" * len(e)


def test_insert_and_remove(spark):
    # the last text has more sentences than a lane can count
    texts = [("First.\nSecond part. More.", "Third. É 日本。次"), ("", "x"), ("a", None), ("Again. " * 5000, "b. " * 70_000)]
    rows = spark.createDataFrame(texts, "whole string, part string")
    whole, part = fingerprint(F.col("whole")), fingerprint(F.col("part"))
    both = fingerprint(F.concat_ws("\n", "part", "whole"))
    assert all(all(r) for r in rows.select(insert(whole, part) == both, remove(both, part) == whole).collect())


def test_likeness_follows_shared_sentences(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(60):
        n, kept = rng.choice([4, 20, 200]), rng.random()
        one = [f"Sentence {rng.random()}." for _ in range(n)]
        other = [s if rng.random() < kept else f"Another {rng.random()}." for s in one]
        rows.append((" ".join(one), " ".join(other), len(set(one) & set(other)) / n))
    found = spark.createDataFrame(rows, "a string, b string, share double").select(
        "share", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"),
        likeness(fingerprint(F.col("a")), fingerprint(F.col("a"))).alias("same")).collect()
    assert all(abs(r.near - r.share) < 0.35 and r.same == 1 for r in found)
    assert sum(abs(r.near - r.share) for r in found) / len(found) < 0.08
