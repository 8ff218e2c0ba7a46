"""Mixing sources to target weights by highest quotients (Sainte-Laguë).

The mix is a number of blocks with equally many words.  Sources get blocks by the
highest quotients of their targets, each source's blocks go to its shards the same
way, and a seeded order of the documents in a shard says which blocks are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to sources (source, source_size).

    Weights repeat over the sources in code point order, null last.  All targets
    add up to ``share`` times all sizes; none passes ``most`` times its source's
    size, and what lies above is shared anew by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * most).withColumn("full_at", F.col("most") / F.col("weight"))
    # The sources that fill up first come first: the level is right at the first one that it does not fill.
    everyone, before = Window.partitionBy(), Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / sharing)
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everyone)["level"]
    return rows.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select("source", "source_size", "target")


def apportion(rows: DataFrame, group: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Share ``seats`` of each group among its rows by the highest quotients votes / (k - 1/2); adds ``quota``.

    Only the seats near the last quotient that still wins are ranked: with n rows,
    no row's quota is further from its even share than n/2 more or fewer seats in
    all would put it.
    """
    w = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(w) / 2 + 1, F.sum(votes).over(w)
    at = lambda s: F.when(total > 0, F.floor(F.col(votes) * F.greatest(s, F.lit(0)) / total + 0.5)).otherwise(0).cast("long")
    rows = rows.withColumn("sure", at(F.col(seats) - n)).withColumn("possible", at(F.col(seats) + n))
    rows = rows.withColumn("open", F.col(seats) - F.sum("sure").over(w))
    ks = F.when(F.col("possible") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("possible")))
    ranked = rows.withColumn("k", F.explode_outer(ks)).withColumn(
        "rank", F.row_number().over(w.orderBy(F.desc_nulls_last(F.col(votes) / (F.col("k") - 0.5)), F.asc_nulls_last(key)))
    )
    kept = [c for c in rows.columns if c not in ("sure", "possible", "open")]
    won = F.sum(F.when(F.col("k").isNotNull() & (F.col("rank") <= F.col("open")), 1).otherwise(0))
    return ranked.groupBy(*kept, "sure").agg(won.alias("won")).select(*kept, (F.col("sure") + F.col("won")).alias("quota"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0, block_words: int = 16, shard_words: int = 2_000_000, seed: int = 7
) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix, repeats counted) of every document.

    A source above its size is repeated: each document once, then again as far as
    the blocks go, never beyond ``most`` times; of 2.5 times, the last half is a
    part of each document.  A source is off its target by about ``block_words`` a
    shard, and a shard has about ``shard_words``.  Documents without words take
    part with 0; a null source is a source.  The same input gives the same mix.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))

    targets = source_targets(sources, list(weights), share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), [], "source", "target", "blocks")
    quotas = quotas.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("long"))
    quotas = scratch.keep(quotas.select("source", "source_size", "target", "shards", F.col("quota").alias("source_quota")))

    same = lambda a, b, *more: [a[c].eqNullSafe(b[c]) for c in ("source", *more)]
    placed = sizes.join(quotas, same(sizes, quotas)).drop(quotas["source"])
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))
    shards = placed.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["source"], "shard", "shard_size", "source_quota")
    shards = shards.select("source", "shard", "shard_size", (F.col("quota") * block_words).alias("words"))

    # Whole rounds take every document; the one after them goes through the seeded order until the words are used up.
    whole = int(most)
    placed = placed.withColumn("part", F.floor(F.col("size") * (most - whole)))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    lined = placed.withColumn("start", F.sum("size").over(order) - F.col("size")).withColumn("part_start", F.sum("part").over(order) - F.col("part"))
    out = lined.join(shards, same(lined, shards, "shard"))
    rounds = F.when(F.col("shard_size") > 0, F.least(F.lit(whole), F.floor(F.col("words") / F.col("shard_size")))).otherwise(0)
    last = rounds == whole
    offered, start = F.when(last, F.col("part")).otherwise(F.col("size")), F.when(last, F.col("part_start")).otherwise(F.col("start"))
    again = F.greatest(F.lit(0), F.least(offered, F.col("words") - rounds * F.col("shard_size") - start))
    return out.select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + again).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents in the mix, each as often as it is taken, to the nearest whole copy.

    Documents without words weigh nothing in any source, so each stays once.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    mix = mix_sources(docs, **settings).groupBy("doc_id").agg(F.max(copies).alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(mix, rows["row.doc_id"].eqNullSafe(mix["doc_id"]))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
