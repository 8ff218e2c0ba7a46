"""The prefix trie of conversations: which beginnings they share, and what computing each once would save.

A node is a distinct sequence of first turns.  Each turn gets a digest of all turns
up to it, so equal beginnings have equal digests in every conversation.  The nodes
are then cut into shards, subtrees that few conversations pass through.  A shard has a
table of its nodes: a minimal perfect hash gives every digest its own slot, counts are
scattered into flat arrays by slot, and an array of parent slots carries them upwards,
deepest nodes first.

The *trunk*, the nodes with more conversations than a shard may have, is handled last
in the same way.  It has at most one node per ``shard_conversations`` turns of the
corpus, however popular a beginning is, so it stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch

#: Nodes that a task takes into one table.
TABLE_NODES = 2_000_000
#: Conversation ids that are joined into one piece of text before pieces are hashed in order.
IDS_PER_PIECE = 2_000
NODE = (
    "high long, low long, parent_high long, parent_low long, depth long, n_convs long, conv_id long, length long, "
    "n_children long, n_leaves long, saved_tokens long"
)
SHARD_NODE = NODE + ", parent_conv_id long, top boolean"


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: n digests get the slots 0 to n-1.

    On each level the digests are dealt over twice as many bits as there are digests.
    One that is alone on its bit takes the bit's rank as its slot; the others go on to
    the next level.  The digest kept at a slot tells a member from a stranger.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels, taken = [], 0
        self.slots, rest = np.zeros(len(high), "i8"), np.arange(len(high))
        while len(rest):
            bits = 2 * len(rest) + 1
            at = self._bit(high[rest], low[rest], len(self.levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            ranks = taken + np.cumsum(alone) - 1
            self.levels.append((alone, ranks))
            placed = alone[at]
            self.slots[rest[placed]] = ranks[at[placed]]
            taken += int(alone.sum())
            rest = rest[~placed]
        self.high, self.low = self.scatter(high), self.scatter(low)

    @staticmethod
    def _bit(high: np.ndarray, low: np.ndarray, level: int, bits: int) -> np.ndarray:
        x = high.astype("u8") ^ (low.astype("u8") * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(level * 0xD6E8FEB86659FD93 % 2**64)
        for _ in range(2):
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(bits)).astype("i8")

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """Values given in the order of the digests, put in their slots."""
        out = np.empty_like(values)
        out[self.slots] = values
        return out

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that is not in the table."""
        found, rest = np.full(len(high), -1, "i8"), np.arange(len(high))
        for level, (alone, ranks) in enumerate(self.levels):
            at = self._bit(high[rest], low[rest], level, len(alone))
            hit = alone[at]
            slot, asked = ranks[at[hit]], rest[hit]
            same = (self.high[slot] == high[asked]) & (self.low[slot] == low[asked])
            found[asked[same]] = slot[same]
            rest = rest[~hit]
        return found


def sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and savings of every node's subtree.

    The columns n_children, n_leaves and saved_tokens come with what lies below nodes
    that are not in the frame.  ``top`` marks nodes whose parent is not in it either.
    """
    table = SlotTable(nodes["high"].to_numpy("i8"), nodes["low"].to_numpy("i8"))
    put = {c: table.scatter(nodes[c].to_numpy("i8")) for c in nodes.columns if c not in ("top", "parent_conv_id")}
    parents = table.find(put["parent_high"], put["parent_low"])
    parents[put["depth"] == 0] = -1
    inside = parents >= 0
    put["n_children"] += np.bincount(parents[inside], minlength=len(parents))
    put["n_leaves"] += put["n_children"] == 0
    put["saved_tokens"] += (put["n_convs"] - 1) * put["length"]
    deepest_first = np.argsort(-put["depth"], kind="stable")
    levels = np.flatnonzero(np.diff(put["depth"][deepest_first])) + 1
    for level in np.split(deepest_first, levels):
        level = level[inside[level]]
        for sums in (put["n_leaves"], put["saved_tokens"]):
            np.add.at(sums, parents[level], sums[level])
    out = pd.DataFrame(put)
    out["parent_conv_id"] = pd.array(np.where(inside, put["conv_id"][parents], 0), "Int64")
    out.loc[~inside, "parent_conv_id"] = pd.NA
    return out.assign(top=~inside)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole subtrees, as many at a time as a table takes; rows come sorted by subtree."""
    held, rows = [], 0
    for batch in batches:
        if rows + len(batch) > TABLE_NODES and rows:
            # the last subtree may go on in this batch
            all_held = pd.concat(held)
            last = (all_held["cut_high"] == all_held["cut_high"].iloc[-1]) & (all_held["cut_low"] == all_held["cut_low"].iloc[-1])
            if not last.all():
                yield sum_subtrees(all_held[~last].drop(columns=["cut_high", "cut_low"]))
                held = [all_held[last]]
                rows = int(last.sum())
        held.append(batch)
        rows += len(batch)
    if rows:
        yield sum_subtrees(pd.concat(held).drop(columns=["cut_high", "cut_low"]))


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = [b for b in batches if len(b)]
    if held:
        yield sum_subtrees(pd.concat(held))


def prefix_rows(turns: DataFrame) -> DataFrame:
    """Each turn with the digest of its conversation up to it, its depth and its length in characters."""
    clean = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = clean.select(
        "conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("one"), F.xxhash64(F.lit(2), "role", "text").alias("two"),
        F.char_length("text").cast("long").alias("length"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    # a turn counts with its place, so the exclusive or of all turns tells their sequence
    digests = placed.withColumns({
        "high": F.bit_xor(F.xxhash64(F.lit(3), "depth", "one", "two")).over(so_far),
        "low": F.bit_xor(F.xxhash64(F.lit(4), "depth", "two", "one")).over(so_far),
    })
    return digests.select(
        "conv_id", "depth", "length", "high", "low",
        F.lag("high", 1, 0).over(order).alias("parent_high"), F.lag("low", 1, 0).over(order).alias("parent_low"),
        F.lead("depth").over(order).isNull().alias("last"))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are sorted and joined in pieces by many tasks; one task per node only hashes
    the pieces in order, and holds one batch of them at a time.
    """
    key = ["high", "low"]

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch.groupby(key, sort=False).cumcount() // IDS_PER_PIECE
            groups = batch.assign(place=place, ids=batch["conv_id"].astype(str)).groupby([*key, "place"], sort=False)
            yield groups.agg(first=("conv_id", "first"), ids=("ids", ",".join)).reset_index()[[*key, "first", "ids"]]

    def hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(batch["high"], batch["low"], batch["ids"], strict=True):
                if (high, low) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*key, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*key, "ends_sha256"])

    ordered = ends.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    pieces = ordered.mapInPandas(join_ids, "high long, low long, first long, ids string")
    return pieces.repartition(*key).sortWithinPartitions(*key, "first").mapInPandas(hash_pieces, "high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = 50_000) -> DataFrame:
    """The trie's nodes: one row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are not read.  Turns go by
    their turn column (null first); a null role or text counts as empty, and rows without
    a conv_id are left out.  Repeated rows are turns of their own.  ``conversations``
    (conv_id) may add conversations without turns, which end at the root.  An empty table
    gives no nodes.  Long texts are read whole.

    Per node: conv_id (the smallest that starts with it), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (characters saved in its subtree if each
    node's last turn is read once), and ends_sha256 (conversations that end here).
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    key, zero = ["high", "low"], F.lit(0).cast("long")
    at_root = {"high": zero, "low": zero}  # the exclusive or of no turns
    paths = scratch.keep(prefix_rows(turns))
    ends = paths.where("last").select("high", "low", "conv_id")
    everyone = ends.select("conv_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        silent = ids.join(everyone, "conv_id", "left_anti")
        ends = ends.unionByName(silent.withColumns(at_root))
        everyone = everyone.unionByName(silent)

    counted = {"n_convs": F.count("*"), "conv_id": F.min("conv_id"), "depth": F.max("depth"), "length": F.max("length"),
               "parent_high": F.max("parent_high"), "parent_low": F.max("parent_low")}
    counted = [value.alias(name) for name, value in counted.items()]
    below = {c: zero for c in ("n_children", "n_leaves", "saved_tokens")}

    popular = paths.groupBy(*key).agg(*counted).where(F.col("n_convs") > shard_conversations)
    root = everyone.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").withColumns(
        at_root | {c: zero for c in ("depth", "length", "parent_high", "parent_low")})
    trunk = scratch.keep(popular.unionByName(root))

    # a subtree's name is the first node of the path that is not in the trunk; at most one trunk node per shard_conversations turns
    marked = paths.join(F.broadcast(trunk.select(*key, F.lit(True).alias("in_trunk"))), key, "left").where("in_trunk IS NULL")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = marked.withColumns({"cut_high": F.first("high").over(so_far), "cut_low": F.first("low").over(so_far)})
    nodes = named.groupBy(*key).agg(*counted, F.max("cut_high").alias("cut_high"), F.max("cut_low").alias("cut_low"))
    columns = [f.split()[0] for f in NODE.split(", ")]
    shards = nodes.withColumns(below).select(*columns, "cut_high", "cut_low").repartition("cut_high", "cut_low")
    branches = scratch.keep(shards.sortWithinPartitions("cut_high", "cut_low").mapInPandas(_shards, SHARD_NODE))

    hanging = branches.where("top").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    upper = trunk.join(hanging, key, "left").na.fill(0, list(below)).select(*columns)
    upper = scratch.keep(upper.coalesce(1).mapInPandas(_whole, SHARD_NODE))

    owners = upper.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("trunk_conv_id"))
    branches = branches.join(F.broadcast(owners), ["parent_high", "parent_low"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "trunk_conv_id"))
    nodes = branches.select(upper.columns).unionByName(upper).join(member_digests(ends), key, "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
