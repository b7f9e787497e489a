"""How conversations share their beginnings: a trie of turns, with counts for every node.

A node is a distinct sequence of first turns; the root is the empty one. Each node has the number of
conversations that begin with it, its children, the leaves below it and the characters that a cache
of shared beginnings would save below it.

Conversations are dealt into shards of bounded size, so a beginning that most of them share is
counted in every shard first. A shard keeps the nodes of its conversations in a table addressed by
a minimal perfect hash of their digests. Each node's own counts are scattered into flat arrays in one
shard alone and added up from the deepest nodes through the slots of their parents; the sums of all
shards make up the whole.

Turns go by ``turn`` with nulls first, ties by the content of the turn. Null roles and texts count as empty; rows without
conv_id are left out. Repeated rows are turns of their own. Without conversations there are no nodes.
Prefixes are stored in the shared folder. One conversation has to fit in a task's memory, with about
100 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.tables import workspace

SHARD_ROWS = 100_000  # turns of a shard, on average
LEAST_ROWS = 2_000
ROOT = bytes(16)
PREFIX_SCHEMA = "conv_id long, depth int, node binary, parent binary, chars long, last boolean"


def _chained(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for the root and for every turn of each conversation, whose rows come in order."""
    held = None  # the latest row: whether it is the last of its conversation shows with the next one
    for frame in frames:
        rows = []
        for conv_id, key, chars in zip(frame["conv_id"], frame["key"], frame["chars"]):
            if held is None or held[0] != conv_id:
                if held is not None:
                    rows.append((*held, True))
                held = (conv_id, 0, ROOT, None, 0)
            if key is not None:
                rows.append((*held, False))
                node = hashlib.blake2b(held[2] + key, digest_size=16).digest()
                held = (conv_id, held[1] + 1, node, held[2], chars)
        yield _frame(rows)
    if held is not None:
        yield _frame([(*held, True)])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "depth", "node", "parent", "chars", "last"])


def store_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's nodes, from the root to its ``last`` one.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further conv_ids, of
    conversations without turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", "turn", content.alias("key"), F.char_length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = (rows.where(F.col("conv_id").isNotNull()).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("key").isNotNull(), F.col("turn").asc_nulls_first(), "key"))
    spark, folder = turns.sparkSession, workspace(turns.sparkSession, "prefixes")
    ordered.select("conv_id", "key", F.coalesce("chars", F.lit(0)).alias("chars")).mapInPandas(
        _chained, PREFIX_SCHEMA).write.parquet(folder)
    return spark.read.schema(PREFIX_SCHEMA).parquet(folder)


class SlotTable:
    """A minimal perfect hash: n distinct digests get the slots 0 to n - 1.

    Digests that meet no other one at their place of a level get the next free slots; the rest go on
    to another level. The digest kept in each slot verifies what is looked up.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        left, used = digests, 0
        while len(left):
            size = 2 * len(left) + 1
            places = self._places(left, len(self.levels), size)
            taken = np.bincount(places, minlength=size) == 1
            slots = np.cumsum(taken) - 1 + used
            alone = taken[places]
            self.digests[slots[places[alone]]] = left[alone]
            self.levels.append((taken, slots))
            left, used = left[~alone], used + int(taken.sum())

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ digests[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those the table does not hold."""
        out = np.full(len(digests), -1)
        left = np.arange(len(digests))
        for level, (taken, slots) in enumerate(self.levels):
            places = self._places(digests[left], level, len(taken))
            found = taken[places]
            out[left[found]] = slots[places[found]]
            left = left[~found]
        held = out >= 0
        out[held] = np.where((self.digests[out[held]] == digests[held]).all(axis=1), out[held], -1)
        return out


def _digests(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint64).reshape(-1, 2)


def _accumulated(shard: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of a shard's nodes, of what the nodes it owns contribute."""
    table = SlotTable(_digests(shard["node"]))
    slots = table.slots(_digests(shard["node"]))
    below = shard["depth"].to_numpy() > 0
    parents, leaves, saved, smallest = (np.zeros(len(shard), np.int64) for _ in range(4))
    parents[slots[below]] = table.slots(_digests(shard["parent"][below]))
    owned = shard["owned"].to_numpy()
    leaves[slots] = owned & (shard["n_children"].to_numpy() == 0)
    saved[slots] = np.where(owned, shard["own_saving"].to_numpy(), 0)
    smallest[slots] = shard["conv_id"].to_numpy()
    by_depth = np.argsort(-shard["depth"].to_numpy(), kind="stable")
    levels = np.split(slots[by_depth], np.flatnonzero(np.diff(shard["depth"].to_numpy()[by_depth])) + 1)
    for level in levels[:-1]:  # the last one is the root
        np.add.at(leaves, parents[level], leaves[level])
        np.add.at(saved, parents[level], saved[level])
    out = shard[["node", "depth", "conv_id", "n_convs", "n_children"]].copy()
    out["parent_conv_id"] = pd.array(smallest[parents[slots]], "Int64")
    out.loc[~below, "parent_conv_id"] = pd.NA
    return out.assign(leaves=leaves[slots], saved=saved[slots])


def nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node of stored prefixes.

    ``node`` is a digest of its turns, ``conv_id`` its smallest member, ``parent_conv_id`` that of its
    parent. ``n_leaves`` and ``saved_chars`` cover all of its subtree; a node saves the characters of its
    last text for each member but one.
    """
    rows = prefixes.count()
    least = min(prefixes.sparkSession.sparkContext.defaultParallelism, rows // LEAST_ROWS)
    shard = lambda conv_id: F.pmod(F.xxhash64(conv_id), F.lit(max(rows // SHARD_ROWS, least) + 1)).cast("int")
    members = (prefixes.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"), F.collect_set(shard("conv_id")).alias("shards")))
    children = (prefixes.where("depth > 0").select("parent", "node").distinct()
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))
    dealt = (members.join(children, "node", "left")
             .select("node", "depth", "parent", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                     ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saving"), F.explode("shards").alias("shard"))
             .withColumn("owned", F.col("shard") == shard("conv_id")))
    partial = dealt.groupBy("shard").applyInPandas(
        _accumulated, "node binary, depth int, conv_id long, n_convs long, n_children long, parent_conv_id long, "
                      "leaves long, saved long")
    return (partial.groupBy("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children")
            .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars")))


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        runs = (frame["node"] != frame["node"].shift()).cumsum()
        yield frame.groupby(runs.to_numpy()).agg(node=("node", "first"), first=("conv_id", "first"),
                                                 ids=("conv_id", lambda ids: ",".join(map(str, ids))))


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for frame in frames:
        done = []
        for following, ids in zip(frame["node"], frame["ids"]):
            if following == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = following, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for nodes at which conversations end: a digest of their ascending ids, with commas.

    Ids are sorted and joined over all tasks before those of a node meet, and are read piece by piece there.
    """
    ends = prefixes.where("last").select("node", "conv_id")
    packed = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(_packed, "node binary, first long, ids string"))
    return (packed.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInPandas(_hashed, "node binary, ends_sha256 string"))
