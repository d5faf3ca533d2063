"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of a group ascend by id, and every three consecutive nodes become
one node of the next level until one is left, the group's root. The group roots, in the order of
their groups, become the root of the table in the same way. A row's proof lists the siblings on
its way to that root: whoever holds the root can check the row against them without the table.

Trees are cut into superblocks of 729 nodes. Superblocks are first reduced to one node each, level
by level, which leaves a small outer tree. Then the way back runs through the same blocks: each is
cogrouped with the outer path that its own root needs, and its rows are proved, joined to that path
and folded to a root in one step. A task holds one superblock, however large the group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.distributions import global_rank
from storelens.session import cut_lineage

RUN = 3
BLOCK_LEVELS = 6
BLOCK = RUN ** BLOCK_LEVELS
# Groups whose first ranks are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST_GROUPS = 100_000

NODE = "tree string, position bigint, digest string"
PATH = "tree string, position bigint, before array<string>, after array<string>, digest string, subroot string, root string"
PROOF = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes and itself; ``-`` stands for NULL."""
    fields = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in fields)).cast("binary"), 256)


def block_levels(digests: list[str], first_block: bool) -> list[list[str]]:
    """The levels of a superblock, from its nodes to its root.

    Later superblocks of a tree always take all levels, even for a single node. The first one
    either is full, which takes as many, or is the whole tree and ends at one node.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or not first_block and len(levels) <= BLOCK_LEVELS:
        last = levels[-1]
        levels.append([digest_of("".join(last[i:i + RUN])) for i in range(0, len(last), RUN)])
    return levels


def siblings(level: list[str], at: int) -> tuple[str, str]:
    """The digests before and after a node in its run."""
    first = at - at % RUN
    return "".join(level[first:at]), "".join(level[at + 1:first + RUN])


def _reduce_block(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    tree, block = key
    levels = block_levels(nodes.sort_values("position")["digest"].tolist(), block == 0)
    return pd.DataFrame({"tree": [tree], "position": [block], "digest": levels[-1]})


def _extend_paths(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The path of every node of a superblock to the table's root."""
    nodes = nodes.sort_values("position")
    levels = block_levels(nodes["digest"].tolist(), key[1] == 0)
    above = outer.iloc[0]
    steps = [[siblings(level, i // RUN ** k) for k, level in enumerate(levels[:-1])] for i in range(len(nodes))]
    return pd.DataFrame({
        "tree": nodes["tree"], "position": nodes["position"],
        "before": [[b for b, _ in own] + list(above["before"]) for own in steps],
        "after": [[a for _, a in own] + list(above["after"]) for own in steps],
        "digest": nodes["digest"], "subroot": above["subroot"], "root": above["root"]})


def _prove_block(key: tuple, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of every row of a superblock."""
    leaves = leaves.sort_values("position")
    levels = block_levels(leaves["digest"].tolist(), key[1] == 0)
    above = outer.iloc[0]
    outer_steps = list(zip(above["before"], above["after"]))
    around = [[siblings(level, at) for at in range(len(level))] for level in levels[:-1]]

    # From the top down, so that each node adds its siblings to the path its parent already has.
    paths = ["".join(b + a for b, a in outer_steps)]
    for level in reversed(around):
        paths = [b + a + paths[at // RUN] for at, (b, a) in enumerate(level)]

    def fold(node: str, steps) -> str:
        for before, after in steps:
            node = digest_of(before + node + after)
        return node

    # Rows received as they were all pass through the block's own root, which is folded once.
    unchanged = fold(levels[-1][0], outer_steps)
    folded = [unchanged if received == leaf else fold(
        received, [level[at // RUN ** k] for k, level in enumerate(around)] + outer_steps)
        for at, (leaf, received) in enumerate(zip(leaves["digest"], leaves["received"]))]
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["digest"], "subroot": above["subroot"], "root": above["root"],
                         "proof_sha256": [digest_of(path) for path in paths], "folded_root": folded})


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their superblocks, and so on up to one node for each tree."""
    levels, last = [nodes], nodes.agg(F.max("position")).first()[0] or 0
    while last > 0:
        levels.append(cut_lineage(_blocks(levels[-1].select("tree", "position", "digest")).applyInPandas(_reduce_block, NODE)))
        last //= BLOCK
    return levels


def _with_outer(nodes: DataFrame, outer: DataFrame):
    return _blocks(nodes).cogroup(outer.groupBy("tree", "position"))


def _positions_in_groups(leaves: DataFrame) -> DataFrame:
    """Number all leaves, and those of each tree from zero, without bringing a tree into one task."""
    # The sort reads its input twice, so texts are hashed before it. Short keys keep its samples small.
    hashed = cut_lineage(leaves.withColumn("tie", F.concat(F.left("digest", F.lit(8)), F.left("received", F.lit(8)))))
    placed = global_rank(hashed, ["tree", "id", "tie"], "place")
    starts = cut_lineage(placed.groupBy("tree").agg(F.min("place").alias("start")))
    few = starts.count() <= MAX_BROADCAST_GROUPS
    return placed.join(F.broadcast(starts) if few else starts, "tree").withColumn("position", F.col("place") - F.col("start"))


def prove_rows(rows: DataFrame, id_column: str, group_column: str, leaf: Column, received: Column) -> DataFrame:
    """Check every row, as received, against the manifest of the original rows.

    ``leaf`` is the digest of the original row and ``received`` that of the row as it arrived.
    Returns ``id``, ``leaf``, ``subroot`` (of the row's group), ``root`` (of the table),
    ``proof_sha256`` (digest of the siblings from the leaf up), ``folded_root`` (what the received
    row and the proof lead to) and ``verified``.

    Groups stand in byte order with NULL first, as do ids. Rows with equal ids follow each other
    in the order of their digests; each is a leaf of its own. A table without rows gives none.
    """
    group = F.col(group_column).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_column).alias("id"),
                         leaf.alias("digest"), received.alias("received"))
    leaves = cut_lineage(_positions_in_groups(leaves))
    levels = _levels(leaves)

    # The group roots are the leaves of one more tree, whose own outer path is empty.
    subroots = global_rank(levels[-1].select("tree", "digest"), ["tree"], "position")
    subroots = cut_lineage(subroots.select(F.lit("").alias("tree"), "position", "digest", F.col("tree").alias("group")))
    top = _levels(subroots)
    none = F.array().cast("array<string>")
    outer = top[-1].select("tree", F.lit(0).cast("bigint").alias("position"), none.alias("before"), none.alias("after"), "digest",
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(top[:-1]):
        outer = _with_outer(nodes.select("tree", "position", "digest"), outer).applyInPandas(_extend_paths, PATH)
    outer = outer.join(subroots.select("position", "group"), "position").select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("position"), "before", "after", "digest",
        F.col("digest").alias("subroot"), "root")
    for nodes in reversed(levels[1:-1]):
        outer = _with_outer(nodes, outer).applyInPandas(_extend_paths, PATH)
    # Ids travel as text, since pandas turns integers with gaps into inexact numbers.
    leaves = leaves.withColumn("id", F.col("id").cast("string"))
    proofs = _with_outer(leaves.select("tree", "position", "id", "digest", "received"), cut_lineage(outer)).applyInPandas(
        _prove_block, PROOF)
    return proofs.withColumn("id", F.col("id").cast(rows.schema[id_column].dataType)).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
