"""The prefix tree of conversations, found by peeling off last turns.

Every distinct sequence of first turns is a node. Work starts at the deepest
conversations: those that end at a depth meet the nodes that survive from the depth
below, equal sequences merge, and each merged node loses its last turn and moves up.
A node's figures are complete when it moves, so one pass finds the nodes and sums
up their subtrees.

Equal conversations merge first. A subtree of at most ``GROUP_TURNS`` turns is peeled
inside one task; only nodes above such subtrees, and prefixes crowded with more
different conversations than that, go through one Spark job per depth. So a first
turn that a third of all conversations share is no burden.

Null roles and texts count as empty ones. Turns are taken in the order of ``turn``,
nulls first, then by their content. Rows without a conv_id and further columns are
ignored; an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.conversations import whole_conversations
from ledgerfold.llm.text import blank_words
from ledgerfold.session import run_folder

#: Turns of different conversations that one task peels at a time, about 100 MB.
GROUP_TURNS = 200_000
ROOT = b""
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _stored(df: DataFrame, name: str) -> DataFrame:
    df.write.parquet(path := run_folder(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """conv_id, ``path`` (the node after each turn) and ``words`` (of each turn); stored.

    A node's id is the MD5 digest of all turns up to it. Conversations of ``ids``
    without any row have an empty path and belong to the root alone.
    """
    @F.pandas_udf("array<binary>")
    def prefixes(digests: pd.Series) -> pd.Series:
        def one(turns: list[bytes]) -> list[bytes]:
            running, out = hashlib.md5(), []
            for digest in turns:
                running.update(digest)
                out.append(running.digest())
            return out
        return digests.map(one)

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.size(blank_words(F.col("text"))).cast("long").alias("words"))
    return _stored(whole_conversations(turns, turn, ids)
                   .select("conv_id", prefixes(F.col("turns")["digest"]).alias("path"), F.col("turns")["words"].alias("words")),
                   "conversation-paths")


def _last(path: str) -> Column:
    return F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(ROOT))


def endings(paths: DataFrame) -> DataFrame:
    """Every node at which conversations end, as (node, ended), their conv_ids in order."""
    return paths.groupBy(_last("path").alias("node")).agg(F.sort_array(F.collect_list("conv_id")).alias("ended"))


def _cuts(distinct: DataFrame, group_turns: int) -> DataFrame:
    """``distinct`` with ``cut``, the depth from which a conversation's subtree fits in a task.

    Only depths that are powers of two are tried. A conversation that ends inside a
    crowded prefix has a cut below its end.
    """
    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size("path"))) - 1), lambda k: F.pow(F.lit(2), k).cast("int"))
    tried = distinct.where(F.size("path") > 0).withColumn("depth", F.explode(steps))
    crowded = (tried.groupBy("depth", F.element_at("path", F.col("depth")).alias("node"))
               .agg(F.count("*").alias("n"), F.sum(F.size("path")).alias("turns")).where((F.col("turns") > group_turns) & (F.col("n") > 1)))
    inside = (tried.select(_last("path").alias("end"), "depth", F.element_at("path", F.col("depth")).alias("node"))
              .join(crowded.select("depth", "node"), ["depth", "node"]).groupBy("end").agg((2 * F.max("depth")).alias("cut")))
    return distinct.withColumn("end", _last("path")).join(inside, "end", "left").withColumn("cut", F.coalesce("cut", F.lit(1))).drop("end")


class Node:
    """A node's figures, summed up from the conversations that end there and from its children."""

    __slots__ = ("path", "words", "conv_id", *SUMS)

    def __init__(self, path: list[bytes], words: list[int]) -> None:
        self.path, self.words, self.conv_id = path, words, None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    def add(self, conv_id: int, n_convs: int, child: Node | None = None) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        if child:
            self.n_children += 1
            self.n_leaves += child.n_leaves
            self.saved_tokens += child.saved_tokens


def peel(conversations: list[tuple], cut: int) -> Iterator[tuple]:
    """The nodes from depth ``cut`` on of one subtree, each as (node, parent, depth, conv_id, parent's conv_id, *SUMS).

    ``conversations`` holds (path, words, smallest conv_id, count) of each distinct
    conversation. The parent's conv_id is None at depth ``cut``, where it lies outside.
    """
    ending = defaultdict(list)
    for row in conversations:
        ending[len(row[0])].append(row)
    survivors: dict[bytes, Node] = {}
    children: list[tuple[bytes, int, Node]] = []
    for depth in range(max(ending), cut - 1, -1):
        nodes, survivors = survivors, {}
        for path, words, conv_id, n in ending[depth]:
            nodes.setdefault(path[-1], Node(path, words)).add(conv_id, n)
        for parent, level, child in children:
            yield _row(child, level, parent, nodes[parent].conv_id)
        children = []
        for node in nodes.values():
            node.n_leaves = node.n_leaves or 1
            node.saved_tokens += (node.n_convs - 1) * node.words[depth - 1]
            parent = node.path[depth - 2] if depth > 1 else ROOT
            children.append((parent, depth, node))
            if depth > cut:
                survivors.setdefault(parent, Node(node.path, node.words)).add(node.conv_id, node.n_convs, node)
    for parent, level, child in children:
        yield _row(child, level, parent, None)


def _row(node: Node, depth: int, parent: bytes, parent_conv_id: int | None) -> tuple:
    return (node.path[depth - 1], parent, depth, node.conv_id, parent_conv_id, *(getattr(node, s) for s in SUMS),
            node.path[:depth - 1] if parent_conv_id is None else None, node.words[:depth - 1] if parent_conv_id is None else None)


def _small_subtrees(fitting: DataFrame) -> DataFrame:
    """Peels each subtree below its cut inside a task; rows of one subtree are neighbours."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        out = []
        for (_, cut), group in groupby(rows, key=lambda row: (row[0], row[1])):
            for node in peel([row[2:] for row in group], cut):
                out.append(node)
                if len(out) == 10_000:
                    yield pd.DataFrame(out, columns=names, dtype=object)
                    out = []
        yield pd.DataFrame(out, columns=names, dtype=object)

    id_type = fitting.schema["conv_id"].dataType.simpleString()
    schema = (f"node binary, parent binary, depth bigint, conv_id {id_type}, parent_conv_id {id_type}, "
              f"{', '.join(f'{s} bigint' for s in SUMS)}, path array<binary>, words array<bigint>")
    names = [part.split()[0] for part in schema.split(", ")]
    return (fitting.select(F.element_at("path", F.col("cut")).alias("top"), "cut", "path", "words", "conv_id", "n_convs")
            .repartition("top").sortWithinPartitions("top").mapInPandas(batches, schema))


def prefix_nodes(paths: DataFrame, group_turns: int = GROUP_TURNS) -> DataFrame:
    """Every node of the tree over ``paths`` (see ``conversation_paths``).

    Columns: node, parent, depth, conv_id (the smallest member), parent_conv_id,
    n_convs (conversations that begin with these turns), n_children, n_leaves
    (childless nodes of the subtree) and saved_tokens (words that need not be read
    again if every node of the subtree is read once).
    """
    distinct = (paths.groupBy(_last("path").alias("end"))
                .agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"),
                     F.count("*").alias("n_convs")).drop("end"))
    placed = _stored(_cuts(_stored(distinct, "distinct-conversations"), group_turns), "placed-conversations")
    fits = F.size("path") >= F.col("cut")
    below = _stored(_small_subtrees(placed.where(fits)), "small-subtrees")
    kept = ["path", "words", "conv_id", *SUMS]

    # What reaches the depths above: conversations that end there, and the tops of the small subtrees as children.
    ended = placed.where(~fits).select("path", "words", "conv_id", "n_convs", *(F.lit(0).cast("long").alias(s) for s in SUMS[1:]))
    arriving = _as_children(below.where("parent_conv_id IS NULL")).unionByName(ended).withColumn("at", F.size("path"))
    deepest = arriving.agg(F.max("at")).first()[0]
    if deepest is None:
        return below.drop("path", "words")
    levels, survivors = [], None
    for depth in range(deepest, -1, -1):
        here = arriving.where(F.col("at") == depth).select(kept)
        here = here if survivors is None else here.unionByName(survivors)
        merged = (here.groupBy(_last("path").alias("node"))
                  .agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"),
                       *(F.sum(s).alias(s) for s in SUMS)))
        own = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(0))
        level = _stored(merged.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
                        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * own)
                        .withColumn("depth", F.lit(depth).cast("long")).withColumn("path", _without_last("path"))
                        .withColumn("words", _without_last("words")).withColumn("parent", _last("path")), "trie-level")
        levels.append(level)
        survivors = _as_children(level)
    above = reduce(DataFrame.unionByName, levels)
    open_ = below.where("parent_conv_id IS NULL").drop("parent_conv_id").unionByName(above.where("depth > 0"))
    parents = above.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = above.where("depth = 0").withColumn("parent", F.lit(None).cast("binary"))
    return (below.where("parent_conv_id IS NOT NULL").unionByName(open_.join(parents, "parent"))
            .unionByName(root, allowMissingColumns=True).drop("path", "words"))


def _without_last(path: str) -> Column:
    return F.slice(path, F.lit(1), F.greatest(F.size(path) - 1, F.lit(0)))


def _as_children(nodes: DataFrame) -> DataFrame:
    """What nodes add to their parents; ``path`` and ``words`` already lack the nodes' own turns."""
    return nodes.select("path", "words", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
