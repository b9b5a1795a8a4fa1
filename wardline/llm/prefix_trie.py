"""The trie of conversations by their shared openings, with totals for every subtree.

Every distinct sequence of first turns is a node, from the root without turns to whole conversations.  A model
that keeps what it has read needs to read each node once, so a node read by ``n`` conversations saves its last
text ``n - 1`` times.  Totals of saved words and of leaves run from the deepest nodes up to the root.

Nodes are named by two hashes that add up turn by turn, so that one very long conversation is split over tasks.
Totals are passed up by time-forward processing.  Nodes are sorted from the deepest level up, and each takes what
its children have sent it from a priority queue and sends its own totals to its parent.  The queue moves what it
can't hold to a nameless scratch file of the task, as Spark's sorts do.

The trie is cut into shards first.  A node with more turns below it than an average task's share is part of the
top.  Every other node belongs to the shard of its highest ancestor outside the top, and no shard exceeds that
share.  The top has at most as many nodes on a level as there are tasks.  Shards are processed side by side; what
their roots send to one parent is added up, and then the top is processed in the same way.

Defined results: turns are ordered by ``turn``, NULL first.  NULL roles and texts are empty, and rows without a
conversation are left out.  Repeated rows are repeated turns.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.stored import written
from wardline.operators.sequence import with_running_sum
from wardline.operators.skew import salted_join, shuffle_partitions

TURNS_AT_ONCE = 1024
ENDS_AT_ONCE = 4096
HELD_TOTALS = 500_000
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "named_struct('a', 0L, 'b', 0L)"


def numbered(turns: DataFrame, order: list[str]) -> DataFrame:
    """``turns`` with their ``depth``, counted from 1 in each conversation, however many it has."""
    return with_running_sum(turns, "conv_id", order, F.lit(1), "depth", F.floor(F.col("turn") / TURNS_AT_ONCE))


def openings(turns: DataFrame) -> DataFrame:
    """For every turn of a conversation the node that it leads to, that node's parent, and the turns still to come."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    slim = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"), F.regexp_count(text, F.lit(WORD)).alias("words")
    )
    placed = numbered(slim, ["turn", "one", "two"]).select(
        "conv_id", "depth", "words", F.xxhash64("depth", "one", "two").alias("a"), F.xxhash64("depth", "two", "one").alias("b"), F.expr(f"depth div {TURNS_AT_ONCE}").alias("part")
    )
    within = Window.partitionBy("conv_id", "part").orderBy("depth")
    placed = placed.select("*", F.bit_xor("a").over(within).alias("to_a"), F.bit_xor("b").over(within).alias("to_b"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("depth").alias("depth"))
    before = (F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in "ab")
    placed = placed.join(parts.select("conv_id", "part", *before, F.max("depth").over(whole).alias("length")), ["conv_id", "part"])
    node = [F.col(f"to_{name}").bitwiseXOR(F.col(f"before_{name}")) for name in "ab"]
    parent = F.struct(*(value.bitwiseXOR(F.col(name)).alias(name) for name, value in zip("ab", node)))
    node = F.struct(*(value.alias(name) for name, value in zip("ab", node)))
    return placed.select("conv_id", "depth", "length", "words", node.alias("node"), parent.alias("parent"))


class TotalsQueue:
    """Totals on their way to a node, delivered in the order of the nodes.

    At most ``held`` of them stay in memory.  The others lie in sorted runs in a scratch file.
    """

    def __init__(self, held: int = HELD_TOTALS):
        self.held, self.heap, self.runs, self.file = held, [], [], None

    def send(self, node: tuple, totals: tuple) -> None:
        heapq.heappush(self.heap, (node, totals))
        if len(self.heap) > self.held:
            self.file = self.file or tempfile.TemporaryFile()
            start = self.file.seek(0, 2)
            for entry in sorted(self.heap):
                pickle.dump(entry, self.file)
            self.heap = []
            self.advance(start, self.file.tell())

    def advance(self, start: int, end: int) -> None:
        """Make the entry at ``start`` the head of its run, which ends at ``end``."""
        if start < end:
            self.file.seek(start)
            entry = pickle.load(self.file)
            heapq.heappush(self.runs, (entry, self.file.tell(), end))

    def receive(self, node: tuple) -> Iterator[tuple]:
        """All totals sent to ``node``; those sent to nodes of another partition, which nobody asks for, are dropped."""
        while self.heap and self.heap[0][0] <= node:
            to, totals = heapq.heappop(self.heap)
            if to == node:
                yield totals
        while self.runs and self.runs[0][0][0] <= node:
            (to, totals), start, end = heapq.heappop(self.runs)
            self.advance(start, end)
            if to == node:
                yield totals


TOTALS = ("n_children", "n_leaves", "saved_tokens")


def passed_up(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the totals of their subtrees.

    A partition must hold the whole subtree of each of its nodes, but for what the columns of totals already count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = TotalsQueue()
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("depth", *TOTALS)]
            ends = [batch.column(name).flatten() for name in ("node", "parent")]
            ends = [zip(*(part.to_pylist() for part in end)) for end in ends]
            found = []
            for depth, children, leaves, saved, node, parent in zip(*columns, *ends):
                for more_leaves, more_saved in queue.receive((-depth, *node)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves or 1
                found.append((children, leaves, saved))
                queue.send((1 - depth, *parent), (leaves, saved))
            totals = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("node"), *totals], names=["node", *TOTALS])

    ordered = nodes.sortWithinPartitions(F.desc("depth"), "node").select("node", "parent", "depth", *TOTALS)
    return ordered.mapInArrow(run, "node struct<a:bigint,b:bigint>, n_children bigint, n_leaves bigint, saved_tokens bigint")


def ending_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of the conversations that end there, ascending and joined by commas.

    The identifiers are joined in pieces first, so that one node's many endings pass through a task as few rows.
    """
    piece = F.floor(F.col("conv_id") / ENDS_AT_ONCE)
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("node", piece.alias("piece")).agg(joined.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = node, hashlib.sha256(ids.encode())
            yield digests(done)
        yield digests([(last, digest.hexdigest())] if digest else [])

    def digests(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
        kind = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        columns = [pa.array([node for node, _ in rows], kind), pa.array([digest for _, digest in rows], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(run, "node struct<a:bigint,b:bigint>, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, named by its smallest conversation (``conv_id``) and its ``depth``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations`` lists those without turns too.
    """
    reached = written(openings(turns), "openings")
    lengths = reached.where("depth = length").select("conv_id", "node")
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(lengths, "conv_id", "left_anti")
        lengths = lengths.unionByName(silent.select("conv_id", F.expr(ROOT).alias("node")))
    lengths = written(lengths, "endings")
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.selectExpr(f"{ROOT} AS node", f"{ROOT} AS parent", "0L AS depth", "conv_id", "n_convs", "0L AS saved_tokens", "true AS top")

    tasks = shuffle_partitions(turns)
    share = F.lit(reached.agg((F.count("*") / tasks)).first()[0])
    still_to_come: Column = F.sum(F.col("length") - F.col("depth") + 1)
    nodes = reached.groupBy("node").agg(
        F.any_value("parent").alias("parent"),
        F.any_value("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.any_value("words")).alias("saved_tokens"),
        (still_to_come > share).alias("top"),
    )
    nodes = written(nodes.unionByName(root), "nodes")
    top = nodes.where("top")
    shards = reached.join(top.select("node"), "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    sheltered = nodes.where("NOT top").join(shards, "conv_id").withColumns({"n_children": F.lit(0), "n_leaves": F.lit(0)})
    below = written(passed_up(sheltered.repartition(tasks, "shard")), "shards")

    sent = below.join(nodes.where("NOT top").select("node", "parent"), "node").join(top.select(F.col("node").alias("parent")), "parent", "left_semi")
    sent = sent.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent"))
    top = top.join(sent, "node", "left").withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("sent", F.lit(0))).fillna(0, ["n_children", "n_leaves"])
    totals = below.unionByName(passed_up(top.repartition(1)))

    described = nodes.select("node", "parent", "depth", "conv_id", "n_convs").join(totals, "node").join(ending_digests(lengths), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = salted_join(described, parents, "parent")
    return named.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
