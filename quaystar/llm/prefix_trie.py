"""The tree of shared beginnings of conversations, counted at every depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.common import saved, text_of

# A turn's id is two hashes of its role and text; a path has the ids of a conversation's turns in order.
PARTS = 2
PAD = np.iinfo(np.int64).min
CELLS = 4_000_000
NODES = ("shard long, node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends string")
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NO_ENDS = hashlib.sha256().hexdigest()


def turn_paths(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn ids and the bytes of its texts, in order of turn."""
    role, text = text_of("role"), text_of("text")
    turns = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("|"), role).alias("b"),
        F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        turns = turns.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(turns.schema["t"].dataType)))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
                        F.transform("turns", lambda t: t["size"]).alias("sizes"))


def sort_paths(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): paths in order, equal ones by conv_id, and how many ids each shares with the one before.

    The paths are rows of a matrix padded at the end. It has as many columns as fit in CELLS; rows that
    agree in all of them are then sorted by their rest alone, so one long conversation doesn't widen the others.
    """
    n = len(starts)
    width = int(min(lengths.max(initial=0), max(1, CELLS // max(n, 1))))
    columns = np.arange(width)
    matrix = np.where(columns < lengths[:, None], flat[np.minimum(starts[:, None] + columns, len(flat) - 1)], PAD) if width else np.zeros((n, 0), np.int64)
    order = np.lexsort([conv_ids, *matrix.T[::-1]])
    matrix = matrix[order]
    changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
    shared = np.zeros(n, np.int64)
    shared[1:] = np.minimum((~changed).sum(axis=1), lengths[order][1:])
    first = np.flatnonzero(np.concatenate([[True], changed[:, -1]])) if width else np.zeros(0, np.int64)
    for a, b in zip(first.tolist(), [*first[1:].tolist(), n]):
        rows = order[a:b]
        if b - a > 1 and lengths[rows].max() > width:
            inner, more = sort_paths(flat, starts[rows] + width, lengths[rows] - width, conv_ids[rows])
            order[a:b] = rows[inner]
            shared[a + 1:b] = width + more[1:]
    return order, shared


def node_names(path: np.ndarray, depth: int) -> list[str]:
    """Names of the nodes on a path, from the root to a depth."""
    digest, out = hashlib.blake2b(digest_size=16), ["0"]
    for at in range(depth):
        digest.update(path[at * PARTS:(at + 1) * PARTS].tobytes())
        out.append(f"{at + 1}:{digest.hexdigest()}")
    return out


def shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range of paths.

    A node that goes on in the range before or after is open: it has a name, its counts cover this range only, and
    ``ends`` lists ids instead of being their digest. ``parent`` names an open parent.
    """
    column = lambda name: table.column(name).combine_chunks()
    paths, sizes, conv_ids = column("path"), column("sizes"), column("conv_id").to_numpy()
    flat = np.maximum(paths.flatten().to_numpy(), PAD + 1) if len(paths.flatten()) else np.full(1, PAD)
    offsets = paths.offsets.to_numpy().astype(np.int64)
    order, shared = sort_paths(flat, offsets[:-1] - offsets[0], np.diff(offsets), conv_ids)
    before, after, shard = (table.column(name)[0].as_py() for name in ("before", "after", "shard"))
    start = (offsets[:-1] - offsets[0])[order] // PARTS
    length, conv_ids = np.diff(offsets)[order] // PARTS, conv_ids[order]
    low = shared // PARTS
    low[0] = before
    leaf = np.append(low[1:], after) < length
    total = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())])
    common = total[start + np.maximum(low, 0)] - total[start]
    path_of = lambda row: flat[start[row] * PARTS:(start[row] + length[row]) * PARTS]
    left, right = node_names(path_of(0), max(before, 0)), node_names(path_of(-1), max(after, 0))
    last = len(order) - 1

    out: list[list] = [[] for _ in NODES.split(", ")]
    rows, owner = np.arange(len(order)), np.zeros(len(order), np.int64)
    depth = left_to = right_from = 0
    while len(rows):
        opens = low < depth
        inside = ~opens
        opens[0] = True
        first = np.flatnonzero(opens)
        n = np.diff(first, append=len(rows))
        least = np.minimum.reduceat(conv_ids[rows], first)
        ended = length[rows] == depth
        above = total[start[rows] + max(depth - 1, 0)] - total[start[rows]]
        count = lambda values: np.add.reduceat(values.astype(np.int64), first)
        names, parents = [None] * len(first), np.full(len(first), None, object)
        ends = [NO_ENDS] * len(first)
        if after >= depth and rows[-1] == last:
            names[-1] = right[depth]
        if before >= depth:
            names[0] = left[depth]
        if depth:
            if after >= depth - 1:
                parents[rows[first] >= right_from] = right[depth - 1]
            if before >= depth - 1:
                parents[rows[first] < left_to] = left[depth - 1]
        n_ended = count(ended)
        for i in np.flatnonzero(n_ended).tolist():
            ends[i] = ",".join(map(str, conv_ids[rows[first[i]:first[i] + n_ended[i]]].tolist()))
            if names[i] is None:
                ends[i] = hashlib.sha256(ends[i].encode()).hexdigest()
        for i in (0, len(first) - 1):
            if names[i] is not None and not n_ended[i]:
                ends[i] = ""
        for target, values in zip(out, (
                [shard] * len(first), names, parents, least, np.full(len(first), depth), owner[rows[first]], n, count((low <= depth) & ~ended),
                count(leaf[rows]), count(np.where(inside, common[rows] - above, 0)), ends)):
            target.extend(values)
        owner[rows] = np.repeat(least, n)
        left_to, right_from = rows[first[1]] if len(first) > 1 else last + 1, rows[first[-1]]
        # Shorter rows leave; what follows them is compared with the last row that stays.
        longer = np.flatnonzero(~ended)
        if len(longer):
            low = np.minimum.reduceat(low[:longer[-1] + 1], np.concatenate([[0], longer[:-1] + 1]))
        rows = rows[longer]
        depth += 1
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in NODES.split(", ")]
    return pa.table([pa.array(values, kind) for values, kind in zip(out, kinds)], names=[c.split(" ")[0] for c in NODES.split(", ")])


def join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per open node from its parts, which come together and in the order of their ranges."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split(" ") for c in NODES.split(", "))])
    node, digest, written = None, hashlib.sha256(), False

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema=schema)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield finished()
                node, digest, written = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in COUNTS:
                    node[name] += part[name]
            if part["ends"]:
                digest.update((("," if written else "") + part["ends"]).encode())
                written = True
    if node is not None:
        yield finished()


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1_000_000) -> DataFrame:
    """One row for each different beginning of a conversation, from the empty one on.

    Columns: conv_id (the smallest of the conversations that begin so), depth (turns), parent_conv_id (that of the
    beginning without its last turn), n_convs, n_children (ways it goes on), n_leaves (beginnings from here on that never
    go on), saved_tokens (bytes of text that sharing saves from here on) and ends_sha256 (over the ids of the
    conversations that end here, ascending, with commas).

    Turns become two hashes of role and text. Conversations are range-partitioned by their turns into shards of about
    ``shard_turns`` turns, so a shared beginning stays together or spans neighbouring shards. Each shard sorts
    its padded matrix of turn ids and counts the nodes of every depth; only nodes that span shards are then added up.

    ``messages`` needs conv_id, turn, role and text; others are ignored. Null roles and texts are empty; turns without a
    number come first, and those with equal numbers stand in a fixed order. ``conversations`` may list by conv_id
    all conversations there are, so that those without messages count too. Without any conversation the result is empty. The
    ids of one conversation, 24 bytes a turn, must fit in a task's memory.
    """
    paths = saved(turn_paths(messages.filter("conv_id is not null"), conversations), "paths")
    size = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranged = paths.repartitionByRange(max(1, -(-size // shard_turns)), "path", "conv_id")
    shards = saved(ranged.withColumn("shard", F.spark_partition_id().cast("long")), "shards")
    # One row per shard.
    edges = shards.groupBy("shard").agg(F.min("path").alias("least"), F.max("path").alias("most"))
    by_shard = Window.orderBy("shard")

    def in_common(a: str, b: str) -> Column:
        same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
        first = F.array_position(same, False)
        return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).otherwise(
            F.floor(F.when(first > 0, first - 1).otherwise(F.size(a)) / PARTS)).cast("long")

    edges = edges.select("*", F.lag("most").over(by_shard).alias("previous"), F.lead("least").over(by_shard).alias("following"))
    edges = edges.select(F.col("shard").alias("_shard"), in_common("previous", "least").alias("before"), in_common("most", "following").alias("after"))
    nodes = shards.join(edges, F.col("shard") == F.col("_shard")).drop("_shard").groupBy("shard").applyInArrow(shard_nodes, NODES)
    nodes = saved(nodes, "nodes")
    spanning = nodes.filter("node is not null").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(join_open, NODES)
    spanning = saved(spanning, "spanning-nodes")
    parents = spanning.select(F.col("node").alias("_name"), F.col("conv_id").alias("_parent"))
    out = nodes.filter("node is null").union(spanning).join(parents, F.col("parent") == F.col("_name"), "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("_parent", "parent_conv_id"))
    return out.select("conv_id", "depth", parent.alias("parent_conv_id"), *COUNTS, F.col("ends").alias("ends_sha256"))
