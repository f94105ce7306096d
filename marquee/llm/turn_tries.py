"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

A burst trie. Every conversation is a path of turn ids, an id standing for the turn and all turns
before it. Paths start in one container under the root. A container with too many different
paths bursts: its top becomes a trie head, and the paths go on in a container for each next turn
id. What remains are small containers, which Spark deals out and sorts; a sweep over a sorted
container opens and closes its nodes in turn. Heads add up what the containers below them give.

Equal conversations are one path with a count, so copies of a conversation never crowd a
container. The ids that end at a node are joined in blocks before they are hashed in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored, text_of
from marquee.session import fits_broadcast

# Different paths that a container holds before it bursts.
CONTAINER_PATHS = 250
# Neighbouring conversation ids that are joined at once.
BLOCK_IDS = 4096
NO_ENDS = hashlib.sha256().hexdigest()

PATH = [("path", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64()))]
CHAINS = pa.schema([("conv_id", pa.int64()), ("end", pa.binary()), *PATH])
SEQUENCES = pa.schema([("end", pa.binary()), *PATH, ("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("heads", pa.list_(pa.binary()))])
PATH_SQL = "path array<binary>, chars array<long>"
COLUMNS = NODES.names[:-1]


def _root() -> Column:
    """The id of the empty path."""
    return F.lit(bytearray())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            yield from batch.slice(start, 500).to_pylist()


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    ready: list[tuple] = []
    for row in rows:
        ready.append(row)
        if len(ready) == 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), schema.types)], schema=schema)
            ready = []
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), schema.types)], schema=schema)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the contents of each conversation's turns into ids that include all turns before."""
    def chains():
        for row in _rows(batches):
            path, at = [], b""
            for turn in row["turns"]:
                at = hashlib.blake2b(at + turn["content"], digest_size=16).digest()
                path.append(at)
            yield row["conv_id"], at, path, [turn["chars"] for turn in row["turns"]]

    return _batched(chains(), CHAINS)


def _fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its blocks of conversation ids, which come in order."""
    def folded():
        path, n, ids = None, 0, None
        for row in _rows(batches):
            if path and path["end"] == row["end"]:
                ids.update(b",")
            else:
                if path:
                    yield path["end"], path["path"], path["chars"], path["conv_id"], n, ids.hexdigest()
                path, n, ids = row, 0, hashlib.sha256()
            ids.update(row["ids"].encode())
            n += row["n"]
        if path:
            yield path["end"], path["path"], path["chars"], path["conv_id"], n, ids.hexdigest()

    return _batched(folded(), SEQUENCES)


class _Node:
    """A node whose subtree is being swept; finished children wait for its smallest member."""

    __slots__ = ("depth", "chars", "conv_id", "n", "leaves", "saved", "ends", "children", "waiting")

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars = depth, chars
        self.conv_id, self.n, self.leaves, self.saved, self.ends = None, 0, 0, 0, NO_ENDS
        self.children, self.waiting = 0, []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose paths come in order. A container's top names the heads above it."""
    def closed(stack: list[_Node], depth: int, row: dict) -> Iterator[tuple]:
        while stack and stack[-1].depth > depth:
            node = stack.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.chars
            for child in node.waiting:
                yield (*child[:2], node.conv_id, *child[2:], None)
            mine = (node.conv_id, node.depth, node.n, node.children, node.leaves, node.saved, node.ends)
            if stack:
                above = stack[-1]
                above.add(node.conv_id, node.n)
                above.leaves += node.leaves
                above.saved += node.saved
                above.waiting.append(mine)
            else:
                yield (*mine[:2], row["head_conv_id"], *mine[2:], row["path"][:row["head_depth"]])

    def nodes():
        stack: list[_Node] = []
        last: dict = {}
        for row in _rows(batches):
            path, common = row["path"], row["head_depth"]
            if last:
                before = last["path"]
                while common < min(len(path), len(before)) and path[common] == before[common]:
                    common += 1
                # Without a common node below the head it is another container.
                yield from closed(stack, common if common > row["head_depth"] else 0, last)
            for depth in range(common, len(path)):
                if stack:
                    stack[-1].children += 1
                stack.append(_Node(depth + 1, row["chars"][depth]))
            stack[-1].add(row["conv_id"], row["n"])
            stack[-1].ends = row["ends_sha256"]
            last = row
        yield from closed(stack, 0, last)

    return _batched(nodes(), NODES)


def turn_paths(turns: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Every different conversation once: its path, smallest id, count and the hash of its ids."""
    speaker = text_of(role)
    content = F.unhex(F.sha2(F.concat(F.length(speaker).cast("string"), F.lit(":"), speaker, text_of(text)), 256))
    rows = turns.select(F.col(conv).cast("long").alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), content.alias("content"), F.length(text_of(text)).cast("long").alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    chains = whole.mapInArrow(_chain, f"conv_id long, end binary, {PATH_SQL}")

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = chains.groupBy("end", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.first("path").alias("path"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n"), ids.alias("ids"))
    folded = blocks.repartition("end").sortWithinPartitions("end", "block").mapInArrow(
        _fold_blocks, f"end binary, {PATH_SQL}, conv_id long, n long, ends_sha256 string")
    return stored(folded, "turn_paths")


def burst(paths: DataFrame, container_paths: int) -> tuple[DataFrame, int]:
    """The trie heads, which are the nodes that more than ``container_paths`` paths go through,
    and the depth of the deepest. Depths are taken up in ranges that double in length."""
    root = paths.agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n")).where("n > 0").select(
        _root().alias("id"), F.lit(0).alias("depth"), "conv_id", "n", F.lit(0).cast("long").alias("chars"),
        F.array().cast("array<binary>").alias("path"))
    found, first, last, deepest = [stored(root, "trie_root")], 1, 1, 0
    while True:
        steps = F.sequence(F.lit(first), F.least(F.size("path"), F.lit(last)))
        through = paths.where(F.size("path") >= first).withColumn("depth", F.explode(steps))
        heads = through.groupBy(F.col("path")[F.col("depth") - 1].alias("id"), "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.first(F.col("chars")[F.col("depth") - 1]).alias("chars"),
            F.first(F.slice("path", 1, F.col("depth"))).alias("path"), F.count("*").alias("paths"))
        found.append(stored(heads.where(F.col("paths") > container_paths).drop("paths"), "trie_heads"))
        reached = found[-1].agg(F.max("depth")).first()[0]
        deepest = reached or deepest
        if reached != last:
            break
        first, last = last + 1, 2 * last + 1
    heads = found[0]
    for more in found[1:]:
        heads = heads.union(more)
    return heads, deepest


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """One row for each different sequence of first turns (role and text), the empty one included.

    Returns ``conv_id`` (the smallest of the conversations that start so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below, or the
    node itself), ``saved_tokens`` (characters of the last turn that all but one conversation
    need not repeat, summed over the node and all below) and ``ends_sha256`` (of the ids of the
    conversations that end there, ascending and joined by commas).

    Turns go by their number, null first; those of equal number by their content, repeated rows
    each for itself. A null role or text is an empty one. Ids are whole numbers; rows without a
    conversation id belong to none. ``conversations`` may name further ids, which have no
    turns and end at the root. An empty table has no trie. Other columns are not read.
    """
    paths = turn_paths(turns, conversations, conv_col, turn_col, role_col, text_col)
    heads, deepest = burst(paths, container_paths)

    # The deepest head on each path; only heads can be hot keys of this join, and they are few.
    known = heads.select("id", F.struct("depth", "conv_id").alias("head"))
    known = F.broadcast(known) if fits_broadcast(known.select("id")) else known
    above = paths.select("end", F.explode(F.concat(F.array(_root()), F.slice("path", 1, max(1, deepest)))).alias("id"))
    above = above.join(known, "id").groupBy("end").agg(F.max("head").alias("head"))
    placed = paths.join(above, "end").select(
        "path", "chars", "conv_id", "n", "ends_sha256", F.col("head.depth").alias("head_depth"), F.col("head.conv_id").alias("head_conv_id"))
    containers = placed.where(F.size("path") > F.col("head_depth")).repartition(F.col("path")[F.col("head_depth")])
    kinds = ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in COLUMNS)
    nodes = stored(containers.sortWithinPartitions("path").mapInArrow(_sweep, f"{kinds}, heads array<binary>"), "trie_nodes")

    # What heads get from the containers' tops and from the heads below them.
    saved = ((F.col("n") - 1) * F.col("chars")).alias("saved_tokens")
    parts = nodes.where("heads is not null").select("heads", "n_leaves", "saved_tokens").union(
        heads.where("depth > 0").select(F.slice("path", 1, F.col("depth") - 1), F.lit(0), saved))
    sums = parts.select(
        F.posexplode(F.concat(F.array(_root()), "heads")).alias("at", "id"), F.size("heads").alias("last"), "n_leaves", "saved_tokens")
    sums = sums.groupBy("id").agg(
        F.count_if(F.col("at") == F.col("last")).alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below"))
    parent = F.when(F.col("depth") == 1, _root()).when(F.col("depth") > 1, F.col("path")[F.col("depth") - 2])
    ends = paths.select(F.col("end").alias("id"), "ends_sha256")
    tops = (
        heads.withColumn("parent", parent).join(sums, "id", "left").join(ends, "id", "left")
        .join(heads.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
                F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
                (F.coalesce("below", F.lit(0)) + saved).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
    return nodes.select(COLUMNS).union(tops)
