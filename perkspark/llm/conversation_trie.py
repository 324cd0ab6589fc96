"""A trie of conversations: which of them begin with the same turns, and what sharing those turns would save.

Each conversation is a path of prefix hashes, one for each turn. Spark deals the distinct paths out by their
first turns, so that every batch holds whole branches. A batch is inserted into a z-fast trie: a node stands for a whole
edge and is found under the prefix whose length is the roundest binary number on that edge. So a search finds where a
path leaves the trie in as many steps as its length has binary digits. Edges are then expanded to one node per turn.

A beginning that too many paths share is cut off as a node of its own, and the paths are dealt out anew by what follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkspark.llm.common import saved

#: Distinct paths that a batch should hold, and those with one beginning that are still one batch.
BATCH, LARGEST = 5_000, 20_000
PATH = "path array<binary>, sizes array<long>"
NODE = ("key binary, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long")
FIELDS = [f.split()[0] for f in NODE.split(", ")]


class Node:
    """An edge of the compacted trie, from ``top`` turns (exclusive) to ``depth`` turns, and the paths that end there."""
    __slots__ = ("children", "depth", "first", "n", "parent", "path", "saved", "sizes", "top", "leaves")

    def __init__(self, parent: Node | None, path, sizes, top: int, depth: int):
        self.parent, self.path, self.sizes, self.top, self.depth = parent, path, sizes, top, depth
        self.n = self.children = self.leaves = self.saved = 0
        self.first = None

    def handle(self) -> bytes:
        return self.path[roundest(self.top, self.depth) - 1]


def roundest(a: int, b: int) -> int:
    """The number in (a, b] that the highest power of two divides."""
    return b & (-1 << ((a ^ b).bit_length() - 1))


class ZFastTrie:
    """A trie of paths of prefix hashes; paths that share their first ``cut`` turns may leave those out."""

    def __init__(self):
        self.nodes: list[Node] = []
        self.handles: dict[bytes, Node] = {}
        self.below: dict[bytes, Node] = {}

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self.handles[node.handle()] = self.below[node.path[node.top]] = node
        return node

    def find(self, path, cut: int) -> tuple[Node | None, Node | None]:
        """The deepest node that lies wholly on ``path``, and the edge after it on which ``path`` ends or leaves."""
        a, b, last = cut, len(path), None
        while a < b:
            middle = roundest(a, b)
            node = self.handles.get(path[middle - 1])
            if node is None:
                b = middle - 1
            elif node.depth <= len(path) and path[node.depth - 1] == node.path[node.depth - 1]:
                a, last = node.depth, node
            else:
                return node.parent, node
        return last, self.below.get(path[a]) if a < len(path) else None

    def insert(self, path, sizes, cut: int) -> Node:
        """The node at which ``path`` ends."""
        last, edge = self.find(path, cut)
        if edge is not None:
            same, other = edge.top + 1, min(edge.depth, len(path)) + 1
            while other - same > 1:
                middle = (same + other) // 2
                same, other = (middle, other) if path[middle - 1] == edge.path[middle - 1] else (same, middle)
            last = self._split(edge, same)
        start = last.depth if last else cut
        return last if start == len(path) else self._add(Node(last, path, sizes, start, len(path)))

    def _split(self, edge: Node, depth: int) -> Node:
        del self.handles[edge.handle()]
        upper = Node(edge.parent, edge.path, edge.sizes, edge.top, depth)
        edge.parent, edge.top = upper, depth
        self.handles[edge.handle()] = self.below[edge.path[depth]] = edge
        return self._add(upper)

    def rows(self) -> Iterator[tuple]:
        """Every turn of every edge as a node of its own: the values of ``FIELDS``."""
        deepest_first = sorted(self.nodes, key=lambda n: -n.depth)
        for node in deepest_first:
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * sum(int(s) for s in node.sizes[node.top:node.depth])
            if up := node.parent:
                up.n, up.first = up.n + node.n, node.first if up.first is None else min(up.first, node.first)
                up.children, up.leaves, up.saved = up.children + 1, up.leaves + node.leaves, up.saved + node.saved
        for node in deepest_first:
            saving = node.saved
            for d in range(node.top + 1, node.depth + 1):
                above = node.first if d > node.top + 1 else node.parent and node.parent.first
                yield (node.path[d - 1], d, node.path[d - 2] if d > 1 else b"", node.first, above, node.n,
                       node.children if d == node.depth else 1, node.leaves, saving)
                saving -= (node.n - 1) * int(node.sizes[d - 1])


def _batch(rows: pd.DataFrame) -> pd.DataFrame:
    trie = ZFastTrie()
    for path, sizes, n, first, cut in zip(rows["path"], rows["sizes"], rows["n"], rows["first"], rows["cut"], strict=True):
        end = trie.insert(path, sizes, cut)
        end.n, end.first = n, first
    return pd.DataFrame(trie.rows(), columns=FIELDS).astype({"parent_conv_id": "Int64"})


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns by their hash to the hashes of all beginnings of the conversation."""
    for batch in batches:
        paths = []
        for turns in batch["turns"]:
            path, last = [], b""
            for t in turns:
                last = blake2b(last + t, digest_size=16).digest()
                path.append(last)
            paths.append(path)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "sizes": batch["sizes"]})


def _end_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per path the SHA-256 of its ids, from rows in order of path and id; only one id at a time is in memory."""
    key, digest = None, None
    for batch in batches:
        done = []
        for end, ids in batch.groupby("key", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if end == key:
                digest.update(b"," + text)
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = end, sha256(text)
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def _at(path: str, depth: str) -> Column:
    """The prefix hash after ``depth`` turns; before the first turn it is empty."""
    return F.when(F.col(depth) > 0, F.try_element_at(path, F.col(depth).cast("int"))).otherwise(F.lit(b""))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (the root) to whole conversations.

    ``turns`` has conv_id, turn, role and text; turns with equal numbers are ordered by their content, those without a number
    come first, and repeated rows are turns of their own. Null roles and texts are empty. ``conversations`` (conv_id) may name
    further ones that have no turns. Rows without conv_id are left out, and so are further columns.

    Columns: conv_id, the smallest conversation that begins so; depth in turns; parent_conv_id; n_convs; n_children; n_leaves,
    the beginnings below that nothing continues; saved_tokens, the UTF-8 bytes that sharing each turn below and here would
    save; ends_sha256 of the ids, in order and joined by commas, of the conversations that end here. Without conversations, there
    is no row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    held = (turns.where("conv_id is not null")
            .select("conv_id", F.struct("turn", content.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes")))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        nothing = lambda c, kind: F.coalesce(c, F.array().cast(kind)).alias(c)
        held = ids.join(held, "conv_id", "full").select("conv_id", nothing("turns", "array<binary>"), nothing("sizes", "array<long>"))
    paths = saved(held.mapInPandas(_paths, f"conv_id long, {PATH}").withColumn("depth", F.size("path")), "conversation-paths")
    ends = saved(paths.select(_at("path", "depth").alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
                 .mapInPandas(_end_hashes, "key binary, ends_sha256 string"), "conversation-ends")
    # Equal conversations are one path from here on.
    rows = saved(paths.groupBy(_at("path", "depth").alias("key"))
                 .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.any_value("path").alias("path"),
                      F.any_value("sizes").alias("sizes")).withColumn("cut", F.lit(0).cast("long")), "distinct-paths")

    stems, parts = [], []
    stem = rows.limit(1).select(F.lit(b"").alias("key"), F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("depth"),
                                F.array().cast("array<binary>").alias("path"), F.array().cast("array<long>").alias("sizes"))
    while True:
        # Every row begins with the stem of its first ``cut`` turns.
        stems.append(stem)
        rest = rows.where(F.size("path") > F.col("cut")).withColumn("after", F.try_element_at("path", (F.col("cut") + 1).cast("int")))
        shared = saved(rest.groupBy("after", "cut").agg(F.count("*").alias("paths"), F.min("path").alias("low"), F.max("path").alias("high"),
                                                        F.max_by("sizes", "path").alias("sizes")).where(F.col("paths") > LARGEST)
                       # What the first and the last path in order share, all between them share.
                       .withColumn("depth", F.size(F.filter(F.arrays_zip("low", "high"), lambda p: p["low"] == p["high"])).cast("long"))
                       .select("after", "cut", "depth", F.col("high").alias("path"), "sizes"), "large-branches")
        batches = max(1, rest.count() // BATCH)
        small = rest.join(shared.select("after"), "after", "left_anti")
        parts.append((rows.where(F.size("path") == F.col("cut")).select(_at("path", "cut").alias("key"), "n", "first"),
                      saved(small.groupBy(F.pmod(F.xxhash64("after"), F.lit(batches))).applyInPandas(_batch, NODE), "trie-nodes")))
        if shared.isEmpty():
            break
        rows = saved(rest.drop("cut").join(shared.select("after", "depth"), "after").withColumnRenamed("depth", "cut").drop("after"), "deeper-paths")
        stem = shared.select(_at("path", "depth").alias("key"), "cut", "depth", "path", "sizes")

    nodes, above = None, None
    for stem, (ended, below) in zip(reversed(stems), reversed(parts)):
        # A stem sums up the paths that end at it and the branches that follow it.
        branches = below if above is None else below.unionByName(above)
        sums = (branches.where("parent_conv_id is null").groupBy(F.col("parent").alias("key"))
                .agg(F.sum("n_convs").alias("n"), F.min("conv_id").alias("first"), F.count("*").alias("children"),
                     F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
                .unionByName(ended.select("key", "n", "first"), allowMissingColumns=True).groupBy("key")
                .agg(F.sum("n").alias("n"), F.min("first").alias("first"), *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]))
        above = saved(stem.join(sums, "key").mapInPandas(_stems, NODE), "trie-stems")
        new = below.unionByName(above)
        nodes = new if nodes is None else nodes.unionByName(new)
        stem_ids = above.select(F.col("key").alias("parent"), F.col("conv_id").alias("stem_id"))
        known = stem_ids if stem is stems[-1] else known.unionByName(stem_ids)
    empty = sha256(b"").hexdigest()
    return (nodes.join(known, "parent", "left").join(ends, "key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "stem_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256")))


def _stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of every turn of a stem, from the sums at its end."""
    for batch in batches:
        out = []
        for r in batch.itertuples():
            node = Node(None, r.path, r.sizes, r.cut, r.depth)
            node.n, node.first, node.children, node.leaves, node.saved = r.n, r.first, r.children, r.leaves, r.saved
            trie = ZFastTrie()
            trie.nodes.append(node)
            out += trie.rows() if r.depth else [(b"", 0, None, r.first, None, r.n, r.children, r.leaves or 1, r.saved)]
        yield pd.DataFrame(out, columns=FIELDS).astype({"parent_conv_id": "Int64"})
