"""A trie of conversations: which beginnings they share, and what sharing them would save.

A node stands for a distinct sequence of first turns; conversations that begin with it are its members.
A turn is known by a digest of its role and text, and a node by a digest of its turns, so texts are read
once and don't move.

Copies of a conversation are merged first. Then Spark sorts the distinct ones into ranges, so that nearly every
node has all of its members in one task. There a *z-fast trie* takes them in batches (:class:`ZFastTrie`):
a dictionary of compacted nodes, in which the place where a conversation leaves the trie is found in
logarithmically many steps. Its edges are then expanded to one node for each turn. Only nodes on the way
to the first or last conversation of a range can have members elsewhere; these two paths for each task
are merged at the end, in one pass that remembers a single path.

Defined results: a null role or text counts as empty, turns are ordered by number, null first, and then by
digest. Rows without a conversation id belong to none and are left out. Repeated rows are turns said
twice. An empty table gives an empty table. The turn digests of one conversation are held in one task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..sources.snapshot import materialize

#: Distinct conversations in a task.
TASK = 100_000
#: Conversation ids that are written together before their digest is taken.
IDS = 10_000

ROOT = hashlib.md5(b"").digest()


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the turns from its parent's ``extent`` up to its own belong to it alone.
    ``path`` has the digest of every node from the root on, of which this one needs the first ``extent``."""

    __slots__ = ("path", "sizes", "extent", "parent", "children", "count", "least", "ends", "leaves", "saved")

    def __init__(self, path: list[bytes], sizes: list[int], extent: int, parent: Node | None):
        self.path, self.sizes, self.extent, self.parent = path, sizes, extent, parent
        self.children: dict[bytes, Node] = {}
        self.count, self.least, self.ends = 0, None, None
        self.leaves = self.saved = 0

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.parent.extent, self.extent)]


class ZFastTrie:
    """Compacted nodes in a dictionary under their *handles*: the digest of their path at the depth, of those
    that belong to them, which the highest power of two divides."""

    def __init__(self):
        self.root = Node([ROOT], [0], 0, None)
        self.handles: dict[bytes, Node] = {}

    def locate(self, path: list[bytes], start: Node | None = None) -> Node:
        """The deepest node that ``path`` passes through in full, by fat binary search below ``start``."""
        node = start or self.root
        low, high = node.extent, len(path) - 1
        while low < high:
            at = two_fattest(low, high)
            hit = self.handles.get(path[at])
            if hit is None:
                high = at - 1
            elif hit.extent < len(path) and path[hit.extent] == hit.path[hit.extent]:
                node, low = hit, hit.extent
            else:
                return hit.parent
        return node

    def insert(self, batch: list[tuple]) -> None:
        """Add (path, sizes, count, least id, ends) for each conversation. All are located first; those that
        leave the trie at one node are added together, from there on."""
        exits: dict[Node, list[tuple]] = {}
        for row in batch:
            exits.setdefault(self.locate(row[0]), []).append(row)
        for node, rows in exits.items():
            for path, sizes, count, least, ends in rows:
                end = self._end_of(path, sizes, self.locate(path, node))
                end.count, end.least, end.ends = count, least, ends

    def _end_of(self, path: list[bytes], sizes: list[int], node: Node) -> Node:
        """The node where ``path`` ends, made if need be; ``node`` is the last that it passes through."""
        last = len(path) - 1
        if node.extent == last:
            return node
        step = path[node.extent + 1]
        child = node.children.get(step)
        if child is None:
            return self._add(Node(path, sizes, last, node))
        # The path leaves inside the child's edge: the edge is parted after the last common turn.
        common, beyond = node.extent + 1, min(last + 1, child.extent)
        while beyond - common > 1:
            middle = (common + beyond) // 2
            if path[middle] == child.path[middle]:
                common = middle
            else:
                beyond = middle
        del self.handles[child.handle]
        parted = self._add(Node(child.path, child.sizes, common, node))
        child.parent = parted
        self._add(child)
        return parted if common == last else self._add(Node(path, sizes, last, parted))

    def _add(self, node: Node) -> Node:
        node.parent.children[node.path[node.parent.extent + 1]] = node
        self.handles[node.handle] = node
        return node

    def nodes(self) -> list[Node]:
        """All compacted nodes, a parent before its children."""
        out, todo = [], [self.root]
        while todo:
            out.append(todo.pop())
            todo += out[-1].children.values()
        return out


def conversation_paths(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text", also: DataFrame | None = None) -> DataFrame:
    """(conv_id, node, path, sizes) for each conversation: the node where it ends, the nodes on the way
    there (without the root), and the UTF-8 bytes of its turns. ``also`` names conversations by
    ``conv_col`` that may have no turn; they end at the root."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"),
                    F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(conv_col).alias("conv_id"), said.alias("said"))
    if also is not None:
        rows = rows.union(also.select(F.col(conv_col), F.lit(None)).distinct())
    held = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def walk(batches):
        import pyarrow as pa

        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                node, path = ROOT, []
                for digest in digests:
                    node = hashlib.md5(node + digest).digest()
                    path.append(node)
                paths.append(path)
            ends = [path[-1] if path else ROOT for path in paths]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends, pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                                              batch.column(2)], names=["conv_id", "node", "path", "sizes"])

    return held.select("conv_id", "said.digest", "said.size").mapInArrow(
        walk, "conv_id long, node binary, path array<binary>, sizes array<long>")


def end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): for each node where conversations end, the SHA-256 digest of their ids in rising
    order, joined by commas. Many copies of a conversation give many ids, so these are joined in
    blocks, and the digest reads one block after another."""
    blocks = (paths.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("block"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches):
        import pyarrow as pa

        now, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == now:
                    state.update(b"," + ids.encode())
                    continue
                if now is not None:
                    nodes.append(now)
                    digests.append(state.hexdigest())
                now, state = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


#: ``place`` is set where a node may have members elsewhere.
_NODE = ("node binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, place long")


def _batch(rows: list[tuple], fields: StructType):
    import pyarrow as pa

    schema = to_arrow_schema(fields)
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], names=schema.names)


def expanded(trie: ZFastTrie, shared: dict[Node, int]):
    """(compacted node, its rows without ``place``), one row for each of its turns. A node in ``shared``
    counts only what hangs from it and isn't shared itself."""
    order = trie.nodes()
    for v in reversed(order[1:]):
        p = v.parent
        p.count += v.count
        p.least = v.least if p.least is None else min(p.least, v.least)
        if v not in shared:
            v.leaves = v.leaves or 1
            p.leaves += v.leaves
            p.saved += v.saved + (v.count - 1) * sum(v.sizes[p.extent + 1 : v.extent + 1])
    for v in order:
        whole, rows, first = v not in shared, [], v.parent.extent + 1 if v.parent else 0
        children, leaves, saved = sum(c not in shared for c in v.children.values()), v.leaves, v.saved
        for depth in range(v.extent, first - 1, -1):
            above = (v.least if depth > first else None if v.parent in shared else v.parent.least) if whole else None
            saved += (v.count - 1) * v.sizes[depth] if whole else 0
            rows.append((v.path[depth], v.path[depth - 1] if depth else None, depth, v.sizes[depth], v.least, above, v.count,
                         children, leaves, saved, v.ends if depth == v.extent else None))
            children, leaves, saved = (1, leaves, saved) if whole else (0, 0, 0)
        yield v, rows[::-1]


def range_nodes(distinct: DataFrame, tasks: int) -> DataFrame:
    """The nodes (``_NODE``) of distinct conversations, built range by range."""
    fields = StructType.fromDDL(_NODE)

    def build(batches):
        from pyspark import TaskContext

        trie, ends = ZFastTrie(), []
        for batch in batches:
            rows = [([ROOT, *path], [0, *sizes], *others) for path, sizes, *others in zip(*(c.to_pylist() for c in batch.columns))]
            if rows:
                trie.insert(rows)
                ends = [f(ends + [r[0] for r in rows]) for f in (min, max)]
        # The ways to the first and the last conversation, in the order of paths.
        shared: dict[Node, int] = {}
        for path in ends:
            node, way = trie.locate(path), []
            while node:
                way.append(node)
                node = node.parent
            for node in reversed(way):
                shared.setdefault(node, len(shared))
        inner, outer = [], [[] for _ in shared]
        for node, rows in expanded(trie, shared) if ends else ():
            if node in shared:
                outer[shared[node]] = rows
                continue
            inner += [(*r, None) for r in rows]
            if len(inner) > 20_000:
                yield _batch(inner, fields)
                inner = []
        base = TaskContext.get().partitionId() << 40
        yield _batch(inner + [(*r, base + k) for k, r in enumerate(r for rows in outer for r in rows)], fields)

    return distinct.repartitionByRange(tasks, "path").select("path", "sizes", "count", "least", "ends_sha256").mapInArrow(build, fields)


def joined_ways(shared: DataFrame) -> DataFrame:
    """Whole nodes from shared ones. They come in the order of paths, so only the nodes above the current
    one are remembered; there are at most two paths for each task of :func:`range_nodes`."""
    merged = shared.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("size").alias("size"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.min("place").alias("place"))
    fields = StructType.fromDDL("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
                                "n_leaves long, saved_tokens long, ends_sha256 string")

    def climb(batches):
        open_: list[list] = []
        done: list[tuple] = []

        def close():
            node, depth, size, conv, convs, children, leaves, saved, ends = open_.pop()
            leaves, saved, above = leaves or 1, saved + (convs - 1) * size, open_[-1] if open_ else None
            done.append((node, depth, conv, above and above[3], convs, children, leaves, saved, ends))
            if above:
                above[5:8] = above[5] + 1, above[6] + leaves, above[7] + saved

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                while open_ and open_[-1][1] >= row[1]:
                    close()
                open_.append(list(row))
            yield _batch(done, fields)
            done.clear()
        while open_:
            close()
        yield _batch(done, fields)

    return merged.coalesce(1).sortWithinPartitions("place").drop("place").mapInArrow(climb, fields)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row for each node of the conversations in ``paths`` (see :func:`conversation_paths`; a written table):

    ``node``; ``depth``, its number of turns; ``conv_id``, its smallest member, and ``parent_conv_id``, its parent's
    (null for the root); ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes in its subtree,
    itself included; ``saved_tokens``, the bytes of text that its subtree's members repeat; and ``ends_sha256``, the
    digest of the members that end there (see :func:`end_digests`)."""
    copies = paths.groupBy("node").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                       F.count("*").alias("count"), F.min("conv_id").alias("least"))
    distinct = materialize(copies.join(end_digests(paths), "node"), "distinct-conversations")
    nodes = materialize(range_nodes(distinct, distinct.count() // TASK + 1), "trie-nodes")
    whole = materialize(joined_ways(nodes.where("place IS NOT NULL")), "shared-nodes")
    inner = nodes.where("place IS NULL")
    # Left to the planner: the table of shared nodes is small, and is broadcast only if it proves to be.
    hanging = inner.where("parent_conv_id IS NULL").drop("parent_conv_id").join(
        whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    out = whole.unionByName(inner.where("parent_conv_id IS NOT NULL").select(whole.columns)).unionByName(hanging.select(whole.columns))
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
