"""A hash tree over a dataset, to prove single rows against one root.

Each row is a leaf.  The leaves of a group (a source, say) in order form a tree in which
every three neighbours have one parent, the hash of their digests; the groups' top hashes
form another such tree, whose top is the root of the dataset.

While a parent is hashed, a copy of the hash state is kept before each child.  To test a
row that may have changed, its new digest enters the kept state of its own slot, and only
the siblings to the right follow; what stands to the left is never hashed again.

Trees are built in tiles of ``3 ** LEVELS`` neighbours.  A tile is the unit of work, so a group of
any size is spread over many tasks, and hash states stay in the task that made them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.scratch import written

ARITY = 3
#: Levels of the tree within a tile.
LEVELS = 6

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE = ["tree", "at", "size", "digest"]
_PATH = "left array<string>, right array<string>, subroot string, root string"


def leaf(values: Sequence[Column]) -> Column:
    """Digest of a row: every value with its length in bytes before it, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Slots:
    """One level of a tile: the hash state before each node, and the siblings at both sides."""

    def __init__(self, nodes: list[bytes]):
        self.states, self.left, self.right, self.parents = [], [], [], []
        for a in range(0, len(nodes), ARITY):
            run = nodes[a : a + ARITY]
            state = hashlib.sha256()
            for k, node in enumerate(run):
                self.states.append(state.copy())
                self.left.append(b"".join(run[:k]))
                self.right.append(b"".join(run[k + 1 :]))
                state.update(node)
            self.parents.append(state.hexdigest().encode())


def _resumed(state, node: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(node + right)
    return state.hexdigest().encode()


class Tile:
    """Neighbouring nodes with their common ancestors."""

    def __init__(self, nodes: list[bytes], tree_size: int, levels: int):
        self.levels: list[Slots] = []
        # A tree of several tiles goes on above them, so even a lone last node is hashed on every level.
        while len(self.levels) < levels and (tree_size > ARITY**levels or len(nodes) > 1):
            self.levels.append(Slots(nodes))
            nodes = self.levels[-1].parents
        self.top = nodes[0]

    def path(self, k: int) -> tuple[list[bytes], list[bytes]]:
        """Siblings of node ``k`` and of its ancestors, from the bottom up."""
        left, right = [], []
        for level in self.levels:
            left.append(level.left[k])
            right.append(level.right[k])
            k //= ARITY
        return left, right

    def folded(self, k: int, node: bytes) -> bytes:
        """The tile's top if node ``k`` were ``node``."""
        for level in self.levels:
            node = _resumed(level.states[k], node, level.right[k])
            k //= ARITY
        return node


def _tile(table: pa.Table, levels: int) -> tuple[pa.Table, Tile]:
    table = table.sort_by("at")
    return table, Tile([d.encode() for d in table.column("digest").to_pylist()], table.column("size")[0].as_py(), levels)


def _top(table: pa.Table, levels: int) -> pa.Table:
    first = table.slice(0, 1)
    size = first.column("size")[0].as_py()
    columns = {
        "tree": first.column("tree"),
        "at": pa.array([first.column("at")[0].as_py() // ARITY**levels]),
        "size": pa.array([-(-size // ARITY**levels)]),
        "digest": pa.array([_tile(table, levels)[1].top.decode()]),
    }
    return pa.table(columns)


def _down(table: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The path of each node of a tile to the root, given that of the tile's top."""
    table, tile = _tile(table, levels)
    rest = above.to_pylist()[0]
    paths = [tile.path(k) for k in range(table.num_rows)]
    columns = {
        "tree": table.column("tree"),
        "at": table.column("at"),
        "left": pa.array([[x.decode() for x in a] + rest["left"] for a, _ in paths], pa.list_(pa.string())),
        "right": pa.array([[x.decode() for x in b] + rest["right"] for _, b in paths], pa.list_(pa.string())),
        "subroot": pa.array([rest["subroot"]] * table.num_rows, pa.string()),
        "root": pa.array([rest["root"]] * table.num_rows, pa.string()),
    }
    return pa.table(columns)


_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _proofs(table: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof of each row of a tile, and the root that the row as received leads to."""
    table, tile = _tile(table, levels)
    rest = above.to_pylist()[0]
    higher = [(hashlib.sha256(a.encode()), b.encode()) for a, b in zip(rest["left"], rest["right"])]
    others = "".join(a + b for a, b in zip(rest["left"], rest["right"])).encode()
    proofs, roots = [], []
    for k, received in enumerate(table.column("received").to_pylist()):
        left, right = tile.path(k)
        proofs.append(hashlib.sha256(b"".join(a + b for a, b in zip(left, right)) + others).hexdigest())
        node = tile.folded(k, received.encode())
        for state, siblings in higher:
            node = _resumed(state, node, siblings)
        roots.append(node.decode())
    columns = {
        "doc_id": table.column("doc_id"),
        "leaf": table.column("digest"),
        "subroot": pa.array([rest["subroot"]] * table.num_rows, pa.string()),
        "root": pa.array([rest["root"]] * table.num_rows, pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(roots, pa.string()),
        "verified": pa.array([r == rest["root"] for r in roots], pa.bool_()),
    }
    return pa.table(columns)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (with ``tree``) with their place ``at`` in the tree by ``order``, and the tree's ``size``.

    Rows are sorted into ranges; only the number of rows of each tree in each range is
    added up, so one tree may hold most rows.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = written(ordered.withColumn("row", F.monotonically_increasing_id()), "tree-nodes")
    part = F.shiftright("row", 33)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ordered.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


class _Forest:
    """Trees of nodes with ``tree``, ``at``, ``size`` and ``digest``, built and read tile by tile."""

    def __init__(self, nodes: DataFrame, levels: int):
        self.levels = levels
        #: The nodes, the tops of their tiles, the tops of those, and so on to one node for each tree.
        self.tiers = [nodes]
        while len(self.tiers) == 1 or not self.tiers[-1].where("size > 1").isEmpty():
            tops = self._tiles(self.tiers[-1].select(*_NODE)).applyInArrow(lambda t: _top(t, levels), "tree string, at long, size long, digest string")
            self.tiers.append(written(tops, "tree-tops"))

    def _tiles(self, nodes: DataFrame):
        return nodes.withColumn("tile", F.floor(F.col("at") / ARITY**self.levels)).groupBy("tree", "tile")

    def below(self, tier: int, paths: DataFrame):
        """The tiles of a tier, each beside the path of its top."""
        nodes = self.tiers[tier] if tier == 0 else self.tiers[tier].select(*_NODE)
        return self._tiles(nodes).cogroup(paths.withColumnRenamed("at", "tile").groupBy("tree", "tile"))

    def paths(self, paths: DataFrame, tier: int) -> DataFrame:
        """Paths of a tier's nodes, from those of the trees' tops."""
        levels = self.levels
        for k in range(len(self.tiers) - 2, tier - 1, -1):
            paths = written(self.below(k, paths).applyInArrow(lambda t, a: _down(t, a, levels), f"tree string, at long, {_PATH}"), "tree-paths")
        return paths


def prove_rows(docs: DataFrame, received: dict[str, Column] | None = None, fields: Sequence[str] = FIELDS, group: str = "source", levels: int = LEVELS) -> DataFrame:
    """Every row's place in the hash tree of ``docs``, and whether the row as received still leads to the root.

    ``received`` gives, for some of the ``fields``, the values of the copy to be tested; without
    it the rows test themselves.  Returned are ``doc_id``, the row's digest ``leaf``, its group's
    top ``subroot``, the dataset's ``root``, ``proof_sha256`` (digest of all siblings on the way
    to the root), ``folded_root`` (what the received row leads to) and ``verified``.

    Groups are ordered bytewise, rows without one first; rows are ordered by ``doc_id`` (null
    first) and, where it repeats, by digest.  A null value differs from an empty one.  An empty
    table gives no rows.  ``levels`` is the height of a tile and changes no result.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        tree.alias("tree"),
        leaf([F.col(f) for f in fields]).alias("digest"),
        leaf([received.get(f, F.col(f)) for f in fields]).alias("received"),
    )
    groups = _Forest(_placed(rows, "doc_id", "digest"), levels)
    subroots = _placed(groups.tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    whole = _Forest(subroots, levels)
    nothing = F.array().cast("array<string>")
    top = whole.tiers[-1].select("tree", "at", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = whole.paths(top, 0).select("at", "left", "right", "root")
    named = subroots.select("at", F.col("group").alias("tree"), F.col("digest").alias("subroot"))
    tops = named.join(paths, "at").select("tree", F.lit(0).cast("long").alias("at"), "left", "right", "subroot", "root")
    return groups.below(0, groups.paths(tops, 1)).applyInArrow(lambda t, a: _proofs(t, a, levels), _PROOF)
