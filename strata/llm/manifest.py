"""A Merkle manifest of a dataset, and checks of rows against it.

Every row is a leaf of the hash tree of its group; the roots of the groups
lead to one root for the dataset. Each parent keeps a copy of its hash state
from before every child. To check a changed row, the matching state goes on
with the new digest and the siblings to its right, so that nothing to its left
is hashed again.

Tasks build and fold blocks of neighbouring nodes. The path above a block is
the same for all its nodes and travels once.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import stored

#: A task folds this many levels of a tree at once, in blocks of at most ``2 ** LEVELS`` nodes.
LEVELS = 12
NODE = "_tree long, _at long, _nodes long, _digest string"
PATH = "_tree long, _at long, _before array<string>, _after array<string>, subroot string, root string"
PROOF = T.StructType().add("subroot", "string").add("root", "string").add("proof_sha256", "string").add("folded_root", "string").add("verified", "boolean")


def row_digest(*values: Column) -> Column:
    """Digest of some values: each as its length in bytes, a colon and itself, or ``-`` where null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Block:
    """Neighbouring nodes of one level and their ancestors up to ``root``.

    ``slots`` has for every level and node the parent's hash state before it,
    and its siblings to the left and to the right.
    """

    def __init__(self, digests: list[str], nodes_in_tree: int, levels: int):
        nodes, self.slots = [d.encode() for d in digests], []
        for _ in range(min(levels, (nodes_in_tree - 1).bit_length())):
            slots, parents = [], []
            for at in range(0, len(nodes), 2):
                left, right = nodes[at], b"".join(nodes[at + 1:at + 2])
                state = sha256()
                slots.append((state.copy(), b"", right))
                state.update(left)
                if right:
                    slots.append((state.copy(), left, b""))
                    state.update(right)
                parents.append(state.hexdigest().encode())
            self.slots.append(slots)
            nodes = parents
        self.root = nodes[0].decode()

    def path(self, at: int) -> list[tuple]:
        return [slots[at >> level] for level, slots in enumerate(self.slots)]


def fold(digest: str, path: list[tuple]) -> str:
    """The root that follows from a node's digest, resuming each parent's state at the node's place."""
    node = digest.encode()
    for state, _, right in path:
        state = state.copy()
        state.update(node + right)
        node = state.hexdigest().encode()
    return node.decode()


def _number(rows: DataFrame, group: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Sort rows by group and order; where each group starts in each sorted part, and with what number.

    Only row counts are gathered, so one group may hold any share of the rows.
    """
    placed = stored(rows.orderBy(*group, *order).withColumn("_place", F.monotonically_increasing_id()), "sorted-leaves")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    whole = Window.partitionBy(*group)
    counts = (placed.groupBy(*group, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
              .select(*group, "_part", "_first", F.sum("_rows").over(whole).alias("_nodes"), F.coalesce(
                  F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start")))
    return placed, counts


def _place_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add the number of each leaf's tree (``_tree``), its number there (``_at``) and the leaves there (``_nodes``)."""
    placed, counts = _number(leaves, ["_group"], order)
    groups, starts = _number(counts.select("_group").distinct().withColumn("_all", F.lit(0)), ["_all"], ["_group"])
    trees = groups.join(starts, ["_all", "_part"]).select(
        F.col("_group").alias("_named"), (F.col("_place") - F.col("_first") + F.col("_start")).alias("_tree"))
    starts = stored(counts.join(trees, F.col("_group").eqNullSafe(F.col("_named"))).drop("_named")
                    .withColumnsRenamed({"_group": "_named", "_part": "_named_part"}), "tree-starts")
    return (placed.join(starts, F.col("_group").eqNullSafe(F.col("_named")) & (F.col("_part") == F.col("_named_part")))
            .withColumn("_at", F.col("_place") - F.col("_first") + F.col("_start"))
            .drop("_place", "_part", "_first", "_start", "_named", "_named_part", "_group"))


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("_tree", F.shiftright("_at", levels).alias("_block"))


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The given nodes and, block by block, their ancestors until every tree has one."""

    def parent(block: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        tree, at, nodes = (block[c][0].as_py() for c in ("_tree", "_at", "_nodes"))
        return pa.table([[tree], [at >> levels], [-(-nodes >> levels)], [Block(block["_digest"].to_pylist(), nodes, levels).root]],
                        ["_tree", "_at", "_nodes", "_digest"])

    reached = [nodes]
    while (reached[-1].agg(F.max("_nodes")).first()[0] or 1) > 1:
        reached.append(stored(_blocks(reached[-1], levels).applyInArrow(parent, NODE), "tree-nodes"))
    return reached


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The path of every node, from the paths of its blocks' roots."""

    def paths(block: pa.Table, top: pa.Table) -> pa.Table:
        block, top = block.sort_by("_at"), top.to_pylist()[0]
        built, rows = Block(block["_digest"].to_pylist(), block["_nodes"][0].as_py(), levels), []
        for nth, at in enumerate(block["_at"].to_pylist()):
            own = built.path(nth)
            rows.append({**top, "_at": at, "_before": [s[1].decode() for s in own] + top["_before"],
                         "_after": [s[2].decode() for s in own] + top["_after"]})
        return pa.Table.from_pylist(rows, top_schema)

    top_schema = pa.schema([("_tree", pa.int64()), ("_at", pa.int64()), ("_before", pa.list_(pa.string())),
                            ("_after", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())])
    return _blocks(nodes, levels).cogroup(above.groupBy("_tree", F.col("_at").alias("_block"))).applyInArrow(paths, PATH)


def _prove(leaves: DataFrame, above: DataFrame, claim: str, levels: int) -> DataFrame:
    kept = [f for f in leaves.schema.fields if f.name not in ("_tree", "_at", "_nodes", "_digest")]
    names = [f.name for f in kept if f.name != claim]

    def proofs(block: pa.Table, top: pa.Table) -> pa.Table:
        block, top = block.sort_by("_at"), top.to_pylist()[0]
        built = Block(block["_digest"].to_pylist(), block["_nodes"][0].as_py(), levels)
        # The states above the block are rebuilt once and then resumed for each of its leaves.
        upper = [(sha256(b.encode()), b.encode(), a.encode()) for b, a in zip(top["_before"], top["_after"])]
        paths = [built.path(nth) + upper for nth in range(len(block))]
        folded = [fold(c, path) for c, path in zip(block[claim].to_pylist(), paths)]
        added = [[top["subroot"]] * len(block), [top["root"]] * len(block),
                 [sha256(b"".join(s[1] + s[2] for s in path)).hexdigest() for path in paths], folded, [f == top["root"] for f in folded]]
        return pa.table([*block.select(names).columns, *map(pa.array, added)], [*names, *PROOF.names])

    schema = T.StructType([*(f for f in kept if f.name != claim), *PROOF.fields])
    return _blocks(leaves, levels).cogroup(above.groupBy("_tree", F.col("_at").alias("_block"))).applyInArrow(proofs, schema)


def check_rows(rows: DataFrame, group: str, id: str, leaf: str, claim: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest over the digests in ``leaf`` and fold those in ``claim`` against it.

    The leaves of a group stand in the order of their ids, then digests. Every
    two neighbours are hashed into their parent, a lone last one by itself,
    until one is left, the ``subroot``. The subroots, ordered by group, lead
    to the ``root`` in the same way. Adds both, ``proof_sha256`` (digest of
    the row's siblings from the leaf to the root), ``folded_root`` (the root
    that the claimed digest leads to) and ``verified`` (whether they agree).

    ``claim`` and ``group`` go, and columns with the added names are replaced.
    Null groups form the first group; null ids come first. Repeated rows are
    leaves of their own. An empty table stays empty.
    """
    leaves = stored(rows.drop(*PROOF.names).withColumns({"_group": F.col(group), "_digest": F.col(leaf)}).drop(group), "leaves")
    placed = stored(_place_leaves(leaves, [id, "_digest"]), "placed-leaves")
    heights = _climb(placed.select("_tree", "_at", "_nodes", "_digest"), levels)

    tops = heights[-1]
    trees = stored(tops.select(F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_at"),
                               F.lit(tops.count()).cast("long").alias("_nodes"), "_digest"), "subroots")
    forest = _climb(trees, levels)
    none = F.array().cast("array<string>")
    paths = forest[-1].select("_tree", "_at", none.alias("_before"), none.alias("_after"), F.lit("").alias("subroot"), F.col("_digest").alias("root"))
    for nodes in reversed(forest[:-1]):
        paths = _descend(nodes, paths, levels)
    paths = paths.select(F.col("_at").alias("_tree"), F.lit(0).cast("long").alias("_at"), "_before", "_after", "root").join(
        trees.select(F.col("_at").alias("_tree"), F.col("_digest").alias("subroot")), "_tree")
    paths = paths.select("_tree", "_at", "_before", "_after", "subroot", "root")
    for nodes in reversed(heights[1:-1]):
        paths = _descend(nodes, paths, levels)
    return _prove(placed, paths, claim, levels)
