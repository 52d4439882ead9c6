"""A Merkle manifest of a table: one digest for every row, group and the whole, with proofs.

The rows of a group, in ascending order, are the leaves of a tree in which every two neighbours make the
digest above them; a last one without a neighbour makes one alone. The roots of all groups are
the leaves of one more tree. Trees are stored as aligned blocks of bounded height, whose roots are
the leaves of the next tier of blocks. Inside a block, nodes lie in van Emde Boas order: a subtree is cut at
half its height, and its top and each bottom subtree are stored together, cut again in the same
way. So a path to the root touches few pages, whatever their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsight.sinks import store_and_read, write_table

BLOCK_HEIGHT = 12  # 4096 leaves
SIZE = 64  # characters of a digest
_PATH = "array<struct<digest: string, left: boolean>>"
_LEAF_PATHS = pa.schema([
    ("of", pa.string()), ("at", pa.int64()),
    ("path", pa.list_(pa.struct([("digest", pa.string()), ("left", pa.bool_())])))])


def digest_of(*columns: str) -> Column:
    """Digest of some values of a row: each as its length in bytes, a colon and the value; a dash for null."""
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
        for c in columns)), 256)


def address(depth: int, index: np.ndarray, height: int) -> np.ndarray:
    """Place of nodes of one depth (0: the root) in a tree of ``height`` edges stored in van Emde Boas order."""
    place, levels = np.zeros_like(index), height + 1
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        place = place + (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return place


@lru_cache(maxsize=BLOCK_HEIGHT + 1)
def addresses(height: int) -> list[np.ndarray]:
    """Places of all nodes, level by level from the leaves up."""
    return [address(height - level, np.arange(1 << height - level), height) for level in range(height + 1)]


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class Block(NamedTuple):
    """A subtree whose nodes lie in van Emde Boas order; places of missing nodes are blank."""

    height: int
    leaves: int
    nodes: bytes

    @staticmethod
    def build(leaves: list[str], height: int) -> Block:
        nodes = np.full((2 << height) - 1, b" " * SIZE, f"S{SIZE}")
        level = leaves
        for places in addresses(height):
            nodes[places[: len(level)]] = level
            level = [_joined(level[i: i + 2]) for i in range(0, len(level), 2)]
        return Block(height, len(leaves), nodes.tobytes())

    def node(self, level: int, index: int) -> str:
        at = SIZE * int(addresses(self.height)[level][index])
        return self.nodes[at: at + SIZE].decode()

    def path(self, leaf: int) -> list[dict]:
        """The siblings on the way from a leaf to the block's root, and whether each stands left."""
        found, width = [], self.leaves
        for level in range(self.height):
            if leaf ^ 1 < width:
                found.append({"digest": self.node(level, leaf ^ 1), "left": leaf % 2 == 1})
            else:
                found.append({"digest": "", "left": False})
            leaf, width = leaf // 2, (width + 1) // 2
        return found


def fold(leaf: str, path: list[dict]) -> str:
    """The root that a leaf leads to with the given siblings; an empty one stands for none."""
    for step in path:
        leaf = _joined([step["digest"], leaf] if step["left"] else [leaf, step["digest"]])
    return leaf


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with each row's ``index`` within its ``tree`` by the columns ``order``, and the tree's ``size``.

    Rows are sorted over all partitions and stored; then partitions are counted, and each row's
    place in its partition is added to the rows in the partitions before. No tree has to fit in one task.
    """
    placed = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = store_and_read(placed.withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("row", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("tree").alias("of"), "part", "first", F.sum("n").over(tree).alias("size"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    met = placed.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
    return met.withColumn("index", F.col("row") - F.col("first") + F.col("before")).drop("of", "part", "first", "before", "row")


def _blocks(leaves: DataFrame) -> DataFrame:
    """The blocks over the leaves (tree, index, size, digest) of one tier, with each one's root."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        index, size = table["index"][0].as_py(), table["size"][0].as_py()
        block = Block.build(table["digest"].to_pylist(), min(BLOCK_HEIGHT, (size - 1).bit_length()))
        return pa.table({
            "tree": table["tree"][:1], "index": [index >> BLOCK_HEIGHT], "size": [((size - 1) >> BLOCK_HEIGHT) + 1],
            "digest": [block.node(block.height, 0)], **{name: [value] for name, value in block._asdict().items()},
        }).cast(schema)

    schema = pa.schema([("tree", pa.string()), ("index", pa.int64()), ("size", pa.int64()), ("digest", pa.string()),
                        ("height", pa.int32()), ("leaves", pa.int32()), ("nodes", pa.binary())])
    rows = leaves.select("tree", "index", "size", "digest")
    return rows.groupBy("tree", F.shiftright("index", BLOCK_HEIGHT).alias("block")).applyInArrow(
        build, "tree string, index long, size long, digest string, height int, leaves int, nodes binary")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The stored blocks of all trees, tier by tier; a tree ends in the tier where it has one block."""
    tiers = []
    while True:
        tiers.append(store_and_read(_blocks(leaves), "manifest-blocks"))
        leaves = tiers[-1].where("size > 1")
        if leaves.isEmpty():
            return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [t.where("size = 1").select("tree", "digest") for t in tiers])


def _leaf_paths(blocks: DataFrame) -> DataFrame:
    """(of, at, path): tree, index and path to the root of each leaf of blocks that have a path themselves."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, first = Block(row["height"], row["leaves"], row["nodes"]), row["index"] << BLOCK_HEIGHT
                yield pa.RecordBatch.from_pylist(
                    [{"of": row["tree"], "at": first + i, "path": block.path(i) + row["path"]} for i in range(block.leaves)],
                    _LEAF_PATHS)

    return blocks.mapInArrow(spread, f"of string, at long, path {_PATH}")


def _with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest tier, each with the path from its root to the root of all.

    ``above`` holds the path (of, path) from the root of each tree on.
    """
    blocks = None
    for tier in reversed(tiers):
        same_tree = F.col("tree").eqNullSafe(F.col("of"))
        found = tier.where("size = 1").join(above, same_tree).drop("of")
        if blocks is not None:
            inner = tier.where("size > 1").join(_leaf_paths(blocks), same_tree & (F.col("index") == F.col("at")))
            found = found.union(inner.drop("of", "at"))
        blocks = found
    return blocks


def write_manifest(docs: DataFrame, columns: list[str], path: str, key: str = "doc_id", group: str = "lang") -> None:
    """Write the manifest of a table to a new folder: its leaves and its blocks.

    A row's digest covers ``columns``. The rows of a ``group`` are in ascending order of ``key``, rows that share
    a key in order of their digests. Groups are in ascending order too, null first.
    """
    spark = docs.sparkSession
    nothing = F.lit(None).cast("string")
    leaves = docs.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), digest_of(*columns).alias("digest"))
    write_table(_numbered(store_and_read(leaves, "manifest-digests"), ["key", "digest"]), f"{path}/leaves")
    trees = _tiers(spark.read.parquet(f"{path}/leaves"))
    groups = store_and_read(_numbered(_roots(trees).select(nothing.alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]), "manifest-groups")
    top = _tiers(groups)
    end = spark.range(1).select(nothing.alias("of"), F.array().cast(_PATH).alias("path"))
    above = groups.join(_leaf_paths(_with_paths(top, end)), F.col("index") == F.col("at")).select(
        F.col("group").alias("of"), "path", F.col("digest").alias("subroot"))
    root = _roots(top).first()
    blocks = _with_paths(trees, above.drop("subroot")).join(above.drop("path"), F.col("tree").eqNullSafe(F.col("of"))).drop("of")
    write_table(blocks.withColumn("root", F.lit(root and root["digest"]).cast("string")), f"{path}/blocks")


def check_rows(docs: DataFrame, columns: list[str], path: str, key: str = "doc_id") -> DataFrame:
    """Compare a table with the manifest under ``path``, row by row.

    Returns (key, leaf, subroot, root, proof_sha256, folded_root, verified): the digests that the manifest holds,
    the digest of the siblings from leaf to root, and the root to which the row as it is now
    leads with them. A row that is missing has no folded_root, a new one nothing else; neither
    is verified. Of rows that share a key, the first by digest is compared with the first, and so on.
    """
    copy = F.row_number().over(Window.partitionBy("key").orderBy("digest"))
    listed = docs.sparkSession.read.parquet(f"{path}/leaves").withColumn("copy", copy)
    present = docs.select(F.col(key).alias("key"), digest_of(*columns).alias("digest")).withColumn("copy", copy)
    present = present.select(F.col("key").alias("own"), F.col("digest").alias("now"), F.col("copy").alias("nth"))
    met = listed.join(present, F.col("key").eqNullSafe(F.col("own")) & (F.col("copy") == F.col("nth")), "full").select(
        F.coalesce("key", "own").alias(key), "tree", "index", F.shiftright("index", BLOCK_HEIGHT).alias("block"), "digest", "now")
    met = store_and_read(met, "manifest-check")

    def prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        for block in blocks.to_pylist():  # one, or none
            tree = Block(block["height"], block["leaves"], block["nodes"])
            for row in rows.to_pylist():
                path = tree.path(row["index"] & (1 << BLOCK_HEIGHT) - 1) + block["path"]
                folded = row["now"] and fold(row["now"], path)
                found.append((row[key], row["digest"], block["subroot"], block["root"],
                              _joined([step["digest"] for step in path]), folded, folded == block["root"]))
        columns = zip(*found) if found else [[]] * 7
        return pa.table([pa.array(c, t) for c, t in zip(columns, [rows.schema.field(key).type, *[pa.string()] * 5, pa.bool_()])],
                        [key, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    names = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks")
    proven = met.where("index is not null").groupBy("tree", "block").cogroup(blocks.groupBy("tree", "index")).applyInArrow(
        prove, f"`{key}` {met.schema[key].dataType.simpleString()}, {names}")
    new = met.where("index is null").select(key, *[F.lit(None).cast("string")] * 5, F.lit(False))
    return proven.union(new)
