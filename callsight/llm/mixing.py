"""Mixing sources to target weights with a hierarchical budget of text.

Sources form a tree, for example domain, language, source. A budget flows from the root
to the leaves in proportion to weights. What a node cannot fill, even by repeating its
documents, goes to its siblings first; only what the whole family cannot fill goes to the
families beside it. Each leaf then gives its documents in a seeded order, in
further rounds (epochs) if its share is larger than it is, up to the last whole document
that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsight.sinks import store_and_read

SLICE_BITS = 10
SPREAD = 64  # tasks that the documents of one leaf are dealt to
_JOINT = "\x1f"


def text_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes; 0 for null. Unlike words, bytes follow tokens in scripts without white space too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                  budget_share: float = 1.0, epochs: int = 2, seed: int = 0) -> DataFrame:
    """The chosen rows of ``docs`` with all their columns, and ``epoch`` (0 for the first time).

    ``levels`` names the columns of the tree from the top; null and empty values are one
    unknown group. ``weights`` gives nodes, as tuples of level values from the top, a weight other than 1; a node of
    weight 0 gives nothing. The budget is ``budget_share`` of all bytes, and no leaf is
    used more than ``epochs`` times. Documents without text cost nothing and go along with
    their leaf. Rows equal in doc_id are taken or left together.
    """
    leaf = F.concat_ws(_JOINT, *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels))
    sizes = store_and_read(
        docs.select(leaf.alias("leaf"), "doc_id", text_bytes(F.col("text")).alias("bytes")), "mixing-sizes")
    leaves = store_and_read(sizes.groupBy("leaf").agg(F.sum("bytes").alias("size")), "mixing-leaves")
    shares = store_and_read(leaf_shares(leaves, len(levels), weights, budget_share, epochs), "mixing-shares")
    plan = store_and_read(_cuts(sizes, shares, seed), "mixing-plan")
    rows = docs.select(F.struct("*").alias("row"), leaf.alias("leaf")).join(plan, "leaf")
    times = F.col("rounds") + (_place(seed, F.col("row.doc_id")) <= F.col("cut")).cast("int")
    return (rows.where(times > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
            .select("row.*", F.col("copy").alias("epoch")))


def leaf_shares(leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float], budget_share: float,
                epochs: int) -> DataFrame:
    """(leaf, size, share): the bytes that each leaf has to give.

    In a family with budget B, node i gets min(room_i, level * weight_i). With the nodes in order of
    room / weight, the level is the largest of (B - room of those before i) / (weight of i and
    those after it): it rises while nodes fill up and falls from the first that does not.
    """
    named = F.create_map(*(F.lit(x) for path, w in weights.items() for x in (_JOINT.join(path), float(w)))) if weights else None

    def node(i: int) -> Column:
        return F.array_join(F.slice(F.split("leaf", _JOINT), 1, i), _JOINT)

    def weight(path: Column) -> Column:
        return F.coalesce(F.try_element_at(named, path), F.lit(1.0)) if weights else F.lit(1.0)

    used = F.lit(True)
    for i in range(1, depth + 1):
        used &= weight(node(i)) > 0
    tree = leaves.withColumn("room", F.when(used, F.col("size") * float(epochs)).otherwise(0.0))
    total = leaves.agg(F.sum("size")).first()[0] or 0
    tree = tree.withColumn("given", F.lit(total * float(budget_share)))
    for i in range(1, depth + 1):
        family = tree.groupBy(node(i - 1).alias("parent"), node(i).alias("node")).agg(
            F.sum("room").alias("room"), F.first("given").alias("given")).withColumn("weight", weight(F.col("node")))
        order = Window.partitionBy("parent").orderBy(F.try_divide("room", "weight").asc_nulls_last(), "node")
        filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        family = family.withColumn("level", F.try_divide(F.col("given") - filled, open_weight))
        level = F.max("level").over(Window.partitionBy("parent"))
        given = family.select("node", F.least("room", F.coalesce(level * F.col("weight"), F.lit(0.0))).alias("given"))
        tree = tree.drop("given").withColumn("node", node(i)).join(given, "node").drop("node")
    return tree.select("leaf", "size", F.floor(F.col("given") + 1e-6).alias("share"))


def _place(seed: int, doc_id: Column) -> Column:
    """A document's place in the order of its leaf's last epoch."""
    return F.xxhash64(F.lit(seed), F.col("rounds"), doc_id)


def _cuts(sizes: DataFrame, shares: DataFrame, seed: int) -> DataFrame:
    """(leaf, rounds, cut): whole rounds through a leaf, and the last place taken in the next.

    Places are summed in slices first, so that only the slice with the cut is sorted. A leaf meets
    its goal in SPREAD parts: one may hold a large part of all documents.
    """
    goal = shares.select(
        "leaf", F.coalesce(F.expr("share div nullif(size, 0)"), F.lit(1)).cast("int").alias("rounds"),
        F.coalesce(F.expr("share % nullif(size, 0)"), F.lit(0)).alias("rest"))
    parts = goal.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = sizes.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    placed = dealt.join(parts, ["leaf", "part"]).withColumn("place", _place(seed, F.col("doc_id"))).withColumn(
        "slice", F.shiftright("place", 64 - SLICE_BITS))
    running = Window.partitionBy("leaf").orderBy("slice")
    slices = placed.groupBy("leaf", "slice").agg(F.sum("bytes").alias("bytes"), F.first("rest").alias("rest")).withColumn(
        "upto", F.sum("bytes").over(running))
    cut_slice = slices.where("upto > rest").groupBy("leaf").agg(
        F.min_by(F.struct("slice", (F.col("upto") - F.col("bytes")).alias("base")), "slice").alias("at")).select("leaf", "at.*")
    inside = placed.join(cut_slice, ["leaf", "slice"]).withColumn(
        "upto", F.col("base") + F.sum("bytes").over(Window.partitionBy("leaf").orderBy("place")))
    last = inside.where("upto <= rest").groupBy("leaf").agg(F.max("place").alias("last"))
    before_slice = F.shiftleft(F.col("slice").cast("long"), 64 - SLICE_BITS) - 1
    lowest = F.lit(-(1 << 63))
    return goal.join(cut_slice, "leaf", "left").join(last, "leaf", "left").select(
        "leaf", "rounds",
        F.when(F.col("rest") == 0, lowest)
        .otherwise(F.coalesce("last", F.when(F.col("slice") > -(1 << (SLICE_BITS - 1)), before_slice), lowest)).alias("cut"))
