"""A Merkle manifest of a dataset: one hash that changes with any row, and a short proof for each row.

The rows of a group, in order, are the leaves of a tree. Each run of ``FAN``
neighbours is hashed into a parent, until one node is left. The groups' top nodes
are joined in the same way into the root of the dataset.

The levels of a tree are columns of its leaves: ``lag`` and ``lead`` by a fixed
offset give a node's siblings, and the first leaf below a node holds its hash. A
window spans ``BLOCK`` leaves, which is ``LEVELS`` levels; the top nodes of the blocks are
the leaves of the next tree. No window and no join key thus holds more than ``BLOCK``
leaves, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

FAN = 8
LEVELS = 3
BLOCK = FAN**LEVELS


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row, in hexadecimal: per column ``-`` if null, else its length in bytes, ``:`` and its value."""

    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, each leaf's number from 0 within its ``tree`` by ``order``, and ``size``, the tree's number of leaves.

    The leaves are sorted by ranges and numbered in each range. Only the ranges' row
    counts are added up, so a large tree is spread over many tasks.
    """
    keys = ["tree", *order]
    dealt = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = staged(dealt.withColumn("part", F.shiftright("at", 33)))
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def climbed(nodes: DataFrame) -> DataFrame:
    """Adds ``block``, the hash ``top`` of its top node, and ``proof``, the steps from each node's ``hash`` up to it.

    A step holds the joined hashes of the nodes ``before`` and ``after`` a node in its run.
    """
    rows = "over (partition by tree, block order by place)"
    nodes = nodes.selectExpr("*", f"place div {BLOCK} as block", "hash as top")
    for level in range(LEVELS):
        span = FAN**level
        number, above = f"(place div {span})", f"ceil(size / {span})"
        slot = f"({number} % {FAN})"
        run = f"least({FAN}, {above} - {number} + {slot})"
        before = ", ".join(f"if({slot} >= {k}, lag(top, {k * span}) {rows}, null)" for k in range(FAN - 1, 0, -1))
        after = ", ".join(f"if({slot} + {k} < {run}, lead(top, {k * span}) {rows}, null)" for k in range(1, FAN))
        step = f"named_struct('before', concat_ws('', {before}), 'after', concat_ws('', {after}))"
        nodes = nodes.selectExpr("*", f"if(place % {span} = 0 and {above} > 1, {step}, null) as own")
        parent = "if(own is null, top, sha2(concat(own.before, top, own.after), 256)) as top"
        nodes = nodes.selectExpr("* except (own, top)", parent, f"last(own, true) {rows} as step{level}")
    steps = [f"step{level}" for level in range(LEVELS)]
    nodes = nodes.selectExpr(f"* except (top, {', '.join(steps)})", f"first(top) {rows} as top", f"array({', '.join(steps)}) as proof")
    return nodes.withColumn("proof", F.array_compact("proof"))


def block_tops(climbed_nodes: DataFrame) -> DataFrame:
    """The top nodes of the blocks, as the leaves of the tree above them."""
    tops = climbed_nodes.where(F.col("place") % BLOCK == 0)
    return tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash"))


def proven(nodes: DataFrame) -> DataFrame:
    """The nodes with ``root``, the top of their tree, and ``proof``, all steps up to it. Written once, so for upper nodes only."""
    low = staged(climbed(nodes))
    tops = block_tops(low)
    if (tops.agg(F.max("size")).first()[0] or 0) <= 1:
        return low.withColumnRenamed("top", "root").drop("block")
    return extended(low, proven(tops)).drop("block")


def extended(low: DataFrame, upper: DataFrame) -> DataFrame:
    """Climbed nodes, with the steps of their block's top node added to their own."""
    upper = upper.select("tree", F.col("place").alias("block"), F.col("proof").alias("rest"), *[c for c in upper.columns if c.endswith("root")])
    return low.drop("top").join(upper, ["tree", "block"]).withColumn("proof", F.concat("proof", "rest")).drop("rest")


def with_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The rows with ``subroot``, the top of their group's tree, ``root``, and ``proof``, the steps from ``hash`` to ``root``.

    ``leaves`` holds ``hash`` (see :func:`row_hash`); all its columns stay, but for those
    with the names of new ones. Within a ``group``, leaves are ordered by ``order``, and
    where that is equal by hash; groups are ordered by name, null first. Repeated rows are
    leaves of their own. An empty table gives no rows, and thus no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    row = F.struct(*[c for c in leaves.columns if c not in ("subroot", "root", "proof")])
    nodes = placed(leaves.select(tree.alias("tree"), F.col(order).alias("rank"), "hash", row.alias("row")), ["rank", "hash"])
    low = climbed(nodes)
    blocks = proven(block_tops(low)).withColumnRenamed("root", "subroot")
    groups = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("hash"))
    groups = proven(placed(groups, ["name"])).select(F.col("name").alias("tree"), F.col("proof").alias("to_root"), "root")
    blocks = blocks.join(groups, "tree").withColumn("proof", F.concat("proof", "to_root")).drop("to_root")
    return extended(low, blocks).select("row.*", "subroot", "root", "proof")


def recomputed_root(leaf: str = "hash", proof: str = "proof") -> Column:
    """The root that follows from a leaf and its proof; it differs from the manifest's if the row was changed."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_hash(proof: str = "proof") -> Column:
    """SHA-256 of all hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
