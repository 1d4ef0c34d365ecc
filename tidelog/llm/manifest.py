"""Merkle manifest of a table: one root hash, and for every row a proof that it belongs.

Rows are leaves of a binary hash tree for each group, ordered by a rank from 0.
The digits of the rank say where a leaf hangs: grouping the lowest digit away
puts siblings together under their parent, as nested structs. After
``BLOCK_DIGITS`` digits a row holds a whole subtree of bounded size. The tops of
these blocks are leaves of the next tree, and so on up to one hash a group; the
groups' hashes form a last tree, whose top is the root. On the way back, each
block takes the path above it and one ``transform`` and explode gives all its
leaves their proofs, so no level needs a join.

A node without a sibling is hashed alone, except where it is the only one of its
level, which ends the tree. Null values are hashed as ``-``. Rows with equal
order values stand next to each other by their hashes; repeated rows are leaves
of their own. A null group is a group. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import materialize, rank_within, read_table
from tidelog.sources.topics import spread

BLOCK_DIGITS = 8
PATH = "array<struct<left:string,right:string>>"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in front."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def subtrees(nodes: DataFrame) -> DataFrame:
    """``grp, block, node, below``: one row for each block of up to ``2**BLOCK_DIGITS`` neighbours.

    ``nodes`` has ``grp``, ``place``, ``node`` and ``item``. ``below`` holds the
    subtree: structs of digit, hash and what hangs below, down to the items.
    """
    digits = [f"digit{i}" for i in range(BLOCK_DIGITS)]
    tree = nodes.select("grp", F.shiftright("place", BLOCK_DIGITS).alias("block"), "node", F.col("item").alias("below"),
                        *[F.shiftright("place", i).bitwiseAND(F.lit(1)).cast("byte").alias(d) for i, d in enumerate(digits)])
    # Each grouping below keeps this partitioning.
    tree = tree.repartition("grp", "block")
    for i, digit in enumerate(digits):
        keys = ["grp", "block", *digits[i + 1:]]
        children = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node", "below")))
        first = F.col("block") == 0
        for d in digits[i + 1:]:
            first &= F.col(d) == 0
        tree = tree.groupBy(*keys).agg(children.alias("below")).withColumn(
            "node", F.when(first & (F.size("below") == 1), F.col("below")[0]["node"])
                     .otherwise(F.sha2(F.array_join(F.col("below.node"), ""), 256)))
    return tree


def leaf_proofs(below: Column, first: Column, above: Column, depth: int = BLOCK_DIGITS) -> Column:
    """Array of ``item, node, path`` of all leaves of a subtree.

    ``path`` lists the steps up to the root: the siblings to the left and to the
    right, joined. ``first`` tells whether the subtree starts at place 0.
    """
    def prove(child: Column, digit: Column) -> Column:
        sibling = F.struct(F.when(digit == 1, below[0]["node"]).otherwise("").alias("left"),
                           F.when((digit == 0) & (F.size(below) == 2), below[1]["node"]).otherwise("").alias("right"))
        path = F.concat(F.when(first & (F.size(below) == 1), F.array().cast(PATH)).otherwise(F.array(sibling)), above)
        if depth == 1:
            return F.struct(child["below"].alias("item"), child["node"].alias("node"), path.alias("path"))
        return leaf_proofs(child["below"], first & (digit == 0), path, depth - 1)
    found = F.transform(below, prove)
    return found if depth == 1 else F.flatten(found)


def prove_all(nodes: DataFrame, join_groups: bool = True) -> DataFrame:
    """``grp, item, node, subroot, root, path`` of every node.

    ``subroot`` is the top of the node's group and ``root`` that of all groups.
    With ``join_groups=False`` the groups stay apart and both are the same.
    """
    blocks = materialize(subtrees(nodes))
    tops = blocks.select("grp", "block", "node")
    if not blocks.where("block > 0").isEmpty():
        higher = prove_all(tops.select("grp", F.col("block").alias("place"), "node", F.col("block").alias("item")), join_groups)
        above = higher.select("grp", F.col("item").alias("block"), "subroot", "root", "path")
    elif join_groups:
        ranked = rank_within(tops.select(F.lit(0).alias("all"), "grp", "node"), "all", "grp")
        whole = prove_all(ranked.select(F.col("all").alias("grp"), F.col("rank").alias("place"), "node", F.col("grp").alias("item")), False)
        above = whole.select(F.col("item").alias("grp"), F.lit(0).cast("long").alias("block"), F.col("node").alias("subroot"), "root", "path")
    else:
        above = tops.select("grp", "block", F.col("node").alias("subroot"), F.col("node").alias("root"),
                            F.array().cast(PATH).alias("path"))
    # A block and the path above it meet by grouping.
    met = (blocks.select("grp", "block", "below").unionByName(above, allowMissingColumns=True).groupBy("grp", "block")
                 .agg(*[F.collect_list(c)[0].alias(c) for c in ("below", "subroot", "root", "path")]))
    return (met.select("grp", "subroot", "root", F.explode(leaf_proofs(F.col("below"), F.col("block") == 0, F.col("path"))).alias("leaf"))
               .select("grp", "leaf.item", "leaf.node", "subroot", "root", "leaf.path"))


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, node, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def manifest(rows: DataFrame, group: str, order: str, node: str, item: Column) -> DataFrame:
    """``item, node, subroot, root, path`` of every row of ``rows``.

    ``node`` names the column with the row's hash; ``item`` is carried along.
    Groups are ordered by their text, null first.
    """
    # Never null, so that null groups survive joins.
    known = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    named = rows.select(known.alias("grp"), F.col(order).alias("order"), F.col(node).alias("node"), item.alias("item"))
    ranked = rank_within(named, "grp", "order", "node")
    return prove_all(ranked.select("grp", F.col("rank").alias("place"), "node", "item")).drop("grp")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document, checked against a copy in which some documents are altered.

    One in seven documents, chosen by its id, gets one more character in
    ``n_chars``; its hash then leads to another root.
    """
    docs = spread(read_table(spark, tables_dir, "documents").select(*FIELDS))
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf_hash(*[F.col(c) for c in FIELDS]).alias("leaf"),
                         F.when(altered, leaf_hash(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in FIELDS])).alias("changed"))
    proofs = manifest(leaves, "lang", "doc_id", "leaf", F.struct("doc_id", "changed"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    found = proofs.select("item.doc_id", F.col("node").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          fold(F.coalesce("item.changed", "node"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
