"""A Merkle manifest of a dataset: one root digest for all rows, and for each
row a proof that it belongs to it.

Rows are the leaves of one tree per group (such as a source), in the order of
their key; the groups' roots are the leaves of a last tree. A node is the
digest of up to ``FANOUT`` neighbours.

The position of a leaf, read as digits in base ``FANOUT``, is its path. The
trees are built by grouping away one digit after the other: each grouping nests
the structs below a node in a list beside the node's digest. This goes on within
blocks of ``FANOUT ** LEVELS`` leaves, so that no row grows with the data. A
block's struct then holds all digests that the proofs of its leaves need, and
unfolding it again writes them out without a join. Above, the blocks are the
leaves of a tree some thousand times smaller, which is built the same way; each
block looks up its own path there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.llm.ranking import numbered
from legwise.llm.tables import stored

FANOUT = 16
#: Levels of a block: its row holds up to 4,096 leaves.
LEVELS = 3
_PATH = "array<struct<before: string, after: string>>"


def digest_of(*values: Column) -> Column:
    """The digest of a row: each value with its length before it, ``-`` for null,
    so that no two different rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """The digest of all digests in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a proof."""
    return F.aggregate(path, leaf, lambda own, p: F.sha2(F.concat(p["before"], own, p["after"]), 256))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes`` (``tree``, ``position``, ``total``,
    ``digest``, ``carried``), with the digest of its top and all below nested."""
    digits = [f"digit_{k}" for k in range(LEVELS)]
    place = lambda k: F.floor(F.col("position") / FANOUT**k)
    level = nodes.select("tree", "total", place(LEVELS).alias("block"), *[(place(k) % FANOUT).alias(d) for k, d in enumerate(digits)], "digest", F.col("carried").alias("below"))
    level = level.repartition("tree", "block")
    for k, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, "digest", "below"))).alias("below")
        level = level.groupBy("tree", "block", "total", *digits[k + 1 :]).agg(run)
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        # A tree that has come down to one node has reached its top.
        level = level.withColumn("digest", F.when(F.col("total") > FANOUT**k, joined).otherwise(F.col("below")[0]["digest"]))
    return level


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The leaves of ``blocks`` again, each with its proof put before ``path``."""
    for k in reversed(range(LEVELS)):
        run = F.col("below.digest")
        sides = lambda i: F.struct(F.array_join(F.slice(run, 1, i), "").alias("before"), F.array_join(F.slice(run, i + 2, FANOUT), "").alias("after"))
        beside = F.transform("below", lambda node, i: F.struct(node["below"].alias("below"), F.array(sides(i)).alias("step")))
        blocks = blocks.select("tree", "total", "top", "path", F.explode(beside).alias("node"))
        path = F.when(F.col("total") > FANOUT**k, F.concat("node.step", "path")).otherwise(F.col("path"))
        blocks = blocks.select("tree", "total", "top", path.alias("path"), F.col("node.below").alias("below"))
    return blocks.select("tree", "top", "path", F.col("below").alias("carried"))


def _proved(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top of each tree (``tree``, ``digest``), and ``tree``, ``top``,
    ``path`` and ``carried`` of each node."""
    blocks = stored(_rolled_up(nodes), "tree-blocks")
    largest = blocks.agg(F.max("total")).first()[0] or 0
    if largest <= FANOUT**LEVELS:
        own = blocks.select("*", F.col("digest").alias("top"), F.array().cast(_PATH).alias("path"))
        return blocks.select("tree", "digest"), _unfolded(own)
    size = F.ceil(F.col("total") / FANOUT**LEVELS)
    tops, above = _proved(blocks.select("tree", F.col("block").alias("position"), size.alias("total"), "digest", F.col("block").alias("carried")))
    above = above.select(F.col("tree").alias("of_tree"), F.col("carried").alias("of_block"), "top", "path")
    return tops, _unfolded(blocks.join(above, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))))


def manifest(leaves: DataFrame, tree: str, key: str, digest: str) -> DataFrame:
    """``leaves`` with ``subroot`` (the root of the row's tree), ``root`` and
    ``path``, the row's proof: for each level, the digests before and after its own.

    Trees and leaves are ordered by the columns ``tree`` and ``key``, null first;
    leaves with the same key by ``digest``. Equal rows are leaves of their own. A
    null tree is a tree like others. An empty table gives an empty result.
    """
    carried = F.struct(*[F.col(c) for c in leaves.columns])
    rows = stored(leaves.select(F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), carried.alias("carried")), "leaves")
    tops, proofs = _proved(numbered(rows, ["key", "digest"], "tree"))
    forest = numbered(tops, ["tree"]).select(F.lit("").alias("tree"), "position", "total", "digest", F.struct("tree").alias("carried"))
    roots = _proved(forest)[1].select(F.col("carried.tree").alias("of_tree"), F.col("top").alias("root"), F.col("path").alias("further"))
    both = proofs.join(roots, F.col("tree").eqNullSafe(F.col("of_tree")))
    return both.select("carried.*", F.col("top").alias("subroot"), "root", F.concat("path", "further").alias("path"))
