"""Groups of similar items from shared table keys, without comparing all pairs.

Items that share a key are candidates. Comparing all pairs under a key would
grow with the square of a group of copies. So each item is first compared with
one hub per key, and confirmed links join items into components. Only items
that then lie outside the largest component under a key are still compared
with what else is there; no pair under a shared key is left undecided.

All steps are joins and aggregations over tables in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.tables import stored
from legwise.operators.joins import join_small

#: Up to so many shared keys are sent to all executors (some 50 bytes each).
KEYS_SENT = 200_000


def shared_members(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key``, ``id``) whose key several items have,
    with the smallest of these as ``hub``."""
    shared = members.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub")
    # Members are often computed from a much smaller table, whose size the planner
    # takes for theirs. The hint keeps it from sending them through the driver.
    return stored(join_small(members.hint("merge"), stored(shared, "shared-keys"), "key", "inner", KEYS_SENT), "shared-members")


def hub_pairs(inside: DataFrame, hubs: int = 1) -> DataFrame:
    """Each item with the hub of its keys, or with so many hubs per key."""
    if hubs > 1:
        order = Window.partitionBy("key").orderBy(F.xxhash64("key", "id"), "id")
        some = inside.select("key", F.col("id").alias("hub"), F.row_number().over(order).alias("n")).where(F.col("n") <= hubs)
        inside = inside.drop("hub").join(stored(some.drop("n"), "hubs"), "key")
    return stored(inside.where("id <> hub").select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct(), "pairs")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id it is connected with) of every item
    in ``links`` (``a``, ``b``). Each round maps items to their smallest
    neighbour and goes on with the links between what remains."""
    labels = None
    links = stored(links.select("a", "b").where("a <> b"), "links")
    while labels is None or not links.isEmpty():
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = ends.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label"))
        further = near.select(F.col("id").alias("label"), F.col("label").alias("next"))
        step = stored(near.join(further, "label").select("id", F.col("next").alias("label")), "steps")
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("id").alias("label"), F.col("label").alias("now"))
            labels = stored(labels.join(moved, "label", "left").select("id", F.coalesce("now", "label").alias("label")), "labels")
        a, b = (step.select(F.col("id").alias(x), F.col("label").alias(f"{x}_now")) for x in "ab")
        left = links.join(a, "a").join(b, "b").where("a_now <> b_now")
        links = stored(left.select(F.col("a_now").alias("a"), F.col("b_now").alias("b")).distinct(), "links")
    return labels


def open_members(inside: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``label`` of all items under keys that hold several
    components, with the largest of these as ``main``."""
    own = inside.select("key", "id").join(labels, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    own = stored(own, "labelled-members")
    sizes = own.groupBy("key", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.count("*").alias("labels"), F.max(F.struct("n", "label")).alias("top")).where("labels > 1")
    return stored(own.join(stored(largest.select("key", F.col("top.label").alias("main")), "open-keys"), "key"), "open-members")


def outsiders(inside: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is still undecided: ``id`` and ``main`` of each item outside the
    largest component (``main``) under one of its keys; and all items that it
    has to be compared with, also as ``id`` and ``main``."""
    outside = stored(open_members(inside, labels).where("label <> main").select("id", "main").distinct(), "outsiders")
    mains = stored(outside.select("main").distinct(), "mains")
    belong = labels.join(mains, labels["label"] == mains["main"]).select("id", "main")
    return outside, stored(belong.union(mains.select("main", "main")).union(outside).distinct(), "compared")
