"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Ordinary banding computes as many
minimum hashes as all its table keys need. Here two small collections of
sub-keys are computed, each of a few minimum hashes, and every pair of one
from the first and one from the second makes a table key: ``SUBKEYS`` squared
keys from ``2 * SUBKEYS * ROWS`` minimum hashes. Documents that share a key
are candidates and are compared by their full shingle sets.

At a similarity of 0.8, two documents share a key with a probability of
(1 - (1 - 0.8**3)**10)**2 = 0.998, and of over 0.9999 at 0.87.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.llm.linking import components, hub_pairs, outsiders, shared_members
from legwise.llm.tables import stored

ROWS = 3
SUBKEYS = 10
#: Items on each side of a tile, on average.
TILE = 500
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 29, 32)]


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's shingles of ``words`` words. The
    letters A-Z count as lower case; a shorter text is one shingle."""
    # In UTF-8, bytes.lower and bytes.split know only ASCII letters and white space.
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    total = one[: len(one) - words + 1]
    for k in range(1, words):
        total = (total ^ (total >> _MIX[2])) * _MIX[0] + one[k : len(one) - words + 1 + k] * _MIX[1]
    return np.unique(total ^ (total >> _MIX[3]))


def _subkeys(found: np.ndarray) -> np.ndarray:
    """Two collections of ``SUBKEYS`` numbers, each from ``ROWS`` minimum hashes."""
    factors = np.random.default_rng(11).integers(1, 2**63, 2 * SUBKEYS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        mixed = found[at : at + 4096, None] * factors
        least = np.minimum(least, (mixed ^ (mixed >> _MIX[3])).min(axis=0))
    rows = least.reshape(-1, ROWS)
    return np.bitwise_xor.reduce((rows ^ (rows >> _MIX[2])) * _MIX[0] * np.arange(1, 2 * ROWS, 2, dtype=np.uint64), axis=1)


def _sketch(texts: pa.Array, words: int) -> pa.Array:
    sizes, prints, keys = [], [], []
    for text in texts:
        found = shingles(text.as_py(), words)
        sizes.append(len(found))
        prints.append(xxhash.xxh3_128_digest(found.tobytes()))
        keys.append(_subkeys(found).view(np.int64))
    keys = np.concatenate(keys or [np.empty(0, np.int64)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * 2 * SUBKEYS), pa.array(keys))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists], ["n", "print", "subkeys"])


def _sets(texts: pa.Array, words: int) -> pa.Array:
    found = [shingles(t.as_py(), words).view(np.int64) for t in texts]
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [np.empty(0, np.int64)])))


def _links(asked: pd.DataFrame, rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The pairs of one item asked for and one other whose sets are alike."""
    values, owners = np.concatenate(rows["found"].to_list()), np.repeat(np.arange(len(rows)), rows["found"].map(len))
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    ids, sizes, found = rows["id"].to_numpy(), rows["found"].map(len).to_numpy(), []
    for one, own in zip(asked["id"], asked["found"]):
        begin, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        counts = end - begin
        hits = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[hits], minlength=len(rows))
        near = ids[100 * common >= percent * (sizes + len(own) - common)]
        found.append(pd.DataFrame({"a": one, "b": near[near != one]}))
    return pd.concat(found)


def _compared(outside: DataFrame, others: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between items outside a component and the items they are to be
    compared with, in tiles of about ``TILE`` items a side."""
    parts = lambda df, name: df.groupBy("main").agg(F.ceil(F.count("*") / TILE).alias(name))
    tiles = stored(parts(outside, "asks").join(parts(others, "rows"), "main"), "tiles")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    keys = ["main", "ask", "row"]
    left = outside.join(tiles, "main").withColumn("ask", part("asks")).withColumn("row", every("rows"))
    right = others.join(tiles, "main").withColumn("row", part("rows")).withColumn("ask", every("asks"))
    # Each side reads the sets under column references of its own.
    left, right = (side.select(*keys, "id").join(full.toDF("id", "found"), "id").groupBy(keys) for side in (left, right))

    def tile(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _links(asked, rows, percent) if len(asked) and len(rows) else pd.DataFrame({"a": [], "b": []})

    return stored(left.cogroup(right).applyInPandas(tile, "a bigint, b bigint"), "further-links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked when their shingle sets have ``percent`` of their union
    in common, and components follow links; the smallest ``doc_id`` of a
    component is kept. A text without words (or null) is linked with nothing.
    Equal sets count as one item, whatever the number of copies. A null
    ``doc_id`` is linked with nothing and kept.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        return _sketch(texts, words)

    def sets(texts: pa.Array) -> pa.Array:
        return _sets(texts, words)

    sketch_of = F.arrow_udf(sketch, "n bigint, print binary, subkeys array<bigint>")
    sets_of = F.arrow_udf(sets, "array<bigint>")
    found = stored(docs.select("doc_id", sketch_of("text").alias("s")).select("doc_id", "s.*"), "sketches")

    first = found.where("n > 0 and doc_id is not null").groupBy("n", "print").agg(F.min(F.struct("doc_id", "subkeys")).alias("first"))
    items = stored(first.select("n", "print", F.col("first.doc_id").alias("id"), F.col("first.subkeys").alias("subkeys")), "items")
    half = items.select(
        "id", F.posexplode(F.slice("subkeys", 1, SUBKEYS)).alias("i", "u"), F.slice("subkeys", SUBKEYS + 1, SUBKEYS).alias("others")
    )
    members = half.select("id", "i", "u", F.posexplode("others").alias("j", "v")).select(F.xxhash64("i", "u", "j", "v").alias("key"), "id")

    inside = shared_members(members)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(inside.select("id").distinct(), "id", "left_semi")
    full = stored(texts.select("id", sets_of("text").alias("found")), "shingle-sets")

    both = hub_pairs(inside).join(full.toDF("b", "b_found"), "b").join(full.toDF("a", "a_found"), "a")
    common = F.size(F.array_intersect("a_found", "b_found"))
    alike = 100 * common >= percent * (F.size("a_found") + F.size("b_found") - common)
    links = stored(both.where(alike).select("a", "b").distinct(), "confirmed")
    links = links.union(_compared(*outsiders(inside, components(links)), full, percent))
    labels = components(links)
    classes = stored(items.join(labels, "id", "left").select("n", "print", F.coalesce("label", "id").alias("component_id")), "classes")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.join(classes, ["n", "print"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
