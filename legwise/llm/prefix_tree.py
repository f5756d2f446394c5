"""Exact set-similarity join of documents through prefix trees.

A document is the set of its word shingles, sorted in one global order, rare
shingles first. Two similar sets share a shingle among their first few, so sets
that meet there are compared. They are compared in a prefix tree: sets with the
same beginning share a path, and what a path has in common with the sets looked
for is counted once for all sets below. A subtree is left as soon as what remains
of its longest set can't make up for what is missing.

How frequent a shingle is only has to be known roughly, as the order decides how
much is compared and not what is found. So frequencies are counted for all
documents in a table of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.llm.linking import components, hub_pairs, outsiders, shared_members
from legwise.llm.near_duplicates import shingles
from legwise.llm.tables import stored

#: Counters of shingle frequencies, kept and added up in blocks.
COUNTERS, BLOCK = 2**20, 2**12
#: Tasks whose counters are added up together first.
SUMMED = 256
#: Sets, and shingles in sets, on each side of a comparison, on average.
SETS, SHINGLES = 500, 2_000_000


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, the frequency of its shingles in ``texts`` as a number
    from 0 to 255 that grows by 8 when the frequency doubles."""
    added = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("counts", pa.binary())])

    def rows(part: int, first: int, counts: np.ndarray) -> pa.RecordBatch:
        blocks = [block.tobytes() for block in counts.reshape(-1, BLOCK)]
        return pa.RecordBatch.from_pydict({"part": [part] * len(blocks), "block": range(first, first + len(blocks)), "counts": blocks}, added)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTERS, np.uint64), 0
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                np.add.at(counts, found % np.uint64(COUNTERS), np.uint64(1))
                seen += len(found)
        if seen:
            yield rows(int(xxhash.xxh32_intdigest(counts.tobytes())) % SUMMED, 0, counts)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BLOCK, np.uint64)
        for batch in batches:
            for own in batch.column("counts"):
                counts += np.frombuffer(own.as_py(), np.uint64)
        yield rows(0, key[-1].as_py(), counts)

    schema = "part int, block int, counts binary"
    parts = texts.select("text").mapInArrow(count, schema).groupBy("part", "block").applyInArrow(add, schema)
    total = np.zeros(COUNTERS, np.uint64)
    for row in parts.groupBy("block").applyInArrow(add, schema).collect():  # one row for each block
        total[row.block * BLOCK :][:BLOCK] = np.frombuffer(row.counts, np.uint64)
    return np.minimum(8 * np.log2(np.maximum(total, 1)), 255).astype(np.uint8)


def _ordered(text: str | None, words: int, frequencies: np.ndarray) -> np.ndarray:
    """A text's shingles in the global order: by frequency, then by hash. The
    highest byte of each number is the frequency."""
    found = shingles(text, words)
    place = frequencies[found % np.uint64(COUNTERS)].astype(np.uint64)
    return np.sort((place << np.uint64(56)) | (found >> np.uint64(8)))


def _arrays(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)))


class PrefixTree:
    """Sorted sets as a tree of their common beginnings.

    Of a set, only the beginning may be given; ``sizes`` are those of whole sets.
    A node is ``(begin, end, first, last)``: the sets from ``first`` to before
    ``last``, in lexicographic order, agree up to ``end``, and up to ``begin``
    also with the other children of the node above.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        # Numbers with the highest byte first compare like bytes.
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets, self.sizes = [sets[i] for i in self.order], sizes[self.order]
        self._shared = np.array([0, *map(self._common, self.sets, self.sets[1:])])

    @staticmethod
    def _common(one: np.ndarray, other: np.ndarray) -> int:
        size = min(len(one), len(other))
        differ = one[:size] != other[:size]
        return int(differ.argmax()) if differ.any() else size

    def node(self, begin: int, first: int, last: int) -> tuple[int, int, int, int]:
        end = self._shared[first + 1 : last].min() if last - first > 1 else len(self.sets[first])
        return begin, int(end), first, last

    def below(self, node: tuple[int, int, int, int]) -> list[tuple[int, int, int, int]]:
        _, end, first, last = node
        cuts = first + 1 + np.flatnonzero(self._shared[first + 1 : last] == end)
        return [self.node(end, a, b) for a, b in zip([first, *cuts], [*cuts, last])]

    def alike(self, asked: list[np.ndarray], sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each set of the tree, by its place in the list given, with the places
        of all sets ``asked`` for that have ``percent`` of the union in common.
        Where only beginnings are known, with all that still can have."""
        values, owners = np.concatenate(asked), np.repeat(np.arange(len(asked)), [len(a) for a in asked])
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        # What follows the known beginning of a set asked for may be in it or not.
        known = np.array([a[-1] if len(a) < n else np.iinfo(np.uint64).max for a, n in zip(asked, sizes)], np.uint64)
        open_nodes = [(self.node(0, 0, len(self.sets)), np.zeros(len(asked), np.int64))]
        while open_nodes:
            (begin, end, first, last), common = open_nodes.pop()
            path = self.sets[first][begin:end]
            left, right = np.searchsorted(values, path, "left"), np.searchsorted(values, path, "right")
            counts = right - left
            hits = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = common + np.bincount(owners[hits], minlength=len(asked)) + len(path) - np.searchsorted(path, known, "right")
            own = self.sizes[first:last]
            # The most that any set below can still have in common, against the least it needs.
            most = np.minimum(common + (own.max() - end), sizes)
            near = (100 + percent) * most >= percent * (sizes + own.min())
            if not near.any():
                continue
            if last - first == 1:
                yield self.order[first], np.flatnonzero(near)
            else:
                open_nodes += [(node, common) for node in self.below((begin, end, first, last))]


def _pairs(asked: pd.DataFrame, rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """The place of each of the ``rows`` with the places of the ones like it in ``asked``."""
    if len(asked) and len(rows):
        sets = lambda side: [found.view(np.uint64) for found in side["found"]]
        ids, mains, own_ids, own_mains = (side[c].to_numpy() for side in (asked, rows) for c in ("id", "main"))
        for row, near in PrefixTree(sets(rows), rows["n"].to_numpy()).alike(sets(asked), asked["n"].to_numpy(), percent):
            near = near[(ids[near] != own_ids[row]) & (mains[near] == own_mains[row])]
            if len(near):
                yield row, near


def _in_tiles(asked: DataFrame, others: DataFrame, sets: DataFrame, compare, schema: str, label: str) -> DataFrame:
    """``compare`` for the items ``asked`` for and the ``others`` with the same
    ``main``. Many or large sets are split into tiles on both sides; where there
    are few, several ``main`` are compared together."""
    share = F.greatest(F.count("*") / SETS, F.sum("n") / SHINGLES)
    parts = lambda side, name: side.join(sets.select("id", "n"), "id").groupBy("main").agg(share.alias(name))
    shares = stored(parts(asked, "asks").join(parts(others, "rows"), "main"), f"{label}-shares")
    larger = F.greatest("asks", "rows")
    together = math.ceil(shares.where(larger <= 1).agg(F.sum(larger)).first()[0] or 1)
    place = F.when(larger <= 1, F.pmod(F.xxhash64("main"), F.lit(together))).otherwise(F.col("main"))
    tiles = shares.select("main", (larger <= 1).alias("few"), place.alias("place"), *[F.ceil(c).alias(c) for c in ("asks", "rows")])

    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    keys = ["few", "place", "ask", "row"]
    # A set is looked up before it is dealt to several tiles, so that no id is asked for too often.
    asked, others = (side.join(tiles, "main").join(sets, "id") for side in (asked, others))
    # Each side has column references of its own.
    own = lambda side: side.select(*[F.col(c).alias(c) for c in (*keys, "main", "id", "n", "found")]).groupBy(keys)
    left = own(asked.withColumn("ask", part("asks")).withColumn("row", every("rows")))
    right = own(others.withColumn("row", part("rows")).withColumn("ask", every("asks")))
    return stored(left.cogroup(right).applyInPandas(compare, schema), label)


def _links(asked: DataFrame, others: DataFrame, starts: DataFrame, whole_sets, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what the items ``asked`` for and the
    ``others`` with the same ``main`` have alike. The beginnings of the sets tell
    which items can have a link at all; only these are compared as a whole."""

    def possible(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, linked = [], np.zeros(len(asked), bool)
        for row, near in _pairs(asked, rows, percent):
            found.append(row)
            linked[near] = True
        both = pd.concat([asked[linked].assign(asked=True), rows.iloc[found].assign(asked=False)])
        return both[["main", "id", "asked"]]

    def links(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        # One link to each group of connected items is enough to connect them all.
        found, group = [], np.arange(len(asked))
        for row, near in _pairs(asked, rows, percent):
            groups, first = np.unique(group[near], return_index=True)
            found += [(asked["id"].iat[near[k]], rows["id"].iat[row]) for k in first]
            group[np.isin(group, groups)] = groups[0]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    near = _in_tiles(asked, others, starts, possible, "main bigint, id bigint, asked boolean", "possible-links").distinct()
    side = lambda asked: near.where(F.col("asked") == asked).select("main", "id")
    return _in_tiles(side(True), side(False), whole_sets(near.select("id").distinct()), links, "a bigint, b bigint", "confirmed-links")


def _of_similar_size(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (``key``, ``id``) with keys of which two sets share one only if
    they also have about the same size ``n``, as similar sets do: each set goes
    into its own class of sizes and the next larger one."""
    width = max(math.log(100 / percent), 0.001) * 1.0001
    size_class = F.floor(F.log("n") / F.lit(width))
    return members.select(F.explode(F.array(F.xxhash64("key", size_class), F.xxhash64("key", size_class + 1))).alias("key"), "id")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Documents are linked when their shingle sets have ``percent`` of their union
    in common; ``component_id`` is the smallest ``doc_id`` that links lead to. No
    link is missed. Equal sets count as one item, whatever the number of copies.
    A text without words (or null) is linked with nothing and has 0 shingles.
    Texts under the same ``doc_id`` count as linked. A null ``doc_id`` is linked
    with nothing, and its ``component_id`` is null.
    """
    frequencies = _frequencies(docs, words)

    def sketch(texts: pa.Array) -> pa.Array:
        found = [_ordered(t.as_py(), words, frequencies) for t in texts]
        prints = pa.array([xxhash.xxh3_128_digest(f.tobytes()) for f in found], pa.binary())
        starts = _arrays([f[: len(f) - (percent * len(f) + 99) // 100 + 1] for f in found])
        return pa.StructArray.from_arrays([pa.array([len(f) for f in found], pa.int64()), prints, starts], ["n", "print", "found"])

    def sets(texts: pa.Array) -> pa.Array:
        return _arrays([_ordered(t.as_py(), words, frequencies) for t in texts])

    sketch_of = F.arrow_udf(sketch, "n bigint, print binary, found array<bigint>")
    sets_of = F.arrow_udf(sets, "array<bigint>")
    found = stored(docs.select("doc_id", sketch_of("text").alias("s")).select("doc_id", "s.*"), "ordered-sets")

    known = found.where("n > 0 and doc_id is not null").withColumnRenamed("doc_id", "id")
    items = stored(known.groupBy("n", "print").agg(F.min("id").alias("id")), "different-sets")
    starts = known.select("id", "n", "found")
    meeting = shared_members(starts.join(items.select("id"), "id", "left_semi").select(F.explode("found").alias("key"), "id"))
    inside = shared_members(_of_similar_size(meeting.join(items.select("id", "n"), "id"), percent))

    def whole_sets(ids: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
        return stored(texts.select("id", sets_of("text").alias("found")).withColumn("n", F.size("found").cast("bigint")), "whole-sets")

    # Every item is first compared with the smallest one that it meets.
    pairs = hub_pairs(inside).select(F.col("a").alias("main"), F.col("b").alias("id"))
    links = _links(pairs.select("main", F.col("main").alias("id")).distinct(), pairs, starts, whole_sets, percent)
    # Where no more than two meet, all is decided by that.
    crowded = stored(inside.groupBy("key").count().where("count > 2").select("key"), "crowded-keys")
    links = links.union(_links(*outsiders(inside.join(crowded, "key", "left_semi"), components(links)), starts, whole_sets, percent))
    labels = components(links)
    classes = stored(items.join(labels, "id", "left").select("n", "print", F.coalesce("label", "id").alias("component_id")), "classes")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.join(classes, ["n", "print"], "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
