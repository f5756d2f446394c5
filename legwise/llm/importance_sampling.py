"""Drawing documents that resemble a target collection, by importance resampling.

A text is its words and pairs of neighbouring words, each hashed to one of
``buckets``. A bucket gains by being more frequent in the target than in the
documents; a document's weight is the mean gain of its features. Random noise
from the document's id is added (the Gumbel trick), so that the highest sums are
a random draw by weight, and the same one in every run.

The limit of the draw is found by a distributed quickselect: the documents below,
at and above some random pivots are counted exactly, and the search goes on
between the two pivots that enclose the limit. Only what is drawn is sorted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.llm.ranking import numbered
from legwise.llm.tables import stored

#: Pivots of one round: each round narrows the search about so many times.
PIVOTS = 16
# Letters in lower case, digits and all signs beyond ASCII; blanks for the others.
_KEPT = bytes(b if b > 127 or chr(b) in string.digits + string.ascii_lowercase else 32 for b in range(256))
_WORDS = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()).translate(_KEPT)


def features(text: str | None, buckets: int) -> np.ndarray:
    """The buckets of a text's words, then those of its pairs of words."""
    words = (text or "").encode().translate(_WORDS).split()
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return np.fromiter((*single, *pairs), np.int64, max(2 * len(words) - 1, 0)) % buckets


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py(), buckets), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row for each bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much more frequent it is
    in the target than in the documents; one is added to every count."""
    docs_size, target_size = int(docs.sum()) + len(docs), int(target.sum()) + len(target)
    ratio = lambda s, t: float((t + 1) * docs_size) / float((s + 1) * target_size)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(F.lit(-1000) * F.log(-F.log(uniform)))


def _limit(rows: DataFrame, place: int) -> Column:
    """The ``key`` (a struct of two numbers) at ``place`` (from 1) of ``rows``."""
    value = lambda key: F.struct(*[F.lit(x).cast("bigint").alias(n) for n, x in key.asDict().items()])
    seed = 0
    while True:
        seed += 1
        some = {row.key for row in rows.orderBy(F.xxhash64(F.lit(seed), "key")).limit(PIVOTS).collect()}
        pivots = sorted(some, key=lambda key: [(x is not None, x) for x in key])
        counts = [F.count_if(test) for p in pivots for test in (F.col("key") < value(p), F.col("key") == value(p))]
        counts = rows.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
        above = None
        for pivot, below, equal in zip(pivots, counts[::2], counts[1::2]):
            if place <= below:
                rows = rows.where(F.col("key") < value(pivot))
                break
            if place <= below + equal:
                return value(pivot)
            above = (pivot, below + equal)
        if above:
            rows, place = rows.where(F.col("key") > value(above[0])), place - above[1]


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    of every row; ``rank`` (from 1) is null for what isn't drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, rounded
    down. Ties go to the smaller ``doc_id``, null first. Rows that repeat a
    ``doc_id`` and a text take places of their own. A null text has no words, and
    a text without words has weight 0. Without a target text all gains follow from
    the documents alone.
    """
    gains = bucket_gains(_bucket_counts(docs, buckets), _bucket_counts(target, buckets))

    def weigh(texts: pa.Array) -> pa.Array:
        found = [features(text.as_py(), buckets) for text in texts]
        sizes = np.array([len(f) for f in found], np.int64)
        sums = np.array([gains[f].sum() for f in found], np.int64)
        parts = [(sizes + 1) // 2, sizes, sums // np.maximum(sizes, 1)]
        return pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], ["n_words", "n_features", "weight"])

    weighed = F.arrow_udf(weigh, "n_words bigint, n_features bigint, weight bigint")
    scored = docs.select("doc_id", weighed("text").alias("w")).select("doc_id", "w.*")
    scored = stored(scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scored-documents")
    scored = scored.withColumn("key", F.struct((-F.col("score")).alias("down"), F.col("doc_id").cast("bigint").alias("id")))

    fit = F.col("n_words") >= least_words
    size = scored.where(fit).count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("bigint").alias("rank")
    if not size:
        return scored.select(*columns, unranked)
    drawn = fit & (F.col("key") <= _limit(scored.where(fit).select("key"), size))
    # Rows that share the last key can be more than there are places.
    place = F.when(F.col("position") < size, F.col("position") + 1).alias("rank")
    return numbered(scored.where(drawn), ["key"]).select(*columns, place).union(scored.where(~drawn).select(*columns, unranked))
