"""A quality classifier trained without labels.

Simple rules vote whether a document is well-written text, or abstain. Votes
overlap and contradict each other; expectation-maximisation estimates from
their agreement how accurate each rule is on good and on bad documents, and
with that how likely each document is good. These posteriors then train a
linear model on hashed words and word shapes, which scores all documents.

The driver sees how often each combination of votes occurs (at most 3 to the
number of rules), the features of about ``TRAINING`` documents, and the model.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import prod
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.llm.page_text import STOP_WORDS
from legwise.llm.tables import stored

TRAINING = 3000
FEATURES = 4096
ROUNDS = 50
RULES = ("few_symbols", "few_capitals", "mostly_letters", "function_words", "varied_words")

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
_SHAPE = bytes(65 if c in _CAPITALS else 97 if c in _LETTERS else 48 if 48 <= c < 58 else c for c in range(256))
_RUNS = re.compile(rb"(.)\1+")


def votes(text: str) -> tuple[int | None, ...]:
    """Each rule's vote on a text: 1 good, 0 bad, None where it abstains."""
    data, words = text.encode(), text.lower().split()
    if not words:
        return (None,) * len(RULES)

    def share(kind: bytes) -> float:
        return 1 - len(data.translate(None, kind)) / len(data)

    def decide(value: float, good: float, bad: float) -> int | None:
        """Good beyond one limit, bad beyond the other."""
        side = 1 if good > bad else -1
        return 1 if side * value > side * good else 0 if side * value < side * bad else None

    return (
        decide(share(_SYMBOLS), 0.005, 0.02),
        decide(share(_CAPITALS), 0.1, 0.3),
        decide(share(_LETTERS), 0.75, 0.65),
        decide(sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words), 0.15, 0.08),
        decide(len(set(words)) / len(words), 0.3, 0.2) if len(words) >= 20 else None,
    )


def features(text: str) -> np.ndarray:
    """Hashed counts of a text's words, of their shapes (a run of letters or
    digits as one sign) and of repeated words, as a vector of length 1."""
    words = text.lower().encode().split()
    shapes = _RUNS.sub(rb"\1", text.encode().translate(_SHAPE)).split()
    buckets = [crc32(w) % FEATURES for w in words] + [crc32(s + b" shape") % FEATURES for s in shapes]
    counts = np.bincount(buckets, minlength=FEATURES).astype(np.float32) if buckets else np.zeros(FEATURES, np.float32)
    counts[0] += len(words) - len(set(words))
    return counts / max(1e-9, float(np.linalg.norm(counts)))


def posteriors(counts: dict[tuple, int]) -> dict[tuple, float]:
    """The probability that a document with these votes is good, by
    expectation-maximisation over the counts of all combinations. It starts
    from the share of good votes, which also fixes which class is the good one."""
    good = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x is not None for x in v)) for v in counts}
    rules = range(len(next(iter(counts), ())))
    for _ in range(ROUNDS):
        right = {}
        for side in (1, 0):
            weight = {v: n * (good[v] if side else 1 - good[v]) for v, n in counts.items()}
            for k in rules:
                cast = sum(w for v, w in weight.items() if v[k] is not None)
                right[side, k] = (1 + sum(w for v, w in weight.items() if v[k] == side)) / (2 + cast)
        prior = (1 + sum(n * good[v] for v, n in counts.items())) / (2 + sum(counts.values()))
        for v in counts:
            fit = [prod(right[s, k] if v[k] == s else 1 - right[s, k] for k in rules if v[k] is not None) for s in (0, 1)]
            good[v] = prior * fit[1] / (prior * fit[1] + (1 - prior) * fit[0])
    return good


def fit_linear(rows: np.ndarray, targets: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient descent with momentum."""
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    speed, bias_speed = np.zeros_like(weights), 0.0
    for _ in range(steps):
        miss = (targets - 1 / (1 + np.exp(-(rows @ weights + bias)))).astype(np.float32)
        speed = 0.9 * speed + miss @ rows / len(rows) - 1e-5 * weights
        bias_speed = 0.9 * bias_speed + float(miss.mean())
        weights, bias = weights + 5 * speed, bias + 0.5 * bias_speed
    return weights, bias


def _per_text(function: Callable[[str], object], kind: str):
    @F.pandas_udf(kind)
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(function)

    return each


def scored(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``kept`` (score of at least 0.5) for
    each row. A text without words, or null, has score 0."""
    text = F.coalesce(F.col("text"), F.lit(""))
    cast = _per_text(lambda t: list(votes(t)), "array<int>")
    seen = stored(docs.select("doc_id", cast(text).alias("votes")), "votes")
    counts = {tuple(r["votes"]): r["count"] for r in seen.groupBy("votes").count().collect()}
    good, part = posteriors(counts), TRAINING / max(1, sum(counts.values()))

    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * part) + 1
    vector = _per_text(lambda t: features(t).tobytes(), "binary")
    sample = docs.where(drawn).select(cast(text).alias("votes"), vector(text).alias("vector")).toPandas()
    if sample.empty:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    targets = np.array([good[tuple(None if x is None or x != x else int(x) for x in v)] for v in sample["votes"]])
    weights, bias = fit_linear(np.stack([np.frombuffer(v, np.float32) for v in sample["vector"]]), targets)

    def score(one: str) -> float:
        return float(1 / (1 + np.exp(-(features(one) @ weights + bias)))) if one.strip() else 0.0

    return docs.select("doc_id", _per_text(score, "double")(text).alias("score")).withColumn("kept", F.col("score") >= 0.5)
