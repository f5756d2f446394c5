"""Quality rules: fixed limits on a document's text, then robust outliers.

Documents of one language and source are compared by a vector of transformed
statistics. Centre and covariance come from the documents that lie closest
together (the minimum covariance determinant): starting from medians, the
nearest ``CORE`` of a group's documents give a new centre and covariance, and
these the nearest documents again. A document is rejected if its Mahalanobis
distance from the centre is beyond ``FAR``.

Groups of fewer than ``FEWEST`` documents are taken together, and if these are
still too few, nothing among them is rejected. Everything is built from
DataFrame functions; a group only ever meets in sums and quantile sketches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.llm.tables import GAP, WORD, bound, stored, words
from legwise.operators.joins import join_small

WINDOW = 8
CORE = 0.75
STEPS = 3
FEWEST = 50
#: Squared distance; for normal data in four dimensions, one document in 100 is beyond it.
FAR = 13.28
#: What the covariance of the nearest 75% in four dimensions lacks for normal data.
CONSISTENT = 1.49
#: The transformed statistics, and the spread that each has at least: smaller
#: differences never make an outlier.
SPREAD = {"length": 0.5, "word_length": 0.1, "symbols": 0.05, "repeats": 0.15}


def _repeated(hashes: Column) -> Column:
    """Words that lie in windows found twice or more, from the words' hashes."""
    window = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), window)

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        same = lambda s, e, k: F.coalesce(F.get(s, k)["h"] == e["h"], F.lit(False))
        twice = bound(ordered, lambda s: F.filter(s, lambda e, k: F.when(k > 0, same(s, e, k - 1)).otherwise(False) | same(s, e, k + 1)))
        places = F.sort_array(F.transform(twice, lambda e: e["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        add = lambda sum_, at: F.struct((at + WINDOW).alias("end"), (sum_["n"] + at + WINDOW - F.greatest(sum_["end"], at)).alias("n"))
        return F.aggregate(places, start, add)["n"]

    some = bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(hashes) > WINDOW, some).otherwise(0)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text, all 0 for null: words, characters in words,
    symbols, lines equal to an earlier one, words in repeated windows."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.regexp_replace(text, GAP, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": bound(F.transform(words(text), lambda w: F.xxhash64(w)), _repeated),
    }
    return {name: value.cast("bigint") for name, value in counts.items()}


def _distance(factor: dict[tuple[int, int], Column], center: list[Column]) -> Column:
    """The squared Mahalanobis distance, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(SPREAD):
        rest = F.col(name) - center[i] - sum((factor[i, k] * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / factor[i, i])
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimate(core: DataFrame) -> DataFrame:
    """Centre (``c0``...) and Cholesky factor (``l00``...) of each group's covariance."""
    names = list(SPREAD)
    pairs = [(i, k) for i, k in product(range(len(names)), repeat=2) if k <= i]
    moments = core.groupBy("group").agg(
        *[F.avg(n).alias(f"c{i}") for i, n in enumerate(names)], *[F.covar_pop(names[i], names[k]).alias(f"s{i}{k}") for i, k in pairs]
    )
    for i, k in pairs:
        rest = CONSISTENT * F.col(f"s{i}{k}") + (SPREAD[names[i]] ** 2 if i == k else 0.0)
        rest = rest - sum((F.col(f"l{i}{m}") * F.col(f"l{k}{m}") for m in range(k)), F.lit(0.0))
        moments = moments.withColumn(f"l{i}{k}", F.sqrt(rest) if i == k else rest / F.col(f"l{k}{k}"))
    return moments.select("group", *[f"c{i}" for i in range(len(names))], *[f"l{i}{k}" for i, k in pairs])


def quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``text_statistics``, ``base_failed`` (under 20
    words, or over 30% of them repeated) and ``kept`` for each row of ``docs``
    (``doc_id``, ``text``, ``lang``, ``source``)."""
    counts = docs.select("doc_id", F.struct("lang", "source").alias("own_group"), *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    share = lambda part, of: F.sqrt(F.col(part) / F.greatest(F.col(of), F.lit(1)))
    seen = stored(
        counts.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
        .withColumn("length", F.log1p("n_words"))
        .withColumn("word_length", F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))))
        .withColumn("symbols", share("n_symbols", "word_chars"))
        .withColumn("repeats", share("n_repeat_words", "n_words")),
        "statistics",
    )
    good = seen.where(~F.col("base_failed"))
    sizes = good.groupBy("own_group").agg(F.count("*").alias("n"))
    groups = stored(sizes.select("own_group", F.when(F.col("n") >= FEWEST, F.to_json("own_group")).otherwise("").alias("group"), "n"), "groups")
    n_groups = groups.count()
    rows = join_small(good, groups.select("own_group", "group"), "own_group", "inner", rows=n_groups).select("group", *SPREAD)

    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5).alias(f"c{i}") for i, n in enumerate(SPREAD)])
    estimate = middle.select("*", *[F.lit(s if i == k else 0.0).alias(f"l{i}{k}") for i, s in enumerate(SPREAD.values()) for k in range(i + 1)])
    center = [F.col(f"c{i}") for i in range(len(SPREAD))]
    factor = {(i, k): F.col(f"l{i}{k}") for i in range(len(SPREAD)) for k in range(i + 1)}
    for _ in range(STEPS):
        estimate = stored(estimate, "estimates")
        away = join_small(rows, estimate, "group", "inner", rows=n_groups).select("group", *SPREAD, _distance(factor, center).alias("away"))
        limit = stored(away.groupBy("group").agg(F.percentile_approx("away", CORE, 1000).alias("limit")), "core-limits")
        estimate = _estimate(join_small(away, limit, "group", "inner", rows=n_groups).where("away <= limit"))

    enough = groups.groupBy("group").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST).select("group")
    estimate = stored(groups.select("own_group", "group").join(enough, "group").join(estimate, "group"), "estimates")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    away = F.coalesce(_distance(factor, center), F.lit(0.0))
    return join_small(seen, estimate, "own_group", "left", rows=n_groups).select(*names, (~F.col("base_failed") & (away <= FAR)).alias("kept"), away.alias("distance"))
