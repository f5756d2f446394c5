"""Mixing document sources to target weights by minimum-cost flow.

A document may belong to several sources. Documents are summed up by the set
of sources they belong to (their pattern); words then flow from patterns to
the sources' quotas, where taking a pattern's words a second or third time
costs more each time. So repetition is spread as evenly as the quotas allow.
The flow says how many words each pattern gives; seeded documents make them up.

The driver holds one row per pattern and source, never documents.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.tables import WORD, stored
from legwise.operators.joins import join_small

#: How often the words of one document may be taken.
REPEATS = 3
#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
#: Documents of a pattern among which the last words of its share are sought.
LAST = 256
SHARES = 1 << 16


def source_targets(sizes: dict[str | None, int], total: int) -> dict[str | None, float]:
    """Each source's part of ``total`` by its weight, at most ``REPEATS`` times
    its own size; what is above goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while free := [s for s in order if s not in targets]:
        each = (total - sum(targets.values())) / sum(weight[s] for s in free)
        full = [s for s in free if each * weight[s] >= REPEATS * sizes[s]]
        targets |= {s: float(REPEATS * sizes[s]) for s in full} if full else {s: each * weight[s] for s in free}
    return targets


def min_cost_flow(patterns: dict[str, tuple[list, int]], quotas: dict[str | None, int]) -> dict[str, int]:
    """Words to take from each pattern (its sources and its size), so that as
    much of the quotas as possible is met at the least cost of repetition."""
    arcs: list[list] = []  # to, capacity left, cost; an arc's reverse is its neighbour
    out: dict[object, list[int]] = defaultdict(list)

    def arc(a: object, b: object, most: int, cost: int) -> None:
        for at, (to, capacity, price) in ((a, (b, most, cost)), (b, (a, 0, -cost))):
            out[at].append(len(arcs))
            arcs.append([to, capacity, price])

    for name, (sources, size) in patterns.items():
        for again in range(REPEATS):
            arc("from", ("pattern", name), size, again)
        for s in sources:
            arc(("pattern", name), ("source", s), REPEATS * size, 0)
    for s, quota in quotas.items():
        arc(("source", s), "to", quota, 0)

    while True:
        cost, by, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            a = queue.popleft()
            for k in out[a]:
                b, left, price = arcs[k]
                if left and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], by[b] = cost[a] + price, k
                    queue.append(b)
        if "to" not in by:
            break
        path, at = [], "to"
        while at != "from":
            path.append(by[at])
            at = arcs[by[at] ^ 1][0]
        most = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= most
            arcs[k ^ 1][1] += most
    return {n: sum(arcs[k ^ 1][1] for k in out["from"] if arcs[k][0] == ("pattern", n)) for n in patterns}


def _fill(pool: pd.DataFrame) -> pd.DataFrame:
    """Documents in seeded order as long as they fit, then the one that brings
    the sum nearest to what is still missing."""
    pool = pool.sort_values("key").reset_index(drop=True)
    missing, taken = int(pool["missing"].iloc[0]), []
    for size in pool["words"]:
        taken.append(size <= missing)
        missing -= size * taken[-1]
    pool["chosen"] = taken
    rest = pool[~pool["chosen"]]
    if len(rest) and (gap := (rest["words"] - missing).abs()).min() < missing:
        pool.loc[gap.idxmin(), "chosen"] = True
    return pool.loc[pool["chosen"], ["pattern", "key"]]


def mixed(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``sources``, ``size`` (words), ``taken`` (words the mix takes,
    a multiple of the size up to ``REPEATS`` times) for each row of ``docs``,
    which has ``doc_id``, ``sources`` (array) and ``text``; and ``targets``, a
    map from each of its sources to that source's size and target.

    A null text has size 0; null is a source like any other. Equal rows share
    one decision. The same rows and seed give the same mix in any order.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            "doc_id",
            F.array_sort(F.array_distinct("sources")).alias("sources"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
        .withColumn("pattern", F.to_json("sources", {"ignoreNullFields": "false"}))
        .withColumn("key", F.xxhash64("doc_id", "size", F.lit(seed))),
        "mix-sizes",
    )
    rows = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes: dict[str | None, int] = defaultdict(int)
    for r in rows:
        for s in r["sources"]:
            sizes[s] += r["size"]
    targets = source_targets(sizes, sum(r["size"] for r in rows))
    taken = min_cost_flow({r["pattern"]: (r["sources"], r["size"]) for r in rows}, {s: round(t) for s, t in targets.items()})

    # How often each pattern is taken whole, and the words still missing then.
    shares = [
        (
            r["pattern"],
            taken[r["pattern"]] // max(r["size"], 1),
            taken[r["pattern"]] % max(r["size"], 1),
            min(SHARES, -(-r["n"] // LAST)),
            [(s, sizes[s], targets[s]) for s in r["sources"]],
        )
        for r in rows
    ]
    plan = spark.createDataFrame(
        shares, "pattern string, whole bigint, missing bigint, shares bigint, targets array<struct<source: string, size: bigint, target: double>>"
    )
    planned = join_small(sized, plan, "pattern", "inner", rows=len(shares)).withColumn("share", F.pmod("key", "shares"))

    # Shares of a pattern are taken in order; the one that no longer fits whole gives single documents.
    order = Window.partitionBy("pattern").orderBy("share")
    sums = planned.groupBy("pattern", "share").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    last = (
        sums.withColumn("before", F.sum("words").over(order) - F.col("words"))
        .where("before <= missing and before + words > missing")
        .select("pattern", F.col("share").alias("last"), (F.col("missing") - F.col("before")).alias("missing"))
    )
    last = stored(last, "mix-last")
    planned = join_small(planned.drop("missing"), last, "pattern", "left", rows=len(shares))
    chosen = (
        planned.where("share = last and size > 0")
        .groupBy("pattern", "key")
        .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        .groupBy("pattern")
        .applyInPandas(_fill, "pattern string, key bigint")
        .withColumn("chosen", F.lit(True))
    )
    again = F.when((F.col("share") < F.col("last")) | F.col("chosen"), 1).otherwise(0)
    return join_small(planned, stored(chosen, "mix-chosen"), ["pattern", "key"], "left").select(
        "doc_id", "sources", "size", (F.col("size") * (F.col("whole") + again)).alias("taken"), "targets"
    )
