"""Removing lines that repeat, also with small changes, across a corpus.

A line's shingles are runs of ``LENGTH`` characters, one from the start of
each word, and several inside longer runs without white space, such as
addresses or Chinese text: these start at the signs ``CUTS``, and at most
``LENGTH`` characters apart. So every character counts, and after a change the
shingles soon start at the same places again. A line's signature holds the
``LEAST`` smallest shingle hashes, and every two of them make a table key:
similar lines share some key with near certainty (0.993 at a similarity of
0.8). Under each key, all lines are first compared with ``HUBS`` of them by all
their shingles, which connects most of a group without comparing all its pairs.
Lines that then lie outside the largest component under a key are compared with
all others there, so no two similar lines with a common key stay apart. Of each
component only its first line in the corpus stays.

Most of these pairs are settled by marks of ``4 * 64`` bits: each shingle flips
one of them, so two lines differ in at least as many shingles as their marks
differ in bits. Only pairs that could be similar are compared shingle by shingle.

Everything is built from DataFrame functions. Equal lines are one item from
the start, so a line that a third of all documents carry is no larger group
than any other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.linking import components, open_members, shared_members
from legwise.llm.tables import bound, stored

LENGTH = 12
#: Where shingles start inside long runs: about as often as words do in other text.
CUTS = r"[^\p{L}\p{N}]|[aAoO05\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
#: White space that doesn't count at a line's ends.
SPACE = " \t\x0b\f\r"
LEAST = 5
#: Lines under each key, drawn by hash, that all others there are compared with.
HUBS = 8
#: Lines under one key that one task compares others with; more are dealt out.
TILE = 2000
#: Smallest share of common shingles, in percent.
ALIKE = 80


def _shingles(line: Column) -> Column:
    """The sorted hashes of a line's shingles."""
    step = rf"(?:\S{{1,{LENGTH}}}+(?!\S)|\S(?:(?!{CUTS})\S){{0,{LENGTH - 1}}})\s*"
    runs = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{1,{LENGTH}}})){step}"), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(runs, lambda run: F.xxhash64(run))))


def _alike(a: str, b: str) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= ALIKE * (F.size(a) + F.size(b) - common)


def _marks(found: Column) -> Column:
    """Four numbers; each shingle flips one bit of one of them."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("bigint"), x.bitwiseAND(63).cast("int"))
    own = lambda k: F.filter(found, lambda x: F.shiftright(x, 6).bitwiseAND(3) == k)
    return F.array(*[F.aggregate(own(k), F.lit(0).cast("bigint"), lambda so_far, x: so_far.bitwiseXOR(bit(x))) for k in range(4)])


def _maybe_alike(lines: DataFrame, others: DataFrame, on: list[str], apart: str) -> DataFrame:
    """Pairs ``a < b`` of ``lines`` and ``others`` with the same ``on``, and not
    the same ``apart``, that their sizes and marks allow to be similar."""
    taken = list(dict.fromkeys([*on, "id", apart, "size", "marks"]))
    x, y = lines.select(taken).alias("x"), others.select(taken).alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in on]
    differ = sum((F.bit_count(F.get("x.marks", F.lit(k)).bitwiseXOR(F.get("y.marks", F.lit(k)))) for k in range(4)), F.lit(0))
    both = F.col("x.size") + F.col("y.size")
    could = (100 + ALIKE) * F.least(2 * F.col("x.size"), 2 * F.col("y.size"), both - differ) >= 2 * ALIKE * both
    pairs = x.join(y, [*same, F.col(f"x.{apart}") != F.col(f"y.{apart}"), could])
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _with_hubs(members: DataFrame) -> DataFrame:
    """Pairs of each line with the hubs of its keys."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "id"), "id")
    hubs = stored(members.withColumn("n", F.row_number().over(order)).where(F.col("n") <= HUBS).drop("n"), "hubs")
    return _maybe_alike(members, hubs, ["key"], "id")


def _across_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs under a common key that lie in different components."""
    undecided = open_members(members, labels).join(members.select("key", "id", "size", "marks"), ["key", "id"])
    tiles = undecided.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = stored(undecided.join(tiles, "key"), "undecided-lines")
    others = dealt.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    outside = dealt.where("label <> main").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return _maybe_alike(outside, others, ["key", "tile"], "label")


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with a visible character: where they stand, and their hash.
    White space at a line's ends doesn't count."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(SPACE))).where("line <> ''").withColumn("id", F.xxhash64("line"))


def without_repeated_lines(docs: DataFrame, count: str = "removed") -> DataFrame:
    """``docs`` with all its columns, without the lines whose component has an
    earlier line (by ``doc_id``, then place). Column ``count`` counts them; one of
    that name in ``docs`` is replaced.

    A text may end up empty; a null text stays null, and blank lines stay.
    Rows that repeat a document exactly count as one and stay alike.
    """
    taken = [c for c in docs.columns if c.lower() != count.lower()]
    seen = stored(_lines(docs).select("doc_id", "version", "at", "id", F.slice(_shingles(F.col("line")), 1, LEAST).alias("least")), "lines")
    items = stored(seen.groupBy("id").agg(F.min("least").alias("least")), "line-items")
    least = lambda i: F.get("least", F.lit(i))
    two = [F.when(least(j).isNotNull(), F.xxhash64(least(i), least(j))) for i, j in combinations(range(LEAST), 2)]
    keys = F.array(*two, F.when(F.size("least") == 1, F.xxhash64(least(0))))
    inside = shared_members(items.select("id", F.explode(keys).alias("key")).where("key is not null"))

    near = stored(inside.select("id").distinct(), "near-lines")
    full = stored(_lines(docs).join(near, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line")).select("id", _shingles(F.col("line")).alias("found")), "line-shingles")
    members = stored(inside.join(full.select("id", F.size("found").alias("size"), _marks(F.col("found")).alias("marks")), "id"), "marked-lines")

    def similar(pairs: DataFrame) -> DataFrame:
        a, b = full.toDF("a", "a_found"), full.toDF("b", "b_found")
        return stored(stored(pairs, "line-pairs").join(b, "b").join(a, "a").where(_alike("a_found", "b_found")).select("a", "b"), "line-links")

    links = similar(_with_hubs(members))
    further = similar(_across_components(members, components(links)))
    labels = components(links.union(further))

    placed = stored(seen.join(labels, "id", "left").select("doc_id", "version", "at", F.coalesce("label", "id").alias("label")), "labelled-lines")
    place = F.struct("doc_id", "at", "version")
    repeated = stored(placed.groupBy("label").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("label", "first"), "repeated-lines")
    dropped = placed.join(repeated, "label").where(place != F.col("first")).groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped"))
    dropped = stored(dropped.select(F.col("doc_id").alias("of"), F.col("version").alias("in"), "dropped"), "dropped-lines")

    own = docs.select(*taken)
    gone = F.coalesce(dropped["dropped"], F.array().cast("array<int>"))
    kept = bound(gone, lambda d: F.array_join(F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(d, at)), "\n"))
    text = F.when(dropped["dropped"].isNull(), F.col("text")).otherwise(kept)
    joined = own.join(dropped, own["doc_id"].eqNullSafe(dropped["of"]) & (F.xxhash64(own["text"]) == dropped["in"]), "left")
    return joined.select(*[text.alias(c) if c == "text" else own[c] for c in taken], F.size(gone).alias(count))
