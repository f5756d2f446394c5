"""A corpus pipeline: documents that are in a known language, without repeated
lines and near copies, mixed to target weights and encoded as token ids.

Each stage is a function of ``(spark, docs, source_dir)``. Its result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.llm import letter_profiles, line_dedup, merge_automaton, near_duplicates, source_mix
from legwise.llm.jobs import vocabulary
from legwise.llm.tables import corpus_table, free_name, stored


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: those without a letter.
    ``lang`` becomes the language found."""
    profiles = letter_profiles.learn_profiles(docs)
    found = docs.withColumn("lang", letter_profiles.language_of(F.col("text"), profiles)["lang"])
    return found.where(F.col("lang") != letter_profiles.UNKNOWN)


def new_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops lines that stand, alike or nearly so, earlier in the corpus, and
    documents of which nothing is left."""
    removed = free_name(docs, "removed")
    left = line_dedup.without_repeated_lines(docs, removed).where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    return left.drop(removed).withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest
    id. Rows that repeat an id and text are one; a row without an id is known by
    its text."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    repeated = stored(keyed.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), "repeated-rows")
    once = keyed.join(repeated, key, "left_anti").unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))

    groups = near_duplicates.near_duplicates(once.select(F.col(key).alias("doc_id"), "text"))
    ids = once.select(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("row")).alias("place"))
    placed = stored(groups.select(F.col("doc_id").alias(key), "component_id").join(ids, key), "placed-rows")
    kept = placed.groupBy("component_id").agg(F.min("place")["row"].alias(key)).select(key)
    return once.join(kept, key, "left_semi").select(docs.columns)


def to_target_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its weight."""
    mix = source_mix.mixed(docs.select("doc_id", F.array("source").alias("sources"), "text"))
    times = mix.where("taken > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    again = free_name(docs, "again")
    return docs.join(times, docs["doc_id"].eqNullSafe(times["of"])).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), times["times"])).alias(again)).drop(again)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document."""
    return docs.select("doc_id", "lang", "source", merge_automaton.encoded(F.col("text"), vocabulary()).alias("ids"))


STAGES = [
    ("language", known_language),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", to_target_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = corpus_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
