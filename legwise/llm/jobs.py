"""The corpus jobs: functions of ``(spark, source_dir)`` over the tables
``documents``, ``embeddings`` and ``pages`` of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.llm import (
    id_planes,
    importance_sampling,
    letter_profiles,
    line_dedup,
    merge_automaton,
    merkle_manifest,
    near_duplicates,
    outliers,
    page_text,
    prefix_tree,
    source_mix,
    tree_search,
    weak_labels,
)
from legwise.llm.tables import corpus_table
from legwise.session import new_run_folder

VOCABULARY = "byte_bpe_50k.json"


def vocabulary(folder: str | None = None) -> str:
    """The content of the byte-level vocabulary file in ``folder`` (by default
    the one that TOKENIZER_DIR names), read by the driver for all executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    definition = vocabulary()
    docs = corpus_table(spark, source_dir, "documents")
    coded = docs.select("doc_id", merge_automaton.encoded(F.col("text"), definition).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(merge_automaton.decoded(F.col("ids"), definition), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reads back where each document
    lies, how many ids it has, and their checksum."""
    path = new_run_folder(spark, "token-ids")
    id_planes.write_ids(corpus_table(spark, source_dir, "documents"), path, vocabulary())
    return id_planes.read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document. A fifth of the documents, chosen by the
    checksum of their id, is held out: profiles are learned from the others."""
    docs = corpus_table(spark, source_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    )
    profiles = letter_profiles.learn_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", letter_profiles.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight,
    with the size and the target of the document's source."""
    docs = corpus_table(spark, source_dir, "documents")
    mix = source_mix.mixed(docs.select("doc_id", F.array("source").alias("sources"), "text"))
    own = F.col("targets")[0]
    return mix.select("doc_id", "size", own["size"].alias("source_size"), own["target"].alias("target"), "taken")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return tree_search.search(corpus_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of near copies each document belongs to, by shingles of two words."""
    return near_duplicates.near_duplicates(corpus_table(spark, source_dir, "documents"), words=2)


def repeated_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that stand, alike or nearly so, earlier in the corpus."""
    docs = line_dedup.without_repeated_lines(corpus_table(spark, source_dir, "documents"))
    return docs.select("doc_id", "removed", F.length("text").cast("bigint").alias("n_chars"), "text")


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = corpus_table(spark, source_dir, "pages").select("page_id", "url", page_text.text_of(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the fixed rules
    and is no outlier in its language and source."""
    return outliers.quality(corpus_table(spark, source_dir, "documents"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is well-written text, learned from weak labels."""
    return weak_labels.scored(corpus_table(spark, source_dir, "documents"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of similar documents each document belongs to, by shingles
    of four words of which 85% are the same."""
    return prefix_tree.similar_documents(corpus_table(spark, source_dir, "documents"), words=4, percent=85)


def target_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the ``benchmark`` texts."""
    drawn = importance_sampling.resampled(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Merkle proof of every document, and a trial of it: a fifth of the
    documents, chosen by the checksum of their id, is presented with its letters
    A-Z in lower case, and fails if that changes anything."""
    docs = corpus_table(spark, source_dir, "documents")
    leaf = lambda text: merkle_manifest.digest_of(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lower)).alias("presented"))
    proofs = merkle_manifest.manifest(leaves, "source", "doc_id", "leaf")
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle_manifest.folded(F.coalesce("presented", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
