"""Raw files to line tables.

The jobs read leg files and registry files as line tables: one row per physical
line with the file name and its line number. These readers build those tables
from a folder of files of any size. A large file is read in several pieces by
several tasks. Each line is first placed within its piece; what lies before a
piece is added up from one small row per piece. So a line's number depends
neither on how its file is cut nor on the other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwise.session import new_run_folder

_MARK = b"\xef\xbb\xbf"


def _numbered_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``source_file``, ``line_no`` and ``line_bytes`` of the files in ``folder``.
    Only a line feed ends a line; all other bytes stay as they are."""
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    place = ["file_path", "file_name", "file_size", "file_block_start"]
    read = text.select(F.col("value").cast("binary").alias("line_bytes"), *[f"_metadata.{c}" for c in place])
    # The order of reading is written down once: a second read might cut the files in other places.
    path = new_run_folder(spark, "raw-lines")
    read.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    lines = spark.read.parquet(path)

    pieces = lines.groupBy("file_path", "file_size", "file_block_start").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.sum(F.octet_length("line_bytes") + 1).alias("size")
    )
    whole = Window.partitionBy("file_path")
    before = F.sum("n").over(whole.orderBy("file_block_start")) - F.col("n")
    # The reader leaves out a byte-order mark at the start of a file; the file's size tells that there is one.
    marked = F.col("file_size") - F.sum("size").over(whole) >= len(_MARK) - 1
    pieces = pieces.select("file_path", "file_block_start", (before - F.col("first")).alias("shift"), marked.alias("marked"))

    numbered = lines.join(pieces, ["file_path", "file_block_start"]).withColumn("line_no", F.col("at") + F.col("shift") + 1)
    start = F.when(F.col("marked") & (F.col("line_no") == 1), F.lit(_MARK)).otherwise(F.lit(b""))
    return numbered.select(F.col("file_name").alias("source_file"), "line_no", F.concat(start, "line_bytes").alias("line_bytes"))


def read_raw_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The lines of UTF-8 text files as (source_file, line_no, line), unchanged but
    for the line feed. Bytes that are no UTF-8 become replacement characters."""
    lines = _numbered_lines(spark, folder, pattern)
    return lines.select("source_file", "line_no", F.make_valid_utf8(F.col("line_bytes").cast("string")).alias("line"))


def read_leg_file_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Leg files (UTF-8) of ``folder`` as (source_file, line_no, line). A line may
    also end in a carriage return and a line feed."""
    return read_raw_lines(spark, folder, pattern).withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def read_registry_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Registry files of ``folder`` as (source_file, line_no, line_bytes),
    each line's bytes kept as they are (files differ in encoding), without a
    carriage return at the end."""
    line = F.col("line_bytes")
    ended = F.substring(line, -1, 1) == F.lit(b"\r")
    return _numbered_lines(spark, folder, pattern).withColumn("line_bytes", F.when(ended, F.substring(line, F.lit(1), F.octet_length(line) - 1)).otherwise(line))
