"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.session import join_path, new_run_folder

#: A word is a run of characters other than blank, tab and line ends.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files, so losing an executor costs one stage,
    and the planner knows the real size of the table.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` uses it (an expression named inside a lambda is otherwise
    computed again for every element)."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")
