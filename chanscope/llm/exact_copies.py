"""Exact de-duplication that no group of copies can overload.

Copies are merged in three steps, each comparing the full normalised text and not
just its digest: Spark's map-side combine merges the copies within a task, a grouping
by digest, text and salt merges them across tasks with a hot digest spread over
``salts`` groups, and a last grouping merges the few salt winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.corpus import SPACES, documents


def without_spaces(text: Column) -> Column:
    """The text that is compared: white space deleted, null counted as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 32) -> DataFrame:
    """One row per input row: ``doc_id``, the ``keep_id`` of its group of equal texts,
    ``group_size``, whether the row itself is ``kept``, and ``text_sha256``.

    Of equal texts the row with the longest original text stays, then the one with
    the smallest id, null ids last.  Null, empty and blank texts are equal to each other.  Rows that
    repeat an id are counted one by one and are kept or dropped together.  An empty
    table gives no rows.  Other columns of the input are ignored.
    """
    content = without_spaces(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        content.alias("content"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.md5(content).alias("check"),
        # In ascending order the longest original text comes first, then the smallest id.
        F.struct((-F.length(F.coalesce(F.col(text_col), F.lit("")))).alias("length"),
                 F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")).alias("rank"))
    salted = (rows.groupBy("digest", "check", "content",
                           F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.min("rank").alias("rank"), F.count(F.lit(1)).alias("n")))
    winners = (salted.groupBy("digest", "check", "content")
               .agg(F.min("rank").alias("rank"), F.sum("n").alias("n"))
               # Two digests of different kinds name a group, so the texts stay behind.
               .select("digest", "check", F.col("rank.id").alias("keep_id"),
                       F.col("n").alias("group_size")))
    return (rows.select("doc_id", "digest", "check")
            .join(winners, ["digest", "check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of each group of equal texts, with all its columns: the one that
    ``copy_groups`` keeps, or any one of them if several rows have its id and length."""
    content = without_spaces(F.col(text_col))
    # Spark keeps one row per group and task before it shuffles, so no group is hot.
    best = Window.partitionBy("__digest", "__check").orderBy(
        F.desc(F.length(F.coalesce(F.col(text_col), F.lit("")))), F.asc_nulls_last(id_col))
    return (docs.withColumn("__digest", F.unhex(F.sha2(content, 256)))
            .withColumn("__check", F.md5(content))
            .withColumn("__place", F.row_number().over(best)).where("__place = 1")
            .drop("__digest", "__check", "__place"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text up to white space, and which row stays."""
    return copy_groups(documents(spark, root))
