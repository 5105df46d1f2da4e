"""Reading the document table, and the word definition its jobs share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.sources.tables import load

# Words are the runs between these six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Python steps work on groups of texts of about this many characters or ids, so that their
# memory does not grow with the batch.
GROUP = 250_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "documents")


def encoded(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text, id`` of every row, the text as UTF-8 bytes and empty for null.

    ``id`` is the original id.  ``doc_id`` is the same, but where that is null it is a
    number above 2**62 made from the text: rows without an id come after the others, and
    those with equal texts are taken for copies of one row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    from_text = F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(1 << 62))
    return docs.select(F.coalesce(F.col(id_col), from_text).alias("doc_id"),
                       F.encode(text, "utf-8").alias("text"), F.col(id_col).alias("id"))


def groups(ends: np.ndarray, size: int = GROUP) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that end at ``ends``, each about ``size`` long or
    one longer text."""
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(ends)])


def text_groups(texts: pa.Array, size: int = GROUP) -> Iterator[tuple[int, int]]:
    """Such ranges for a column of texts; none if it is empty."""
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    return groups(np.cumsum(sizes, dtype=np.int64), size) if len(sizes) else iter(())


def sample(rows: DataFrame, n: int, id_col: str = "doc_id") -> DataFrame:
    """The rows of at most ``n`` ids, chosen by a hash of the id.  Rows without an id are
    left out.  Ids are chosen first, so no other column is moved or sorted."""
    ids = (rows.select(id_col).where(F.col(id_col).isNotNull()).distinct()
           .orderBy(F.xxhash64(id_col), id_col).limit(n))
    return rows.join(F.broadcast(ids), id_col, "left_semi")


def most_frequent(counts: DataFrame, n_col: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the highest numbers in ``n_col``, at most ``limit``.

    They are cut at a level: rows with equal numbers stay or go together, and nothing is
    sorted.  ``counts`` is read twice, so it should be stored."""
    level = F.floor(F.log2(n_col) * 32)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for size in sizes:  # at most 32 for each doubling of the numbers
        total += size["count"]
        if total > limit:
            break
        least = size.level
    return counts.where(level >= least) if least is not None else counts.limit(0)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
