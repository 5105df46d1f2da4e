"""Fingerprints whose agreement follows the edit distance of texts.

A random walk shared by all texts reads each character for a random number of steps that
depends only on the step and the character.  After an insertion or deletion two walks
soon fall into step again, so texts at a small edit distance agree at most steps: edit
distance becomes Hamming distance.  A fingerprint keeps the characters read at fixed
sample steps, all of the first ones and ever sparser ones later, so it covers texts of
any length and grows with the logarithm of the length only.

Near copies are found by banding: documents that agree on one of several groups of
sampled characters are compared by their whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents

PER_OCTAVE = 48
OCTAVES = 34
BANDS, BAND_WIDTH = 12, 8
PERIOD, KINDS = 1 << 14, 64
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _walk_table() -> list[bytes]:
    """For each step (repeating after PERIOD) and kind of character, how many steps the
    walk stays: 1 plus the number of failed coin tosses."""
    stays = np.random.default_rng(20).geometric(0.5, (PERIOD, KINDS)).clip(max=255)
    return [row.tobytes() for row in stays.astype(np.uint8)]


def _samples() -> tuple[np.ndarray, np.ndarray]:
    """The sampled steps and how many steps each one stands for."""
    random = np.random.default_rng(21)
    steps, weights = [np.arange(PER_OCTAVE)], [np.ones(PER_OCTAVE)]
    for octave in range(OCTAVES):
        low = PER_OCTAVE << octave
        slots = low + (np.arange(PER_OCTAVE) << octave)
        steps.append(slots + random.integers(0, 1 << octave, PER_OCTAVE))
        weights.append(np.full(PER_OCTAVE, float(1 << octave)))
    return np.concatenate(steps), np.concatenate(weights)


class Walker:
    """The shared walk.  Every worker builds the same tables."""

    def __init__(self):
        self.stays = _walk_table()
        self.steps, self.weights = _samples()
        self.symbols = np.frombuffer(SYMBOLS.encode(), np.uint8)

    def fingerprint(self, text: str) -> str:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = ((points * np.uint32(2654435761)) >> np.uint32(26)).astype(np.uint8)
        stays, mask, step, ends = self.stays, PERIOD - 1, 0, []
        add = ends.append
        for kind in kinds.tobytes():
            step += stays[step & mask][kind]
            add(step)
        if not ends:
            return ""
        steps = self.steps[:np.searchsorted(self.steps, step)]
        read = np.searchsorted(np.array(ends), steps, side="right")
        return self.symbols[kinds[read]].tobytes().decode()

    def likeness(self, a: str, b: str) -> float:
        """Share of steps, up to the end of the longer walk, at which two texts agree."""
        if a == b:
            return 1.0
        short = min(len(a), len(b))
        same = (np.frombuffer(a[:short].encode(), np.uint8)
                == np.frombuffer(b[:short].encode(), np.uint8))
        return float(self.weights[:short][same].sum() / self.weights[:max(len(a), len(b))].sum())


def fingerprint(docs: DataFrame, text_col: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` in column ``to``; null and empty texts
    have an empty one."""
    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        walker = Walker()
        return pa.array([walker.fingerprint(t or "") for t in texts.to_pylist()], pa.string())
    return docs.withColumn(to, prints(text_col))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness from 0 to 1 of two fingerprint columns."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        walker = Walker()
        return pa.array([walker.likeness(x or "", y or "") for x, y in
                         zip(left.to_pylist(), right.to_pylist())], pa.float64())
    return compare(a, b)


def near_copies(prints: DataFrame, least: float = 0.8, id_col: str = "doc_id",
                print_col: str = "fingerprint") -> DataFrame:
    """``doc_id, near_id, likeness`` for each document that is near to an earlier one.

    Bands take characters spread over the last two octaves of a fingerprint, where three
    quarters of the text lie.  Documents that share a band are compared with the smallest
    id of the band only, so a group of copies gives one row per member.
    """
    size = F.length(print_col)
    octave = F.floor(size / PER_OCTAVE)
    start = F.greatest((octave - 2) * PER_OCTAVE, F.lit(0))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(BAND_WIDTH - 1)), lambda k: F.substring(
                F.col(print_col), (start + 1 + (b + k * BANDS) % (2 * PER_OCTAVE)).cast("int"),
                F.lit(1))), "").alias("value")))
    rows = prints.select(F.col(id_col).alias("doc_id"), octave.alias("octave"),
                         F.inline(bands)).where("value <> ''")
    key = ["octave", "band", "value"]
    first = rows.groupBy(key).agg(F.min("doc_id").alias("near_id"), F.count(F.lit(1)).alias("n"))
    pairs = (rows.join(first.where("n > 1"), key).where("near_id < doc_id")
             .select("doc_id", "near_id").distinct())
    own = prints.select(F.col(id_col).alias("doc_id"), F.col(print_col).alias("own"))
    near = prints.select(F.col(id_col).alias("near_id"), F.col(print_col).alias("near"))
    return (pairs.join(own, "doc_id").join(near, "near_id")
            .withColumn("likeness", likeness("own", "near")).where(F.col("likeness") >= least)
            .groupBy("doc_id").agg(F.min(F.struct("near_id", "likeness")).alias("best"))
            .select("doc_id", "best.*"))


def beside_next(docs: DataFrame, parts: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` dealt to ranges of the id, each sorted by descending id and followed by
    the first row of the next range (``guest`` is true), the last by the very first row.

    Every row thus stands before its successor without one global sort, and each text is
    shuffled once.
    """
    cuts = docs.approxQuantile(id_col, [i / parts for i in range(1, parts)], 0.2 / parts)
    cut_list = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<bigint>")
    ranged = docs.withColumn("part", -F.size(F.filter(cut_list, lambda c: c < F.col(id_col))))
    order = Window.orderBy("part")
    tops = (ranged.groupBy("part").agg(F.max(id_col).alias("top"))  # one row per range
            .select("top", F.coalesce(F.lag("part").over(order),
                                      F.max("part").over(Window.partitionBy())).alias("before")))
    return (ranged.join(F.broadcast(tops), F.col(id_col) == F.col("top"), "left")
            .withColumn("place", F.explode(F.when(F.col("top").isNull(), F.array(
                F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))))
                .otherwise(F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")),
                                   F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))))))
            .drop("part", "top", "before").select("*", "place.*").drop("place")
            .repartition("part").sortWithinPartitions("part", "guest", F.desc(id_col)))


def compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of ``doc_id, text, part, guest`` in order: the fingerprints of each text
    and of its edited form, whose last half is the start of the next text."""
    import hashlib

    walker = Walker()
    current = None

    def row(now: tuple, after: tuple) -> tuple:
        doc_id, text, own = now
        half = len(text) // 2
        edited = text[:len(text) - half] + after[1][:half]
        changed = walker.fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                walker.likeness(own, changed), walker.likeness(own, after[2]))

    part, done = None, False
    for batch in batches:
        out = []
        for doc_id, text, number, guest in zip(*(c.to_pylist() for c in batch.columns)):
            if number != part:
                current, part, done = None, number, False
            if done:
                continue  # rows that repeat the guest's id
            after = (doc_id, text or "", walker.fingerprint(text or ""))
            if current is not None:
                out.append(row(current, after))
            current, done = after, guest
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, PRINT_TYPES)],
            PRINT_COLUMNS)


PRINT_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"]
PRINT_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
               pa.float64()]


def document_prints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, and how they react to an edit of half the text and
    to an unrelated text."""
    docs = documents(spark, root).select("doc_id", "text")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return beside_next(docs, parts).mapInArrow(
        compare_with_next, "doc_id bigint, n_chars bigint, edited_sha256 string, "
        "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
