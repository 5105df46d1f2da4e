"""Removing passages that an earlier document already has, by hashed word windows.

Every window of ``length`` words gets a Rabin-Karp hash.  Spark finds the first document
of each hash; windows of later documents are repeats, and overlapping ones merge into
maximal intervals of words to remove.  Windows that cannot repeat are left out first
(``anchors``), and the hash has 128 bits, so different windows do not meet by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.anchors import Runs, anchor_runs, inner_docs, shared_keys, with_copies
from chanscope.llm.corpus import documents, encoded

LENGTH = 50


class Rolling:
    """Hashes of all stretches of one length from running sums, modulo 2**64."""

    def __init__(self, base: int):
        self.base = base
        self.grow(1 << 12)

    def grow(self, n: int) -> None:
        def powers(b: int) -> np.ndarray:
            factors = np.full(n + 1, b, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)
        self.up, self.down = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.up):
            self.grow(2 * len(values))
        return np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(values * self.up[:len(values)], dtype=np.uint64)])

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * self.down[start]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of hashes, so their order and low bits are random too."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHashes:
    """Hashes of the words, and of the word windows, of a UTF-8 text."""

    def __init__(self):
        self.characters = Rolling(0x9E3779B97F4A7C15)
        self.windows = (Rolling(0xD6E8FEB86659FD93), Rolling(0xA0761D6478BD642F))
        self.values = np.random.default_rng(50).integers(1, 1 << 63, 256).astype(np.uint64)
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True

    def words(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], ~self.space[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = self.characters.sums(self.values[data])
        return mixed(self.characters.between(sums, edges[::2], edges[1::2]))

    def rolling(self, words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        start = np.arange(max(0, len(words) - length + 1))
        hashes = self.windows[which]
        return mixed(hashes.between(hashes.sums(words), start, start + length))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, starts``: the word positions where a window of ``length`` words starts
    that also starts somewhere in a document with a smaller id.

    ``docs`` comes from ``with_copies``, whose copies are passed over.
    """
    gram = length // 2

    def runs_of(hashes: WordHashes, words: np.ndarray) -> Runs:
        return anchor_runs(hashes.rolling(words, gram), length - gram + 1)

    shared_hashes = WordHashes()

    def runs(text: bytes) -> Runs:
        return runs_of(shared_hashes, shared_hashes.words(text))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            parts = []
            for doc_id, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1),
                                             batch.column(2)):
                if not anchors.is_valid:
                    continue
                words = hashes.words(text.as_py())
                first, last, key = runs_of(hashes, words)
                wanted = np.isin(key, anchors.values.to_numpy())
                start = np.flatnonzero(np.repeat(wanted, last - first + 1))
                parts.append((hashes.rolling(words, length)[start].view(np.int64),
                              hashes.rolling(words, length, 1)[start].view(np.int64),
                              np.full(len(start), doc_id), start))
            if not parts:
                continue
            h1, h2, doc, start = map(np.concatenate, zip(*parts))
            order, smaller, _ = inner_docs(h1 ^ h2, doc)
            proven = np.zeros(len(doc), bool)
            proven[order] = smaller
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(proven, doc * 2654435761 + start, h1)), pa.array(h2),
                 pa.array(doc), pa.array(start.astype(np.int32)), pa.array(proven)],
                ["h1", "h2", "doc_id", "start", "proven"])

    found = (docs.join(shared_keys(docs, lambda text: np.unique(runs(text)[2])), "doc_id", "left")
             .select("doc_id", "text", "anchors").mapInArrow(
        windows, "h1 bigint, h2 bigint, doc_id bigint, start int, proven boolean"))
    # A repeat proven within a task needs no comparison and is dealt out evenly, so the
    # hash of a very common window meets one row per task.
    first = F.min("doc_id").over(Window.partitionBy("h1", "h2"))
    return (found.withColumn("repeat", F.col("proven") | (F.col("doc_id") > first))
            .where("repeat").groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``length`` that begins at ``starts``."""
    step = np.zeros(n + length + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + length, -1)
    return np.cumsum(step)[:n] > 0


def drop_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without the words that an earlier
    document has in a run of at least ``length``; kept words are joined by one blank.

    Words are runs between ASCII white space.  Null and empty texts have none and give an
    empty text; texts shorter than ``length`` words keep all.  Repeats within one document
    stay.  Rows that repeat an id are taken for copies of one row; rows without one come
    after all others.
    """
    source = with_copies(encoded(docs, id_col, text_col))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, copied in zip(batch.column(1), batch.column(2),
                                            batch.column(3).to_pylist()):
                words = text.as_py().split()
                sizes.append(len(words))
                if copied:
                    words = words if len(words) < length else []
                elif starts.is_valid:
                    gone = covered(starts.values.to_numpy(), length, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (source.join(repeated_windows(source, length), "doc_id", "left")
            .select("id", "text", "starts", "copied").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def document_window_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier documents."""
    return drop_repeats(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
