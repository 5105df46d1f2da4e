"""Narrowing the search for repeated windows without missing any.

Each window of a text is represented by its anchor: the shorter gram inside it with the
least hash.  Equal windows hold the same grams and so have the same anchor, wherever they
stand.  Neighbouring windows mostly share theirs, so there are about fifteen times fewer
anchors than windows, and a window whose anchor occurs in one document only cannot
repeat.  Only the remaining windows need to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def anchor_runs(grams: np.ndarray, per_window: int) -> Runs:
    """First window, last window and anchor of each run of windows with one anchor.

    ``grams`` are hashes of the grams at each place; a window holds ``per_window`` (at
    most 64) of them.
    """
    none = np.zeros(0, np.int64)
    if len(grams) < per_window:
        return none, none, none
    low = np.uint64(63)
    # The place, modulo 64, keeps equal grams apart and ends a run when the anchor moves.
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    span = 1
    while span * 2 <= per_window:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < per_window:
        rest = per_window - span
        least = np.minimum(least[:-rest], least[rest:])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.concatenate([first[1:] - 1, [len(least) - 1]])
    return first, last, (least[first] >> np.uint64(6)).astype(np.int64)


def inner_docs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by (key, document), and in that order whether a row has a smaller, and whether
    it has a larger document with the same key."""
    order = np.lexsort((docs, keys))
    k, d = keys[order], docs[order]
    start = np.concatenate([[True], k[1:] != k[:-1]])
    group = np.cumsum(start) - 1
    low = d[start]
    high = d[np.concatenate([np.flatnonzero(start)[1:] - 1, [len(d) - 1]])]
    return order, d > low[group], d < high[group]


def with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id`` and ``text`` as bytes) with a column ``copied``: whether a
    document with a smaller id has exactly the same text.

    Whole copies need no search for what they repeat, and without them fewer passages of
    the first document are repeated at all.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = (digests.join(first, "digest").where("doc_id > first_id")
              .select("doc_id", F.lit(True).alias("copied")).distinct())
    return docs.join(copies, "doc_id", "left")


def shared_keys(docs: DataFrame, keys_of: Callable[[bytes], np.ndarray],
                hot: int | None = None) -> DataFrame:
    """``doc_id, anchors``: each document's keys that other documents have too.

    ``docs`` has ``doc_id``, ``text`` as bytes and ``copied``; copies are passed over.
    ``keys_of`` gives a text's distinct keys.  Within a task, a key found in many
    documents is proven shared at once: only its first and last document go to the place
    where the key is settled, the others are dealt out evenly.  So a very common passage
    sends two rows per task there, not one per document.

    With ``hot``, a column ``frequent`` names keys that more than so many documents have.
    Every such key is named by some documents, not by all that have it.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = keys_of(text.as_py() or b"")
                keys.append(found)
                ids.append(np.full(len(found), doc_id))
            if not keys or not sum(map(len, keys)):
                continue
            key, doc = np.concatenate(keys), np.concatenate(ids)
            order, smaller, larger = inner_docs(key, doc)
            proven = np.zeros(len(key), bool)
            proven[order] = smaller & larger
            columns = [pa.array(np.where(proven, doc * 2654435761, key)),
                       pa.array(key, mask=~proven), pa.array(doc)]
            if hot is not None:
                # The first document of a key counts for those that are dealt out.
                begin = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
                stands_for = np.where(proven, 0, 1)
                stands_for[order[begin]] += np.add.reduceat((smaller & larger).astype(int), begin)
                columns.append(pa.array(stands_for))
            yield pa.RecordBatch.from_arrays(
                columns, ["route", "proven", "doc_id", "n"][:len(columns)])

    rows = docs.select("doc_id", F.expr("if(copied, null, text)").alias("text")).mapInArrow(
        find, "route bigint, proven bigint, doc_id bigint" + (", n bigint" if hot is not None else ""))
    same = Window.partitionBy("route")
    found = [F.collect_set(F.coalesce("proven", "route")).alias("anchors")]
    if hot is not None:
        rows = rows.withColumn("frequent", F.when(F.sum("n").over(same) > hot, F.col("route")))
        found.append(F.collect_set("frequent").alias("frequent"))
    return (rows.withColumn("shared", F.col("proven").isNotNull() | (
        F.min("doc_id").over(same) < F.max("doc_id").over(same)))
        .where("shared").groupBy("doc_id").agg(*found))
