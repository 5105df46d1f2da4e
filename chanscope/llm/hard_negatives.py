"""Hard negatives: vectors of another label that score nearly as high as a positive.

All candidates are dealt out over blocks, and each block's task builds a cover tree of its
share.  One more coordinate gives all candidates the same norm, so that the distance to a
node's centre and the node's radius bound the inner product of a query with anything below
it.  Queries stream through the blocks: a best-first descent passes over nodes that lie
outside the wanted range of scores and scores what is left exactly.  The best rows of all
blocks are then merged, first for the positives of each anchor, then for their negatives.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanscope.session import checkpoint_root

# A block holds about this many candidates.
BLOCK = 100_000
# Balls of fewer points are no nodes of their own: scoring their points directly costs less
# than visiting a node.
SPARSE = 500
# After so many sparse balls in a row, the rest of a node counts as sparse.
TRIES = 40
SHRINK = 1.3

WANTED = "anchor_id bigint, label int, vector array<bigint>, highs array<bigint>"
FOUND = "anchor_id bigint, high bigint, vec_id bigint, score bigint"


class Node:
    """Points of a cover tree that are scored directly, and the balls below them."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, reach: float, size: float):
        """``points`` are the node's, numbered by ``rows``, all of norm ``size``; the balls
        below have at most the radius ``reach``."""
        sparse, centres, radii, self.children = [], [], [], []
        misses = 0
        while len(rows) > SPARSE and misses < TRIES and reach > 0:
            apart = np.sqrt(np.maximum(2 * (size ** 2 - points @ points[0]), 0.0))
            near = apart <= reach
            near[0] = True
            if near.sum() < SPARSE:
                misses += 1
                sparse.append((points[near], rows[near]))
            else:
                misses = 0
                centres.append(points[0])
                radii.append(apart[near].max())
                self.children.append(Node(points[near], rows[near], radii[-1] / SHRINK, size))
            points, rows = points[~near], rows[~near]
        self.points = np.concatenate([*(p for p, _ in sparse), points])
        self.rows = np.concatenate([*(r for _, r in sparse), rows])
        self.centres = np.array(centres).reshape(len(centres), points.shape[1])
        self.radii = np.array(radii)


class CoverTree:
    """The candidates of one block, searched by inner product."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        norms = (vectors ** 2).sum(1)
        self.size = math.sqrt(norms.max(initial=0.0))
        lift = np.sqrt(np.maximum(self.size ** 2 - norms, 0.0))
        self.labels, self.ids = labels, ids
        self.top = Node(np.column_stack([vectors, lift]), np.arange(len(ids)),
                        2 * self.size / SHRINK, self.size)

    def search(self, query: np.ndarray, skip: tuple[int, int], same: bool,
               ranges: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each range of scores, the first ``k`` rows in it as (score, id), highest
        first and ties by id.

        ``skip`` is the anchor's label and id: only rows of that label (``same``) or only
        rows of others count, and never the anchor itself.
        """
        query = np.append(query, 0.0)
        length = math.sqrt(query @ query)
        both = length ** 2 + self.size ** 2
        slack = 1e-9 * both
        scored: dict[int, tuple] = {}

        def look(node: Node) -> tuple:
            """The node's eligible rows with their scores, and bounds for its children."""
            if id(node) not in scored:
                fits = (self.labels[node.rows] == skip[0]) == same
                fits &= self.ids[node.rows] != skip[1]
                middle = node.centres @ query
                apart = np.sqrt(np.maximum(both - 2 * middle, 0.0))
                most = np.minimum(middle + length * node.radii,
                                  (both - np.maximum(apart - node.radii, 0.0) ** 2) / 2)
                least = np.maximum(middle - length * node.radii,
                                   (both - (apart + node.radii) ** 2) / 2)
                scored[id(node)] = ((node.points @ query)[fits], self.ids[node.rows[fits]],
                                    most + slack, least - slack)
            return scored[id(node)]

        answers = []
        for low, high in ranges:
            best: list[tuple[float, int]] = []  # (-score, id), ascending
            number = count()  # nodes with equal bounds come in the order they were met
            queue: list[tuple[float, int, Node]] = [(-math.inf, next(number), self.top)]
            while queue:
                bound, _, node = heapq.heappop(queue)
                if len(best) == k and bound > best[-1][0]:
                    break
                scores, ids, most, least = look(node)
                floor = max(low, -best[-1][0]) if len(best) == k else low
                hits = np.flatnonzero((scores >= floor) & (scores <= high))
                if len(hits) > k:
                    worst = np.partition(scores[hits], len(hits) - k)[len(hits) - k]
                    hits = hits[scores[hits] >= worst]
                order = hits[np.lexsort((ids[hits], -scores[hits]))[:k]]
                best = sorted([*best, *zip((-scores[order]).tolist(), ids[order].tolist())])[:k]
                for i in np.flatnonzero((most >= floor) & (least <= high)).tolist():
                    heapq.heappush(queue, (-most[i], next(number), node.children[i]))
            answers.append([(int(-s), i) for s, i in best])
        return answers


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``vectors``, shorter ones filled up with zeros, longer ones cut: a missing
    coordinate is zero on either side."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fits = column < width
    out[row[fits], column[fits]] = flat[fits]
    return out


def searched(candidates: DataFrame, wanted: DataFrame, blocks: int, k: int, same: bool,
             percent: int = 0) -> DataFrame:
    """``anchor_id, high, vec_id, score``: per anchor and entry of ``highs`` the first ``k``
    rows scoring from ``percent`` of it up to it.  A null entry stands for any score.

    Every block is one task.  It reads its candidates first and then answers the anchors
    batch by batch, so its memory holds one block and one batch.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        tree = None
        for batch in batches:
            is_row = batch["anchor_id"].is_null().to_numpy(zero_copy_only=False)
            n = int(is_row.sum())
            if n:
                parts.append(batch.slice(0, n))
            if n == len(is_row) or not parts:
                continue
            if tree is None:
                table = pa.Table.from_batches(parts).combine_chunks()
                vectors = table["vector"].combine_chunks()
                width = max(vectors.value_lengths().to_pylist())
                tree = CoverTree(_matrix(vectors, width), table["label"].to_numpy(),
                                 table["vec_id"].to_numpy())
            asked = batch.slice(n)
            rows = []
            for anchor, label, vector, highs in zip(
                    asked["anchor_id"].to_pylist(), asked["label"].to_pylist(),
                    _matrix(asked["vector"], width), asked["highs"].to_pylist()):
                ranges = [(-math.inf, math.inf) if high is None else (percent * high / 100, high)
                          for high in highs]
                for high, best in zip(highs, tree.search(vector, (label, anchor), same, ranges, k)):
                    rows += [(anchor, high, i, score) for score, i in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([],) * 4)],
                ["anchor_id", "high", "vec_id", "score"])

    rows = candidates.select(
        F.pmod(F.xxhash64("vec_id", "label"), F.lit(blocks)).cast("int").alias("block"), "vec_id",
        F.lit(None).cast("bigint").alias("anchor_id"), "label", "vector",
        F.lit(None).cast("array<bigint>").alias("highs"))
    asked = wanted.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(None).cast("bigint").alias("vec_id"), "anchor_id", "label", "vector", "highs")
    return (rows.unionByName(asked).repartitionById(blocks, F.col("block"))
            .sortWithinPartitions(F.col("anchor_id").isNotNull()).mapInArrow(answer, FOUND))


def quantised(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with whole numbers: each component times ``scale``, rounded
    down.  Rows with a null id, label or vector, or with a component that is null or no
    finite number, are left out."""
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                      & value.isNotNull() & ~bad).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("int").alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         percent: int = 80, block: int = BLOCK) -> DataFrame:
    """The hard negatives of each anchor and positive.

    ``vectors`` has ``vec_id, label, vector`` without nulls (see ``quantised``); missing
    coordinates of a shorter vector are zero.  An anchor's positives are its ``positives``
    highest scoring other rows of the same label.  Returned are, for each, the first
    ``negatives`` rows of other labels scoring from ``percent`` of the positive's score up
    to it: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Higher scores come first, ties by smaller id.  Rows equal in all columns count once; of
    anchors that share an id, the one with the least label and vector counts.

    Rows with the same vector and label tie everywhere, so only those with the smallest ids
    can be among the first: the others are left out before the search, without any loss.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    twins = Window.partitionBy("vector", "label").orderBy("vec_id")
    candidates = (vectors.withColumn("place", F.dense_rank().over(twins))
                  .where(F.col("place") <= max(positives, negatives) + 1)
                  .drop("place").dropDuplicates(["vector", "label", "vec_id"]).checkpoint())
    blocks = max(math.ceil(candidates.count() / block), spark.sparkContext.defaultParallelism)
    anchors = (vectors.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "vector")).alias("own"))
               .select("anchor_id", "own.*").checkpoint())

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    any_score = F.array(F.lit(None).cast("bigint"))
    near = (searched(candidates, anchors.withColumn("highs", any_score), blocks, positives, True)
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
            .select("anchor_id", F.col("vec_id").alias("positive_id"),
                    F.col("score").alias("positive_score")).checkpoint())
    highs = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("highs"))
    place = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    hard = (searched(candidates, anchors.join(highs, "anchor_id"), blocks, negatives, False, percent)
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives))
    return (near.join(hard.withColumnRenamed("high", "positive_score"),
                      ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
