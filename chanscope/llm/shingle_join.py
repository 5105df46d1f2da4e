"""Similarity join of documents on their word shingles, exact at scale.

Two documents link when the Jaccard similarity of their shingle sets is at least
``PERCENT``.  The join narrows the field without losing a link, then searches:

1. Linked sets share many of their smallest hashes, so only documents with enough such
   hashes in common with others go on.
2. Of these shared hashes the rarest suffice to bring linked documents together: they
   connect documents to cells, and links never leave a cell.
3. In each cell a T-occurrence search looks for the sets that occur in at least T of the
   inverted lists of a document's shingles: short lists are merged and counted, and the
   few long ones are only probed for the candidates found (DivideSkip).  Documents that
   have been reached need not be found again.

Equal sets are searched once.  Large cells are split by size into blocks and searched by
pairs of blocks, so no task holds more than ``BLOCK`` shingles of two blocks.  Linked sets
have similar sizes, so blocks whose sizes lie too far apart are not paired.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.anchors import shared_keys
from chanscope.llm.components import components
from chanscope.llm.corpus import documents, encoded
from chanscope.llm.repeated_windows import WordHashes
from chanscope.session import checkpoint_root, fresh_folder
from chanscope.sources.layout import write_tasks

WORDS = 5
PERCENT = 80
BLOCK = 400_000


def least_partner(n: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """The smallest overlap, and size, of a set linked to one of ``n`` shingles."""
    return -(-n * percent // 100)


class Shingler:
    """Sorted hashes of a text's distinct shingles."""

    def __init__(self, words: int = WORDS):
        self.size, self.hashes = words, WordHashes()

    def shingles(self, text: bytes) -> np.ndarray:
        words = self.hashes.words(text.lower())
        if not len(words):
            return words
        return np.unique(self.hashes.rolling(words, min(self.size, len(words))))


def prefix(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The smallest hashes of a set: any linked set has ``needed`` of them, or more, among
    its own smallest."""
    n = len(shingles)
    return shingles[:n - least_partner(n, percent) + max(1, n // 5)] if n else shingles


def search(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """The first document of each document's group of linked ones, by position."""
    sizes = np.array([len(s) for s in sets])
    tokens, of = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(of, kind="stable")
    lists, ends = owner[order], np.cumsum(np.bincount(of, minlength=len(tokens)))
    begins = np.concatenate([[0], ends[:-1]])
    own = np.split(of, np.cumsum(sizes)[:-1])
    root = np.full(len(sets), -1)
    listed = len(sets)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue and (root < 0).any():
            x = queue.pop()
            left = root < 0
            if 2 * left.sum() < listed:  # shorten the lists to documents not reached yet
                listed, keep = left.sum(), left[lists]
                at = np.concatenate([[0], np.cumsum(keep)])
                lists, begins, ends = lists[keep], at[begins], at[ends]
            mine = own[x][np.argsort(ends[own[x]] - begins[own[x]])]
            needed = least_partner(sizes[x], percent)
            longest = int(ends[mine[-1]] - begins[mine[-1]])
            n_long = min(needed - 1, int(needed / (0.1 * np.log2(longest + 1) + 1)))
            short, long = np.split(mine, [len(mine) - n_long])
            found = np.concatenate([lists[begins[t]:ends[t]] for t in short])
            found, count = np.unique(found[root[found] < 0], return_counts=True)
            keep = count >= needed - n_long
            found, count = found[keep], count[keep]
            for t in long:
                if not len(found):
                    break
                members = lists[begins[t]:ends[t]]
                if not len(members):
                    continue
                at = np.minimum(np.searchsorted(members, found), len(members) - 1)
                count += members[at] == found
            linked = found[100 * count >= percent * (sizes[x] + sizes[found] - count)]
            root[linked] = seed
            queue.extend(linked.tolist())
    return root


def linked_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the number of distinct shingles
    of ``words`` words and the smallest id that links lead to, its own included.

    ASCII letters count as lower case.  A text with fewer words is one shingle; null,
    empty and blank texts have none and link with nothing.  Rows that repeat an id are
    taken for copies of one row.  Rows without an id come after all others, and a group of
    only such rows is named by a number above 2**62.
    """
    source = encoded(docs, id_col, text_col)
    shingler = Shingler(words)

    @F.arrow_udf("struct<n:bigint,digest:binary>")
    def outline(texts: pa.Array) -> pa.Array:
        sets = [shingler.shingles(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary())],
            ["n", "digest"])

    checkpoint_root(docs.sparkSession)
    checked = (source.select("doc_id", "id", outline("text").alias("set"))
               .select("doc_id", "id", "set.n", "set.digest")).checkpoint()
    firsts = checked.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"))
    members = (checked.join(firsts.drop("n"), "digest", "left")
               .select("doc_id", "id", "n", F.when(F.col("n") > 0, F.col("first_id"))
                       .otherwise(F.col("doc_id")).alias("first_id")))
    heads = members.where("doc_id = first_id and n > 0").select("doc_id", "n").distinct()

    # A partner has at least 4/5 of n shingles, and a fifth of those are in both prefixes.
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 5))
    # Copies are passed over afterwards, which spares moving all texts to mark them first.
    near = (shared_keys(source.withColumn("copied", F.lit(False)), lambda text: prefix(
        shingler.shingles(text), percent).view(np.int64)).join(heads, "doc_id")
            .where(F.size("anchors") >= needed)
            .select("doc_id", "n", needed.alias("needed"), F.explode("anchors").alias("key")))
    near = near.checkpoint()
    counted = near.join(near.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))
                        .where("n_docs > 1"), "key")
    rarest = Window.partitionBy("doc_id").orderBy("n_docs", "key")
    # Linked documents share ``needed`` keys, so one is among all but the last needed - 1.
    bridges = (counted.withColumn("rank", F.row_number().over(rarest))
               .withColumn("all", F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
               .where("rank <= all - needed + 1").select("doc_id", "n", "key"))
    hubs = bridges.groupBy("key").agg(F.min("doc_id").alias("hub"))
    cells = components(bridges.join(hubs, "key").select("doc_id", "hub"), "doc_id", "hub")

    # Cells beyond a block are searched by pairs of blocks with sizes near enough for links.
    filled = F.sum("n").over(Window.partitionBy("cell").orderBy("n", "doc_id"))
    blocks = (cells.select(F.col("node").alias("doc_id"), F.col("component").alias("cell"))
              .join(heads, "doc_id").withColumn("block", F.floor((filled - 1) / (BLOCK // 2))))
    sizes = blocks.groupBy("cell", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    paired = (sizes.select("cell", F.col("block").alias("i"), "high")
              .join(sizes.select("cell", F.col("block").alias("j"), "low"), "cell")
              .where((F.col("i") <= F.col("j")) & (F.col("high") * 100 >= F.col("low") * percent))
              .select("cell", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block")))
    pairs = blocks.join(paired, ["cell", "block"]).select("doc_id", "cell", "i", "j")

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        root = search([shingler.shingles(t) for t in group.column("text").to_pylist()], percent)
        return pa.table({"doc_id": ids, "other": ids[root]})

    links = (source.join(pairs, "doc_id").dropDuplicates(["doc_id", "cell", "i", "j"])
             .select("doc_id", "text", "cell", "i", "j")
             # The search takes long for its few bytes, so it is spread over all tasks.
             .repartition(write_tasks(docs), "cell", "i", "j")
             .groupBy("cell", "i", "j").applyInArrow(link, "doc_id bigint, other bigint"))
    groups = components(links, "doc_id", "other")
    return (members.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first_id").alias("component_id")))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that near-copies connect."""
    return linked_documents(documents(spark, root))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """Exactly one row of each group of linked documents, with all its columns: one with the
    smallest id, null ids last.  Rows without shingles link with nothing and all stay."""
    # Ids can be null or repeat, so rows are numbered, and written to keep their numbers.
    folder = fresh_folder(docs.sparkSession, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    kept = (linked_documents(rows, id_col="__row", text_col=text_col, **options)
            .join(rows.select(F.col("__row").alias("doc_id"), F.col(id_col).alias("id")), "doc_id")
            .groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "doc_id")).alias("best"))
            .select(F.col("best.doc_id").alias("__row")))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)
