"""Which tokens of two vocabularies cover the same text, and how often in a corpus.

Both tokenizers cut the same bytes.  A matrix of tokens by bytes holds what each token
covers; the product of one tokenizer's matrix with the other's transposed one gives the
pairs of tokens that overlap, and products with matrices of tokens by groups give the pairs
that lie in the same smallest stretch of text at whose ends both tokenizers cut.  The
matrices are kept as compressed rows and multiplied row by row.

No token crosses from a word to the space or line end behind it, so texts are cut there, and
each distinct piece is tokenised and multiplied once for many texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanscope.llm.bpe import byte_characters
from chanscope.llm.corpus import documents, most_frequent, text_groups
from chanscope.session import fresh_folder

# Text up to the next space or line end that follows a visible character.
PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# A worker remembers about this many distinct pieces of text at a time.
PIECES_AT_ONCE = 250_000
# Texts are aligned in groups of about so many bytes.
GROUP = 1_000_000
# How the byte-level vocabulary splits text into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# New pieces are tokenised so many at once, end to end.
TOGETHER = 100
# Counts of so many id pairs, the most frequent ones, are sent to all workers.
FREQUENT = 1_000_000
LINKS = "links array<struct<pair:bigint,times:bigint>>"

# The sign that stands for a space in the second vocabulary.
BLANK = "\u2581"

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]


class Rows:
    """A sparse matrix of whole numbers in compressed rows."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray | None = None):
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.columns = columns
        self.values = np.ones(len(columns), np.int64) if values is None else values

    def numbers(self) -> np.ndarray:
        """The row number of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def product(self, other: Rows, width: int) -> Rows:
        """The matrix product, ``width`` columns wide: for each entry of a row, the row of
        ``other`` that its column names is added, times the entry."""
        sizes = other.sizes[self.columns]
        first = np.cumsum(sizes) - sizes
        take = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - first, sizes)
        return summed(np.repeat(self.numbers(), sizes), other.columns[take],
                      np.repeat(self.values, sizes) * other.values[take], len(self.sizes), width)

    def product_sizes(self, other: Rows) -> np.ndarray:
        """How many terms each row of the product has, without making them."""
        return np.bincount(self.numbers(), other.sizes[self.columns],
                           len(self.sizes)).astype(np.int64)


def summed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int
           ) -> Rows:
    """The matrix with these entries; those at the same place are added up."""
    place = rows * width + columns
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    total = np.add.reduceat(values[order], first) if len(first) else values[:0]
    row, column = np.divmod(place[first], width)
    return Rows(np.bincount(row, minlength=height), column, total)


def covered(lengths: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens that lie end to end."""
    return Rows(lengths, np.arange(lengths.sum()))


def covering(lengths: np.ndarray) -> Rows:
    """Bytes by tokens, the transposed matrix."""
    return Rows(np.ones(lengths.sum(), np.int64), np.repeat(np.arange(len(lengths)), lengths))


class Aligner:
    """Two tokenizers, and what is known of the pieces of text met so far."""

    def __init__(self, byte_level: str, sentence_piece: bytes):
        definition = json.loads(byte_level)
        special = {t["content"] for t in definition["added_tokens"]}
        to_byte = byte_characters()
        ids = {bytes(to_byte[c] for c in token): i
               for token, i in definition["model"]["vocab"].items() if token not in special}
        # Merged tokens are numbered in the order of the merges, so the ids serve as ranks.
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids,
                                   special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=sentence_piece)
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i)
                        else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
        if any(re.search(f"[^{BLANK}]{BLANK}|\n", name) for name in names):
            raise ValueError("the vocabulary has tokens that go beyond a word or a line")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64)
                                      for x in (self.a_bytes, self.b_bytes))
        # How an id is written before each mark that can follow it.
        self.written = np.array([f"{i}{mark}" for n, marks in (
            (len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks
            for i in range(n)], object)
        self.width = len(self.a_bytes) * len(self.b_bytes)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.measures = np.zeros((0, len(MEASURES)), np.int64)
        self.whole = np.zeros(0, bool)
        self.links = Rows(*np.zeros((2, 0), np.int64))

    def tokenise(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Both tokenizers' ids of texts that begin with a space or a line end, and whether
        both give the text back."""
        a = [self.a.encode_ordinary(t) for t in texts]
        # The second tokenizer puts a space before a text by itself.
        b = self.b.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        b = [(ids or [self.b.piece_to_id(BLANK)]) if t[0] == " " else ids[1:]
             for t, ids in zip(texts, b)]
        return a, b, [b"".join([self.a_bytes[i] for i in x]) == t.encode()
                      == b"".join([self.b_bytes[i] for i in y]) for t, x, y in zip(texts, a, b)]

    def learn(self, pieces: list[str]) -> None:
        """Tokenises new pieces of text and links their tokens."""
        # Pieces with a blank at their end could join with the next one.
        alone = [p for p in pieces if p[-1].isspace() or BLANK in p]
        joined = [p for p in pieces if not (p[-1].isspace() or BLANK in p)]
        runs = [joined[i:i + TOGETHER] for i in range(0, len(joined), TOGETHER)]
        pieces, a_ids, b_ids = [], [], []
        for run, a, b, whole in zip(runs, *self.tokenise(["".join(r) for r in runs])):
            if whole:
                pieces += run
                a_ids += a
                b_ids += b
            else:
                alone += run
        broken = []
        for piece, a, b, whole in zip(alone, *self.tokenise(alone)):
            if whole:
                pieces.append(piece)
                a_ids += a
                b_ids += b
            else:  # its tokens have no place in the text
                broken.append(piece)

        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_lengths, b_lengths = self.a_sizes[a], self.b_sizes[b]
        a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends] if len(a) else a_ends
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        stops = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), np.int64, len(pieces)))
        owner = np.searchsorted(stops, a_ends)
        per_a, per_b = (np.bincount(g, minlength=len(cuts)) for g in (a_group, b_group))

        overlaps = covered(a_lengths).product(covering(b_lengths), max(len(b), 1))
        by_group = Rows(np.ones(len(a), np.int64), a_group)
        shared = by_group.product_sizes(Rows(per_b, np.arange(len(b))))
        linked = overlaps.numbers()
        n = len(pieces) + len(broken)

        def count(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of, weights, n).astype(np.int64)

        self.measures = np.concatenate([self.measures, np.stack([
            count(owner), count(np.searchsorted(stops, b_ends)), count(np.searchsorted(stops, cuts)),
            count(owner[linked]), count(owner, shared)], 1)])
        self.whole = np.concatenate([self.whole, np.arange(n) < len(pieces)])
        pairs = summed(owner[linked], a[linked] * len(self.b_bytes) + b[overlaps.columns],
                       np.ones(len(linked), np.int64), n, self.width)
        self.links = Rows(*(np.concatenate([getattr(self.links, part), getattr(pairs, part)])
                            for part in ("sizes", "columns", "values")))

        # Each group's first ids, then its second ones, each with the mark that follows it.
        ids = np.zeros(len(a) + len(b), np.int64)
        a_last, b_last = np.isin(a_ends, cuts), np.isin(b_ends, cuts)
        ids[np.arange(len(a)) + (np.cumsum(per_b) - per_b)[a_group]] = a + len(self.a_bytes) * a_last
        ids[np.arange(len(b)) + np.cumsum(per_a)[b_group]] = (
            2 * len(self.a_bytes) + b + len(self.b_bytes) * b_last)
        text = self.written[ids].tolist()
        ends = np.cumsum(self.measures[-n:, :2].sum(1)).tolist() if n else []
        self.texts += ["".join(text[i:j]) for i, j in zip([0, *ends], ends)]
        start = len(self.known)
        self.known.update(zip([*pieces, *broken], range(start, start + n)))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], Rows]:
        """For each text the ``MEASURES``, its groups as text, and how often it links each id
        pair.

        The last is a matrix of texts by pairs; pair ``(a, b)`` is column a times the size
        of the second vocabulary plus b."""
        if len(self.known) > PIECES_AT_ONCE:
            self.forget()
        split = [PIECES.findall(" " + t) if t else [] for t in texts]
        if new := list(set(chain.from_iterable(split)).difference(self.known)):
            self.learn(new)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        pieces = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64,
                             sizes.sum())
        text = np.repeat(np.arange(len(split)), sizes)
        broken = np.bincount(text, ~self.whole[pieces], len(split)) > 0
        keep = ~broken[text]
        text, pieces = text[keep], pieces[keep]
        links = summed(text, pieces, np.ones(len(text), np.int64), len(split),
                       max(len(self.known), 1)).product(self.links, self.width)
        found = self.measures[pieces]
        measures = np.stack([np.bincount(text, column, len(texts)) for column in found.T], 1)
        ends = np.cumsum(np.bincount(text, minlength=len(texts))).tolist()
        parts = [self.texts[i] for i in pieces.tolist()]
        written = ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends], ends)]
        return measures.astype(np.int64), written, links


class Worker:
    """An aligner as tasks see it: the vocabulary files travel once, and each Python process
    keeps its tokenizers."""

    def __init__(self, spark: SparkSession, byte_level: str, sentence_piece: str):
        with open(byte_level, encoding="utf-8") as a, open(sentence_piece, "rb") as b:
            self.state = spark.sparkContext.broadcast({"files": (a.read(), b.read())})

    def parts(self, batches: Iterator[pa.RecordBatch]
              ) -> Iterator[tuple[Aligner, pa.RecordBatch, list[str | None]]]:
        """The aligner, with parts of the batches and their texts from the last column."""
        held = self.state.value
        if "aligner" not in held:
            held["aligner"] = Aligner(*held["files"])
        aligner = held["aligner"]
        for batch in batches:
            for first, last in text_groups(batch.column(batch.num_columns - 1), GROUP):
                part = batch.slice(first, last - first)
                yield aligner, part, part.column(part.num_columns - 1).to_pylist()
        aligner.forget()  # the process lives on, and later steps need the memory


def token_table(docs: DataFrame, worker: Worker, text_col: str, id_col: str) -> DataFrame:
    """One row per row of ``docs``: its ``id_col``, a number ``row``, the ``MEASURES``, the
    ``groups``, and in ``links`` how often its text links each pair of ids.

    Tokenising costs far more than anything after it, so the result is written to the shared
    folder once and read again, about as large as the texts themselves."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for aligner, part, texts in worker.parts(batches):
            measures, written, links = aligner.align(texts)
            pairs = pa.StructArray.from_arrays(
                [pa.array(links.columns), pa.array(links.values)], ["pair", "times"])
            offsets = pa.array(np.cumsum([0, *links.sizes]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, measures.T), pa.array(written, pa.string()),
                 pa.ListArray.from_arrays(offsets, pairs)], [id_col, *MEASURES, "groups", "links"])

    id_type = docs.schema[id_col].dataType.simpleString()
    path = fresh_folder(docs.sparkSession, "token-links")
    (docs.select(id_col, text_col).mapInArrow(measure, ", ".join([
        f"`{id_col}` {id_type}", *(f"{m} bigint" for m in MEASURES), "groups string", LINKS]))
     .withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def align(docs: DataFrame, byte_level: str, sentence_piece: str, text_col: str = "text",
          id_col: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: its ``id_col``, and how the tokens of two vocabularies
    meet in its text.

    ``n_a`` and ``n_b`` tokens lie in ``n_groups`` groups, written in ``groups`` as
    ``a1,a2|b1;a3|b2``.  ``n_links`` pairs of tokens overlap, ``n_shared`` lie in one group.
    ``count_sum`` adds up, over the overlaps, how many documents link the same two ids, and
    ``n_best`` counts the overlaps whose number is the highest of their first id.

    A null or empty text has no tokens, nor has one that a vocabulary can't give back
    byte by byte: all zero, ``groups`` empty.  Repeated rows count as documents of their own.

    Each worker holds the counts of up to ``frequent`` most frequent pairs, which few links
    miss; the links that do are joined with the other counts.
    """
    spark = docs.sparkSession
    worker = Worker(spark, byte_level, sentence_piece)
    n_b = sentencepiece.SentencePieceProcessor(model_proto=worker.state.value["files"][1]).get_piece_size()
    found = token_table(docs, worker, text_col, id_col)
    same_first = Window.partitionBy(F.expr(f"pair div {n_b}"))
    counts = (found.select(F.explode("links.pair").alias("pair"))
              .groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
              .withColumn("best", F.col("docs") == F.max("docs").over(same_first)).checkpoint())
    top = most_frequent(counts, "docs", frequent).toArrow().sort_by("pair")
    held = spark.sparkContext.broadcast(
        [top[c].to_numpy() for c in ("pair", "docs", "best")])

    @F.arrow_udf(f"n_best bigint, count_sum bigint, {LINKS.replace('links', 'rare')}")
    def sums(links: pa.Array) -> pa.Array:
        pairs, n_docs, best = held.value
        flat = links.flatten()
        pair, times = (flat.field(c).to_numpy() for c in ("pair", "times"))
        row = np.repeat(np.arange(len(links)), pa.compute.list_value_length(links).to_numpy())
        at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
        hit = pairs[at] == pair if len(pairs) else np.zeros(len(at), bool)
        totals = [np.bincount(row[hit], times[hit] * of[at[hit]], len(links)).astype(np.int64)
                  for of in (best, n_docs)]
        missed = np.bincount(row[~hit], minlength=len(links))
        rare = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *missed]), pa.int32()),
                                        flat.filter(pa.array(~hit)))
        return pa.StructArray.from_arrays([*map(pa.array, totals), rare],
                                          ["n_best", "count_sum", "rare"])

    found = found.withColumn("sums", sums("links"))
    columns = [id_col, *MEASURES, "groups"]
    if counts.count() <= frequent:
        return found.select(*columns, "sums.n_best", "sums.count_sum")
    rest = (found.select("row", F.inline("sums.rare")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("docs")).alias("more_count")))
    return found.join(rest, "row", "left").select(
        *columns, (F.col("sums.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("sums.count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"))


def document_token_links(spark: SparkSession, root: str, byte_level: str | None = None,
                         sentence_piece: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary meet in every document.

    By default the files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align(documents(spark, root), byte_level or os.path.join(folder, "byte_bpe_50k.json"),
                    sentence_piece or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"), "n_shared")
