"""Byte-pair encoding and decoding of a corpus with a published vocabulary.

The corpus's most frequent words are counted in Spark, encoded once and compiled into a
shared-suffix automaton (``lexicon``).  Workers look a batch's distinct words up there
and merge only those it lacks, pair by pair as the vocabulary ranks them, so results are
the same for any lexicon size.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents, groups, most_frequent, text_groups
from chanscope.llm.lexicon import Lexicon, build
from chanscope.session import checkpoint_root

LEXICON_WORDS = 200_000

# How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


# White space that begins a unit of text, and the text up to the next white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

LONG_WORD = 100
NO_PAIR = (1 << 60, -1)
# A worker remembers, and counts, at most about this many distinct units at a time.
UNITS_AT_ONCE = 200_000

def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: itself if
    it is printable Latin-1, else the next free one from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def split_unit(unit: str) -> list[str]:
    """The words of a unit, mostly one: a blank and letters, or these and a mark."""
    if unit[0] == " ":
        if unit[1:].isalpha():
            return [unit]
        if unit[-1] in ",." and unit[1:-1].isalpha():
            return [unit[:-1], unit[-1]]
    return WORDS.findall(unit)


class Codec:
    """A byte-level vocabulary with its merges and special tokens."""

    def __init__(self, definition: dict):
        to_byte = byte_characters()
        vocab = definition["model"]["vocab"]
        as_bytes = {t: bytes(to_byte[c] for c in t) for t in vocab}
        token_bytes = {i: as_bytes[t] for t, i in vocab.items()}
        self.byte_ids = {b[0]: i for i, b in token_bytes.items() if len(b) == 1}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        token_bytes |= {i: t.encode() for t, i in self.special.items()}
        tokens = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        self.token_text = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array(list(map(len, tokens)), np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.automaton: bytes = b""

    @classmethod
    def from_file(cls, path: str) -> Codec:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the neighbours that form the pair of lowest rank are merged,
        leftmost first, until no neighbours form a known pair."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank = self.merges.get
        ranks = [rank(pair, NO_PAIR) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) is not NO_PAIR:
            at = ranks.index(best)
            ids[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), NO_PAIR)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), NO_PAIR)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, so long runs without a break stay cheap."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(self.merges[p], at, p) for at, p in enumerate(zip(ids, ids[1:]))
                if p in self.merges]
        heapq.heapify(heap)
        while heap:
            (_, new), at, pair = heapq.heappop(heap)
            right = after[at]
            if right < 0 or (ids[at], ids[right]) != pair:
                continue  # one of the two has been merged meanwhile
            ids[at], ids[right] = new, -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right >= 0 and (p := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(heap, (self.merges[p], left, p))
        return [i for i in ids if i >= 0]

    def units(self, text: str) -> list[str]:
        """A text cut where white space begins, and around special tokens.  No word
        crosses such a cut, so units can be encoded one by one."""
        if not any(s in text for s in self.special):
            return UNITS.findall(text)
        cut = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        return [u for part in cut for u in ([part] if part in self.special
                                            else UNITS.findall(part))]

    def encode(self, texts: list[str], lexicon: Lexicon | None, known: dict[str, bytes]
               ) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers.  ``known`` holds the ids of
        units met before and is filled further."""
        if len(known) > UNITS_AT_ONCE:
            known.clear()
        split = [self.units(t) for t in texts]
        self._learn(set(chain.from_iterable(split)).difference(known), lexicon, known)
        return [b"".join(map(known.__getitem__, us)) for us in split]

    def _learn(self, units: set[str], lexicon: Lexicon | None, known: dict[str, bytes]) -> None:
        """Adds the ids of ``units`` to ``known``."""
        distinct = {u: split_unit(u) for u in units if u not in self.special}
        words = list(set(chain.from_iterable(distinct.values())))
        raw = [w.encode() for w in words]
        found = lexicon.find(raw) if lexicon else [None] * len(raw)
        ids = {w: array("i", self.merge(b)).tobytes() if f is None else f
               for w, b, f in zip(words, raw, found)}
        known.update((u, ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]))
                     for u, ws in distinct.items())
        known.update((s, array("i", [i]).tobytes()) for s, i in self.special.items())

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of consecutive lists of ids that end at ``ends``; bytes that are no
        UTF-8 become U+FFFD."""
        texts: list[str] = []
        for first, last in groups(ends):
            begin = int(ends[first - 1]) if first else 0
            texts += self._decode_group(ids[begin:ends[last - 1]] if last else ids,
                                        ends[first:last] - begin)
        return texts

    def _decode_group(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        size = self.token_sizes[ids]
        stop = np.cumsum(size)
        place = np.arange(stop[-1] if len(stop) else 0, dtype=np.int64)
        place += np.repeat(self.token_starts[ids] - stop + size, size)
        data = self.token_text[place].tobytes()
        cuts = np.concatenate([[0], stop])[ends].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts)]


class Worker:
    """A codec as tasks see it: sent once, and kept by each Python process with its mapped
    automaton and the units it knows."""

    def __init__(self, spark: SparkSession, codec: Codec):
        self.state = spark.sparkContext.broadcast({"codec": codec})

    def parts(self) -> tuple[Codec, Lexicon | None, dict[str, bytes]]:
        held = self.state.value
        if "known" not in held:
            codec = held["codec"]
            held["lexicon"] = Lexicon(codec.automaton) if codec.automaton else None
            codec.automaton = b""  # it is mapped from a file now
            held["known"] = {}
        return held["codec"], held["lexicon"], held["known"]


def word_counts(docs: DataFrame, codec: Codec, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = worker.parts()[0].units
        unit_counts: Counter[str] = Counter()
        for batch in batches:
            for first, last in text_groups(batch.column(0)):
                unit_counts.update(chain.from_iterable(
                    units(t or "") for t in batch.column(0).slice(first, last - first).to_pylist()))
                if len(unit_counts) > UNITS_AT_ONCE:
                    yield of_words(unit_counts)
                    unit_counts.clear()
        yield of_words(unit_counts)

    def of_words(unit_counts: Counter[str]) -> pa.RecordBatch:
        counts: Counter[str] = Counter()
        for unit, n in unit_counts.items():
            for word in split_unit(unit):
                counts[word] += n
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
            ["word", "n"])

    worker = Worker(docs.sparkSession, codec)
    return (docs.select(text_col).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def with_lexicon(docs: DataFrame, codec: Codec, n: int = LEXICON_WORDS,
                 text_col: str = "text") -> Codec:
    """``codec`` with an automaton of the corpus's most frequent words, up to ``n``."""
    checkpoint_root(docs.sparkSession)
    counts = word_counts(docs, codec, text_col).checkpoint()
    words = [r.word for r in most_frequent(counts, "n", n).select("word").collect()]
    codec.automaton = build({w.encode(): codec.merge(w.encode()) for w in words
                             if w not in codec.special})
    return codec


def encode(docs: DataFrame, codec: Codec, text_col: str = "text", to: str = "ids",
           decoded_to: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in column ``to`` and, if asked for, the
    text that these decode to in ``decoded_to`` (both replaced if they are there).

    Null and empty texts have no ids and decode to an empty text."""
    worker = Worker(docs.sparkSession, codec)

    def coded(texts: pa.Array) -> pa.Array:
        codec, lexicon, known = worker.parts()
        ids, sizes, decoded = [], [np.zeros(1, np.int64)], []
        for first, last in text_groups(texts):
            packed = codec.encode([t or "" for t in texts.slice(first, last - first).to_pylist()],
                                  lexicon, known)
            ids.append(np.frombuffer(b"".join(packed), np.int32))
            sizes.append(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)
            if decoded_to:
                decoded.append(pa.array(codec.decode(ids[-1], np.cumsum(sizes[-1])), pa.string()))
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
            pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        if not decoded_to:
            return lists
        return pa.StructArray.from_arrays(
            [lists, pa.concat_arrays(decoded or [pa.array([], pa.string())])], ["ids", "text"])

    if not decoded_to:
        return docs.withColumn(to, F.arrow_udf(coded, "array<int>")(text_col))
    # Marked so that both columns come from one call.
    both = F.arrow_udf(coded, "struct<ids:array<int>,text:string>").asNondeterministic()
    return (docs.withColumn("__coded", both(text_col))
            .withColumns({to: F.col("__coded.ids"), decoded_to: F.col("__coded.text")})
            .drop("__coded"))


def decode(docs: DataFrame, codec: Codec, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text of the ids in ``ids_col`` in column ``to``; no ids, or
    null, give an empty text."""
    worker = Worker(docs.sparkSession, codec)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(worker.parts()[0].decode(flat, ends), pa.string())
    return docs.withColumn(to, text(ids_col))


def default_codec(vocabulary: str | None = None) -> Codec:
    """The codec of a byte-level tokenizer file, by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    return Codec.from_file(vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = documents(spark, root).select("doc_id", "text")
    codec = with_lexicon(docs, default_codec(vocabulary))
    return encode(docs, codec, decoded_to="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
