"""The language of a text, by which language's letter model predicts it best.

For each language, sequences of letters are counted in all its labelled texts.  From them an
interpolated Kneser-Ney model gives the chance of each letter after the ones before it in its
word: sequences seen count for a little less than they occur, and what that leaves goes to
the model of one letter less, which counts in how many ways a sequence can go on, not how
often it does.  The models lie in sorted arrays of hashes.

A text gets the language with the lowest loss per letter.  How far that can be trusted is
calibrated on labelled texts that were not counted, once with all languages and once without
their own, as if they were written in a language nobody has learned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents, most_frequent, sample, text_groups
from chanscope.session import checkpoint_root

# Letters in a counted sequence.
ORDER = 5
# The models hold at most about this many sequences, the most frequent ones.
SEQUENCES = 1_000_000
# The score is calibrated on at most this many labelled texts.
SAMPLE = 2000
# A worker remembers about this many distinct words at a time.
WORDS_AT_ONCE = 500_000
# Losses of so many pairs of a frequent sequence and a language are worked out beforehand.
PREPARED = 4_000_000
UNKNOWN = "und"

PRIME = 0x9E3779B97F4A7C15
SCORED = "struct<lang:string,score:double,loss:double>"


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the sequences of 0 to ``ORDER`` letters that end at each place."""
    found = [np.zeros(len(codes), np.uint64)]
    factor = PRIME
    for back in range(ORDER):
        further = np.zeros(len(codes), np.uint64)
        further[back:] = codes[:len(codes) - back]
        found.append(found[-1] + (further + np.uint64(1)) * np.uint64(factor))
        factor = factor * PRIME % 2 ** 64
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def around(text: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """``hashes`` at each letter of a text, and at the letter before it."""
    codes = code_points(text)
    return hashes(codes), hashes(np.concatenate([np.zeros(1, np.uint64), codes])[:len(codes)])


def padded(word: str) -> str:
    """A word between the blanks that let a model see where it begins and ends."""
    return " " * (ORDER - 1) + word + " "


class Letters:
    """The letter model of one language."""

    def __init__(self, sequences: list[str], counts: np.ndarray):
        at = np.arange(1, len(sequences) + 1) * ORDER - 1
        text = "".join(sequences)
        whole, before = around(text)
        self.even = 1 / (len(set(text)) + 1)
        self.levels = []
        for order in range(ORDER, 0, -1):
            keys, first = np.unique(whole[order][at], return_index=True)
            if order < ORDER:  # in how many ways the sequence can be preceded
                longer = np.unique(whole[order + 1][at], return_index=True)[1]
                counts = np.bincount(np.searchsorted(keys, whole[order][at][longer]))
            else:
                counts = counts[first].astype(float)
            contexts, place = np.unique(before[order - 1][at][first], return_inverse=True)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(place, counts)
            share = np.maximum(counts - discount, 0) / total[place]
            left = np.bincount(place, np.minimum(counts, discount)) / total
            self.levels.append((keys, share, contexts, left))
        self.levels.reverse()

    def loss(self, whole: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """Bits that each place costs, given the hashes that end there and one before."""
        chance = np.full(len(whole[0]), self.even)
        for order, (keys, share, contexts, left) in enumerate(self.levels, 1):
            chance = (looked_up(keys, share, whole[order], 0.0)
                      + looked_up(contexts, left, before[order - 1], 1.0) * chance)
        return -np.log2(chance)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
              ) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class Identifier:
    """The letter models of all languages and the curve that makes a score."""

    def __init__(self, counts: dict[str, tuple[list[str], np.ndarray]]):
        self.languages = sorted(counts)
        self.models = [Letters(*counts[language]) for language in self.languages]
        total: Counter[str] = Counter()
        for sequences, numbers in counts.values():
            total.update(dict(zip(sequences, numbers.tolist())))
        common = [s for s, _ in total.most_common(PREPARED // max(len(counts), 1))]
        at = np.arange(1, len(common) + 1) * ORDER - 1
        whole, before = around("".join(common))
        keys, first = np.unique(whole[ORDER][at], return_index=True)
        self.prepared = keys, self.losses_at(whole, before, at[first])
        # Until it is calibrated, a score only follows the lead over the next language.
        self.curve = np.array([0.0, 0.0, 1.0, 0.0])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.losses = np.zeros((0, len(self.languages)))
        self.sizes = np.zeros(0, np.int64)

    def losses_at(self, whole: list[np.ndarray], before: list[np.ndarray], at: np.ndarray
                  ) -> np.ndarray:
        """What the places ``at`` cost, a column for each language."""
        whole, before = ([h[at] for h in side] for side in (whole, before))
        losses = [m.loss(whole, before) for m in self.models]
        return np.array(losses).reshape(len(losses), len(at)).T

    def learn(self, words: list[str]) -> None:
        """Rates new words in every language."""
        clean = [letters(w) for w in words]
        whole, before = around("".join(map(padded, clean)))
        lengths = np.fromiter(map(len, clean), np.int64, len(clean))
        owner = np.repeat(np.arange(len(clean)), lengths + ORDER)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(lengths + ORDER) - lengths - ORDER,
                                                 lengths + ORDER)
        real = np.flatnonzero((step >= ORDER - 1) & (lengths[owner] > 0))
        keys, prepared = self.prepared
        at = np.minimum(np.searchsorted(keys, whole[ORDER][real]), len(keys) - 1)
        cost = prepared[at]
        new = np.flatnonzero(keys[at] != whole[ORDER][real])
        cost[new] = self.losses_at(whole, before, real[new])
        losses = [np.bincount(owner[real], c, len(clean)) for c in cost.T]
        self.losses = np.concatenate([self.losses, np.stack(losses, 1)])
        self.sizes = np.concatenate([self.sizes, np.where(lengths > 0, lengths + 1, 0)])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))

    def rate(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Loss per letter of each text in each language, and its letters and word ends."""
        if len(self.known) > WORDS_AT_ONCE:
            self.forget()
        split = [t.split() if t else [] for t in texts]
        if new := list(set(chain.from_iterable(split)).difference(self.known)):
            self.learn(new)
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
        sizes = np.bincount(text, self.sizes[words], len(split))
        losses = [np.bincount(text, self.losses[words, i], len(split))
                  for i in range(len(self.languages))]
        return np.stack(losses, 1) / np.maximum(sizes, 1)[:, None], sizes

    def features(self, losses: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a score is made of: the lowest loss, its lead, and how short the text is."""
        lowest = np.sort(losses, 1)
        lead = lowest[:, 1] - lowest[:, 0] if losses.shape[1] > 1 else np.zeros(len(losses))
        return np.stack([np.ones(len(losses)), lowest[:, 0], np.minimum(lead, 5.0),
                         1 / np.sqrt(np.maximum(sizes, 1))], 1)

    def calibrate(self, losses: np.ndarray, sizes: np.ndarray, languages: list[str]) -> None:
        """Fits the score to the chance that the language is right, from rated texts of the
        given languages."""
        own = np.array([self.languages.index(x) for x in languages], np.int64)
        features, right = [self.features(losses, sizes)], [losses.argmin(1) == own]
        if len(self.languages) > 2:
            others = np.arange(len(self.languages)) != own[:, None]
            features.append(self.features(losses[others].reshape(len(own), -1), sizes))
            right.append(np.zeros(len(own), bool))
        x, y = np.concatenate(features), np.concatenate(right)
        curve = np.zeros(x.shape[1])
        for _ in range(50):  # Newton steps with a weak pull towards zero
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(curve))
            step = np.linalg.solve(bend, x.T @ (y - p) - 0.01 * curve)
            curve += step / max(1.0, np.abs(step).max() / 5)
        self.curve = curve

    def identify(self, texts: list[str | None]) -> Iterator[tuple[str, float, float | None]]:
        """Language, score and loss per letter of each text."""
        losses, sizes = self.rate(texts)
        scores = 1 / (1 + np.exp(-np.clip(self.features(losses, sizes) @ self.curve, -30, 30)))
        for best, score, loss, size in zip(losses.argmin(1).tolist(), scores.tolist(),
                                           losses.min(1).tolist(), sizes.tolist()):
            yield (self.languages[best], score, loss) if size else (UNKNOWN, 0.0, None)


def sequence_counts(labelled: DataFrame) -> DataFrame:
    """``lang, sequence, n`` over all rows of ``text, lang``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter[str]] = {}
        for batch in batches:
            for first, last in text_groups(batch.column(0)):
                part = batch.slice(first, last - first)
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words.setdefault(lang, Counter()).update((text or "").split())
                if sum(map(len, words.values())) > WORDS_AT_ONCE:
                    yield from sequences(words)
                    words.clear()
        yield from sequences(words)

    def sequences(words: dict[str, Counter[str]]) -> Iterator[pa.RecordBatch]:
        for lang, found in words.items():
            counts: Counter[str] = Counter()
            for word, n in found.items():
                if word := letters(word):
                    word = padded(word)
                    for i in range(len(word) - ORDER + 1):
                        counts[word[i:i + ORDER]] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.string()),
                 pa.array(counts.values(), pa.int64())], ["lang", "sequence", "n"])

    return (labelled.select("text", "lang").mapInArrow(count, "lang string, sequence string, n bigint")
            .groupBy("lang", "sequence").agg(F.sum("n").alias("n")))


def fit(labelled: DataFrame, sequences: int = SEQUENCES, calibrated_on: int = SAMPLE) -> Identifier:
    """Models of all languages in ``doc_id, text, lang``; rows without a language or an id
    are left out.

    A tenth of the ids, by hash, is not counted; up to ``calibrated_on`` of them calibrate
    the score.  All other texts are counted, and the ``sequences`` most frequent sequences
    are kept.  Without any labelled letters, every text's language stays unknown.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where("lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    counts = most_frequent(sequence_counts(rows.where(~aside)).checkpoint(), "n", sequences)
    table = counts.toArrow().combine_chunks()
    by_language = {}
    for lang in table["lang"].unique().to_pylist():
        own = table.filter(pa.compute.equal(table["lang"], lang))
        by_language[lang] = own["sequence"].to_pylist(), own["n"].to_numpy()
    identifier = Identifier(by_language)
    if by_language:
        rated = (sample(rows.where(aside), calibrated_on)
                 .where(F.col("text").rlike(r"\p{L}") & F.col("lang").isin(identifier.languages))
                 .mapInArrow(rater(identifier), "lang string, size double, losses array<double>")
                 .toArrow())
        if rated.num_rows:
            identifier.calibrate(np.array(rated["losses"].to_pylist()), rated["size"].to_numpy(),
                                 rated["lang"].to_pylist())
    return identifier


def rater(identifier: Identifier):
    """A function for Arrow batches of ``doc_id, text, lang``, for calibration."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            losses, sizes = identifier.rate(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array(sizes), pa.array(losses.tolist(), pa.list_(pa.float64()))],
                ["lang", "size", "losses"])
    return rate


def identify(docs: DataFrame, identifier: Identifier, text_col: str = "text", to: str = "language"
             ) -> DataFrame:
    """``docs`` with a struct column ``to`` (replaced if it is there): ``lang``, ``score``,
    the calibrated chance from 0 to 1 that it is right, and ``loss`` in bits per letter.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter.  Texts in
    languages that were not learned get the nearest one and a low score; drop them by it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    @F.arrow_udf(SCORED)
    def language(texts: pa.Array) -> pa.Array:
        found: list[tuple] = []
        for first, last in text_groups(texts):
            part = texts.slice(first, last - first).to_pylist()
            found += (shared.value.identify(part) if shared.value.languages
                      else [(UNKNOWN, 0.0, None)] * len(part))
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64()))],
            ["lang", "score", "loss"])
    return docs.withColumn(to, language(text_col))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    identifier = fit(docs.where(~held_out()))
    return identify(docs.drop("lang"), identifier).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.loss").alias("loss"))
